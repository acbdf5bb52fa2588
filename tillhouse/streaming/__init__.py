"""Structured Streaming jobs for incoming orders, items and statements."""
