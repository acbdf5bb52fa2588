"""Typed access to the raw tables and to CSV deliveries."""
