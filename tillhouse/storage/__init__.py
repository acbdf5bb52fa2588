"""Parquet tables and small state files on a shared file system."""
