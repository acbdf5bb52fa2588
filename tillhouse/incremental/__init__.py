"""Incremental jobs that update stored tables by processing only newly loaded data."""
