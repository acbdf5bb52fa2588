"""Spend, load and table access monitoring, derived from the data platform's logs."""
