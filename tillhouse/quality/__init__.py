"""Data quality checks, and audits for issues that the checks do not cover."""
