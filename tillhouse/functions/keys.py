"""Deterministic surrogate keys, derived only from the natural key and stable across rebuilds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel for null key columns, so keys are never null and null differs from an empty string.
NULL_MARK = "_null_"


def surrogate_key_sql(*columns: str) -> str:
    """Build the SQL for the MD5 hash of the dash-separated columns, for use in view definitions."""
    parts = ", ".join(
        f"coalesce(CAST({column} AS string), '{NULL_MARK}')" for column in columns
    )
    return f"md5(concat_ws('-', {parts}))"


def surrogate_key(*columns: str) -> Column:
    """Return the MD5 hash of the dash-separated columns as a 32-character hex string."""
    return F.expr(surrogate_key_sql(*columns))
