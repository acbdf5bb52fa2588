"""Date and time arithmetic on timezone-naive (``timestamp_ntz``) timestamps.

Spark's ``date_trunc`` and ``timestampdiff`` use the session time zone, which shifts any timestamp
that falls in a daylight saving time gap. These helpers are independent of the time zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds, the unit returned by ``to_micros``.
MICROS_PER_SECOND = 1_000_000
MINUTE = 60 * MICROS_PER_SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Supported grains for date and timestamp columns, from finest to coarsest.
DATE_GRAINS = ("DAY", "WEEK", "MONTH", "QUARTER", "YEAR")
TIME_GRAINS = ("raw", "MINUTE", "HOUR", "DAY", "WEEK", "MONTH")

_EPOCH = "1970-01-01"


def timestamp_literal(value: str | datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return F.lit(str(value)).cast("timestamp_ntz")


def day_of(column: str) -> Column:
    """Cast a date or timestamp column to a date."""
    return F.col(column).cast("date")


def month_of(column: str) -> Column:
    """Truncate a date or timestamp column to the first day of its month."""
    return first_day(column, "MONTH")


def first_day(column: str, grain: str) -> Column:
    """Truncate a column to a date at the given grain. Weeks start on Monday."""
    return day_of(column) if grain == "DAY" else F.trunc(day_of(column), grain)


def first_moment(column: str, grain: str) -> Column:
    """Truncate a timestamp to the given grain. The ``raw`` grain leaves it unchanged."""
    if grain == "raw":
        return F.col(column)
    if grain in DATE_GRAINS:
        return first_day(column, grain).cast("timestamp_ntz")
    minutes = 60 * F.hour(column) + (F.minute(column) if grain == "MINUTE" else 0)
    return F.timestamp_add("MINUTE", minutes, day_of(column).cast("timestamp_ntz"))


def to_micros(column: str) -> Column:
    """Convert a timestamp to epoch microseconds without time zone conversion."""
    return (
        (F.col(column) - timestamp_literal(_EPOCH)).cast("decimal(18,6)")
        * MICROS_PER_SECOND
    ).cast("bigint")


def from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp (the inverse of ``to_micros``)."""
    return F.timestamp_add("MICROSECOND", micros, timestamp_literal(_EPOCH))


def floor_to_multiple(micros: Column, step: int) -> Column:
    """Round ``micros`` down to the nearest multiple of ``step``."""
    return micros - F.pmod(micros, F.lit(step))
