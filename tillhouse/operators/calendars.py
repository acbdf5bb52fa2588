"""Date helpers for filling gaps in daily series and collecting distinct dates."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_days(daily: DataFrame, keys: Sequence[str], day: str) -> DataFrame:
    """Zero-fill the missing days between each key's first and last date.

    ``daily`` must have one row per key and day. Each row is exploded to cover the gap after it,
    which avoids joining a calendar table.
    """
    next_day = F.lead(day).over(Window.partitionBy(*keys).orderBy(day))
    date_range = F.sequence(day, F.coalesce(F.date_sub(next_day, 1), day))
    value_dtypes = {
        name: dtype for name, dtype in daily.dtypes if name not in (*keys, day)
    }
    zero_filled_cols = {
        name: F.when(F.col("_offset") == 0, F.col(name)).otherwise(F.lit(0).cast(dtype))
        for name, dtype in value_dtypes.items()
    }
    return (
        daily.withColumn("_covered", date_range)
        .select(*keys, *value_dtypes, F.posexplode("_covered").alias("_offset", day))
        .withColumns(zero_filled_cols)
        .select(*daily.columns)
    )


def collect_distinct_days(
    df: DataFrame, column: str, margin: timedelta = timedelta(0)
) -> list[date | None]:
    """Collect the distinct days in a date or timestamp column, plus all days within ``margin``.

    The result size is bounded by the date range. The list ends with None if the column has nulls.
    """
    margin_days = -(-margin // timedelta(days=1))
    offsets = range(-margin_days, margin_days + 1)
    distinct_days = [
        row[0] for row in df.select(F.col(column).cast("date")).distinct().collect()
    ]
    days = sorted(
        {day + timedelta(offset) for day in distinct_days if day for offset in offsets}
    )
    return [*days, None] if None in distinct_days else days
