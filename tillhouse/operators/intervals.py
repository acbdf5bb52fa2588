"""Time interval operators: hourly splitting, overlap counting, and merging."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.clock import HOUR, floor_to_multiple, to_micros


def split_by_hour(intervals_df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Split each half-open interval at hour boundaries.

    Adds ``hour``, ``slice_start`` and ``slice_end`` in microseconds. An empty interval is kept as
    a single row with nulls in these columns.
    """
    start = F.col("_first")
    end = F.col("_last")
    hour = F.col("hour")
    hours = F.sequence(
        floor_to_multiple(start, HOUR), floor_to_multiple(end - 1, HOUR), F.lit(HOUR)
    )
    return (
        intervals_df.withColumns(
            {"_first": to_micros(start_col), "_last": to_micros(end_col)}
        )
        .withColumn("hour", F.explode_outer(F.when(end > start, hours)))
        .withColumn("slice_start", F.when(end > start, F.greatest(start, hour)))
        .withColumn("slice_end", F.when(end > start, F.least(end, hour + HOUR)))
        .drop("_first", "_last")
    )


def compute_concurrency(slices_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count overlapping ``split_by_hour`` slices per key, as a step function.

    Returns one row per key and slice boundary ``at``, where ``running`` slices are active for the
    next ``lasts`` microseconds. Slices never cross an hour boundary, so the window is partitioned
    by hour and each running count starts from zero.
    """
    deltas = F.array(
        F.struct(F.col("slice_start").alias("at"), F.lit(1).alias("step")),
        F.struct(F.col("slice_end").alias("at"), F.lit(-1).alias("step")),
    )
    hour_window = Window.partitionBy(*keys, "hour").orderBy("at")
    return (
        slices_df.filter(F.col("hour").isNotNull())
        .select(*keys, "hour", F.inline(deltas))
        .groupBy(*keys, "hour", "at")
        .agg(F.sum("step").alias("step"))
        .select(
            *keys,
            "hour",
            "at",
            F.sum("step").over(hour_window).alias("running"),
            (F.lead("at").over(hour_window) - F.col("at")).alias("lasts"),
        )
        .filter(F.col("running") > 0)
    )


def merge_spans(
    spans_df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: timedelta,
    totals: Sequence[str],
) -> DataFrame:
    """Merge each key's spans that are at most ``max_gap`` apart, summing the ``totals`` columns.

    Spans that start in the same ``max_gap``-wide time bucket always merge, so they are
    pre-aggregated before the shuffle. This bounds each window partition by the time range rather
    than the row count. The result can be merged again.
    """
    aggregations = [
        F.min(start_col).alias(start_col),
        F.max(end_col).alias(end_col),
        *[F.sum(column).alias(column) for column in totals],
    ]
    time_bucket = floor_to_multiple(
        to_micros(start_col), max_gap // timedelta(microseconds=1)
    )
    key_window = Window.partitionBy(*keys).orderBy(start_col)
    prev_max_end = F.max(end_col).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans_df.groupBy(*keys, time_bucket.alias("_stretch"))
        .agg(*aggregations)
        .withColumn("_breaks", F.col(start_col) - prev_max_end > F.lit(max_gap))
        .withColumn("_span", F.count_if("_breaks").over(key_window))
        .groupBy(*keys, "_span")
        .agg(*aggregations)
        .drop("_span")
    )
