"""Operators for versioned records: deduplication to the latest version, and SCD Type 2 history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.clock import first_moment


def latest(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """Return the latest record per key, ordered by ``order_cols`` descending with nulls last.

    Spark applies a top-1 limit both before and after the shuffle, so even a key with millions of
    versions shuffles only one row per task.
    """
    key_window = Window.partitionBy(*keys).orderBy(
        *[F.desc_nulls_last(c) for c in order_cols]
    )
    ranked_df = df.withColumn("_rank", F.row_number().over(key_window))
    return ranked_df.filter(F.col("_rank") == 1).drop("_rank")


def change_points(
    observations_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    state_cols: Sequence[str],
) -> DataFrame:
    """Keep each key's first observation per hour, plus any observation that changes its state.

    The result yields the same history as the full input, and each hour can be computed
    independently. A key must have at most one observation per timestamp.
    """
    state = F.struct(*state_cols)
    hour_window = Window.partitionBy(*keys, "hour_start").orderBy(time_col)
    return (
        observations_df.select(
            *keys,
            first_moment(time_col, "HOUR").alias("hour_start"),
            time_col,
            *state_cols,
        )
        .withColumn("_repeats", F.lag(state).over(hour_window).eqNullSafe(state))
        .filter(~F.col("_repeats"))
        .drop("_repeats")
    )


def periods(
    changes_df: DataFrame, keys: Sequence[str], time_col: str, state_cols: Sequence[str]
) -> DataFrame:
    """Collapse the output of ``change_points`` into one row per period of unchanged state.

    Returns the key and state columns, ``valid_from``, ``valid_to`` and ``is_current``. Only the
    first and last point of an hour can belong to a period that spans hours, so only those share a
    per-key window partition. Its size is bounded by the time range, however often the key changes.
    """
    hour_window = Window.partitionBy(*keys, "hour_start").orderBy(time_col)
    is_interior_point = F.col("_is_change") & F.col("_next").isNotNull()
    bucketed_df = changes_df.withColumns(
        {
            "_is_change": F.lag(time_col).over(hour_window).isNotNull(),
            "_next": F.lead(time_col).over(hour_window),
        }
    ).withColumn("_lane", F.when(is_interior_point, F.col("hour_start")))

    state = F.struct(*state_cols)
    bucket_window = Window.partitionBy(*keys, "_lane").orderBy(time_col)
    is_period_start = F.col("_is_change") | ~F.lag(state).over(
        bucket_window
    ).eqNullSafe(state)
    segments_df = bucketed_df.withColumns(
        {
            "_until": F.coalesce("_next", F.lead(time_col).over(bucket_window)),
            "_starts": F.when(is_period_start, F.col(time_col)),
        }
    ).withColumn("valid_from", F.max("_starts").over(bucket_window))
    periods_df = segments_df.groupBy(*keys, "_lane", *state_cols, "valid_from").agg(
        F.max_by("_until", time_col).alias("valid_to")
    )
    return periods_df.drop("_lane").withColumn("is_current", F.col("valid_to").isNull())


def type2_history(
    observations_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    state_cols: Sequence[str],
) -> DataFrame:
    """Build an SCD Type 2 history per key, using null-safe equality to detect state changes."""
    return periods(
        change_points(observations_df, keys, time_col, state_cols),
        keys,
        time_col,
        state_cols,
    )
