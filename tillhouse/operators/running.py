"""Running aggregates, bucketed by time to avoid processing an entire key in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.clock import HOUR, floor_to_multiple
from tillhouse.operators.frames import union_by_name


def running_max(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    value: Column,
    name: str,
    strictly_before: bool = False,
    bucket: int = HOUR,
) -> DataFrame:
    """Add column ``name`` with the running maximum of ``value`` per key, ordered by ``position``.

    If ``value`` is a struct whose first field is the position, this acts as an as-of lookup. The
    window is partitioned by key and position bucket. The maximum of all preceding buckets is
    computed from per-bucket aggregates and carried into each partition as a leading seed row.
    """
    bucketed_df = df.withColumns({"_position": position, "_value": value}).withColumn(
        "_bucket", floor_to_multiple(F.col("_position"), bucket)
    )
    key_window = Window.partitionBy(*keys).orderBy("_bucket")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    seed_df = (
        bucketed_df.groupBy(*keys, "_bucket")
        .agg(F.max("_value").alias("_value"))
        .withColumns(
            {
                "_value": F.max("_value").over(preceding_window),
                "_position": F.col("_bucket") - 1,
            }
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy("_position")
        .rangeBetween(Window.unboundedPreceding, -1 if strictly_before else 0)
    )
    return (
        union_by_name([bucketed_df, seed_df.withColumn("_is_extra", F.lit(True))])
        .withColumn(name, F.max("_value").over(running_window))
        .filter(F.col("_is_extra").isNull())
        .drop("_position", "_value", "_bucket", "_is_extra")
    )
