"""Spark session settings, and helpers for running jobs in a session."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_FORCE_SKEW_JOIN_CONF = "spark.sql.adaptive.forceOptimizeSkewedJoin"
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# These sizes are compressed bytes. Rows of IDs are tens of times larger in a sort or hash table.
_TASK_SIZE_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    "spark.sql.files.maxPartitionBytes": "32m",
}
# The size Spark reports for an input with no statistics.
_UNKNOWN_SIZE = 2**63 - 1
_SIZING_LOCK = Lock()

SETTINGS = {
    # Above 2,000 partitions Spark otherwise reports average block sizes, which hide key skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_spark(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    force_skew_join_optimization(spark)
    return spark


def force_skew_join_optimization(spark: SparkSession) -> None:
    """Let Spark split skewed join partitions even when a later step groups by the join key.

    By default Spark skips the split in that case to avoid an extra shuffle. An explicit session
    setting is not overridden.
    """
    if spark.conf.get(_FORCE_SKEW_JOIN_CONF, None) is None:
        spark.conf.set(_FORCE_SKEW_JOIN_CONF, "true")


def input_sizes(rows: DataFrame) -> list[int]:
    """Return the size in bytes of each input table of ``rows``, without scanning any data."""
    inputs = rows._jdf.queryExecution().analyzed().collectLeaves()
    return [inputs.apply(i).stats().sizeInBytes() for i in range(inputs.size())]


def known_bytes(rows: DataFrame) -> int:
    """Return the total input size of ``rows`` in bytes, excluding inputs of unknown size."""
    return sum(size for size in input_sizes(rows) if size < _UNKNOWN_SIZE)


def estimate_partition_count(rows: DataFrame, bytes_per_partition: int) -> int:
    """Estimate a partition count from the input size and ``bytes_per_partition``.

    The minimum is the session's configured count, or one per core if none is set. If the result
    matches the session's shuffle partition count, already shuffled rows need no second shuffle.
    """
    spark = rows.sparkSession
    configured_count = spark.conf.get(_INITIAL_PARTITIONS_CONF, None) or spark.conf.get(
        _SHUFFLE_PARTITIONS_CONF, None
    )
    min_partitions = int(configured_count or spark.sparkContext.defaultParallelism)
    return max(min_partitions, known_bytes(rows) // bytes_per_partition)


def tune_shuffle_partitions(rows: DataFrame, bytes_per_partition: int) -> None:
    """Scale the session's shuffle partition count with input size to keep task sizes stable.

    The count is never lowered, since Spark coalesces the partitions of smaller shuffles. Explicit
    task size settings are not overridden.
    """
    conf = rows.sparkSession.conf
    target_partitions = estimate_partition_count(rows, bytes_per_partition)
    with _SIZING_LOCK:
        for name, value in _TASK_SIZE_SETTINGS.items():
            if conf.get(name, None) is None:
                conf.set(name, value)
        if target_partitions > int(
            conf.get(_INITIAL_PARTITIONS_CONF, None)
            or conf.get(_SHUFFLE_PARTITIONS_CONF)
        ):
            conf.set(_INITIAL_PARTITIONS_CONF, target_partitions)


def run_together(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently so that small jobs don't leave cores idle."""
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply session settings within the block, and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the block. Partitions lost to executor failure are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
