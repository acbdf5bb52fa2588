"""Size history, load and idle credits of the compute clusters ("warehouses").

Query volume is heavily skewed towards one shared warehouse, so no window is partitioned by
warehouse alone; the operators also bucket by hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.clock import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    floor_to_multiple,
    from_micros,
    month_of,
    to_micros,
)
from tillhouse.functions.select import projection
from tillhouse.monitoring.spend import COMPUTE, USAGE_TOTAL_TYPE, aggregate_usage
from tillhouse.monitoring.statements import once
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.intervals import split_by_hour, compute_concurrency
from tillhouse.operators.joins import lookup
from tillhouse.operators.running import running_max
from tillhouse.operators.versions import change_points, latest, periods

_STATE_COLUMNS = ("warehouse_name", "warehouse_size")
_MILLIS_PER_HOUR = 3_600_000

credits_map = projection(
    "The credits that each size and type of warehouse uses per hour, minute and second.",
    warehouse_size="warehouse_size",
    warehouse_type="warehouse_type",
    credits_per_hour="credits_per_hour",
    credits_per_minute="credits_per_hour / 60",
    credits_per_second="credits_per_hour / 3600",
)


def observations(query_history: DataFrame) -> DataFrame:
    """Return the warehouse name and size recorded at the start of each query."""
    states = query_history.select(
        "warehouse_id", "start_time", "query_id", *_STATE_COLUMNS
    )
    return states.filter(
        F.col("warehouse_id").isNotNull() & F.col("warehouse_size").isNotNull()
    )


def state_changes(states: DataFrame) -> DataFrame:
    """Return the hourly change points in ``observations``, breaking time ties by ``query_id``."""
    deduplicated = latest(states, ["warehouse_id", "start_time"], ["query_id"])
    return change_points(deduplicated, ["warehouse_id"], "start_time", _STATE_COLUMNS)


def build_warehouse_history(changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history from ``state_changes`` output."""
    return periods(changes, ["warehouse_id"], "start_time", _STATE_COLUMNS)


def history(query_history: DataFrame) -> DataFrame:
    """Return the SCD Type 2 history of each warehouse's name and size."""
    return build_warehouse_history(state_changes(observations(query_history)))


def current_states(warehouse_history: DataFrame) -> DataFrame:
    """Return each warehouse's current name and size, previous size and number of past periods."""
    is_historical = ~F.col("is_current")
    return warehouse_history.groupBy("warehouse_id").agg(
        *[F.max_by(column, "valid_from").alias(column) for column in _STATE_COLUMNS],
        F.max("valid_from").alias("valid_from"),
        F.max_by("warehouse_size", "valid_to").alias("previous_size"),
        F.count_if(is_historical).alias("earlier_periods"),
    )


def credit_estimates(query_history: DataFrame, warehouse_sizes: DataFrame) -> DataFrame:
    """Estimate each query's credits from its elapsed time and the warehouse size at its start."""
    columns = ("warehouse_id", "start_time", "warehouse_size", "warehouse_type")
    queries = once(query_history, *columns, "total_elapsed_time")
    observation = F.struct("start_time", "query_id", "warehouse_size")
    queries_with_size = running_max(
        queries.filter(F.col("warehouse_id").isNotNull()),
        ["warehouse_id"],
        position=to_micros("start_time"),
        value=F.when(F.col("warehouse_size").isNotNull(), observation),
        name="last_seen",
    ).withColumn("warehouse_size", F.col("last_seen.warehouse_size"))
    elapsed_hours = F.col("total_elapsed_time") / _MILLIS_PER_HOUR
    return lookup(
        queries_with_size, warehouse_sizes, ["warehouse_size", "warehouse_type"]
    ).select(
        "query_id",
        "warehouse_id",
        "start_time",
        F.col("warehouse_size").alias("size_in_force"),
        (elapsed_hours * F.col("credits_per_hour")).alias("estimated_credits"),
    )


def hourly_credits(metering: DataFrame) -> DataFrame:
    """Return metered compute ``credits`` per warehouse and ``hour`` (in epoch microseconds)."""
    compute_metering = metering.filter(
        (F.col("service") == COMPUTE) & F.col("warehouse_id").isNotNull()
    )
    readings = compute_metering.withColumn(
        "hour", floor_to_multiple(to_micros("start_time"), HOUR)
    )
    usage = aggregate_usage(readings, ["warehouse_id", "hour"])
    return usage.select("warehouse_id", "hour", F.col("usage").alias("credits"))


def idle_credits(query_history: DataFrame, metering: DataFrame) -> DataFrame:
    """Return total credits, idle-hour credits and busy time per warehouse and metered day."""
    busy_intervals = compute_concurrency(_slices(query_history), ["warehouse_id"])
    busy_hours = busy_intervals.groupBy("warehouse_id", "hour").agg(
        F.sum("lasts").alias("busy")
    )
    idle_hour_credits = F.when(F.col("busy").isNull(), F.col("credits"))
    return (
        hourly_credits(metering)
        .join(busy_hours, ["warehouse_id", "hour"], "full")
        .groupBy("warehouse_id", from_micros(F.col("hour")).cast("date").alias("date"))
        .agg(
            F.sum("credits").cast(USAGE_TOTAL_TYPE).alias("metered_credits"),
            F.sum(F.zeroifnull(idle_hour_credits))
            .cast(USAGE_TOTAL_TYPE)
            .alias("idle_credits"),
            (F.sum(F.zeroifnull("busy")) / MICROS_PER_SECOND).alias("busy_seconds"),
        )
        .filter(F.col("metered_credits").isNotNull())
    )


def peak_concurrency(query_history: DataFrame) -> DataFrame:
    """Return query count, peak concurrency and earliest peak time per warehouse and day."""
    slices = _slices(query_history)
    start = F.col("slice_start")
    is_first_slice_of_day = (start == to_micros("start_time")) | (
        start == floor_to_multiple(start, DAY)
    )
    arrivals = slices.filter(is_first_slice_of_day).select(
        "warehouse_id", "hour", F.lit(1).alias("arrival")
    )
    peak = F.max(F.struct("running", (-F.col("at")).alias("earliness")))
    return (
        union_by_name([compute_concurrency(slices, ["warehouse_id"]), arrivals])
        .groupBy("warehouse_id", from_micros(F.col("hour")).cast("date").alias("date"))
        .agg(
            F.count("arrival").alias("statements"),
            peak["running"].alias("peak_concurrency"),
            from_micros(-peak["earliness"]).alias("peak_at"),
        )
    )


def elapsed_percentiles(query_history: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Return elapsed time percentiles per warehouse and month, within 1/``accuracy`` rank error."""
    month = month_of("start_time").alias("month")
    quantiles = F.percentile_approx("total_elapsed_time", [0.5, 0.9, 0.99], accuracy)
    return (
        once(query_history, "warehouse_id", month, "total_elapsed_time")
        .groupBy("warehouse_id", "month")
        .agg(
            F.count("*").alias("statements"),
            *[
                quantiles[i].alias(name)
                for i, name in enumerate(["p50_ms", "p90_ms", "p99_ms"])
            ],
            F.max("total_elapsed_time").alias("max_ms"),
        )
    )


def _slices(query_history: DataFrame) -> DataFrame:
    warehouse_queries = query_history.filter(F.col("warehouse_id").isNotNull())
    deduplicated = once(warehouse_queries, "warehouse_id", "start_time", "end_time")
    return split_by_hour(deduplicated, "start_time", "end_time")
