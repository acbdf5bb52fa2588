"""Cost attribution by query, recurring query pattern and build tool node."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.clock import day_of, from_micros, month_of
from tillhouse.functions.logs import normalise_statement, tool_tag_sql
from tillhouse.monitoring.access import extract_table_names
from tillhouse.monitoring.spend import CLOUD_SERVICES, COMPUTE
from tillhouse.monitoring.statements import once
from tillhouse.monitoring.warehouses import hourly_credits
from tillhouse.operators.intervals import split_by_hour
from tillhouse.operators.joins import lookup
from tillhouse.scratch import materialize

STATEMENT_KEYS = ["query_id", "warehouse_id", "start_time"]
WAREHOUSE_HOUR_KEYS = ["warehouse_id", "hour"]

_LABEL_COLUMNS = [
    "user_name",
    "warehouse_name",
    "is_tool_query",
    "project_name",
    "node_name",
]
_ENRICHMENT_COLUMNS = [*_LABEL_COLUMNS, "credits_used_cloud_services"]


def split_statements_by_hour(
    query_history: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Split each query into one row per clock ``hour``, with its runtime in microseconds as ``ran``.

    A zero-duration query produces a single row in which both columns are null.
    """
    columns = dict.fromkeys(["warehouse_id", "start_time", "end_time", *keep])
    queries_df = once(query_history, *columns)
    runtime_micros = (F.col("slice_end") - F.col("slice_start")).cast("double")
    slices_df = split_by_hour(queries_df, "start_time", "end_time")
    return slices_df.select(*STATEMENT_KEYS, *keep, "hour", runtime_micros.alias("ran"))


def get_hourly_billing(metering: DataFrame, rates: DataFrame) -> DataFrame:
    """Return compute ``credits`` per warehouse and hour, with that day's ``usage_rate``."""
    credits_df = hourly_credits(metering).withColumn(
        "date", from_micros(F.col("hour")).cast("date")
    )
    return lookup(credits_df, _get_service_rates(COMPUTE, rates), "date").drop("date")


def allocate_hourly_costs(
    slices_df: DataFrame, billing_df: DataFrame, all_slices_df: DataFrame
) -> DataFrame:
    """Allocate hourly costs to ``slices_df`` by each slice's share of runtime in ``all_slices_df``.

    To avoid a self-join on queries, a price per microsecond of runtime is computed for each
    warehouse and hour, then looked up for each slice.
    """
    hourly_runtime_df = all_slices_df.groupBy(*WAREHOUSE_HOUR_KEYS).agg(
        F.sum("ran").alias("worked")
    )
    prices_df = billing_df.join(hourly_runtime_df, WAREHOUSE_HOUR_KEYS).select(
        *WAREHOUSE_HOUR_KEYS,
        (F.col("credits") / F.col("worked")).alias("credits_per_micro"),
        F.col("usage_rate").cast("double"),
    )
    allocated_credits = F.col("ran") * F.col("credits_per_micro")
    return lookup(slices_df, materialize(prices_df), WAREHOUSE_HOUR_KEYS).select(
        *slices_df.columns,
        F.zeroifnull(allocated_credits).alias("compute_credits"),
        F.zeroifnull(allocated_credits * F.col("usage_rate")).alias("compute_cost"),
    )


def aggregate_by_statement(
    slice_costs_df: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Sum the allocated credits and cost across each query's hourly slices."""
    totals = [
        F.sum(column).alias(column) for column in ("compute_credits", "compute_cost")
    ]
    return slice_costs_df.groupBy(*STATEMENT_KEYS, *keep).agg(*totals)


def statement_costs(
    query_history: DataFrame,
    metering: DataFrame,
    rates: DataFrame,
    keep: Sequence[str] = (),
    annotate: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return ``compute_credits`` and ``compute_cost`` per query, plus the log columns in ``keep``.

    A warehouse's hourly credits are allocated to its queries in proportion to their runtime in
    that hour, and priced at the ``daily_rates``. The log is scanned twice, so expensive ``keep``
    columns should be added through ``annotate``, which is applied only once.
    """
    slices_df = split_statements_by_hour(annotate(query_history), keep)
    billing_df = get_hourly_billing(metering, rates)
    return aggregate_by_statement(
        allocate_hourly_costs(
            slices_df, billing_df, split_statements_by_hour(query_history)
        ),
        keep,
    )


def enriched_log(
    query_history: DataFrame,
    access_history: DataFrame,
    metering: DataFrame,
    rates: DataFrame,
) -> DataFrame:
    """Return each query with its node, compute and cloud services costs, and count of tables read."""
    costs_df = statement_costs(
        query_history, metering, rates, _ENRICHMENT_COLUMNS, _with_node_tags
    )
    return enrich_query_history(costs_df, tables_read(access_history), rates)


def statement_labels(query_history: DataFrame) -> DataFrame:
    """Return the per-query attributes that ``enrich_query_history`` needs besides compute cost."""
    return once(_with_node_tags(query_history), *_ENRICHMENT_COLUMNS)


def tables_read(access_history: DataFrame) -> DataFrame:
    """Count the base tables read by each query."""
    return once(
        access_history, F.size(extract_table_names("base_objects")).alias("tables_read")
    )


def enrich_query_history(
    costs_df: DataFrame, tables_read_df: DataFrame, rates: DataFrame
) -> DataFrame:
    """Add cloud services cost, total cost and ``tables_read`` to labelled per-query compute costs."""
    with_date_df = costs_df.withColumn("date", day_of("start_time"))
    with_rates_df = lookup(
        with_date_df, _get_service_rates(CLOUD_SERVICES, rates), "date"
    )
    cloud_cost = F.zeroifnull(
        F.col("credits_used_cloud_services") * F.col("usage_rate")
    )
    return with_rates_df.join(tables_read_df, "query_id", "left").select(
        "query_id",
        "start_time",
        *_LABEL_COLUMNS,
        "compute_cost",
        cloud_cost.cast("double").alias("cloud_services_cost"),
        (F.col("compute_cost") + cloud_cost).alias("query_cost"),
        F.zeroifnull("tables_read").cast("bigint").alias("tables_read"),
    )


def node_costs(
    query_history: DataFrame, metering: DataFrame, rates: DataFrame
) -> DataFrame:
    """Return each node's monthly build cost and its share of the project total."""
    extra_columns = ["is_tool_query", "project_name", "node_name", "total_elapsed_time"]
    node_costs_df = materialize(
        statement_costs(query_history, metering, rates, extra_columns, _with_node_tags)
        .filter("is_tool_query")
        .groupBy(month_of("start_time").alias("month"), "project_name", "node_name")
        .agg(*_workload_aggregates())
    )
    project_costs_df = node_costs_df.groupBy("month", "project_name").agg(
        F.sum("compute_cost").alias("whole")
    )
    return lookup(
        node_costs_df, project_costs_df, ["month", "project_name"], match_nulls=True
    ).select(
        *node_costs_df.columns,
        F.try_divide("compute_cost", "whole").alias("project_share"),
    )


def pattern_costs(
    query_history: DataFrame, metering: DataFrame, rates: DataFrame
) -> DataFrame:
    """Return the total compute cost of each recurring query pattern, ignoring literal values.

    Cheap, frequent queries often cost more in total than any single slow query. Only the hash of
    the query text is shuffled; use ``example_query_id`` to find a sample text in the log. Patterns
    that ran only once and queries with unknown text are excluded.
    """
    extra_columns = ["signature", "total_elapsed_time"]
    return (
        statement_costs(query_history, metering, rates, extra_columns, _with_signature)
        .groupBy("signature")
        .agg(
            *_workload_aggregates(),
            F.max("start_time").alias("last_run_at"),
            F.min("query_id").alias("example_query_id"),
        )
        .filter(F.col("signature").isNotNull() & (F.col("statements") > 1))
    )


def _workload_aggregates() -> list[Column]:
    return [
        F.count("*").alias("statements"),
        F.sum("total_elapsed_time").alias("elapsed_ms"),
        F.sum("compute_cost").alias("compute_cost"),
    ]


def _with_node_tags(query_history: DataFrame) -> DataFrame:
    tagged_df = query_history.withColumn(
        "tag", F.explode_outer(F.expr(tool_tag_sql("query_tag")))
    )
    return tagged_df.select(
        *query_history.columns, "tag.*", F.isnotnull("tag").alias("is_tool_query")
    )


def _with_signature(query_history: DataFrame) -> DataFrame:
    return query_history.withColumn(
        "signature", F.md5(normalise_statement(F.col("query_text")))
    )


def _get_service_rates(service: str, rates: DataFrame) -> DataFrame:
    return rates.filter(F.col("service") == service).select("date", "usage_rate")
