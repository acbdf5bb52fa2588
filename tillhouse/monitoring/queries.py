"""Monitoring views, tables and reports built from the platform logs in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.monitoring import access, costs, spend, statements, warehouses
from tillhouse.plans.build import build_in_sandbox
from tillhouse.plans.live import load_live_relations
from tillhouse.sources.tables import Sources

# The logs don't record the prepaid balance, so callers should pass their own amount.
DEFAULT_PREPAID_BALANCE = 250_000.0


def monitoring_daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily usage and spend per invoice line, gross and net of the allowance."""
    return build_in_sandbox(spark, data_dir, "monitoring_daily_spend")


def monitoring_tool_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the queries issued by the build tool, with the node each one was building."""
    return build_in_sandbox(spark, data_dir, "monitoring_tool_queries")


def monitoring_base_table_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the base tables read by each query, including those read through views."""
    return build_in_sandbox(spark, data_dir, "monitoring_base_table_access")


def monitoring_direct_table_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the tables referenced directly by each query."""
    return build_in_sandbox(spark, data_dir, "monitoring_direct_table_access")


def monitoring_warehouse_credits_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish credits per hour, minute and second for each warehouse size and type."""
    return build_in_sandbox(spark, data_dir, "monitoring_warehouse_credits_map")


def monitoring_warehouse_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the SCD Type 2 history of each warehouse's name and size."""
    return build_in_sandbox(spark, data_dir, "monitoring_warehouse_history")


def daily_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize daily rates per service, forward-filling gaps in the rate sheet."""
    return build_in_sandbox(spark, data_dir, "daily_rates")


def hourly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize hourly usage and spend per service."""
    return build_in_sandbox(spark, data_dir, "hourly_spend")


def remaining_balance_daily(
    spark: SparkSession, data_dir: str, prepaid: float = DEFAULT_PREPAID_BALANCE
) -> DataFrame:
    """Return the end-of-day prepaid balance and the estimated number of days it will last."""
    return spend.remaining_balance(
        load_live_relations(spark, data_dir)["monitoring_daily_spend"], prepaid
    )


def spend_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days when an invoice line's spend far exceeded its prior two-week maximum."""
    return spend.spend_spikes(
        load_live_relations(spark, data_dir)["monitoring_daily_spend"]
    )


def cost_per_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize each query's share of its warehouse's metered credits, and their cost."""
    return build_in_sandbox(spark, data_dir, "cost_per_query")


def query_history_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the query history with each query's node, cost and number of tables read."""
    return build_in_sandbox(spark, data_dir, "query_history_enriched")


def node_cost_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's monthly build cost and its share of the project total."""
    relations = load_live_relations(spark, data_dir)
    return costs.node_costs(
        relations["query_history"],
        relations["usage_metering"],
        relations["daily_rates"],
    )


def query_pattern_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return run count, elapsed time and cost per recurring query pattern, ignoring literals."""
    relations = load_live_relations(spark, data_dir)
    return costs.pattern_costs(
        relations["query_history"],
        relations["usage_metering"],
        relations["daily_rates"],
    )


def query_object_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every table, view, stage and function that each query referenced, read or wrote."""
    return build_in_sandbox(spark, data_dir, "query_object_access")


def build_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each build run in the query history, with its failures and recovery time."""
    return statements.build_runs(Sources(spark, data_dir)["query_history"])


def warehouses_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each warehouse's current state and previous size."""
    return warehouses.current_states(
        warehouses.history(Sources(spark, data_dir)["query_history"])
    )


def query_credit_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each query's credits at list price from its elapsed time and warehouse size."""
    sources = Sources(spark, data_dir)
    return warehouses.credit_estimates(
        sources["query_history"], sources["warehouse_sizes"]
    )


def warehouse_idle_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credits consumed while idle, per warehouse and day."""
    sources = Sources(spark, data_dir)
    return warehouses.idle_credits(sources["query_history"], sources["usage_metering"])


def warehouse_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent queries per warehouse and day."""
    return warehouses.peak_concurrency(Sources(spark, data_dir)["query_history"])


def approx_elapsed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate p50, p90 and p99 elapsed times per warehouse and month."""
    return warehouses.elapsed_percentiles(Sources(spark, data_dir)["query_history"])


def table_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return read activity per table and whether the table is still in use."""
    return access.table_usage(Sources(spark, data_dir)["access_history"])


def approx_table_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate access and user counts per table and week."""
    return access.weekly_access_estimates(Sources(spark, data_dir)["access_history"])
