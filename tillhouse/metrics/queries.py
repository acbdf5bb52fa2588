"""Predefined metric reports over a data directory, each built as a request to the metric layer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.clock import DATE_GRAINS, TIME_GRAINS
from tillhouse.functions.money import margin_percent
from tillhouse.marts.facts import ORDER_HEADER
from tillhouse.metrics.answer import compute_metrics
from tillhouse.metrics.catalog import MODELS
from tillhouse.metrics.request import MetricRequest
from tillhouse.operators.frames import labelled, union_by_name
from tillhouse.plans.live import load_live_relations

STORE_QUARTERS = MetricRequest(
    "fct_order_items",
    [
        "total_revenue",
        "total_profit",
        "avg_profit_margin",
        "dim_products.avg_product_price",
    ],
    dimensions=["dim_locations.location_name", "dim_products.is_drink_item"],
    time="order_date",
    grains=["QUARTER"],
)


def metric_request(
    spark: SparkSession, data_dir: str, request: MetricRequest = STORE_QUARTERS
) -> DataFrame:
    """Run a request for any metrics declared in the catalog.

    The default request returns quarterly revenue, profit and margin per store, split into drinks
    and non-drinks, along with the average list price of the distinct products sold.
    """
    return compute_metrics(request, load_live_relations(spark, data_dir))


def metric_staged_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders and sales per store before any join, with sales also formatted in thousands."""
    request = MetricRequest("stg_orders", _list_metrics("stg_orders"), ["location_id"])
    return metric_request(spark, data_dir, request)


def metric_supply_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total and average product supply cost."""
    request = MetricRequest(
        "int_product_supply_costs", _list_metrics("int_product_supply_costs")
    )
    return metric_request(spark, data_dir, request)


def metric_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate list prices, costs, profits and margins by product type."""
    dimensions = ["product_type", "is_food_item", "is_drink_item"]
    request = MetricRequest("dim_products", _list_metrics("dim_products"), dimensions)
    return metric_request(spark, data_dir, request)


def metric_tax_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average store tax rate by opening date, at every date grain."""
    request = MetricRequest(
        "dim_locations", ["avg_tax_rate"], [], "opened_date", DATE_GRAINS
    )
    return metric_request(spark, data_dir, request)


def metric_items_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate item revenue, cost, profit and margin by product type, at every date grain."""
    metrics = _list_metrics("fct_order_items", but=["item_rows"])
    request = MetricRequest(
        "fct_order_items", metrics, ["product_type"], "order_date", DATE_GRAINS
    )
    return metric_request(spark, data_dir, request)


def metric_items_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, cost, profit and margin by customer name, store name and product category."""
    request = MetricRequest(
        "fct_order_items",
        ["total_revenue", "total_cost", "total_profit", "avg_profit_margin"],
        [
            "dim_customers.customer_name",
            "dim_locations.location_name",
            "dim_products.is_food_item",
            "dim_products.is_drink_item",
        ],
    )
    return metric_request(spark, data_dir, request)


def metric_orders_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order counts, amounts, costs and margins at every date grain."""
    metrics = _list_metrics("fct_orders", but=["first_order_date", "last_order_date"])
    request = MetricRequest("fct_orders", metrics, [], "order_date", DATE_GRAINS)
    return metric_request(spark, data_dir, request)


def metric_orders_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order volume, revenue, profit and first and last order dates per customer."""
    request = MetricRequest(
        "fct_orders",
        [
            "total_orders",
            "total_revenue",
            "avg_order_revenue",
            "total_items",
            "total_profit_sum",
            "first_order_date",
            "last_order_date",
        ],
        ["customer_sk", "dim_customers.customer_id", "dim_customers.customer_name"],
    )
    return metric_request(spark, data_dir, request)


def metric_orders_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly order metrics per store, with revenue-weighted and unweighted margins."""
    metrics = [
        "total_orders",
        "total_revenue",
        "total_tax",
        "total_calculated_revenue",
        "total_profit_sum",
        "avg_profit_margin",
        "avg_item_profit_margin",
    ]
    dimensions = [
        "location_sk",
        "dim_locations.location_name",
        "dim_locations.tax_rate",
    ]
    request = MetricRequest("fct_orders", metrics, dimensions, "order_date", ["MONTH"])
    weighted_margin = margin_percent("total_profit_sum", "total_calculated_revenue")
    return (
        metric_request(spark, data_dir, request)
        .withColumnRenamed("period_start", "month")
        .select("location_sk", "month", "location_name", "tax_rate", *metrics)
        .withColumn("weighted_profit_margin", weighted_margin)
    )


def metric_orders_with_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order and item metrics by store and product type, counting each order once per group."""
    item_metrics = ["item_rows", "total_revenue", "total_profit"]
    request = MetricRequest(
        "fct_orders",
        ["total_orders", "total_revenue", "avg_order_revenue"]
        + [f"fct_order_items.{metric}" for metric in item_metrics],
        ["location_id", "fct_order_items.product_type"],
    )
    required_columns = [
        *ORDER_HEADER,
        "product_id",
        "product_type",
        "revenue_per_item",
        "profit_per_item",
    ]
    tables = load_live_relations(spark, data_dir).store_once(
        "fct_order_items", required_columns
    )
    return compute_metrics(request, tables).withColumnsRenamed(
        {
            "total_revenue": "total_order_revenue",
            "fct_order_items_total_revenue": "total_item_revenue",
            "total_profit": "total_item_profit",
        }
    )


def metric_spend_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage, spend and average rate per service, at every date grain."""
    relation = "monitoring_daily_spend"
    dimensions = ["service", "usage_unit", "currency"]
    request = MetricRequest(
        relation, _list_metrics(relation), dimensions, "date", DATE_GRAINS
    )
    return metric_request(spark, data_dir, request)


def metric_credit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average credits per hour, minute and second for each warehouse type."""
    relation = "monitoring_warehouse_credits_map"
    request = MetricRequest(relation, _list_metrics(relation), ["warehouse_type"])
    return metric_request(spark, data_dir, request)


def metric_tool_queries_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate runtime, bytes scanned and credits of build tool queries by start and end time."""
    time_columns = ["start_time", "end_time"]
    return _compute_per_time_column(
        spark, data_dir, "monitoring_tool_queries", "node_resource_type", time_columns
    )


def metric_warehouse_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the warehouses entering and leaving each size, at every time grain."""
    time_columns = ["valid_from", "valid_to"]
    return _compute_per_time_column(
        spark, data_dir, "monitoring_warehouse_history", "warehouse_size", time_columns
    )


def metric_table_access_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of base and direct table accesses, at every time grain."""
    tables = load_live_relations(spark, data_dir)

    def count_accesses(access_type: str) -> DataFrame:
        relation = f"monitoring_{access_type}_table_access"
        request = MetricRequest(
            relation, ["count_unique_id"], [], "query_start_time", TIME_GRAINS
        )
        return labelled(compute_metrics(request, tables), access=access_type)

    return union_by_name([count_accesses("base"), count_accesses("direct")])


def _compute_per_time_column(
    spark: SparkSession,
    data_dir: str,
    relation: str,
    dimension: str,
    time_columns: Sequence[str],
) -> DataFrame:
    tables = load_live_relations(spark, data_dir)
    metrics = _list_metrics(relation)
    requests = [
        MetricRequest(relation, metrics, [dimension], column, TIME_GRAINS)
        for column in time_columns
    ]
    return union_by_name(
        labelled(compute_metrics(r, tables), time_column=r.time.name) for r in requests
    )


def _list_metrics(relation: str, but: Sequence[str] = ()) -> list[str]:
    return [metric for metric in MODELS[relation].metrics if metric not in but]
