"""Sales report queries that derive the mart on the fly from a raw data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import baskets, sales, supplies
from tillhouse.marts.supplies import cost_history, latest_versions
from tillhouse.plans.live import load_live_relations
from tillhouse.storage.store import Store


def top_products_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most profitable products per store and month."""
    return sales.top_products(load_live_relations(spark, data_dir)["fct_order_items"])


def store_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily orders and revenue per store, with rolling 7- and 28-day revenue."""
    return sales.sales_trend(load_live_relations(spark, data_dir)["fct_orders"])


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer retention and profit by first-order month cohort."""
    return sales.cohorts(load_live_relations(spark, data_dir)["fct_orders"])


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist HLL sketches per store and month, and estimate distinct customers at each level."""
    orders_df = load_live_relations(spark, data_dir)["stg_orders"]
    with Store.scratch(spark, "customer-sketches").run() as run:
        return sales.customer_reach(
            run.replace("sketches", sales.customer_sketches(orders_df))
        )


def basket_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales per store, split by whether orders contain food, drink or both."""
    return baskets.basket_mix(load_live_relations(spark, data_dir)["fct_order_items"])


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that are frequently bought together, with their lift."""
    return baskets.product_pairs(
        load_live_relations(spark, data_dir)["fct_order_items"]
    )


def supply_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the units consumed and their cost per supply and month."""
    mart = load_live_relations(spark, data_dir)
    return supplies.consumption(
        mart["fct_order_items"], latest_versions(mart["raw_supplies"])
    )


def item_cost_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the cost of sales at latest and historical supply prices, per product and month."""
    mart = load_live_relations(spark, data_dir)
    return supplies.cost_at_order_time(
        mart["fct_order_items"], cost_history(mart["raw_supplies"])
    )
