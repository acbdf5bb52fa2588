"""The mart's relations for a data directory, each published and tested in a sandbox warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.marts import supplies
from tillhouse.plans.build import build_in_sandbox
from tillhouse.sources.tables import Sources


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staged customers: id and name, renamed to business column names."""
    return build_in_sandbox(spark, data_dir, "stg_customers")


def stg_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staged stores: name, tax rate and opening date."""
    return build_in_sandbox(spark, data_dir, "stg_locations")


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staged items: each unit sold with its order and product."""
    return build_in_sandbox(spark, data_dir, "stg_order_items")


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staged orders: amounts in cents and in dollars, and the order date."""
    return build_in_sandbox(spark, data_dir, "stg_orders")


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staged products: the price in dollars, and flags for food and drink."""
    return build_in_sandbox(spark, data_dir, "stg_products")


def stg_supplies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staged supply costs, with a hash key over supply and product."""
    return build_in_sandbox(spark, data_dir, "stg_supplies")


def latest_supply_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest cost record for each supply and product."""
    return supplies.latest_versions(Sources(spark, data_dir)["raw_supplies"])


def supply_cost_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 cost history for each supply and product."""
    return supplies.cost_history(Sources(spark, data_dir)["raw_supplies"])


def int_product_supply_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the supply cost per unit of each product, using the latest supply prices."""
    return build_in_sandbox(spark, data_dir, "int_product_supply_costs")


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test the customer dimension, together with its staging view."""
    return build_in_sandbox(
        spark, data_dir, "dim_customers", along_with=["stg_customers"]
    )


def dim_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test the store dimension, together with its staging view."""
    return build_in_sandbox(
        spark, data_dir, "dim_locations", along_with=["stg_locations"]
    )


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test the product dimension, with cost, profit and margin per unit."""
    return build_in_sandbox(spark, data_dir, "dim_products")


def fct_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test the item fact: revenue, cost, profit and margin of every unit sold."""
    return build_in_sandbox(
        spark, data_dir, "fct_order_items", along_with=["stg_order_items"]
    )


def fct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test the order fact: each order's amounts and aggregated item totals."""
    return build_in_sandbox(spark, data_dir, "fct_orders")
