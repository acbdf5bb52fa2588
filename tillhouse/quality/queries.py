"""Data quality queries on the mart, computed directly from a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.marts.facts import ORDER_HEADER
from tillhouse.plans.live import load_live_relations
from tillhouse.quality import audits, loads


def dq_staging_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of every staging check.

    Also registers each check's failing rows as the temp view ``failing_<relation>_<column>_<test>``.
    """
    mart = load_live_relations(spark, data_dir)
    for name, failing_df in audits.staging_failures(mart).items():
        failing_df.createOrReplaceTempView(f"failing_{name}")
    return audits.staging_results(mart)


def dq_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find primary key violations in staged orders, staged items and the fact tables."""
    required_columns = ["order_item_id", "product_id", *ORDER_HEADER]
    return audits.find_key_violations(
        load_live_relations(spark, data_dir).store_once(
            "fct_order_items", required_columns
        )
    )


def dq_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with inconsistent or null amounts."""
    return audits.unbalanced_orders(load_live_relations(spark, data_dir)["stg_orders"])


def dq_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer and store IDs in the fact tables that are missing from the dimensions."""
    required_columns = ["customer_sk", "location_sk", *ORDER_HEADER]
    return audits.find_orphan_keys(
        load_live_relations(spark, data_dir).store_once(
            "fct_order_items", required_columns
        )
    )


def dq_dropped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw items and orders dropped from the fact tables, with the reason for each."""
    mart = load_live_relations(spark, data_dir)
    return audits.dropped_rows(
        mart["stg_order_items"], mart["stg_orders"], mart["stg_products"]
    )


def dq_revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose item revenue does not match the subtotal."""
    mart = load_live_relations(spark, data_dir)
    return audits.unreconciled_orders(mart["fct_orders"], mart["stg_orders"])


def dq_load_volumes(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return daily row counts per source, flagging days far below the baseline."""
    return loads.load_volumes(load_live_relations(spark, data_dir), as_of)


def dq_order_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders corrected after their initial load, with the columns that changed."""
    return loads.order_corrections(load_live_relations(spark, data_dir)["raw_orders"])
