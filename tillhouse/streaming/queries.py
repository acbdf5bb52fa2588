"""Queries that run each streaming job on a fresh store over all files in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.tables import Sources
from tillhouse.storage.store import Store
from tillhouse.streaming.jobs import STREAM_JOBS
from tillhouse.streaming.orders import validation_summary


def stream_order_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate orders, quarantine invalid ones and return counts per load date and outcome."""
    return validation_summary(
        _run_until_caught_up(spark, data_dir, "order_validation")["outcome_counts"]
    )


def stream_store_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales per store, updated incrementally from orders and their corrections."""
    return _run_until_caught_up(spark, data_dir, "daily_sales")["daily_sales"]


def stream_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the item and order streams and return the matched items with pricing."""
    return _run_until_caught_up(spark, data_dir, "order_items")["order_items"]


def stream_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly statement and failure counts, elapsed time and bytes scanned per warehouse."""
    return _run_until_caught_up(spark, data_dir, "warehouse_load")["warehouse_load"]


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the query log stream and return each user's sessions."""
    return _run_until_caught_up(spark, data_dir, "user_sessions")["user_sessions"]


def _run_until_caught_up(spark: SparkSession, data_dir: str, job_name: str) -> Store:
    store = Store.scratch(spark, job_name)
    STREAM_JOBS[job_name].run(Sources(spark, data_dir), store)
    return store
