"""Queries that train and apply the machine learning models on a data directory."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.learning.forecast import backtest
from tillhouse.learning.runtimes import predict_runtimes
from tillhouse.learning.segments import segment_customers
from tillhouse.plans.live import load_live_relations


def store_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2025, 6, 3),
    horizon_days: int = 28,
) -> DataFrame:
    """Return forecast orders, actual orders and a flat baseline per store and day."""
    relations = load_live_relations(spark, data_dir)
    return backtest(
        relations["stg_orders"], relations["stg_locations"], start_date, horizon_days
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's order features and assign one of four segments."""
    return segment_customers(load_live_relations(spark, data_dir)["fct_order_items"])


def query_runtime_model(
    spark: SparkSession, data_dir: str, train_cutoff: datetime = datetime(2025, 6, 1)
) -> DataFrame:
    """Predict runtimes of recent statements with a model trained on those before ``train_cutoff``."""
    return predict_runtimes(
        load_live_relations(spark, data_dir)["query_history"], train_cutoff
    )
