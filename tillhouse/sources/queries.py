"""Queries that load the CSV delivery from a data directory, each into a new store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.delivery import load_delivery
from tillhouse.sources.tables import Sources
from tillhouse.storage.store import Store


def load_csv_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all six datasets and return the accepted and rejected line counts per file."""
    return _load_datasets(spark, data_dir)["files"]


def load_products_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product CSV lines into a typed table and return it."""
    return _load_datasets(spark, data_dir, "products")["products"]


def load_supplies_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the supply CSV lines into a typed table and return it."""
    return _load_datasets(spark, data_dir, "supplies")["supplies"]


def load_orders_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order CSV lines into a typed table and return it."""
    return _load_datasets(spark, data_dir, "orders")["orders"]


def _load_datasets(spark: SparkSession, data_dir: str, *datasets: str) -> Store:
    store = Store.scratch(spark, "delivery")
    load_delivery(Sources(spark, data_dir)["csv_lines"], store, datasets)
    return store
