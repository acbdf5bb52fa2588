"""Deduplicate ingested orders and items to the latest version of each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import cents_to_dollars
from tillhouse.marts.staging import ORDER_AMOUNTS
from tillhouse.operators.versions import latest

# The current version of an order or item is the last one loaded; ties go to the highest values.
ORDER_RANKING = (
    "loaded_at",
    "order_total",
    "subtotal",
    "tax_paid",
    "ordered_at",
    "customer_id",
    "location_id",
)
ITEM_RANKING = ("loaded_at", "order_id", "product_id")


def order_versions(raw_orders: DataFrame) -> DataFrame:
    """Return all ingested order versions with amounts in dollars, dropping rows with a null id."""
    return raw_orders.filter(F.col("id").isNotNull()).select(
        F.col("id").alias("order_id"),
        F.col("store_id").alias("location_id"),
        F.col("customer").alias("customer_id"),
        *[cents_to_dollars(amount).alias(amount) for amount in ORDER_AMOUNTS],
        "ordered_at",
        "loaded_at",
    )


def current_orders(raw_orders: DataFrame) -> DataFrame:
    """Return the latest record in ``order_versions`` for each order."""
    return latest(order_versions(raw_orders), ["order_id"], ORDER_RANKING)


def current_items(raw_items: DataFrame) -> DataFrame:
    """Return the latest record for each item id, dropping rows with a null id."""
    item_versions = raw_items.filter(F.col("id").isNotNull()).select(
        F.col("id").alias("order_item_id"),
        "order_id",
        F.col("sku").alias("product_id"),
        "loaded_at",
    )
    return latest(item_versions, ["order_item_id"], ITEM_RANKING)
