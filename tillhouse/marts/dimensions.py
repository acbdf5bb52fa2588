"""Customer, store and product dimensions: one row per staged row, with a surrogate key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.keys import surrogate_key
from tillhouse.functions.money import MONEY, margin_percent
from tillhouse.operators.joins import lookup


def customers(staged: DataFrame) -> DataFrame:
    """Build the customer dimension."""
    return _add_surrogate_key(staged, "customer")


def locations(staged: DataFrame) -> DataFrame:
    """Build the store dimension."""
    return _add_surrogate_key(staged, "location")


def products(staged: DataFrame, product_costs: DataFrame) -> DataFrame:
    """Build the product dimension with unit cost, profit and margin. Missing costs default to 0."""
    return (
        lookup(staged, product_costs, "product_id")
        .transform(_add_surrogate_key, "product")
        .withColumn("supply_cost", F.zeroifnull("total_supply_cost").cast(MONEY))
        .withColumn(
            "profit_per_unit",
            (F.col("product_price") - F.col("supply_cost")).cast(MONEY),
        )
        .withColumn(
            "profit_margin_percent", margin_percent("profit_per_unit", "product_price")
        )
        .drop("total_supply_cost")
    )


def _add_surrogate_key(rows: DataFrame, entity: str) -> DataFrame:
    return rows.select(surrogate_key(f"{entity}_id").alias(f"{entity}_sk"), "*")
