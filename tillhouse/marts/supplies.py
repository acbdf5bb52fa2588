"""Current and historical supply costs per unit of each product.

These queries read the raw supplies, because only the raw load time identifies the latest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import MONEY, cents_to_dollars, cents_to_dollars_sql
from tillhouse.functions.select import Select
from tillhouse.operators.versions import type2_history


@Select
def latest_versions(raw_supplies: str) -> str:
    """Select the latest record for each supply and product, breaking ties by highest cost."""
    return f"""
        SELECT id AS supply_id, sku AS product_id, newest.name AS supply_name,
               {cents_to_dollars_sql("newest.cost")} AS supply_cost,
               newest.perishable AS is_perishable_supply
        FROM (SELECT id, sku, max(struct(loaded_at, cost, name, perishable)) AS newest
              FROM {raw_supplies} GROUP BY id, sku)"""


def make_product_cost_query(condition: str) -> Select:
    """Build a query that sums the latest supply costs per product, filtered by a SQL condition."""
    return Select(
        lambda raw_supplies: f"""
        SELECT product_id, CAST(sum(supply_cost) AS {MONEY}) AS total_supply_cost
        FROM ({latest_versions.over(raw_supplies)}) WHERE {condition} GROUP BY product_id"""
    )


@Select
def product_costs(raw_supplies: str) -> str:
    """Sum the latest cost of all supplies for each product.

    Only the cost of the latest version is needed, so it can be computed without a sort.
    """
    return f"""
        SELECT sku AS product_id, {cents_to_dollars_sql("sum(cost)")} AS total_supply_cost
        FROM (SELECT sku, max_by(cost, loaded_at) AS cost
              FROM (SELECT id, sku, loaded_at, max(cost) AS cost
                    FROM {raw_supplies} GROUP BY id, sku, loaded_at)
              GROUP BY id, sku)
        GROUP BY sku"""


def cost_history(raw_supplies: DataFrame) -> DataFrame:
    """Build the SCD Type 2 cost history for each supply and product.

    If several costs share a load time, the highest is used.
    """
    observations = raw_supplies.groupBy(
        F.col("id").alias("supply_id"), F.col("sku").alias("product_id"), "loaded_at"
    ).agg(F.max(cents_to_dollars("cost")).alias("supply_cost"))
    return type2_history(
        observations, ["supply_id", "product_id"], "loaded_at", ["supply_cost"]
    )
