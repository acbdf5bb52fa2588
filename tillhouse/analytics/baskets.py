"""Market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.clock import month_of
from tillhouse.functions.money import sum_money
from tillhouse.marts.staging import DRINK_TYPE, FOOD_TYPE
from tillhouse.operators.cooccurrence import frequent_pairs
from tillhouse.operators.joins import lookup
from tillhouse.scratch import materialize


def basket_mix(item_fact: DataFrame) -> DataFrame:
    """Aggregate orders, units, revenue and profit by store, month and food/drink mix.

    An order loaded under multiple stores or months has all of its items in each of them,
    so it can be classified independently within each group.
    """
    has_food = F.col("has_food")
    has_drink = F.col("has_drink")
    mix = (
        F.when(has_food & has_drink, "food_and_drink")
        .when(has_food, "food")
        .when(has_drink, "drink")
        .otherwise("other")
    )
    return (
        item_fact.groupBy(
            "order_id", "location_id", month_of("order_date").alias("month")
        )
        .agg(
            F.bool_or(F.col("product_type") == FOOD_TYPE).alias("has_food"),
            F.bool_or(F.col("product_type") == DRINK_TYPE).alias("has_drink"),
            F.count("*").alias("units"),
            F.sum("revenue_per_item").alias("revenue"),
            F.sum("profit_per_item").alias("profit"),
        )
        .groupBy("location_id", "month", mix.alias("mix"))
        .agg(
            F.count("*").alias("orders"),
            F.sum("units").alias("units"),
            sum_money("revenue").alias("revenue"),
            sum_money("profit").alias("profit"),
        )
    )


def product_pairs(item_fact: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` orders.

    ``lift`` is the ratio of observed co-occurrence to that expected for independent purchases.
    """
    order_products_df = item_fact.select("order_id", "product_id").distinct()
    items_df = materialize(order_products_df.toDF("basket", "item"))
    total_baskets = items_df.agg(F.count_distinct("basket")).scalar()
    support_df = items_df.groupBy("item").count()
    pairs_df = frequent_pairs(items_df, min_baskets).toDF(
        "product_a", "product_b", "baskets_both"
    )
    lift = (
        F.col("baskets_both") / F.col("baskets_a") * total_baskets / F.col("baskets_b")
    )
    return (
        pairs_df.transform(
            lookup, support_df.toDF("product_a", "baskets_a"), "product_a", "inner"
        )
        .transform(
            lookup, support_df.toDF("product_b", "baskets_b"), "product_b", "inner"
        )
        .select(*pairs_df.columns, "baskets_a", "baskets_b", lift.alias("lift"))
    )
