"""Supply consumption and point-in-time cost reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.clock import day_of, month_of
from tillhouse.functions.money import MONEY_TOTAL, sum_money
from tillhouse.operators.frames import union_by_name


def consumption(item_fact: DataFrame, latest_supplies: DataFrame) -> DataFrame:
    """Aggregate units consumed, product count and cost per month and supply.

    Sales are pre-aggregated, so even a high-volume product joins to its supplies once per month.
    """
    monthly_df = item_fact.groupBy(
        "product_id", month_of("order_date").alias("month")
    ).count()
    return (
        monthly_df.join(latest_supplies, "product_id")
        .groupBy("month", "supply_id", "is_perishable_supply")
        .agg(
            F.sum("count").alias("units"),
            F.count("*").alias("products"),
            sum_money(F.col("count") * F.col("supply_cost")).alias("cost"),
        )
    )


def cost_at_order_time(item_fact: DataFrame, cost_history: DataFrame) -> DataFrame:
    """Compare the cost as of each order date with the latest cost, per product and month.

    To avoid a range join, each validity interval emits a positive cost delta on its start date and
    a negative one on its end date. The running sum per product gives the unit cost on each day.
    """
    sales_df = item_fact.filter(F.col("order_date").isNotNull()).select(
        "product_id",
        F.col("order_date").alias("day"),
        "revenue_per_item",
        "cost_per_item",
    )
    deltas = F.array(
        F.struct(
            _first_midnight("valid_from").alias("day"),
            F.col("supply_cost").alias("step"),
        ),
        F.struct(
            _first_midnight("valid_to").alias("day"),
            (-F.col("supply_cost")).alias("step"),
        ),
    )
    deltas_df = cost_history.select("product_id", F.inline(deltas)).filter(
        F.col("day").isNotNull()
    )
    unit_cost = F.sum("step").over(Window.partitionBy("product_id").orderBy("day"))
    cost_drift = F.col("latest_cost") - F.col("historical_cost")
    return (
        union_by_name([sales_df, deltas_df])
        .groupBy("product_id", "day")
        .agg(
            F.count("cost_per_item").alias("units"),
            F.sum("revenue_per_item").alias("revenue"),
            F.sum("cost_per_item").alias("latest_cost"),
            F.sum("step").alias("step"),
        )
        .withColumn("unit_cost", unit_cost.cast("decimal(18,2)"))
        .filter(F.col("units") > 0)
        .groupBy("product_id", month_of("day").alias("month"))
        .agg(
            F.sum("units").alias("units"),
            F.sum("revenue").cast(MONEY_TOTAL).alias("revenue"),
            sum_money("latest_cost").alias("latest_cost"),
            sum_money(F.col("units") * F.col("unit_cost")).alias("historical_cost"),
        )
        .withColumn("cost_drift", cost_drift.cast(MONEY_TOTAL))
    )


def _first_midnight(column: str) -> Column:
    """Round a timestamp up to a date. A timestamp at exactly midnight keeps its date."""
    day = day_of(column)
    return F.when(day.cast("timestamp_ntz") == F.col(column), day).otherwise(
        F.date_add(day, 1)
    )
