"""Sales trends by store, product and customer.

Each report aggregates to a daily or monthly grain first, so window partition sizes are bounded by
the date range regardless of a store's or customer's order volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.clock import month_of
from tillhouse.functions.money import MONEY_TOTAL, sum_money
from tillhouse.functions.sketches import distinct_sketch
from tillhouse.operators.calendars import fill_days


def top_products(item_fact: DataFrame, places: int = 5) -> DataFrame:
    """Return the top products by profit per store and month, breaking ties by lowest product ID."""
    window = Window.partitionBy("location_id", "month").orderBy(
        F.desc("profit"), "product_id"
    )
    monthly_df = (
        item_fact.filter(
            F.col("location_id").isNotNull() & F.col("order_date").isNotNull()
        )
        .groupBy(
            "location_id",
            month_of("order_date").alias("month"),
            "product_id",
            "product_name",
        )
        .agg(
            F.count("*").alias("units"),
            sum_money("revenue_per_item").alias("revenue"),
            sum_money("profit_per_item").alias("profit"),
        )
    )
    position = F.row_number().over(window).alias("position")
    ranked_df = monthly_df.select(
        "location_id", "month", position, *monthly_df.columns[2:]
    )
    return ranked_df.filter(F.col("position") <= places)


def sales_trend(order_fact: DataFrame) -> DataFrame:
    """Return gap-filled daily orders and revenue per store, with rolling revenue totals."""
    daily_df = (
        order_fact.filter(
            F.col("location_id").isNotNull() & F.col("order_date").isNotNull()
        )
        .groupBy("location_id", "order_date")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            sum_money("order_total_revenue").alias("revenue"),
        )
    )
    window = Window.partitionBy("location_id").orderBy("order_date")
    rolling_totals = {
        f"revenue_{days}d": F.sum("revenue")
        .over(window.rowsBetween(1 - days, 0))
        .cast(MONEY_TOTAL)
        for days in (7, 28)
    }
    return fill_days(daily_df, ["location_id"], "order_date").withColumns(
        {**rolling_totals, "revenue_week_before": F.lag("revenue", 7).over(window)}
    )


def cohorts(order_fact: DataFrame) -> DataFrame:
    """Compute monthly customer retention and profit by first-order month cohort."""
    customer_months_df = (
        order_fact.filter(
            F.col("customer_sk").isNotNull() & F.col("order_date").isNotNull()
        )
        .groupBy("customer_sk", month_of("order_date").alias("month"))
        .agg(F.sum("total_profit").alias("profit"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_sk"))
        )
    )
    months_since = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    # All customers are active in their first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        customer_months_df.groupBy("cohort_month", months_since)
        .agg(
            F.count("*").alias("active_customers"), sum_money("profit").alias("profit")
        )
        .select(
            "cohort_month",
            "months_since",
            "active_customers",
            cohort_size.alias("cohort_size"),
            (F.col("active_customers") / cohort_size).alias("retention"),
            "profit",
        )
    )


def customer_sketches(orders: DataFrame) -> DataFrame:
    """Aggregate staged orders into a row count and a customer HLL sketch per store and month."""
    return (
        orders.dropna(subset=["location_id", "customer_id", "ordered_at"])
        .groupBy("location_id", month_of("ordered_at").alias("month"))
        .agg(
            F.count("*").alias("order_rows"),
            distinct_sketch("customer_id").alias("sketch"),
        )
    )


def customer_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per store and month, per store, per month and overall.

    All four levels are computed by merging ``customer_sketches``, without rescanning the orders.
    """
    levels = F.lit(["store_month", "store", "month", "all"])
    return (
        sketches.cube("location_id", "month")
        .agg(
            F.get(levels, F.grouping_id().cast("int")).alias("level"),
            F.sum("order_rows").alias("order_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"),
        )
        .select("level", "location_id", "month", "order_rows", "customers")
    )
