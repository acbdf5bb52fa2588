"""Forecast daily orders per store as a trailing average scaled by day-of-week seasonality."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup
from tillhouse.scratch import materialize

# Use whole weeks so that every weekday is equally represented in the baseline.
LEVEL_DAYS = 28

# Average pseudo-count per weekday. Smoothing prevents overfitting seasonality to sparse data.
_PRIOR_ORDERS = 200


def daily_demand(orders: DataFrame) -> DataFrame:
    """Count distinct staged ``orders`` per store and day."""
    return (
        orders.dropna(subset=["order_id", "location_id", "ordered_at"])
        .groupBy("location_id", F.col("ordered_at").alias("order_date"))
        .agg(F.count_distinct("order_id").alias("orders"))
    )


def forecast(
    demand: DataFrame, locations: DataFrame, start_date: date, horizon_days: int
) -> DataFrame:
    """Forecast orders per store for ``horizon_days``, using the history before ``start_date``.

    ``baseline_orders`` is the store's daily mean over the last ``LEVEL_DAYS``. ``forecast_orders``
    distributes a week of baseline orders according to the store's historical weekday shares. The
    fewer orders a store has, the more its shares are shrunk towards the chain-wide shares.
    """
    history = demand.filter(F.col("order_date") < start_date)
    history = history.withColumn("weekday", F.weekday("order_date"))
    weekday_counts = F.array(
        *[
            F.sum(F.when(F.col("weekday") == day, F.col("orders")).otherwise(0))
            for day in range(7)
        ]
    )
    is_recent = F.col("order_date") >= start_date - timedelta(LEVEL_DAYS)
    store_stats = history.groupBy("location_id").agg(
        weekday_counts.alias("by_weekday"),
        F.sum("orders").alias("in_all"),
        F.sum(F.when(is_recent, F.col("orders"))).alias("recently"),
    )
    chain_stats = history.agg(
        F.struct(weekday_counts.alias("by_weekday"), F.sum("orders").alias("in_all"))
    )

    def smoothed_share(
        counts_col: str, total_col: str, prior_share: Column | float
    ) -> Column:
        observed = F.zeroifnull(F.get(counts_col, F.weekday("order_date")))
        prior_weight = 7 * _PRIOR_ORDERS
        return (observed + prior_weight * prior_share) / (
            F.zeroifnull(total_col) + prior_weight
        )

    forecast_dates = F.sequence(
        F.lit(start_date), F.lit(start_date + timedelta(horizon_days - 1))
    )
    baseline = F.zeroifnull("recently") / LEVEL_DAYS
    weekday_share = smoothed_share(
        "by_weekday",
        "in_all",
        smoothed_share("chain.by_weekday", "chain.in_all", 1 / 7),
    )
    return (
        lookup(locations.select("location_id"), store_stats, "location_id")
        .withColumn("chain", chain_stats.scalar())
        .withColumn("order_date", F.explode(forecast_dates))
        .select(
            "location_id",
            "order_date",
            baseline.alias("baseline_orders"),
            (7 * baseline * weekday_share).alias("forecast_orders"),
        )
    )


def backtest(
    orders: DataFrame, locations: DataFrame, start_date: date, horizon_days: int
) -> DataFrame:
    """Return the forecast for a holdout period alongside its ``actual_orders``."""
    demand = materialize(daily_demand(orders))
    predictions = forecast(demand, locations, start_date, horizon_days)
    return lookup(predictions, demand, ["location_id", "order_date"]).select(
        "location_id",
        "order_date",
        F.zeroifnull("orders").alias("actual_orders"),
        "baseline_orders",
        "forecast_orders",
    )
