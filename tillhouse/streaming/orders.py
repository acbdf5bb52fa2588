"""Micro-batch handlers that update the sales tables from the order and item streams."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.clock import day_of
from tillhouse.functions.money import sum_money
from tillhouse.marts import staging
from tillhouse.marts.states import ORDER_RANKING, current_orders
from tillhouse.operators.calendars import collect_distinct_days
from tillhouse.operators.frames import Tables, labelled, union_by_name
from tillhouse.operators.joins import lookup
from tillhouse.operators.versions import latest
from tillhouse.scratch import materialize
from tillhouse.session import cached, run_together
from tillhouse.storage.layouts import ByPeriod
from tillhouse.storage.store import Transaction

MATCH_WINDOW = timedelta(days=7)

# Maps each daily sales measure to the order column it sums.
_SALES_MEASURES = {
    "total_sales": "subtotal",
    "total_tax": "tax_paid",
    "total_revenue": "order_total",
}
_STORE_DAY_KEYS = ("location_id", "order_date")

# Columns stored for each side of the join, in addition to the order ID and load time.
_JOIN_SIDE_COLUMNS = {
    "items": ("order_item_id", "product_id"),
    "orders": ("customer_id", "location_id", "order_date"),
}


def validate_orders(run: Transaction, batch: DataFrame, tables: Tables) -> None:
    """Stage and append valid raw orders to ``valid_orders``; append the rest to ``quarantine``.

    The batch's row counts per load date and outcome are appended to ``outcome_counts``.
    """
    stores = (
        tables["raw_stores"].select("id", F.lit(True)).toDF("store_id", "has_store")
    )
    customers = (
        tables["raw_customers"]
        .select("id", F.lit(True))
        .toDF("customer", "has_customer")
    )
    total_diff = F.col("order_total") - F.col("tax_paid") - F.col("subtotal")
    outcome = (
        F.when(F.col("id").isNull(), "null_id")
        .when(total_diff.isNull(), "null_amount")
        .when(total_diff != 0, "total_mismatch")
        .when(
            F.col("store_id").isNotNull() & F.col("has_store").isNull(), "unknown_store"
        )
        .when(
            F.col("customer").isNotNull() & F.col("has_customer").isNull(),
            "unknown_customer",
        )
        .otherwise("valid")
    )
    joined_df = lookup(lookup(batch, stores, "store_id"), customers, "customer")
    with cached(
        joined_df.select(*batch.columns, outcome.alias("outcome"))
    ) as checked_df:
        is_valid = F.col("outcome") == "valid"
        load_date = day_of("loaded_at").alias("load_date")
        outputs = {
            "valid_orders": staging.orders(checked_df.filter(is_valid)),
            "quarantine": checked_df.filter(~is_valid),
            "outcome_counts": checked_df.groupBy(load_date, "outcome").count(),
        }
        run_together(run.spark, lambda name: run.append(name, outputs[name]), outputs)


def validation_summary(outcome_counts: DataFrame) -> DataFrame:
    """Return order counts per load date and validation outcome across all batches."""
    return outcome_counts.groupBy("load_date", "outcome").agg(
        F.sum("count").alias("row_count")
    )


def update_daily_sales(run: Transaction, batch: DataFrame) -> None:
    """Upsert into ``orders`` and keep ``daily_sales`` in sync, regardless of arrival order.

    For each order in the batch, the previous version is subtracted from its store's daily totals
    and the latest version is added under its current store and date. Only the batch is shuffled,
    and only the affected monthly partitions are rewritten.
    """
    incoming_orders = run.upsert(
        "orders", current_orders(batch), ["order_id"], ORDER_RANKING
    )
    previous_orders = incoming_orders.limit(0)
    latest_orders = incoming_orders
    if "orders" in run.before:
        previous_orders = materialize(run.before.matching("orders", incoming_orders))
        latest_orders = latest(
            union_by_name([incoming_orders, previous_orders]),
            ["order_id"],
            ORDER_RANKING,
        )

    deltas = _aggregate_daily_sales(
        union_by_name(
            [_to_sales_deltas(latest_orders, 1), _to_sales_deltas(previous_orders, -1)]
        )
    )
    affected_days = collect_distinct_days(
        union_by_name([incoming_orders, previous_orders]), "ordered_at"
    )
    totals = _aggregate_daily_sales(
        union_by_name([run.during("daily_sales", affected_days, like=deltas), deltas])
    )
    run.overwrite(
        "daily_sales",
        totals.filter("orders > 0"),
        ByPeriod("order_date", "MONTH"),
        affected_days,
    )


def items_and_orders(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Union the raw item and order streams into the schema expected by ``match_items``."""
    items_df = items.select(
        "order_id",
        "loaded_at",
        F.col("id").alias("order_item_id"),
        F.col("sku").alias("product_id"),
    )
    orders_df = orders.select(
        F.col("id").alias("order_id"),
        "loaded_at",
        F.col("customer").alias("customer_id"),
        F.col("store_id").alias("location_id"),
        day_of("ordered_at").alias("order_date"),
    )
    combined_df = union_by_name(
        [labelled(items_df, side="items"), labelled(orders_df, side="orders")]
    )
    return combined_df.filter(F.col("order_id").isNotNull()).withColumn(
        "loaded_on", day_of("loaded_at")
    )


def match_items(run: Transaction, batch: DataFrame, tables: Tables) -> None:
    """Join items to orders, add pricing and append the batch's new matches to ``order_items``.

    An item and its order must be loaded within ``MATCH_WINDOW`` of each other; either may arrive
    first. Join state for both sides is partitioned by load week, and only partitions within the
    batch's match window are read.
    """
    window_days = (
        collect_distinct_days(batch, "loaded_on", MATCH_WINDOW)
        if "items" in run
        else []
    )

    def update_join_state(side: str) -> tuple[DataFrame, DataFrame]:
        new_df = batch.filter(F.col("side") == side).select(
            "order_id",
            *_JOIN_SIDE_COLUMNS[side],
            F.col("loaded_at").alias(f"{side}_at"),
            "loaded_on",
        )
        existing_df = run.during(side, window_days, like=new_df)
        appended_df = run.append(side, new_df, ByPeriod("loaded_on", "WEEK"))
        return existing_df.drop("loaded_on"), appended_df.drop("loaded_on")

    item_dfs, order_dfs = run_together(run.spark, update_join_state, _JOIN_SIDE_COLUMNS)
    (existing_items, new_items), (_, new_orders) = item_dfs, order_dfs
    joined_df = union_by_name(
        [
            new_items.join(union_by_name(order_dfs), "order_id"),
            existing_items.join(new_orders, "order_id"),
        ]
    )
    in_window_df = joined_df.filter(
        F.abs(F.col("items_at") - F.col("orders_at")) <= F.lit(MATCH_WINDOW)
    )
    priced_items = lookup(
        in_window_df, tables["dim_products"], "product_id", "inner"
    ).select(
        "order_item_id",
        "order_id",
        "product_id",
        "customer_id",
        "location_id",
        "order_date",
        F.col("product_price").alias("revenue_per_item"),
        F.col("supply_cost").alias("cost_per_item"),
        F.col("profit_per_unit").alias("profit_per_item"),
    )
    run.append("order_items", priced_items)


def _to_sales_deltas(orders: DataFrame, sign: int) -> DataFrame:
    return orders.select(
        "location_id",
        day_of("ordered_at").alias("order_date"),
        F.lit(sign).alias("orders"),
        *[
            (sign * F.col(amount_col)).alias(measure)
            for measure, amount_col in _SALES_MEASURES.items()
        ],
    )


def _aggregate_daily_sales(sales: DataFrame) -> DataFrame:
    return sales.groupBy(*_STORE_DAY_KEYS).agg(
        F.sum("orders").alias("orders"),
        *[sum_money(measure).alias(measure) for measure in _SALES_MEASURES],
    )
