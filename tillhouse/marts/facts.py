"""The two sales fact tables: profitability per unit sold and per order.

Neither is deduplicated. They reflect the source data, and the audits in ``tillhouse.quality``
report where duplicates inflate them. ``tillhouse.incremental`` maintains the same facts from the
latest record of each order and item.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.keys import surrogate_key
from tillhouse.functions.money import MONEY_TOTAL, margin_percent
from tillhouse.marts.staging import ORDER_AMOUNTS
from tillhouse.operators.joins import (
    MAX_BROADCAST_ROWS,
    broadcast_limit,
    fits_broadcast,
    lookup,
)
from tillhouse.scratch import materialize

ORDER_HEADER = ("order_id", "customer_id", "location_id", "order_date")

# Repartitions fact rows to match their storage layout. Its input has the ids and the order date.
Repartitioner = Callable[[DataFrame], DataFrame]

# Broadcast products up to this source size, since a shuffle join would reshuffle every item.
_PRODUCT_BYTES = 32 << 20

# Product columns joined onto each item. The surrogate key is recomputed after all shuffles.
_PRODUCT_LOOKUP_COLUMNS = (
    "product_id",
    "product_name",
    "product_type",
    "product_price",
    "supply_cost",
    "profit_per_unit",
    "profit_margin_percent",
)

# Dimensions referenced by an order. Fact rows with no matching dimension row are kept.
_ENTITIES = ("customer", "location")

# Order fact column -> the item fact column that it sums.
_ITEM_TOTALS = {
    "calculated_revenue": "revenue_per_item",
    "total_supply_cost": "cost_per_item",
    "total_profit": "profit_per_item",
}


def item_fact(
    items: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    locations: DataFrame,
    products: DataFrame,
    keep: Sequence[str] = (),
    deal: Repartitioner | None = None,
    bucketed: bool = False,
    align: Repartitioner | None = None,
) -> DataFrame:
    """Build the item fact: one row per staged item and matching order row, with product pricing.

    Items with no matching order or product are dropped; an unmatched customer or store gets a null
    surrogate key. Customers and stores are looked up per order rather than per item, and all
    measures come from a single join with the product dimension.

    ``keep`` lists additional order columns to pass through.
    ``deal`` repartitions the output after the last shuffle, but before keys and prices widen the
    rows. If it is set, or if orders are ``bucketed`` by id, orders are not shuffled to join a
    large dimension; the ids missing from that dimension are computed eagerly instead.
    ``align`` co-partitions items and orders by order id for their join, replacing Spark's own
    shuffle. If ``deal`` uses the same partitioning, no further shuffle is needed.
    """
    add_flag = _add_match_flag_via_unmatched if deal or bucketed else _add_match_flag
    headers = orders.select(
        "order_id", "customer_id", "location_id", "ordered_at", *keep
    )
    headers = add_flag(add_flag(headers, customers, "customer"), locations, "location")
    # If both shuffles fed directly into the join, Spark would override their partitioning.
    headers = _maybe_repartition(headers, align).withColumnRenamed(
        "ordered_at", "order_date"
    )
    # Items and orders both grow with sales volume, so neither should ever be broadcast.
    headers = headers.hint("merge")
    sales = _maybe_repartition(items, align).join(headers, "order_id")
    # Join products last to keep item rows narrow during the shuffle. By then Spark knows the
    # actual size of the selected product columns and broadcasts them if they are small enough.
    prices, can_broadcast = _build_product_lookup(products)
    if can_broadcast:
        sales = _maybe_repartition(sales, deal).join(F.broadcast(prices), "product_id")
    elif align:
        # The result must be co-partitioned with orders, so shuffle by product first in this case.
        sales = align(lookup(items, prices, "product_id", "inner")).join(
            headers, "order_id"
        )
    else:
        sales = _maybe_repartition(lookup(sales, prices, "product_id", "inner"), deal)
    return sales.select(
        *map(_surrogate_key_if_matched, _ENTITIES),
        surrogate_key("product_id").alias("product_sk"),
        "order_item_id",
        "order_id",
        "product_id",
        "customer_id",
        "location_id",
        "order_date",
        "product_name",
        "product_type",
        F.col("product_price").alias("unit_price"),
        F.col("supply_cost").alias("unit_supply_cost"),
        F.col("product_price").alias("revenue_per_item"),
        F.col("supply_cost").alias("cost_per_item"),
        F.col("profit_per_unit").alias("profit_per_item"),
        "profit_margin_percent",
        *keep,
    )


def order_fact(
    item_rows: DataFrame,
    orders: DataFrame,
    deal: Repartitioner | None = None,
    align: Repartitioner | None = None,
) -> DataFrame:
    """Build the order fact: order amounts with the count, revenue, cost and margins of its items.

    An item row counts once for every staged row of its order. Duplicate orders are counted before
    the join and scale the sums after it, which avoids join fan-out. The join is the only shuffle
    of the items, unless Spark splits a skewed order. See ``item_fact`` for ``deal``.
    Bucketed items are not shuffled at all if ``align`` partitions the orders to match.
    """
    orders = _maybe_repartition(orders.select("order_id", *ORDER_AMOUNTS), align)
    amounts = orders.groupBy("order_id", *ORDER_AMOUNTS).agg(
        F.count("*").alias("copies")
    )
    # Surrogate keys are recomputed per order, so only a presence flag has to be shuffled for each.
    flagged = item_rows.withColumns(
        {f"{e}_sk": F.when(F.isnotnull(f"{e}_sk"), True) for e in _ENTITIES}
    )
    item_count = F.count_distinct("order_item_id")
    if align:
        flagged = _nullify_duplicate_ids(flagged)
        item_count = F.count("order_item_id")
    return _aggregate_by_order(
        flagged.join(amounts.hint("merge"), "order_id"), item_count, deal
    )


def order_fact_from_unique_ids(
    items: DataFrame,
    orders: DataFrame,
    *dimensions: DataFrame,
    deal: Repartitioner | None = None,
    bucketed: bool = False,
) -> DataFrame:
    """Build the order fact from the inputs of ``item_fact``. Item and order ids must be unique."""
    item_rows = item_fact(
        items, orders, *dimensions, keep=ORDER_AMOUNTS, bucketed=bucketed
    )
    return _aggregate_by_order(
        item_rows.withColumn("copies", F.lit(1)), F.count("order_item_id"), deal
    )


def _build_product_lookup(products: DataFrame) -> tuple[DataFrame, bool]:
    """Return the product columns that items need, and whether they can be broadcast.

    Most of the dimension's source data is keys, descriptions or supply history. If the source is
    too large to broadcast, the required columns are materialized and their own size is checked.
    """
    prices = products.select(*_PRODUCT_LOOKUP_COLUMNS)
    if fits_broadcast(prices, _PRODUCT_BYTES):
        return prices, True
    if broadcast_limit(prices) <= 0:
        return prices, False
    prices = materialize(prices)
    return (
        prices,
        fits_broadcast(prices, _PRODUCT_BYTES) and prices.count() <= MAX_BROADCAST_ROWS,
    )


def _nullify_duplicate_ids(item_rows: DataFrame) -> DataFrame:
    """Null out duplicate item ids per order header, so a distinct count needs no hash table.

    When rows are bucketed by order, the downstream join reuses the window's sort.
    """
    item_id = F.col("order_item_id")
    previous_id = F.lag(item_id).over(
        Window.partitionBy(*ORDER_HEADER).orderBy(item_id)
    )
    return item_rows.withColumn(
        "order_item_id", F.when(~item_id.eqNullSafe(previous_id), item_id)
    )


def _aggregate_by_order(
    item_rows: DataFrame, item_count: Column, deal: Repartitioner | None
) -> DataFrame:
    """Aggregate item fact rows by order. Rows must include the order amounts and ``copies``."""
    return (
        item_rows.groupBy(*ORDER_HEADER, *ORDER_AMOUNTS, "copies")
        .agg(
            *[F.bool_or(F.isnotnull(f"{e}_sk")).alias(f"has_{e}") for e in _ENTITIES],
            item_count.alias("item_count"),
            *[F.sum(column).alias(total) for total, column in _ITEM_TOTALS.items()],
            F.avg("profit_margin_percent").alias("item_margin"),
        )
        .transform(_maybe_repartition, deal)
        .withColumns(
            {t: (F.col(t) * F.col("copies")).cast(MONEY_TOTAL) for t in _ITEM_TOTALS}
        )
        .select(
            *map(_surrogate_key_if_matched, _ENTITIES),
            *ORDER_HEADER,
            F.col("order_total").alias("order_total_revenue"),
            F.col("subtotal").alias("order_subtotal"),
            F.col("tax_paid").alias("order_tax"),
            "item_count",
            *_ITEM_TOTALS,
            margin_percent("total_profit", "calculated_revenue").alias(
                "profit_margin_percent"
            ),
            F.col("item_margin").alias("avg_item_profit_margin_percent"),
        )
    )


def _maybe_repartition(rows: DataFrame, deal: Repartitioner | None) -> DataFrame:
    return deal(rows) if deal else rows


def _add_match_flag(orders: DataFrame, dimension: DataFrame, entity: str) -> DataFrame:
    """Add ``has_<entity>``, which is true if the order's foreign key exists in the dimension.

    The ids are deduplicated so that the optimizer can eliminate the join when the flag is unused.
    """
    dim_keys = (
        dimension.select(f"{entity}_id")
        .distinct()
        .withColumn(f"has_{entity}", F.lit(True))
    )
    return lookup(orders, dim_keys, f"{entity}_id")


def _add_match_flag_via_unmatched(
    orders: DataFrame, dimension: DataFrame, entity: str
) -> DataFrame:
    """Like ``_add_match_flag``, but join the unmatched ids, usually few enough to broadcast."""
    if fits_broadcast(dimension):
        return _add_match_flag(orders, dimension, entity)
    key = f"{entity}_id"
    unmatched_keys = materialize(
        orders.select(key).distinct().join(dimension, key, "left_anti")
    )
    flagged = lookup(orders, unmatched_keys.withColumn("is_unknown", F.lit(True)), key)
    is_matched = F.isnotnull(key) & F.isnull("is_unknown")
    return flagged.withColumn(f"has_{entity}", is_matched).drop("is_unknown")


def _surrogate_key_if_matched(entity: str) -> Column:
    """Return the surrogate key if ``has_<entity>`` is true, otherwise null.

    The key depends only on the id, so just the flag has to be shuffled and grouped.
    """
    return F.when(F.col(f"has_{entity}"), surrogate_key(f"{entity}_id")).alias(
        f"{entity}_sk"
    )
