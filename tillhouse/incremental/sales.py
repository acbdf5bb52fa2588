"""Incremental loads for current orders, items and their fact tables.

Each job call is one run. It reads unprocessed rows, writes only changed rows, and commits them
atomically with its progress, so an interrupted run has no effect and is safe to retry. Loads may
arrive out of order, since a stored record is only replaced by a newer version. Each job needs its
own store.
"""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.clock import day_of
from tillhouse.incremental.loads import ingest_new_rows
from tillhouse.marts.facts import item_fact, order_fact_from_unique_ids
from tillhouse.marts.states import (
    ITEM_RANKING,
    ORDER_RANKING,
    current_items,
    current_orders,
)
from tillhouse.operators.changes import compare_by_key
from tillhouse.operators.frames import Tables, union_by_name
from tillhouse.operators.joins import lookup
from tillhouse.scratch import materialize
from tillhouse.session import run_together
from tillhouse.storage.layouts import ByKey
from tillhouse.storage.store import Transaction, Store

_DIMENSIONS = ("dim_customers", "dim_locations", "dim_products")


class _Changes(NamedTuple):
    """The changed records that determine which fact rows a run recomputes.

    ``orders`` holds the loaded orders, ``items`` the current versions of the loaded items,
    ``moved`` the previous versions of those items, and ``repriced`` the previous versions of items
    whose product changed.
    """

    orders: DataFrame
    items: DataFrame
    moved: DataFrame
    repriced: DataFrame


def upsert_orders(
    store: Store,
    tables: Tables,
    until: datetime | None = None,
    now: datetime | None = None,
) -> None:
    """Upsert new loads into ``orders`` and quarantine rows with a null ID in ``without_id``."""
    with store.run("orders", now=now) as txn:
        new_orders = ingest_new_rows(txn, tables, "raw_orders", until)
        null_id_rows = new_orders.filter(F.col("id").isNull())
        null_id_rows = null_id_rows.exceptAll(txn.get("without_id", like=null_id_rows))
        writes = [
            lambda: txn.upsert(
                "orders", current_orders(new_orders), ["order_id"], ORDER_RANKING
            ),
            lambda: txn.append("without_id", null_id_rows),
        ]
        run_together(txn.spark, lambda write: write(), writes)


def refresh_item_fact(
    store: Store,
    tables: Tables,
    until: datetime | None = None,
    reprice: DataFrame | None = None,
) -> None:
    """Bring ``fct_order_items`` up to date for the items that were loaded, or whose order was.

    An item whose order is still missing waits in ``items`` and is priced when the order comes.
    Other rows keep their prices, unless ``reprice`` holds their ``product_id``.
    """
    with store.run("fct_order_items") as txn:
        _recompute_items(
            txn,
            tables,
            _with_repriced_items(txn, _merge_loads(txn, tables, until), reprice),
        )


def refresh_order_fact(
    store: Store,
    tables: Tables,
    until: datetime | None = None,
    reprice: DataFrame | None = None,
) -> None:
    """Recompute ``fct_orders`` for orders that were newly loaded or had items added or removed.

    Other orders keep their prices unless they have an item whose ``product_id`` is in ``reprice``.
    """
    with store.run("fct_orders") as txn:
        _recompute_orders(
            txn,
            tables,
            _with_repriced_items(txn, _merge_loads(txn, tables, until), reprice),
        )


def refresh_facts(store: Store, tables: Tables, until: datetime | None = None) -> None:
    """Apply new loads and product changes so that both fact tables match a full rebuild.

    Product changes are detected by comparing the dimension with its stored snapshot. Any change
    restates a product's item rows, but only a price or cost change restates its orders.
    ``last_run`` in ``fct_orders`` is the store version in which the order was last recomputed.
    """
    with store.run("facts") as txn:
        products = txn.replace("dim_products", tables["dim_products"])
        product_diff = compare_by_key(
            txn.before.get("dim_products", products), products, "product_id"
        )
        changed_products = materialize(
            product_diff.filter(F.col("change") != "same").drop("old", "new")
        )
        price_or_cost_changed = F.arrays_overlap(
            "differing", F.lit(["product_price", "supply_cost"])
        )
        repriced_products = changed_products.filter(
            (F.col("change") != "changed") | price_or_cost_changed
        )

        changes = _merge_loads(txn, tables, until)
        dimensions = {name: tables[name] for name in _DIMENSIONS} | {
            "dim_products": products
        }
        _recompute_items(
            txn, dimensions, _with_repriced_items(txn, changes, changed_products)
        )
        version = store.journal.last_number() + 1
        _recompute_orders(
            txn,
            dimensions,
            _with_repriced_items(txn, changes, repriced_products),
            last_run=version,
        )


def _merge_loads(txn: Transaction, tables: Tables, until: datetime | None) -> _Changes:
    """Upsert new loads into ``orders``, ``items`` and ``baskets`` (items keyed by order)."""

    def merge_orders() -> list[DataFrame]:
        new_orders = current_orders(ingest_new_rows(txn, tables, "raw_orders", until))
        return [txn.upsert("orders", new_orders, ["order_id"], ORDER_RANKING)]

    def merge_items() -> list[DataFrame]:
        new_items = current_items(ingest_new_rows(txn, tables, "raw_items", until))
        new_items = txn.upsert("items", new_items, ["order_item_id"], ITEM_RANKING)
        previous_items = materialize(
            txn.before.matching("items", new_items, like=new_items)
        )
        items = (
            new_items
            if previous_items.isEmpty()
            else materialize(txn.matching("items", new_items))
        )
        updates, stale_rows = (
            df.filter(F.isnotnull("order_id")) for df in (items, previous_items)
        )
        txn.upsert("baskets", updates, ["order_id", "order_item_id"], remove=stale_rows)
        return [items, previous_items, previous_items.limit(0)]

    order_changes, item_changes = run_together(
        txn.spark, lambda merge: merge(), [merge_orders, merge_items]
    )
    return _Changes(*order_changes, *item_changes)


def _with_repriced_items(
    txn: Transaction, changes: _Changes, products: DataFrame | None
) -> _Changes:
    if products is None or "items" not in txn.before:
        return changes
    product_ids = products.select("product_id")
    repriced_items = materialize(
        lookup(txn.before["items"], product_ids, "product_id", "left_semi")
    )
    return changes._replace(repriced=repriced_items)


def _recompute_items(txn: Transaction, tables: Tables, changes: _Changes) -> None:
    """Recompute the affected rows of ``fct_order_items``.

    The table is bucketed by order, so rows are written to the same buckets they were joined in.
    """
    if "baskets" in txn.before:
        order_items = txn.before.matching("baskets", changes.orders)
        repriced_items = lookup(
            changes.repriced, changes.orders, "order_id", "left_anti"
        )
        existing_items = union_by_name([order_items, repriced_items]).join(
            changes.moved, "order_item_id", "left_anti"
        )
        existing_items = materialize(existing_items)
        items = union_by_name([changes.items, existing_items])
        orders = txn.matching("orders", items)
        stale_rows = union_by_name([changes.moved, existing_items]).filter(
            F.isnotnull("order_id")
        )
        layout = txn.layout("fct_order_items")
    else:
        items = txn["baskets"]
        orders = txn["orders"]
        stale_rows = None
        layout = txn.layout("baskets")
    fact_rows = item_fact(
        items,
        _stage_orders(orders),
        *_get_dimensions(tables),
        deal=layout.deal,
        bucketed=True,
    )
    txn.upsert(
        "fct_order_items",
        fact_rows,
        layout.key,
        remove=stale_rows,
        buckets=layout.buckets,
    )


def _recompute_orders(
    txn: Transaction, tables: Tables, changes: _Changes, **audit_cols: int
) -> None:
    if "baskets" in txn.before:
        affected_ids = union_by_name(df.select("order_id") for df in changes)
        affected_ids = materialize(affected_ids.dropna().distinct())
        items = txn.matching("baskets", affected_ids)
        orders = txn.matching("orders", affected_ids)
    else:
        items = txn["baskets"]
        orders = txn["orders"]
        affected_ids = None
    layout = ByKey(["order_id"], [], txn.buckets("fct_orders", changes.orders))
    fact_rows = order_fact_from_unique_ids(
        items,
        _stage_orders(orders),
        *_get_dimensions(tables),
        deal=layout.deal,
        bucketed=True,
    )
    fact_rows = fact_rows.select(
        "*", *(F.lit(value).alias(name) for name, value in audit_cols.items())
    )
    txn.upsert(
        "fct_orders", fact_rows, layout.key, remove=affected_ids, buckets=layout.buckets
    )


def _stage_orders(orders: DataFrame) -> DataFrame:
    return orders.withColumn("ordered_at", day_of("ordered_at"))


def _get_dimensions(tables: Tables) -> list[DataFrame]:
    return [tables[name] for name in _DIMENSIONS]
