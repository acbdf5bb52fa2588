"""Non-blocking data quality audits for the mart.

The build's tests only validate surrogate keys, so they miss duplicate source rows, unknown
customers and stores, and rows dropped by inner joins. These audits cover those cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import MONEY_TOTAL, cents_to_dollars
from tillhouse.marts.staging import ORDER_AMOUNTS
from tillhouse.operators.frames import Tables, labelled, union_by_name
from tillhouse.operators.joins import lookup
from tillhouse.quality.checks import (
    Check,
    Expression,
    NotNull,
    Relationships,
    Unique,
    summarize,
)

# Difference in cents between a staged order's total and its subtotal plus tax.
_IMBALANCE_EXPR = "order_total_cents - tax_paid_cents - subtotal_cents"

STAGING_CHECKS: dict[str, tuple[Check, ...]] = {
    "stg_customers": (NotNull("customer_id"), Unique("customer_id")),
    "stg_locations": (NotNull("location_id"), Unique("location_id")),
    "stg_order_items": (
        NotNull("order_item_id"),
        Unique("order_item_id"),
        NotNull("order_id"),
        Relationships("order_id", "stg_orders"),
    ),
    "stg_orders": (
        NotNull("order_id"),
        Unique("order_id"),
        Expression("order_total", f"{_IMBALANCE_EXPR} = 0"),
    ),
    "stg_products": (NotNull("product_id"), Unique("product_id")),
    "stg_supplies": (NotNull("supply_uuid"), Unique("supply_uuid")),
}

_ORDER_HEADER = ("customer_id", "location_id", "order_date")
_ORDER_FACT_AMOUNTS = ("order_total_revenue", "order_subtotal", "order_tax")

# Relation name -> its declared primary key, then the columns from which all others are derived.
_DECLARED_KEYS = {
    "stg_orders": (
        "order_id",
        "customer_id",
        "location_id",
        "ordered_at",
        *ORDER_AMOUNTS,
    ),
    "stg_order_items": ("order_item_id", "order_id", "product_id"),
    "fct_orders": ("order_id", *_ORDER_HEADER, *_ORDER_FACT_AMOUNTS),
    "fct_order_items": ("order_item_id", "order_id", "product_id", *_ORDER_HEADER),
}


def staging_results(mart: Tables) -> DataFrame:
    """Return one row per staging check with its failure count."""
    return union_by_name(
        summarize(relation, checks, mart) for relation, checks in STAGING_CHECKS.items()
    )


def staging_failures(mart: Tables) -> dict[str, DataFrame]:
    """Return the failing rows of each staging check, keyed by ``<relation>_<column>_<test>``."""
    return {
        f"{relation}_{check.column}_{check.test}": check.failing_rows(
            mart[relation], mart
        )
        for relation, checks in STAGING_CHECKS.items()
        for check in checks
    }


def find_key_violations(mart: Tables) -> DataFrame:
    """Find null and duplicate primary keys in staged orders, staged items and the fact tables.

    ``distinct_rows`` is 1 for exact duplicates and greater than 1 for conflicting rows.
    """
    return union_by_name(
        mart[relation]
        .groupBy(key, *value_columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(F.col(key).alias("key_value"))
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("distinct_rows"))
        .filter(F.col("key_value").isNull() | (F.col("row_count") > 1))
        .transform(labelled, relation=relation)
        for relation, (key, *value_columns) in _DECLARED_KEYS.items()
    )


def unbalanced_orders(orders: DataFrame) -> DataFrame:
    """Find staged orders where total minus tax differs from the subtotal, or an amount is null."""
    difference = cents_to_dollars(_IMBALANCE_EXPR)
    return orders.filter(f"{_IMBALANCE_EXPR} IS DISTINCT FROM 0").select(
        "order_id",
        "location_id",
        "ordered_at",
        *ORDER_AMOUNTS,
        difference.alias("difference"),
        F.when(difference.isNull(), "undecided").otherwise("mismatch").alias("outcome"),
    )


def find_orphan_keys(mart: Tables) -> DataFrame:
    """Find customer and store IDs in the fact tables that are missing from the dimensions."""
    is_orphan = {
        f"{entity}_id": F.col(f"{entity}_id").isNotNull()
        & F.col(f"{entity}_sk").isNull()
        for entity in ("customer", "location")
    }
    orphan_structs = [
        F.when(
            condition,
            F.struct(F.lit(name).alias("column_name"), F.col(name).alias("missing_id")),
        )
        for name, condition in is_orphan.items()
    ]
    return union_by_name(
        mart[relation]
        .filter(is_orphan["customer_id"] | is_orphan["location_id"])
        .select("order_date", F.inline(F.array_compact(F.array(*orphan_structs))))
        .groupBy("column_name", "missing_id")
        .agg(
            F.count("*").alias("row_count"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
        .transform(labelled, relation=relation)
        for relation in ("fct_order_items", "fct_orders")
    )


def dropped_rows(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Find staged items and orders dropped from the fact tables, with the first matching reason."""
    product_keys_df = products.select("product_id", F.lit(True).alias("has_product"))
    flagged_items_df = lookup(items, product_keys_df, "product_id")

    order_keys_df = (
        orders.select("order_id").distinct().withColumn("has_order", F.lit(True))
    )
    item_reason = (
        F.when(F.col("order_id").isNull(), "null_order")
        .when(F.col("has_order").isNull(), "unknown_order")
        .when(F.col("product_id").isNull(), "null_product")
        .when(F.col("has_product").isNull(), "unknown_product")
    )
    item_reasons_df = lookup(flagged_items_df, order_keys_df, "order_id").select(
        item_reason.alias("reason"), *items.columns
    )

    product_counts_df = flagged_items_df.groupBy("order_id").agg(
        F.count("has_product").alias("known_products")
    )
    order_reason = (
        F.when(F.col("order_id").isNull(), "null_id")
        .when(F.col("known_products").isNull(), "no_items")
        .when(F.col("known_products") == 0, "no_known_product")
    )
    order_reasons_df = lookup(orders, product_counts_df, "order_id").select(
        order_reason.alias("reason"), "order_id"
    )

    reasons_df = union_by_name(
        [
            labelled(item_reasons_df, source="raw_items"),
            labelled(order_reasons_df, source="raw_orders"),
        ]
    )
    return reasons_df.filter(F.col("reason").isNotNull())


def unreconciled_orders(order_fact: DataFrame, orders: DataFrame) -> DataFrame:
    """Find order fact rows whose item revenue does not match the subtotal.

    Item prices exclude tax, so they are reconciled against the subtotal; the difference from the
    total is also reported. ``order_rows`` greater than 1 suggests duplicates as the cause.
    """
    revenue = F.col("calculated_revenue")
    subtotal_diff = (revenue - F.col("order_subtotal")).cast(MONEY_TOTAL)
    order_counts_df = orders.groupBy("order_id").agg(F.count("*").alias("order_rows"))
    return lookup(
        order_fact.filter(~subtotal_diff.eqNullSafe(0)), order_counts_df, "order_id"
    ).select(
        "order_id",
        *_ORDER_HEADER,
        *_ORDER_FACT_AMOUNTS,
        revenue,
        subtotal_diff.alias("diff_to_subtotal"),
        (revenue - F.col("order_total_revenue"))
        .cast(MONEY_TOTAL)
        .alias("diff_to_total"),
        "order_rows",
    )
