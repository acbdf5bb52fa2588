"""Merge a CSV delivery into the product table, or preview the changes from a full reload."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.changes import compare_by_key
from tillhouse.operators.frames import Tables
from tillhouse.operators.versions import latest
from tillhouse.scratch import materialize
from tillhouse.session import run_together
from tillhouse.sources.delivery import DATASETS, parse_lines, rejected_lines, typed_rows
from tillhouse.storage.store import Store


def get_latest_delivered_products(parsed: DataFrame) -> DataFrame:
    """Deduplicate delivered products by SKU, keeping the last row by file name and line number."""
    valid_rows = typed_rows(parsed, "products").filter(F.col("sku").isNotNull())
    return latest(valid_rows, ["sku"], ["file_name", "line_no"]).select(
        *DATASETS["products"]
    )


def merge_delivery(store: Store, sources: Tables) -> DataFrame:
    """Upsert a delivery into the store's ``products`` and return each product with its ``action``.

    The table is initialised from the raw products; after that only inserts and updates are written.
    Malformed lines are quarantined in ``rejected`` and rows with a null SKU in ``without_sku``.
    Each delivery overwrites both quarantine tables.
    """
    parsed = materialize(parse_lines(sources["csv_lines"], ["products"]))
    quarantined = {
        "rejected": rejected_lines(parsed),
        "without_sku": typed_rows(parsed, "products").filter(F.col("sku").isNull()),
    }
    with store.run() as txn:
        if "products" not in txn:
            txn.upsert("products", sources["raw_products"], ["sku"])
        existing = txn["products"]
        changes = compare_by_key(existing, get_latest_delivered_products(parsed), "sku")
        updates = changes.filter(F.col("change").isin("added", "changed")).select(
            "sku", "new.*"
        )
        upserted = txn.upsert("products", updates, ["sku"])
        run_together(
            txn.spark, lambda name: txn.replace(name, quarantined[name]), quarantined
        )

    change = F.col("change")
    action = F.when(change == "added", "inserted").when(change == "changed", "updated")
    return (
        compare_by_key(existing, upserted, "sku")
        .withColumn("product", F.coalesce("new", "old"))
        .select("sku", "product.*", action.otherwise("unchanged").alias("action"))
    )


def reload_diff(products: DataFrame, csv_lines: DataFrame) -> DataFrame:
    """Return the SKUs that a full reload from the delivery would add, remove or change."""
    changes = compare_by_key(
        products,
        get_latest_delivered_products(parse_lines(csv_lines, ["products"])),
        "sku",
    )
    changed_columns = F.when(
        F.col("change") == "changed", F.array_join("differing", ",")
    )
    return changes.filter(F.col("change") != "same").select(
        "sku",
        "change",
        changed_columns.alias("changed_columns"),
        F.col("old.price").alias("old_price"),
        F.col("new.price").alias("new_price"),
    )
