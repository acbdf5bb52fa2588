"""Merge a CSV delivery into stored copies of the six raw shop tables."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.clock import timestamp_literal
from tillhouse.operators.frames import labelled, union_by_name
from tillhouse.operators.joins import lookup
from tillhouse.operators.versions import latest
from tillhouse.scratch import materialize
from tillhouse.session import run_together
from tillhouse.sources.delivery import DATASETS, parse_lines, rejected_lines, typed_rows
from tillhouse.sources.schemas import RAW_TABLES
from tillhouse.sources.tables import Sources
from tillhouse.storage.store import Store

KEYS = dict.fromkeys(DATASETS, ["id"]) | {
    "products": ["sku"],
    "supplies": ["id", "sku"],
}

_LINE_KEY = ["file_name", "line_no"]


def merge_into_raw(
    store: Store, sources: Sources, delivered_at: datetime | None = None
) -> Sources:
    """Upsert the delivery in ``csv_lines`` into the store's raw tables and return them as sources.

    The tables are initialised from ``sources``, which is never modified. Delivered rows are
    deduplicated by key, keeping the last line of the last file. That row replaces all existing rows
    with its key, except in supplies, where earlier costs are retained as history. Malformed lines
    and rows with a null key go to ``rejected``, overwriting the previous delivery's rejects.
    Reapplying a delivery adds no rows.
    """
    loaded_at = timestamp_literal(
        delivered_at or datetime.now(UTC).replace(tzinfo=None)
    )
    parsed = materialize(parse_lines(sources["csv_lines"]))
    with store.run("delivery") as txn:

        def merge_dataset(dataset: str) -> None:
            name, key = f"raw_{dataset}", KEYS[dataset]
            existing = txn.before[name] if name in txn.before else sources[name]
            updates = latest(
                typed_rows(parsed, dataset).dropna(subset=key), key, _LINE_KEY
            )
            updates = updates.withColumn("loaded_at", loaded_at)
            if dataset == "supplies":
                updates = _get_cost_updates(updates, existing)
            else:
                existing = lookup(existing, updates, key, "left_anti")
            txn.replace(
                name, union_by_name([existing, updates]).select(*RAW_TABLES[name])
            )

        run_together(store.spark, merge_dataset, DATASETS)
        null_key_dfs = (_null_key_rejects(parsed, dataset) for dataset in DATASETS)
        txn.replace("rejected", union_by_name([rejected_lines(parsed), *null_key_dfs]))
    return sources.replacing(
        {name: txn.folders(name)[0] for name in txn if name in RAW_TABLES}
    )


def _null_key_rejects(parsed: DataFrame, dataset: str) -> DataFrame:
    null_key_rows = typed_rows(parsed, dataset).filter(
        F.isnull(F.concat(*KEYS[dataset]))
    )
    return labelled(
        null_key_rows.select(*_LINE_KEY), dataset=dataset, reason="null_key"
    )


def _get_cost_updates(updates: DataFrame, supplies: DataFrame) -> DataFrame:
    """Return new or changed supply rows, timestamped to sort after the latest stored version."""

    def select_tracked_fields(row: Column) -> Column:
        return F.struct(
            *(row[name].alias(name) for name in ("cost", "name", "perishable"))
        )

    version = F.struct("loaded_at", "cost", "name", "perishable")
    latest_versions = supplies.groupBy(*KEYS["supplies"]).agg(
        F.max(version).alias("newest")
    )
    min_loaded_at = F.col("newest.loaded_at") + F.lit(timedelta(microseconds=1))
    return (
        updates.join(latest_versions, KEYS["supplies"], "left")
        .filter(
            F.isnull("newest")
            | (select_tracked_fields(F.col("newest")) != select_tracked_fields(version))
        )
        .withColumn("loaded_at", F.greatest("loaded_at", min_loaded_at))
    )
