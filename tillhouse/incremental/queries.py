"""Backfill a fresh store by running the incremental jobs over a data directory in batches.

Each run sees the rows that arrived before its cutoff. The final run has no cutoff.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Sequence
from datetime import UTC, datetime
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.incremental import products
from tillhouse.incremental.deliveries import merge_into_raw
from tillhouse.incremental.fingerprints import changed_days
from tillhouse.incremental.jobs import REFRESH_JOBS
from tillhouse.incremental.loads import read_arrived_rows
from tillhouse.incremental.logs import ACCESS_KINDS, publish_views
from tillhouse.incremental.sales import refresh_facts, upsert_orders
from tillhouse.marts.states import current_orders
from tillhouse.operators.frames import labelled, create_small_dataframe, union_by_name
from tillhouse.plans.build import build
from tillhouse.plans.live import LiveRelations, load_live_relations
from tillhouse.plans.relations import SALES
from tillhouse.plans.warehouse import PRD, Warehouse
from tillhouse.scratch import materialize
from tillhouse.session import run_together
from tillhouse.sources.tables import Sources
from tillhouse.storage.store import Store

Cutoffs = Sequence[datetime]

HALF_YEAR_ENDS = (datetime(2024, 7, 1), datetime(2025, 1, 1))
MONTH_ENDS = (datetime(2025, 5, 1), datetime(2025, 6, 1))
RUN_DAYS = (*MONTH_ENDS, datetime(2025, 7, 1))
CLEANUP_DAYS = (datetime(2025, 7, 1), datetime(2025, 9, 1))


def orders_upsert(
    spark: SparkSession, data_dir: str, cutoffs: Cutoffs = HALF_YEAR_ENDS
) -> DataFrame:
    """Incrementally upsert new, re-sent and corrected orders; return the latest row per order."""
    return _backfill("orders", spark, data_dir, cutoffs)[-1]


def fct_order_items_incremental(
    spark: SparkSession, data_dir: str, cutoffs: Cutoffs = HALF_YEAR_ENDS
) -> DataFrame:
    """Refresh the item fact table across late and corrected loads; return one row per item."""
    return _backfill("fct_order_items", spark, data_dir, cutoffs)[-1]


def fct_orders_incremental(
    spark: SparkSession, data_dir: str, cutoffs: Cutoffs = HALF_YEAR_ENDS
) -> DataFrame:
    """Refresh the order fact table for each run's affected orders; return one row per order."""
    return _backfill("fct_orders", spark, data_dir, cutoffs)[-1]


def query_log_incremental(
    spark: SparkSession, data_dir: str, cutoffs: Cutoffs = MONTH_ENDS
) -> DataFrame:
    """Incrementally load the query log and return it with the run number that added each row."""
    return _backfill("query_log", spark, data_dir, cutoffs)[-1].drop("logged_on")


def warehouse_history_incremental(
    spark: SparkSession, data_dir: str, cutoffs: Cutoffs = MONTH_ENDS
) -> DataFrame:
    """Incrementally refresh the warehouse history and return its snapshot after each run."""
    return _union_snapshots(_backfill("warehouse_history", spark, data_dir, cutoffs))


def tool_queries_incremental(
    spark: SparkSession, data_dir: str, cutoffs: Cutoffs = MONTH_ENDS
) -> DataFrame:
    """Incrementally load the build tool's statements, publish their gold view and return them."""
    return _backfill_and_publish("tool_queries", spark, data_dir, cutoffs)[
        "tool_queries"
    ]


def object_access_incremental(
    spark: SparkSession, data_dir: str, cutoffs: Cutoffs = MONTH_ENDS
) -> DataFrame:
    """Incrementally load direct and base accesses, publish their gold views and return the union."""
    store = _backfill_and_publish("object_access", spark, data_dir, cutoffs)
    accesses = union_by_name(
        labelled(store[f"{kind}_access"], access_kind=kind) for kind in ACCESS_KINDS
    )
    return accesses.select("query_id", *accesses.drop("query_id").columns)


def query_history_enriched_incremental(
    spark: SparkSession, data_dir: str, cutoffs: Cutoffs = MONTH_ENDS
) -> DataFrame:
    """Refresh the enriched query log from the metering feed; return its snapshot after each run."""
    return _union_snapshots(
        _backfill("query_history_enriched", spark, data_dir, cutoffs)
    )


def fct_orders_restated(
    spark: SparkSession, data_dir: str, costs_until: datetime = MONTH_ENDS[-1]
) -> DataFrame:
    """Restate the facts for later supply costs, then for delivered products; return the orders.

    Each order includes the last run that recomputed it and its original profit from the first run.
    """
    sources = Sources(spark, data_dir)
    store = Store.scratch(spark, "facts")
    merged_products = products.merge_delivery(
        Store.scratch(spark, "products"), sources
    ).drop("action")
    initial_costs = read_arrived_rows(sources, "raw_supplies", costs_until)
    for overrides in (
        {"raw_supplies": initial_costs},
        {},
        {"raw_products": merged_products},
    ):
        refresh_facts(store, LiveRelations(ChainMap(overrides, sources)))
    first_snapshot = store.version(1)["fct_orders"]
    original = first_snapshot.select(
        "order_id", F.col("total_profit").alias("original_profit")
    )
    restated = store["fct_orders"]
    return restated.join(original, "order_id", "left").select(
        *restated.columns, "original_profit"
    )


def delivery_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the CSV delivery into copies of the raw tables, build the mart and return its orders."""
    merged_sources = merge_into_raw(
        Store.scratch(spark, "delivery"), Sources(spark, data_dir)
    )
    warehouse = Warehouse.sandbox(spark)
    build(merged_sources, warehouse, SALES)
    return warehouse["fct_orders"]


def cost_per_query_incremental(
    spark: SparkSession, data_dir: str, cutoffs: Cutoffs = MONTH_ENDS
) -> DataFrame:
    """Return the cost per statement, reallocating only the affected days in each run."""
    return _backfill("cost_per_query", spark, data_dir, cutoffs)[-1]


def content_fingerprint(
    spark: SparkSession, data_dir: str, cutoff: datetime = HALF_YEAR_ENDS[-1]
) -> DataFrame:
    """Compare daily order fingerprints at the cutoff with current ones and flag changed days."""
    store = Store.scratch(spark, "fingerprints")
    sources = Sources(spark, data_dir)
    changed_days(
        store, current_orders(read_arrived_rows(sources, "raw_orders", until=cutoff))
    )
    return changed_days(store, current_orders(sources["raw_orders"]))


def products_csv_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the CSV delivery into a stored copy of the products; return each with its action."""
    return products.merge_delivery(
        Store.scratch(spark, "products"), Sources(spark, data_dir)
    )


def products_reload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-SKU changes that replacing the product table with the delivery would make."""
    sources = Sources(spark, data_dir)
    return products.reload_diff(sources["raw_products"], sources["csv_lines"])


def _backfill(
    table: str, spark: SparkSession, data_dir: str, cutoffs: Cutoffs
) -> list[DataFrame]:
    """Run the table's job for each cutoff, then without one; return a snapshot per run."""
    tables = load_live_relations(
        spark, data_dir, reused=["dim_products", "daily_rates"]
    )
    store, snapshots = Store.scratch(spark, table), []
    for until in (*cutoffs, None):
        REFRESH_JOBS[table](store, tables, until)
        snapshots.append(store[table])
    return snapshots


def _backfill_and_publish(
    job: str, spark: SparkSession, data_dir: str, cutoffs: Cutoffs
) -> Store:
    store = Store.scratch(spark, job)
    for until in (*cutoffs, None):
        REFRESH_JOBS[job](store, Sources(spark, data_dir), until)
    publish_views(store, Warehouse.sandbox(spark))
    return store


def _union_snapshots(snapshots: Sequence[DataFrame]) -> DataFrame:
    return union_by_name(
        labelled(df, run_no=run_no) for run_no, df in enumerate(snapshots, start=1)
    )


def _in_utc(day: datetime) -> datetime:
    return day.replace(tzinfo=UTC)
