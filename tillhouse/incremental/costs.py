"""Incremental cost allocation per statement, handling late statements, meter readings and rates.

A late statement reduces the cost allocated to others in the same hours, and a late reading or a
restated rate changes the total to allocate. Hourly statement slices and readings are partitioned by
day. Each run reads only the affected partitions and writes only statements that ran on those days.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.clock import day_of, from_micros
from tillhouse.incremental.loads import read_arrived_rows, ingest_new_rows
from tillhouse.monitoring import costs, spend
from tillhouse.operators.calendars import collect_distinct_days
from tillhouse.operators.frames import Tables, union_by_name
from tillhouse.operators.versions import latest
from tillhouse.scratch import materialize
from tillhouse.storage.layouts import ByPeriod
from tillhouse.storage.store import Transaction, Store


def refresh_statement_costs(
    store: Store, tables: Tables, until: datetime | None = None
) -> None:
    """Update ``cost_per_query`` for new statements, readings and ``daily_rates``."""
    with store.run("cost_per_query") as txn:
        readings = ingest_new_rows(txn, tables, "usage_metering", until).drop(
            "source_file"
        )
        readings = txn.append("readings", readings, ByPeriod("start_time"))
        days = collect_distinct_days(readings, "start_time") + _restate_rates(
            txn, tables["daily_rates"]
        )
        _allocate_costs(txn, ingest_new_rows(txn, tables, "query_history", until), days)


def refresh_enriched_log(
    store: Store, tables: Tables, until: datetime | None = None
) -> None:
    """Update ``query_history_enriched`` to match a rebuild from data loaded before ``until``.

    Readings come from ``metering_feed``, where later deliveries supersede earlier ones. Tags and
    access records are processed once, on ingestion; after that only costs are updated.
    """
    with store.run("query_history_enriched") as txn:
        days = _merge_metering_feed(
            txn,
            ingest_new_rows(txn, tables, "metering_feed", until).drop("source_file"),
        )
        last_readings = txn.during("readings", txn.periods("readings")[-1:])
        rates = spend.daily_rates(
            last_readings, read_arrived_rows(tables, "rate_sheet", until)
        )
        statements = ingest_new_rows(txn, tables, "query_history", until)
        updated_costs = _allocate_costs(
            txn, statements, days + _restate_rates(txn, rates)
        )

        txn.upsert("labels", costs.statement_labels(statements), ["query_id"])
        tables_read = costs.tables_read(
            ingest_new_rows(txn, tables, "access_history", None)
        )
        tables_read = txn.upsert("tables_read", tables_read, ["query_id"])
        affected_ids = union_by_name(
            [updated_costs.select("query_id"), tables_read.select("query_id")]
        )
        labelled_costs = txn.matching("cost_per_query", affected_ids).join(
            txn.matching("labels", affected_ids), "query_id"
        )
        enriched = costs.enrich_query_history(
            labelled_costs,
            txn.matching("tables_read", affected_ids),
            txn["daily_rates"],
        )
        txn.upsert("query_history_enriched", enriched, ["query_id"])


def _merge_metering_feed(txn: Transaction, deliveries: DataFrame) -> list[date]:
    """Merge the latest version of each reading into ``readings`` and return the affected days."""
    key, order_by = ["reading_id"], ["loaded_at"]
    upserted = txn.upsert(
        "deliveries", latest(deliveries, key, order_by), key, order_by
    )
    previous = txn.before.matching("deliveries", upserted, like=upserted)
    versions = materialize(union_by_name([upserted, previous]))
    days = collect_distinct_days(versions, "start_time")
    latest_readings = latest(
        union_by_name([txn.during("readings", days, like=versions), versions]),
        key,
        order_by,
    )
    txn.overwrite("readings", latest_readings, ByPeriod("start_time"), days)
    return days


def _restate_rates(txn: Transaction, rates: DataFrame) -> list[date]:
    """Overwrite ``daily_rates`` (a few rows per day) and return the days whose rates changed."""
    new_rates = txn.replace("daily_rates", rates)
    old_rates = txn.before.get("daily_rates", like=new_rates)
    return collect_distinct_days(
        union_by_name([new_rates.subtract(old_rates), old_rates.subtract(new_rates)]),
        "date",
    )


def _allocate_costs(
    txn: Transaction, statements: DataFrame, rebilled_days: list[date]
) -> DataFrame:
    """Reallocate costs for ``rebilled_days`` and days with new statements; return upserted rows."""
    day = F.coalesce(from_micros(F.col("hour")), "start_time").cast("date")
    slices = materialize(
        costs.split_statements_by_hour(statements, keep=["end_time"]).withColumn(
            "day", day
        )
    )
    days = [*rebilled_days, *collect_distinct_days(slices, "day")]
    existing_slices = txn.during("shares", days, like=slices).select(*slices.columns)
    slices = union_by_name([existing_slices, slices]).distinct()
    billing = costs.get_hourly_billing(txn.during("readings", days), txn["daily_rates"])
    allocations = txn.overwrite(
        "shares",
        costs.allocate_hourly_costs(slices, billing, slices),
        ByPeriod("day"),
        days,
    )

    # A statement that spans midnight may also have allocations in partitions that weren't rewritten.
    spanned_days = F.sequence(
        day_of("start_time"), F.greatest("start_time", "end_time").cast("date")
    )
    spanned_allocations = txn.during(
        "shares",
        collect_distinct_days(
            allocations.select(F.explode(spanned_days).alias("day")), "day"
        ),
    )
    totals = costs.aggregate_by_statement(
        spanned_allocations.join(
            allocations.select("query_id"), "query_id", "left_semi"
        )
    )
    return txn.upsert("cost_per_query", totals, ["query_id"])
