"""Incremental loads for the query log, tool queries, object accesses and warehouse history.

Statements can be logged weeks after they ran, so the jobs select records by log time. Tables are
partitioned by day, and each run reads only the partitions that its new records belong to.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.clock import day_of
from tillhouse.incremental.loads import get_run_number, ingest_new_rows
from tillhouse.monitoring import access
from tillhouse.monitoring.statements import once, tool_queries
from tillhouse.monitoring.warehouses import (
    build_warehouse_history,
    observations,
    state_changes,
)
from tillhouse.operators.calendars import collect_distinct_days
from tillhouse.operators.frames import Tables, union_by_name
from tillhouse.plans.columns import COLUMNS
from tillhouse.plans.relations import RELATIONS
from tillhouse.plans.warehouse import Warehouse
from tillhouse.scratch import materialize
from tillhouse.session import run_together
from tillhouse.storage.layouts import ByPeriod
from tillhouse.storage.store import Transaction, Store

LOG_COLUMNS = (
    "start_time",
    "end_time",
    "user_name",
    "warehouse_name",
    "total_elapsed_time",
    "query_text",
)
ACCESS_KINDS = ("direct", "base")


def append_new_records(
    txn: Transaction, table: str, df: DataFrame, time_col: str
) -> DataFrame:
    """Append and return the rows whose ``query_id`` is not already in the table.

    Duplicates share the same ``time_col`` value, so only the incoming rows' partitions are scanned.
    """
    df = materialize(df)
    existing = txn.during(table, collect_distinct_days(df, time_col), like=df)
    new_records = df.join(existing.select("query_id"), "query_id", "left_anti").select(
        *df.columns
    )
    return txn.append(table, new_records, ByPeriod(time_col))


def append_query_log(
    store: Store, tables: Tables, until: datetime | None = None
) -> None:
    """Append new statements to ``query_log``, tagged with the run number.

    A statement is flagged ``is_late`` if it ended at or before the latest ``end_time`` stored by
    earlier runs.
    """
    with store.run("query_log") as txn:
        statements = ingest_new_rows(txn, tables, "query_history", until)
        is_late = F.col("end_time") <= F.lit(txn.progress.get("last_end")).cast(
            "timestamp_ntz"
        )
        audit_cols = {
            "run_no": F.lit(get_run_number(txn, until)),
            "is_late": is_late.eqNullSafe(True),
        }
        deduplicated = once(
            statements, *LOG_COLUMNS, day_of("logged_at").alias("logged_on")
        )
        appended = append_new_records(
            txn, "query_log", deduplicated.withColumns(audit_cols), "logged_on"
        )
        if max_end_time := appended.agg(F.max("end_time")).first()[0]:
            txn.progress["last_end"] = max(
                max_end_time.isoformat(), txn.progress.get("last_end", "")
            )


def append_tool_queries(
    store: Store, tables: Tables, until: datetime | None = None
) -> None:
    """Append the build tool's new statements to ``tool_queries``; each tag is parsed only once."""
    with store.run("tool_queries") as txn:
        new_queries = tool_queries(ingest_new_rows(txn, tables, "query_history", until))
        with_run_no = new_queries.withColumn(
            "run_no", F.lit(get_run_number(txn, until))
        )
        append_new_records(txn, "tool_queries", with_run_no, "start_time")


def append_object_access(
    store: Store, tables: Tables, until: datetime | None = None
) -> None:
    """Append the objects in new access records to ``direct_access`` and ``base_access``.

    A record's arrival time is its statement's log time; until then it is buffered in ``waiting``.
    A run without a cutoff processes all records, including those with no matching statement.
    """
    with store.run("object_access") as txn:
        logged_ids = once(
            ingest_new_rows(txn, tables, "query_history", until),
            F.lit(True).alias("is_logged"),
        )
        txn.upsert("logged", logged_ids, ["query_id"])
        new_records = ingest_new_rows(txn, tables, "access_history", None).drop(
            "modified_objects", "source_file"
        )
        records = union_by_name([txn.get("waiting", like=new_records), new_records])
        records = materialize(
            records.join(txn.matching("logged", records), "query_id", "left")
        )
        is_ready = F.isnotnull("is_logged") if until else F.lit(True)
        txn.replace("waiting", records.filter(~is_ready).drop("is_logged"))
        run_no = F.lit(get_run_number(txn, until))

        def append_accesses(kind: str) -> None:
            objects = access.explode_accessed_objects(
                records.filter(is_ready), f"{kind}_objects"
            )
            with_run_no = objects.withColumn("run_no", run_no)
            append_new_records(txn, f"{kind}_access", with_run_no, "query_start_time")

        run_together(txn.spark, append_accesses, ACCESS_KINDS)


def publish_views(store: Store, warehouse: Warehouse) -> None:
    """Repoint gold views from the raw logs to the store's tables, where those tables exist."""
    snapshot, view_definitions = store.current(), {}
    if "tool_queries" in snapshot:
        select_list = ", ".join(COLUMNS["monitoring_tool_queries"])
        view_definitions["monitoring_tool_queries"] = (
            f"SELECT {select_list} FROM ({snapshot.sql('tool_queries')})"
        )
    for kind in ACCESS_KINDS:
        if f"{kind}_access" in snapshot:
            subquery = f"({snapshot.sql(f'{kind}_access')})"
            view_definitions[f"monitoring_{kind}_table_access"] = (
                access.tables_among.over(subquery)
            )
    for name, sql in view_definitions.items():
        warehouse.publish(RELATIONS[name], sql, {})


def refresh_warehouse_history(
    store: Store, tables: Tables, until: datetime | None = None
) -> None:
    """Update the SCD Type 2 table ``warehouse_history`` from the statements logged so far.

    A late statement can split or shift any validity period. Change points (about one per warehouse
    per hour) are therefore recomputed from stored observations, but only for days on which new
    statements started. Periods are rebuilt from the change points and only differences are written.
    """
    with store.run("warehouse_history") as txn:
        statements = ingest_new_rows(txn, tables, "query_history", until)
        new_observations = txn.append(
            "observations", observations(statements), ByPeriod("start_time")
        )
        days = collect_distinct_days(new_observations, "start_time")
        change_points = state_changes(txn.during("observations", days))
        txn.overwrite("change_points", change_points, ByPeriod("start_time"), days)

        periods = materialize(build_warehouse_history(txn["change_points"]))
        existing = txn.get("warehouse_history", like=periods)
        updates = periods.subtract(existing)
        stale_rows = existing.subtract(periods)
        txn.upsert(
            "warehouse_history",
            updates,
            ["warehouse_id", "valid_from"],
            remove=stale_rows,
        )
