"""Micro-batch handlers that update the warehouse load and session tables from the query log."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.clock import day_of, first_moment
from tillhouse.incremental.logs import append_new_records
from tillhouse.monitoring.statements import FAILED, once
from tillhouse.operators.calendars import collect_distinct_days
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.intervals import merge_spans
from tillhouse.operators.joins import lookup
from tillhouse.scratch import materialize
from tillhouse.storage.layouts import ByPeriod
from tillhouse.storage.store import Transaction

SESSION_GAP = timedelta(minutes=30)


def update_warehouse_load(run: Transaction, batch: DataFrame) -> None:
    """Aggregate the batch's new statements into ``warehouse_load`` by start hour and warehouse."""
    deltas = _register_new_statements(
        run, batch, "warehouse_id", "execution_status", "bytes_scanned"
    ).select(
        first_moment("start_time", "HOUR").alias("hour_start"),
        "warehouse_id",
        F.lit(1).alias("statements"),
        F.col("execution_status")
        .eqNullSafe(FAILED)
        .cast("int")
        .alias("failed_statements"),
        F.col("total_elapsed_time").alias("elapsed_ms"),
        F.col("total_elapsed_time").alias("max_elapsed_ms"),
        F.zeroifnull("bytes_scanned").alias("bytes_scanned"),
    )
    group_keys = ["hour_start", "warehouse_id"]
    affected_days = collect_distinct_days(deltas, "hour_start")
    existing_totals = run.during("warehouse_load", affected_days, like=deltas)
    agg_exprs = [
        (F.max if column == "max_elapsed_ms" else F.sum)(column).alias(column)
        for column in deltas.columns
        if column not in group_keys
    ]
    totals = (
        union_by_name([existing_totals, deltas]).groupBy(*group_keys).agg(*agg_exprs)
    )
    run.overwrite("warehouse_load", totals, ByPeriod("hour_start"), affected_days)


def update_user_sessions(run: Transaction, batch: DataFrame) -> None:
    """Merge the batch's new statements into ``user_sessions``; late data may merge two sessions.

    A session ends when the gap between statements exceeds ``SESSION_GAP``. Sessions are partitioned
    by end date, so partitions too old to merge with the batch's earliest statement are pruned.
    """
    user_statements = batch.filter(F.col("user_name").isNotNull())
    new_sessions = _register_new_statements(run, user_statements, "user_name").select(
        "user_name",
        F.col("start_time").alias("first_start"),
        F.col("start_time").alias("last_start"),
        F.lit(1).alias("statements"),
        F.col("total_elapsed_time").alias("elapsed_ms"),
    )
    user_bounds = new_sessions.groupBy("user_name").agg(
        (F.min("first_start") - F.lit(SESSION_GAP)).alias("earliest"),
        (F.max("last_start") + F.lit(SESSION_GAP)).alias("latest"),
    )
    first_day = min(
        collect_distinct_days(new_sessions, "first_start", SESSION_GAP),
        default=date.max,
    )
    candidate_days = [day for day in run.periods("user_sessions") if day >= first_day]
    candidate_sessions = materialize(
        lookup(
            run.during("user_sessions", candidate_days, like=new_sessions),
            user_bounds,
            "user_name",
            "inner",
        )
        .filter(F.col("last_start") >= F.col("earliest"))
        .filter(F.col("first_start") <= F.col("latest"))
        .select(*new_sessions.columns)
    )
    merged_sessions = merge_spans(
        union_by_name([candidate_sessions, new_sessions]),
        ["user_name"],
        "first_start",
        "last_start",
        SESSION_GAP,
        totals=["statements", "elapsed_ms"],
    )
    merged_sessions = materialize(merged_sessions)
    affected_days = collect_distinct_days(
        union_by_name([candidate_sessions, merged_sessions]), "last_start"
    )
    existing_sessions = run.during("user_sessions", affected_days, like=merged_sessions)
    unchanged_sessions = existing_sessions.join(
        candidate_sessions, ["user_name", "first_start"], "left_anti"
    )
    run.overwrite(
        "user_sessions",
        union_by_name([merged_sessions, unchanged_sessions]),
        ByPeriod("last_start"),
        affected_days,
    )


def _register_new_statements(
    run: Transaction, batch: DataFrame, *columns: str
) -> DataFrame:
    """Deduplicate the batch, append previously unseen rows to ``statements`` and return them."""
    logged_on = day_of("logged_at").alias("logged_on")
    deduplicated_df = once(
        batch, "start_time", "total_elapsed_time", *columns, logged_on
    )
    return append_new_records(run, "statements", deduplicated_df, "logged_on")
