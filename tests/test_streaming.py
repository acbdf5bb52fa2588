"""Tests that streaming results are independent of arrival order, batching and crashes."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import awkward
from tests.support.cafe import order
from tests.support.compare import assert_matches_sql, assert_rows_equal
from tests.support.rows import add_file, at, raw, write_tables
from tillhouse.expected import expected_sql
from tillhouse.sources.tables import Sources
from tillhouse.storage.files import Journal
from tillhouse.streaming.jobs import STREAM_JOBS
from tillhouse.streaming.orders import update_daily_sales, validation_summary
from tillhouse.streaming.statements import update_user_sessions

# Job name -> the reference query that its final output must match.
EXPECTED_RESULTS = {
    "order_validation": "stream_order_validation",
    "daily_sales": "stream_store_daily_sales",
    "order_items": "stream_order_items",
    "warehouse_load": "stream_warehouse_load",
    "user_sessions": "stream_user_sessions",
}


def crash_after(func):
    def wrapper(*args, **kwargs):
        func(*args, **kwargs)
        raise InterruptedError("crash")

    return wrapper


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_out_of_order_batches_are_processed_exactly_once_despite_crashes(
    spark, store, tmp_path, monkeypatch, name
):
    job = STREAM_JOBS[name]
    tables = awkward.tables(seed=2)
    stream_inputs = {table: tables.pop(table) for table in job.reads}
    data_dir = write_tables(tmp_path / "raw", **tables)
    sources = Sources(spark, data_dir)
    for rows in stream_inputs.values():
        Random(1).shuffle(rows)

    def write_batch(batch_index: int) -> None:
        for table, rows in stream_inputs.items():
            add_file(data_dir, table, rows[batch_index::3])

    write_batch(0)
    job.run(sources, store)

    # Crash the second batch twice: before the store commit, then between it and Spark's commit.
    write_batch(1)
    with pytest.raises(StreamingQueryException, match="crash"):
        replace(job, apply=crash_after(job.apply)).run(sources, store)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crash"
    ):
        patch.setattr(Journal, "append", crash_after(Journal.append))
        job.run(sources, store)

    write_batch(2)
    job.run(sources, store)
    if name == "order_validation":
        result_df = validation_summary(store["outcome_counts"])
        stored_count = store["valid_orders"].count() + store["quarantine"].count()
        assert stored_count == len(stream_inputs["raw_orders"])
    else:
        result_df = store[name]
    assert_matches_sql(result_df, data_dir, expected_sql(EXPECTED_RESULTS[name]))


def test_job_with_trigger_interval_processes_new_files_until_stopped(
    spark, store, tmp_path
):
    data_dir = write_tables(tmp_path / "raw", raw_orders=[order()])

    def wait_for_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 120
        while store.current().progress.get("batch_id") != batch_id:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    with ThreadPoolExecutor() as pool:
        job = STREAM_JOBS["daily_sales"]
        future = pool.submit(
            job.run, Sources(spark, data_dir), store, every="200 milliseconds"
        )
        try:
            wait_for_batch(0)
            raw(spark, "raw_orders", order(id="o2")).write.parquet(
                f"{data_dir}/raw_orders.parquet", mode="append"
            )
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_rows_equal(store["daily_sales"].select("orders", "total_sales"), [(2, 24)])


def test_daily_sales_applies_order_correction_and_ignores_stale_version(spark, store):
    corrected_order = order(store_id="pier", subtotal=500, loaded_at=at("2024-06-01"))
    for order_version in (order(), corrected_order, order()):
        with store.run() as run:
            update_daily_sales(run, raw(spark, "raw_orders", order_version))
    sales_df = store["daily_sales"].select("location_id", "orders", "total_sales")
    assert_rows_equal(sales_df, [("pier", 1, 5)])


def test_late_arriving_statement_merges_two_sessions(spark, store):
    def make_statement(time: str) -> dict:
        ts = at(f"2025-04-01 {time}")
        return {"query_id": time, "user_name": "u", "start_time": ts, "logged_at": ts}

    for times in (["09:00", "10:00", "10:31"], ["09:30", "09:00"]):
        with store.run() as run:
            update_user_sessions(
                run, raw(spark, "query_history", *map(make_statement, times))
            )
    sessions_df = store["user_sessions"].select("last_start", "statements")
    assert_rows_equal(
        sessions_df, [(at("2025-04-01 10:00"), 3), (at("2025-04-01 10:31"), 1)]
    )
