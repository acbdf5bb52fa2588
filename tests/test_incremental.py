"""Test that incremental results are independent of cutoffs, interruptions and reruns."""

from __future__ import annotations

import os
from datetime import date
from pathlib import Path

import pytest

from tests.support import awkward, cafe
from tests.support.cafe import item, order
from tests.support.compare import assert_matches_sql, assert_rows_equal, run_sql
from tests.support.rows import add_file, at, create_df, raw, write_tables
from tillhouse.expected import resolve_sql_dependencies, expected_sql
from tillhouse.incremental import queries
from tillhouse.incremental.jobs import REFRESH_JOBS
from tillhouse.incremental.products import merge_delivery
from tillhouse.plans.live import load_live_relations
from tillhouse.sources.schemas import ARRIVAL_TIME_COLUMNS
from tillhouse.sources.tables import Sources
from tillhouse.storage.files import Journal

# Job name -> (name of its expected result, a non-default cutoff).
EXPECTED_RESULTS = {
    "orders": ("orders_upsert", at("2024-07-01 00:30")),
    "fct_order_items": ("fct_order_items_incremental", at("2024-07-01 00:30")),
    "fct_orders": ("fct_orders_incremental", at("2024-07-01 00:30")),
    "warehouse_history": ("monitoring_warehouse_history", at("2025-06-10")),
    "cost_per_query": ("cost_per_query", at("2025-06-10")),
}


def stop(*arguments, **options):
    raise InterruptedError


@pytest.mark.parametrize("table", EXPECTED_RESULTS)
def test_refresh_is_atomic_and_idempotent(
    spark, store, awkward_dir, monkeypatch, table
):
    job, (result_name, cutoff) = REFRESH_JOBS[table], EXPECTED_RESULTS[table]
    tables = load_live_relations(spark, awkward_dir, reused=["dim_products"])
    job(store, tables, cutoff)
    committed_rows = store[table].collect()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Journal, "append", stop)
        job(store, tables, None)
    assert_rows_equal(store[table], committed_rows)

    job(store, tables, None)
    job(store, tables, None)
    assert_matches_sql(store[table], awkward_dir, expected_sql(result_name))


def run_with_late_arriving_data(spark, store, folder: Path, job_name: str) -> str:
    """Run the job with a far-future cutoff, add the older rows as late arrivals, and rerun."""
    tables = awkward.tables(seed=3)
    late_rows = {}
    for name in (
        "raw_orders",
        "raw_items",
        "query_history",
        "access_history",
        "usage_metering",
    ):
        rows = sorted(
            tables[name], key=lambda row: row.get(ARRIVAL_TIME_COLUMNS.get(name), 0)
        )
        late_rows[name], tables[name] = rows[: len(rows) // 2], rows[len(rows) // 2 :]
    # The feed's final readings match the metering table; older provisional ones arrive after them.
    final = [{**row, "loaded_at": at("2025-06-02")} for row in tables["usage_metering"]]
    provisional = [
        {**row, "usage_amount": 7, "loaded_at": at("2025-06-01")} for row in final
    ]
    delayed = [
        {**row, "loaded_at": at("2025-06-02")} for row in late_rows["usage_metering"]
    ]
    late_rows["metering_feed"] = provisional + delayed
    data_dir = write_tables(folder, **{**tables, "metering_feed": final})

    REFRESH_JOBS[job_name](
        store, load_live_relations(spark, data_dir), at("2030-01-01")
    )
    for name, rows in late_rows.items():
        add_file(data_dir, name, rows)
    REFRESH_JOBS[job_name](store, load_live_relations(spark, data_dir), None)
    return data_dir


@pytest.mark.parametrize("table", [*EXPECTED_RESULTS, "query_history_enriched"])
def test_late_and_out_of_order_loads_match_rebuild(spark, store, tmp_path, table):
    data_dir = run_with_late_arriving_data(spark, store, tmp_path / "raw", table)
    assert_matches_sql(
        store[table], data_dir, expected_sql(EXPECTED_RESULTS.get(table, [table])[0])
    )


def test_late_arriving_statements_are_appended_once(spark, store, tmp_path):
    data_dir = run_with_late_arriving_data(spark, store, tmp_path / "raw", "query_log")
    expected = run_sql(
        data_dir, "SELECT DISTINCT query_id, end_time FROM query_history"
    )
    assert_rows_equal(store["query_log"].select("query_id", "end_time"), expected)


def test_query_log_reruns_are_idempotent_and_preserve_run_numbers(
    spark, store, awkward_dir
):
    may, june = queries.MONTH_ENDS
    for cutoff in (may, may, june, may, None, None):
        REFRESH_JOBS["query_log"](store, Sources(spark, awkward_dir), cutoff)
    log_df = store["query_log"].drop("logged_on")
    assert_matches_sql(log_df, awkward_dir, expected_sql("query_log_incremental"))


def test_statement_logged_exactly_at_last_cutoff_belongs_to_last_run(spark, tmp_path):
    june = queries.MONTH_ENDS[-1]
    statement = {"query_id": "q", "end_time": june, "logged_at": june}
    log_df = queries.query_log_incremental(
        spark, write_tables(tmp_path, query_history=[statement])
    )
    assert_rows_equal(log_df.select("run_no", "is_late"), [(3, False)])


def test_refresh_ingests_remainder_of_partial_load(spark, store, tmp_path):
    null_id_order = order(id=None)
    data_dir = write_tables(tmp_path / "raw", raw_orders=[order(), null_id_order])
    REFRESH_JOBS["orders"](store, Sources(spark, data_dir), None)
    add_file(
        data_dir, "raw_orders", [order(order_total=1), order(id="o2"), null_id_order]
    )
    REFRESH_JOBS["orders"](store, Sources(spark, data_dir), None)

    totals_df = store["orders"].selectExpr("order_id", "100 * order_total")
    assert_rows_equal(totals_df, [("o1", 1272), ("o2", 1272)])
    assert store["without_id"].count() == 2


def test_refresh_writes_only_affected_orders(spark, store, tmp_path):
    extra_rows = {
        "raw_orders": [order(id="emptied")],
        "raw_items": [
            item("i3", "tea", order_id="emptied"),
            item("i4", "tea", order_id="late"),
        ],
    }
    data_dir = write_tables(tmp_path / "raw", **cafe.tables(**extra_rows))
    REFRESH_JOBS["fct_orders"](
        store, load_live_relations(spark, data_dir), at("2024-05-02")
    )
    assert_rows_equal(
        store["fct_orders"].select("order_id", "item_count"),
        [("o1", 2), ("emptied", 1)],
    )

    next_day = {"loaded_at": at("2024-05-02 09:00")}
    add_file(data_dir, "raw_orders", [order(id="late", **next_day)])
    add_file(data_dir, "raw_items", [item("i3", "tea", order_id="late", **next_day)])
    REFRESH_JOBS["fct_orders"](store, load_live_relations(spark, data_dir), None)
    assert_rows_equal(
        store["fct_orders"].select("order_id", "item_count"), [("o1", 2), ("late", 2)]
    )
    written_df = spark.read.parquet(store.current().folders("fct_orders")[-1])
    assert_rows_equal(
        written_df.select("order_id", "is_present"),
        [("late", True), ("emptied", False)],
    )


@pytest.mark.parametrize("fact", ["fct_order_items", "fct_orders"])
def test_repricing_changed_and_new_products_matches_rebuild(
    spark, store, tmp_path, fact
):
    unmatched_items = [item("i3", "bun")]
    data_dir = write_tables(tmp_path / "raw", **cafe.tables(raw_items=unmatched_items))
    REFRESH_JOBS[fact](store, load_live_relations(spark, data_dir), at("2024-05-02"))

    add_file(data_dir, "raw_products", [{"sku": "bun", "price": 300}])
    add_file(data_dir, "raw_supplies", [cafe.supply("lid", "tea", 25)])
    changed_df = create_df(spark, "product_id string", [("bun",), ("tea",)])
    REFRESH_JOBS[fact](store, load_live_relations(spark, data_dir), reprice=changed_df)
    assert_rows_equal(store[fact], load_live_relations(spark, data_dir)[fact])


def test_late_statement_reading_or_rate_recomputes_costs_for_its_hour(spark, store):
    hour_start = at("2025-04-01 12:00")
    hour_end = at("2025-04-01 13:00")
    logs = {"query_history": [], "usage_metering": []}

    def refresh_costs(rate: int, **new_rows: dict) -> list[tuple]:
        for name, row in new_rows.items():
            logs[name].append(
                {
                    "warehouse_id": "w",
                    "start_time": hour_start,
                    "end_time": hour_end,
                    **row,
                }
            )
        tables = {name: raw(spark, name, *rows) for name, rows in logs.items()}
        tables["daily_rates"] = spark.sql(
            f"SELECT DATE '2025-04-01' AS date, 'Compute' AS service, {rate} AS usage_rate"
        )
        REFRESH_JOBS["cost_per_query"](store, tables, None)
        return sorted(
            store["cost_per_query"].select("query_id", "compute_cost").collect()
        )

    reading = {"service": "Compute", "usage_amount": 4}
    first_query = {"query_id": "q1", "logged_at": hour_end}
    late_query = {"query_id": "q2", "logged_at": at("2025-04-20")}
    assert refresh_costs(1, query_history=first_query, usage_metering=reading) == [
        ("q1", 4)
    ]
    assert refresh_costs(1, query_history=late_query) == [("q1", 2), ("q2", 2)]
    assert refresh_costs(3, usage_metering={**reading, "reading_id": 2}) == [
        ("q1", 12),
        ("q2", 12),
    ]


def test_refresh_skips_fully_processed_files(spark, store, tmp_path):
    data_dir = write_tables(tmp_path / "raw", raw_orders=[order()])
    (processed_file,) = Path(data_dir, "raw_orders.parquet").iterdir()
    REFRESH_JOBS["orders"](store, Sources(spark, data_dir), at("2024-05-02"))

    # Corrupt the file, preserving its size and mtime, so that rereading it would fail the run.
    original_stat = processed_file.stat()
    processed_file.write_bytes(bytes(original_stat.st_size))
    os.utime(processed_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    add_file(data_dir, "raw_orders", [order(id="o2")])
    REFRESH_JOBS["orders"](store, Sources(spark, data_dir), None)
    assert_rows_equal(store["orders"].select("order_id"), [("o1",), ("o2",)])


def test_merge_delivery_is_idempotent(spark, store, awkward_dir):
    merged_rows = (
        merge_delivery(store, Sources(spark, awkward_dir)).drop("action").collect()
    )
    assert_rows_equal(store["products"], merged_rows)
    rerun_df = merge_delivery(store, Sources(spark, awkward_dir))
    assert_rows_equal(rerun_df, [(*product, "unchanged") for product in merged_rows])
    assert_rows_equal(store["without_sku"].select("name"), [("nameless",)])
    assert store["rejected"].count() == 7


@pytest.mark.parametrize("data", ["medium_dir", "awkward_dir"])
def test_fingerprints_identify_days_with_changed_orders(spark, request, data):
    folder = request.getfixturevalue(data)
    current_sql = resolve_sql_dependencies(
        "SELECT * EXCLUDE (loaded_at) FROM winning_orders"
    )
    previous_sql = current_sql.replace(
        "raw_orders", "(FROM raw_orders WHERE year(loaded_at) < 2025)"
    )
    rows_by_day: dict[date | None, tuple[set, set]] = {}
    for snapshot_idx, sql in enumerate([previous_sql, current_sql]):
        for row in run_sql(folder, sql):
            rows_by_day.setdefault(row[-1] and row[-1].date(), (set(), set()))[
                snapshot_idx
            ].add(row)

    actual = queries.content_fingerprint(spark, folder).collect()
    expected = [
        (day, len(old), len(new), old != new) for day, (old, new) in rows_by_day.items()
    ]
    assert_rows_equal(
        [(r.order_date, r.old_rows, r.new_rows, r.changed) for r in actual], expected
    )
    assert all(r.changed == (r.old_fingerprint != r.new_fingerprint) for r in actual)
