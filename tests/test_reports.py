"""Tests for load audits and spend reports, using hand-calculated expected results."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import functions as F

from tests.support.cafe import item, order
from tests.support.compare import assert_rows_equal
from tests.support.rows import at, create_df, raw, write_tables
from tillhouse.monitoring.access import object_access
from tillhouse.monitoring.queries import query_pattern_costs
from tillhouse.monitoring.spend import (
    INVOICE_LINE_KEYS,
    remaining_balance,
    spend_spikes,
)
from tillhouse.quality.loads import order_corrections
from tillhouse.quality.queries import dq_load_volumes

START = date(2025, 1, 1)


def day(offset: int) -> date:
    return START + timedelta(offset)


def daily_spend(spark, amounts: dict[int, float]):
    rows = [(day(offset), "USD", amount) for offset, amount in amounts.items()]
    spend_df = create_df(
        spark, "date date, currency string, spend_net_cloud_services double", rows
    )
    return spend_df.withColumns({name: F.lit(name) for name in INVOICE_LINE_KEYS})


def test_load_volumes_flag_every_missing_day_of_long_outage_and_stopped_feed(
    spark, tmp_path
):
    def make_metadata(offset: int) -> dict:
        return {"loaded_at": at(f"{day(offset)} 09:00")}

    counts = {n: 4 for n in (*range(14), *range(59, 66))} | {60: 1}
    data_dir = write_tables(
        tmp_path,
        raw_orders=[
            order(**make_metadata(n))
            for n, count in counts.items()
            for _ in range(count)
        ],
        raw_items=[item("i", "tea", **make_metadata(n)) for n in range(70)],
    )

    def collect_order_volumes(**options) -> list[tuple]:
        volumes_df = dq_load_volumes(spark, data_dir, **options).filter(
            "source = 'raw_orders'"
        )
        return volumes_df.select("load_date", "usual_rows", "status").collect()

    statuses = {4: "ok", 1: "low", None: "missing"}
    expected = [
        (day(n), None if n < 7 else 4.0, statuses[counts.get(n)]) for n in range(72)
    ]
    expected[67] = (day(67), (1 + 4 + 4) / 3, "missing")
    assert_rows_equal(collect_order_volumes(), expected[:70])
    assert_rows_equal(collect_order_volumes(as_of=day(71)), expected)
    assert_rows_equal(collect_order_volumes(as_of=day(9)), expected[:10])


def test_only_recurring_queries_are_reported_as_patterns(spark, tmp_path):
    queries = [
        f"select * from t where x = {value}"
        for value in ("5", "-5", ".5", "1e5", "true")
    ]
    queries += ['select "a--b" from t1', 'select "a--c" from t2', None, None]
    timings = {
        "start_time": at("2025-04-01"),
        "end_time": at("2025-04-01"),
        "total_elapsed_time": 3,
    }
    history = [
        {"query_id": f"q{n}", "query_text": text, **timings}
        for n, text in enumerate(queries)
    ]
    patterns_df = query_pattern_costs(
        spark, write_tables(tmp_path, query_history=history)
    )
    assert_rows_equal(
        patterns_df.select("example_query_id", "statements", "elapsed_ms"),
        [("q0", 5, 15)],
    )


def test_order_corrections_exclude_duplicates_and_reverted_changes(spark):
    second_load = {"loaded_at": at("2024-05-02")}
    third_load = {"loaded_at": at("2024-05-03")}
    versions = [order(), order(order_total=1000, customer=None, **second_load)]
    versions += [order(id="resent"), order(id="resent", **second_load)]
    versions += [
        order(id="undone", **changes)
        for changes in ({}, {"subtotal": 1, **second_load}, third_load)
    ]
    expected = (
        "o1",
        at("2024-05-01 13:00"),
        at("2024-05-02"),
        "order_total,customer_id",
        -272,
    )
    actual_df = order_corrections(raw(spark, "raw_orders", *versions))
    assert_rows_equal(
        actual_df.withColumn("total_change", 100 * F.col("total_change")), [expected]
    )


def test_spend_spike_requires_two_weeks_of_history_and_50_percent_increase(spark):
    amounts = {0: 10.0, 5: 100.0, 14: 150.0, 20: 226.0, 21: 300.0, 36: 1.0}
    spikes_df = spend_spikes(daily_spend(spark, amounts)).select(
        "date", "recent_high", "excess"
    )
    assert_rows_equal(spikes_df, [(day(20), 150.0, 76.0), (day(36), 0.0, 1.0)])


def test_remaining_balance_subtracts_daily_spend_and_can_go_negative(spark):
    balance_df = remaining_balance(daily_spend(spark, {0: 20.0, 2: 100.0}), prepaid=100)
    expected = [(day(0), 80.0, 4.0), (day(1), 80.0, 8.0), (day(2), -20.0, 0.0)]
    assert_rows_equal(
        balance_df.select("date", "remaining_balance", "days_left"), expected
    )


def test_object_access_deduplicates_objects_per_query_and_merges_access_flags(spark):
    def make_object(domain: str, name: str | None) -> dict:
        namespace = {"database_name": "D", "schema_name": "S"}
        return {"object_domain": domain, **namespace, "object_name": name}

    view = make_object("View", "V")
    table = make_object("Table", "T")
    read_objects = {
        "direct_objects": [view, make_object("Stage", None)],
        "base_objects": [table, table],
    }
    record = {"query_id": "q", **read_objects, "modified_objects": [table]}
    actual = object_access(raw(spark, "access_history", record, record)).collect()
    expected = [
        ("View", "D.S.V", True, False, False),
        ("Table", "D.S.T", False, True, True),
    ]
    assert_rows_equal([row[3:] for row in actual], expected)
