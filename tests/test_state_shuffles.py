"""Tests that incremental fact refreshes shuffle the incoming batch but not the stored rows."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from tests.support import cafe
from tests.support.cafe import item, order
from tests.support.compare import assert_matches_sql, get_physical_plan
from tests.support.rows import add_file, at, write_tables
from tillhouse.expected import expected_sql
from tillhouse.incremental import sales
from tillhouse.plans.live import load_live_relations
from tillhouse.storage.layouts import ByKey

LATER_LOAD = {"loaded_at": at("2024-06-01")}


@pytest.fixture
def shuffles(monkeypatch) -> dict[str, list[str]]:
    """Record the input columns of each shuffle in the write plans, keyed by upserted table."""
    shuffles_by_table = defaultdict(list)
    original_write = ByKey.write

    def spy_write(layout, df, path):
        plan = get_physical_plan(layout.deal(df))
        shuffles_by_table[path.split("/")[-2]] += re.findall(
            r"\) Exchange\nInput \[\d+\]: (.*)", plan
        )
        return original_write(layout, df, path)

    monkeypatch.setattr(ByKey, "write", spy_write)
    # Run jobs sequentially because plans are captured from stdout, which threads would share.
    monkeypatch.setattr(
        sales, "run_together", lambda _, job, items: list(map(job, items))
    )
    return shuffles_by_table


def test_restated_facts_are_not_reshuffled_between_join_and_write(
    spark, store, tmp_path, shuffles
):
    data_dir = write_tables(
        tmp_path / "raw", **cafe.tables(raw_orders=[order(id="o2")])
    )
    sales.refresh_facts(store, load_live_relations(spark, data_dir))
    assert not any("order_id" in columns for columns in shuffles["fct_order_items"])

    add_file(data_dir, "raw_supplies", [cafe.supply("lid", "tea", 25)])
    add_file(data_dir, "raw_items", [item("i1", "melt", order_id="o2", **LATER_LOAD)])
    sales.refresh_facts(store, load_live_relations(spark, data_dir))
    for fact in ("fct_order_items", "fct_orders"):
        assert not any(
            re.search("ordered_at|order_date", columns) for columns in shuffles[fact]
        )
        expected = expected_sql(f"{fact}_incremental")
        assert_matches_sql(store[fact].drop("last_run"), data_dir, expected)


def test_batch_is_shuffled_once_with_higher_initial_partition_count(
    spark, store, tmp_path, configure, shuffles
):
    configure({"spark.sql.adaptive.coalescePartitions.initialPartitionNum": "11"})
    sales.upsert_orders(
        store,
        load_live_relations(spark, write_tables(tmp_path / "raw", **cafe.tables())),
    )
    assert len(shuffles["orders"]) == 1


def test_bucketed_orders_are_not_shuffled_when_customers_exceed_broadcast_threshold(
    spark, store, tmp_path, configure, shuffles
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "16k"})
    extra_rows = {
        "raw_customers": [{"id": f"guest {i}"} for i in range(20_000)],
        "raw_orders": [
            order(id="o2", customer="stranger"),
            order(id="o3", customer=None),
        ],
        "raw_items": [
            item("i3", "tea", order_id="o2"),
            item("i4", "tea", order_id="o3"),
        ],
    }
    data_dir = write_tables(tmp_path / "raw", **cafe.tables(**extra_rows))
    sales.refresh_order_fact(store, load_live_relations(spark, data_dir))
    assert not any("order_id" in columns for columns in shuffles["fct_orders"])
    assert_matches_sql(
        store["fct_orders"], data_dir, expected_sql("fct_orders_incremental")
    )
