"""Compare jobs whose inputs change between runs with a full rebuild from each run's inputs."""

from __future__ import annotations

from collections import ChainMap

import pytest

from tests.support import cafe
from tests.support.compare import assert_rows_equal, run_sql
from tests.support.rows import at, raw, write_tables
from tillhouse.expected import resolve_sql_dependencies, expected_sql
from tillhouse.incremental import queries
from tillhouse.incremental.deliveries import merge_into_raw
from tillhouse.incremental.sales import refresh_facts
from tillhouse.plans.live import LiveRelations
from tillhouse.sources.tables import Sources

CUTOFFS = {1: "2025-05-01", 2: "2025-06-01", 3: "infinity"}


@pytest.fixture(params=["small_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def before(cutoff: str, **arrival_columns: str) -> dict[str, str]:
    return {
        table: f"FROM {table} WHERE {column} < '{cutoff}'"
        for table, column in arrival_columns.items()
    }


def test_enriched_query_history_matches_rebuild_after_each_run(spark, folder):
    expected = []
    for run_no, cutoff in CUTOFFS.items():
        overrides = before(cutoff, query_history="logged_at", rate_sheet="published_at")
        overrides["usage_metering"] = f"""
            SELECT DISTINCT ON (reading_id) * EXCLUDE (loaded_at) FROM metering_feed
            WHERE loaded_at < '{cutoff}' ORDER BY loaded_at DESC"""
        rebuilt_rows = run_sql(
            folder, expected_sql("query_history_enriched"), **overrides
        )
        expected += [(run_no, *row) for row in rebuilt_rows]
    assert_rows_equal(
        queries.query_history_enriched_incremental(spark, folder), expected
    )


def test_restated_orders_match_rebuild_and_record_last_modified_run(spark, folder):
    overrides = {1: before(CUTOFFS[2], raw_supplies="loaded_at"), 2: {}}
    overrides[3] = {
        "raw_products": resolve_sql_dependencies(
            "SELECT * EXCLUDE (action) FROM products_csv_merge"
        )
    }

    def query_as_of(run_no: int, sql: str) -> list[tuple]:
        return run_sql(folder, resolve_sql_dependencies(sql), **overrides[run_no])

    pricing_sql, last_run = (
        "SELECT product_id, product_price, supply_cost FROM dim_products",
        {},
    )
    for run_no in (2, 3):
        changed_skus = {
            sku
            for sku, *_ in set(query_as_of(run_no, pricing_sql))
            - set(query_as_of(run_no - 1, pricing_sql))
        }
        items = query_as_of(
            run_no, "SELECT order_id, product_id FROM fct_order_items_incremental"
        )
        last_run |= {order_id: run_no for order_id, sku in items if sku in changed_skus}
    original_profits = dict(
        query_as_of(1, "SELECT order_id, total_profit FROM fct_orders_incremental")
    )
    final_rows = query_as_of(3, "SELECT * FROM fct_orders_incremental")
    expected = [
        (*row, last_run.get(row[2], 1), original_profits.get(row[2]))
        for row in final_rows
    ]
    assert_rows_equal(queries.fct_orders_restated(spark, folder), expected)


def test_product_rename_restates_items_but_not_orders(spark, store, tmp_path):
    sources = Sources(spark, write_tables(tmp_path / "raw", **cafe.tables()))
    melt, tea = cafe.tables()["raw_products"]
    renamed_df = raw(spark, "raw_products", melt, {**tea, "name": "Green tea"})
    for overrides in ({}, {"raw_products": renamed_df}):
        refresh_facts(store, LiveRelations(ChainMap(overrides, sources)))
    written_df = spark.read.parquet(store.current().folders("fct_order_items")[-1])
    assert_rows_equal(
        written_df.select("order_item_id", "product_name"), [("i2", "Green tea")]
    )
    assert_rows_equal(store["fct_orders"].select("order_id", "last_run"), [("o1", 1)])


def test_merge_into_raw_is_idempotent_and_quarantines_invalid_lines(
    spark, store, tmp_path
):
    # The last two lines are intentionally invalid.
    lines = [
        "id,sku,cost,name,perishable",
        "cup,tea,40,,",
        "cup,,1,,",
        "cup,tea,dear,,",
    ]
    metadata = {"file_name": "s", "dataset": "supplies"}
    csv_rows = [
        {**metadata, "line_no": n, "line_text": text}
        for n, text in enumerate(lines, start=1)
    ]
    future_supply = cafe.supply("cup", "tea", 900, loaded_at=at("2999-01-01"))
    tables = cafe.tables(raw_supplies=[future_supply])
    data_dir = write_tables(tmp_path / "raw", csv_lines=csv_rows, **tables)
    for _ in range(2):
        merged = merge_into_raw(store, Sources(spark, data_dir))
        assert merged["raw_supplies"].count() == 4
        rejected_df = store["rejected"].select("line_no", "reason")
        assert_rows_equal(rejected_df, [(3, "null_key"), (4, "bad_cost")])
    costs_df = LiveRelations(merged)["dim_products"].selectExpr(
        "product_id", "100 * supply_cost"
    )
    assert_rows_equal(costs_df, [("melt", 100), ("tea", 40)])
