"""Reconcile reports with each other and with a Python aggregation of the query log."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from tests.support.compare import assert_rows_equal, run_sql
from tillhouse.expected import resolve_sql_dependencies
from tillhouse.monitoring import queries
from tillhouse.plans.live import load_live_relations


def total(df, expression: str):
    return df.selectExpr(f"sum({expression})").first()[0]


def test_hourly_spend_sums_to_daily_spend(spark, small_dir):
    def aggregate_by_day(spend_df, time_column: str):
        nonzero_df = spend_df.filter("usage != 0")
        return nonzero_df.groupBy(nonzero_df[time_column].cast("date"), "service").sum(
            "usage", "spend"
        )

    rollup_df = aggregate_by_day(queries.hourly_spend(spark, small_dir), "hour_start")
    assert_rows_equal(
        rollup_df,
        aggregate_by_day(queries.monitoring_daily_spend(spark, small_dir), "date"),
    )


def test_statements_differing_only_in_numeric_literals_share_a_pattern(
    spark, medium_dir
):
    cost_sql = """
        SELECT query_text, total_elapsed_time, compute_cost, start_time, query_id
        FROM distinct_statements JOIN cost_per_query USING (query_id, start_time)"""
    patterns = defaultdict(list)
    for text, *fields in run_sql(medium_dir, resolve_sql_dependencies(cost_sql)):
        patterns[text and re.sub(r"\b\d+(, \d+)*", "?", text)].append(fields)

    expected = []
    for statements in (
        group for text, group in patterns.items() if text and len(group) > 1
    ):
        elapsed_times, costs, start_times, ids = zip(*statements, strict=True)
        expected.append(
            (len(ids), sum(elapsed_times), sum(costs), max(start_times), min(ids))
        )
    assert_rows_equal(
        queries.query_pattern_costs(spark, medium_dir).drop("signature"), expected
    )


def test_metered_credits_are_either_allocated_or_idle(spark, awkward_dir):
    allocated = total(queries.cost_per_query(spark, awkward_dir), "compute_credits")
    daily_df = queries.warehouse_idle_credits(spark, awkward_dir)
    assert allocated == pytest.approx(
        float(total(daily_df, "metered_credits - idle_credits"))
    )


def test_supply_consumption_cost_matches_item_fact(spark, awkward_dir):
    mart = load_live_relations(spark, awkward_dir)
    item_costs = total(mart["fct_order_items"], "cost_per_item")
    assert total(mart["supply_consumption"], "cost") == item_costs > 0


def test_current_history_rows_match_latest_supply_costs(spark, awkward_dir):
    mart = load_live_relations(spark, awkward_dir)
    columns = ["supply_id", "product_id", "supply_cost"]
    current_df = mart["supply_cost_history"].filter("is_current")
    assert_rows_equal(
        current_df.select(columns), mart["latest_supply_versions"].select(columns)
    )


def test_raw_items_are_in_fact_table_or_reported_as_dropped(spark, awkward_dir):
    mart = load_live_relations(spark, awkward_dir)
    items_df = mart["stg_order_items"]
    fact_rows = set(mart["fct_order_items"].select(items_df.columns).collect())
    dropped_df = (
        mart["dq_dropped_rows"].filter("source = 'raw_items'").select(items_df.columns)
    )
    assert_rows_equal(
        dropped_df, [item for item in items_df.collect() if item not in fact_rows]
    )
