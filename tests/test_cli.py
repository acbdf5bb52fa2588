"""End-to-end CLI tests, from raw files to query results."""

from __future__ import annotations

import re
import shlex
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from tests.support import cafe
from tests.support.compare import assert_rows_equal
from tests.support.rows import add_file, write_tables
from tillhouse import cli
from tillhouse.directory import all_queries
from tillhouse.marts.supplies import make_product_cost_query
from tillhouse.plans.relations import SALES


@pytest.fixture
def data(tmp_path) -> str:
    lines = ["sku,name,type,price,description", "bun,Bun,sandwich,300,"]
    csv_rows = [
        {
            "file_name": "new.csv",
            "dataset": "products",
            "line_no": line_no,
            "line_text": text,
        }
        for line_no, text in enumerate(lines, start=1)
    ]
    return write_tables(tmp_path / "raw", **cafe.tables(), csv_lines=csv_rows)


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Run a command in the test SparkSession, assert its exit code and return its output."""
    monkeypatch.setattr(cli, "get_spark", lambda: spark)

    def run_command(command: str, status: int = 0) -> str:
        assert cli.main(shlex.split(command)) == status
        return " ".join("".join(capsys.readouterr()).split())

    return run_command


def test_build_with_seeds_supports_metric_and_sql_queries(spark, run, data, tmp_path):
    (tmp_path / "raw_stores.csv").write_text(
        "id,name,opened_at,tax_rate\nquay,Old Quay,,0.06\n"
    )
    target_args = f"--warehouse {tmp_path}/warehouse --target prd"
    output = run(f"build --data {data} --seeds {tmp_path} {target_args}")
    assert "fct_orders built 2 of 2 tests passed" in output

    group_args = "--by dim_locations.location_name --time order_date --grains MONTH"
    filter_args = "--where fct_order_items.product_type=beverage"
    run(
        f"metrics fct_orders total_profit_sum {group_args} {filter_args} {target_args} --output {tmp_path}/answer"
    )
    result_df = spark.read.parquet(f"{tmp_path}/answer")
    assert_rows_equal(result_df, [("MONTH", date(2024, 5, 1), "Old Quay", 10)])

    assert "Old Quay" in run(f"sql 'SELECT * FROM silver.dim_locations' {target_args}")


def test_check_changes_reports_affected_columns(run, data, tmp_path, monkeypatch):
    common_args = f"--data {data} --warehouse {tmp_path}/warehouse --project sales"
    run(f"build {common_args} --target prd")
    assert "built" not in run(f"check-changes {common_args}")

    cost_relation = replace(
        SALES["int_product_supply_costs"],
        define=make_product_cost_query("supply_id = 'cup'"),
    )
    monkeypatch.setitem(SALES, cost_relation.name, cost_relation)
    output = run(f"check-changes {common_args}")
    assert "stg_orders deferred" in output
    affected_columns = "profit_margin_percent, profit_per_unit, supply_cost"
    assert (
        f"dim_products differs from production in: {affected_columns} fct_order_items"
        in output
    )


def test_failures_report_errors_and_exit_with_status_1(run, data, tmp_path):
    add_file(data, "raw_customers", [{"id": "ann"}])
    target_args = f"--warehouse {tmp_path}/warehouse"
    output = run(f"build --data {data} {target_args} --select dim_customers", status=1)
    assert (
        "dim_customers built 1 of 2 tests passed" in output
        and "fct_orders skipped" in output
    )
    output = run(
        f"build --data {tmp_path}/nowhere {target_args} --select stg_supplies", status=1
    )
    assert "nowhere/raw_supplies.parquet does not exist" in output
    assert "not a declared metric" in run(
        f"metrics fct_orders takings {target_args}", status=1
    )
    assert "has not been built" in run(
        f"metrics fct_orders total_tax {target_args}", status=1
    )


@pytest.mark.parametrize(
    "command, table, value",
    [
        ("load-csv", "products", "Bun"),
        ("merge-products", "products", "Bun"),
        ("changed-days", "fingerprints", "2024-05-01"),
        ("refresh orders", "orders", "12.72"),
        ("refresh fct_orders --reprice tea", "fct_orders", "12.72"),
        ("stream daily_sales --files-per-batch 1", "daily_sales", "12.72"),
    ],
)
def test_rerunning_job_does_not_duplicate_rows(run, data, store, command, table, value):
    run(f"{command} --data {data} --store {store.root}")
    run(f"{command} --data {data} --store {store.root}")
    assert f"{table} {store.root}/{table}/" in run(f"compact --store {store.root}")
    assert run(f"show {table} --store {store.root}").count(value) == 1


def test_lists_and_runs_predefined_queries(run, data):
    listing = run("list")
    assert all(name in listing for name in all_queries())
    assert "food_and_drink" in run(f"query basket_mix --data {data}")


def test_describe_shows_grains_metrics_and_related_tables(run):
    output = run("describe fct_orders")
    assert "column order_date date DAY WEEK MONTH QUARTER YEAR" in output
    assert "metric total_tax sum of order_tax" in output
    assert "related fct_order_items by order_id" in output
