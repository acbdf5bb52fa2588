"""Test the build: publishing, data quality gating, reuse after failure, and building proposed changes."""

from __future__ import annotations

import subprocess
import sys
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import cafe
from tests.support.compare import assert_rows_equal
from tests.support.rows import add_file, write_tables
from tillhouse.functions import keys
from tillhouse.lineage.tables import freshness
from tillhouse.marts import facts
from tillhouse.marts.supplies import make_product_cost_query
from tillhouse.plans.build import BuildFailed, build, build_changes
from tillhouse.plans.manifest import (
    find_changed_relations,
    definition_hash,
    manifest_of,
    with_dependents,
)
from tillhouse.plans.relations import DAILY, RELATIONS, REPORTS, SALES
from tillhouse.plans.warehouse import DEV, PRD, Warehouse
from tillhouse.schema import to_ddl
from tillhouse.sources.tables import Sources
from tillhouse.storage.store import MissingTableError

MORNING = datetime(2025, 7, 1, 6, tzinfo=UTC)
FACTS = {"fct_order_items", "fct_orders"}
CUSTOMERS = {name: SALES[name] for name in ("stg_customers", "dim_customers")}


@pytest.fixture
def data_dir(tmp_path) -> str:
    return write_tables(tmp_path / "raw", **cafe.tables())


@pytest.fixture
def sources(spark, data_dir) -> Sources:
    return Sources(spark, data_dir)


@pytest.fixture
def production(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "ware house", PRD)


@pytest.fixture
def development(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "ware house", DEV)


def relations_with_action(outcomes: dict, action: str) -> set[str]:
    return {name for name, outcome in outcomes.items() if outcome.action == action}


def override_relation(project: dict, name: str, **overrides) -> dict:
    return {**project, name: replace(project[name], **overrides)}


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    return {
        file: file.stat().st_mtime_ns for file in folder.rglob("*") if file.is_file()
    }


def dying_order_fact(item_rows, orders):
    df = facts.order_fact(item_rows, orders)
    return df.withColumn("item_count", F.raise_error("executor lost").cast("bigint"))


def test_production_publishes_views_and_tables_in_three_layers(
    spark, sources, production
):
    outcomes = build(sources, production)

    assert relations_with_action(outcomes, "built") == set(DAILY)
    assert sum(outcome.tests_run for outcome in outcomes.values()) == 11
    for relation in DAILY.values():
        suffix = "_by_month" if relation.by_month_of else ""
        catalog_table = spark.catalog.getTable(
            f"{relation.layer}.{relation.name}{suffix}"
        )
        assert (
            catalog_table.tableType
            == {"view": "VIEW", "table": "EXTERNAL"}[relation.materialization]
        )
        assert catalog_table.description == relation.description != ""
    assert_rows_equal(
        spark.sql("SELECT order_id, total_profit FROM SILVER.fct_orders"), [("o1", 10)]
    )
    assert production.manifests.latest() == manifest_of(DAILY)
    assert production.runs.latest()["status"] == "succeeded"


def test_views_reflect_new_data_immediately_and_tables_after_rebuild(
    spark, data_dir, sources, development
):
    def get_row_counts() -> list[int]:
        return [
            spark.table(development.catalog_name(r)).count() for r in CUSTOMERS.values()
        ]

    build(sources, development, CUSTOMERS)
    assert relations_with_action(
        build(sources, development, CUSTOMERS), "built"
    ) == set(CUSTOMERS)
    assert get_row_counts() == [1, 1]
    add_file(data_dir, "raw_customers", [{"id": "bo"}])
    assert get_row_counts() == [2, 1]
    build(sources, development, CUSTOMERS)
    assert get_row_counts() == [2, 2]
    assert development.manifests.latest() == {}


def test_invalid_master_data_leaves_facts_and_manifest_unchanged(
    spark, data_dir, sources, production
):
    build(sources, production, SALES)
    add_file(data_dir, "raw_products", [{"sku": "tea", "price": 1}])
    with pytest.raises(
        BuildFailed, match="dim_products: 1 of its tests failed"
    ) as exc_info:
        build(sources, production, SALES)

    assert relations_with_action(exc_info.value.outcomes, "skipped") == FACTS
    assert_rows_equal(
        spark.sql("SELECT unit_price FROM SILVER.fct_order_items"), [(2,), (10,)]
    )
    assert production.manifests.last_number() == 1
    assert production.runs.latest()["status"] == "failed"


def test_failed_write_preserves_existing_table_and_retry_rebuilds_only_that_table(
    spark, data_dir, sources, production, tmp_path
):
    build(sources, production, SALES)
    add_file(data_dir, "raw_items", [cafe.item("i3", "tea")])
    with pytest.raises(BuildFailed, match="fct_orders: .*executor lost"):
        build(
            sources,
            production,
            override_relation(SALES, "fct_orders", define=dying_order_fact),
        )
    assert_rows_equal(spark.sql("SELECT item_count FROM SILVER.fct_orders"), [(2,)])
    assert production.manifests.last_number() == 1

    item_fact_dir = tmp_path / "ware house" / PRD / "relations" / "fct_order_items"
    mtimes_before = get_file_mtimes(item_fact_dir)
    outcomes = build(sources, Warehouse(spark, tmp_path / "ware house", PRD), SALES)
    assert relations_with_action(outcomes, "built") == {"fct_orders"}
    assert outcomes["fct_order_items"].tests_run == 3
    assert mtimes_before and get_file_mtimes(item_fact_dir) == mtimes_before
    assert_rows_equal(spark.sql("SELECT item_count FROM SILVER.fct_orders"), [(3,)])


def test_reuse_expires_twelve_hours_after_build_regardless_of_last_reuse(
    sources, production
):
    delays = [timedelta(0), timedelta(hours=12), timedelta(hours=12, seconds=1)]
    runs = [
        build(sources, production, CUSTOMERS, now=MORNING + delay) for delay in delays
    ]
    assert [run["dim_customers"].action for run in runs] == ["built", "reused", "built"]


def test_changed_relation_builds_in_development_and_invalidates_reuse_in_production(
    sources, production, development, tmp_path
):
    build(sources, production, SALES)
    mtimes_before = get_file_mtimes(tmp_path / "ware house" / PRD)
    perishable_cost_query = make_product_cost_query("is_perishable_supply")
    modified_project = override_relation(
        SALES, "int_product_supply_costs", define=perishable_cost_query
    )
    affected = {"int_product_supply_costs", "dim_products", *FACTS}

    assert relations_with_action(
        build_changes(sources, development, production, SALES), "deferred"
    ) == set(SALES)
    assert (
        relations_with_action(
            build_changes(sources, development, production, modified_project), "built"
        )
        == affected
    )
    assert_rows_equal(development["fct_orders"].select("total_supply_cost"), [(1,)])
    assert "dim_customers" not in development
    assert get_file_mtimes(tmp_path / "ware house" / PRD) == mtimes_before

    assert (
        relations_with_action(build(sources, production, modified_project), "built")
        == affected
    )


def test_unknown_relation_or_input_fails_fast(sources, development):
    with pytest.raises(MissingTableError, match="dim_staff"):
        build(sources, development, select=["dim_staff"])
    with pytest.raises(MissingTableError, match="stg_staff"):
        build(
            sources,
            development,
            override_relation(CUSTOMERS, "dim_customers", inputs=("stg_staff",)),
        )


def test_relation_with_schema_mismatch_is_not_published(sources, development):
    declared_columns = {**SALES["stg_customers"].columns, "email": "string"}
    with pytest.raises(BuildFailed, match="email is missing") as exc_info:
        build(
            sources,
            development,
            override_relation(CUSTOMERS, "stg_customers", columns=declared_columns),
        )
    assert relations_with_action(exc_info.value.outcomes, "skipped") == {
        "dim_customers"
    }
    assert "stg_customers" not in development


def test_materialization_can_switch_between_view_and_table(spark, sources, development):
    table_project = override_relation(
        CUSTOMERS, "stg_customers", materialization="table"
    )
    for project, table_type in (
        (CUSTOMERS, "VIEW"),
        (table_project, "EXTERNAL"),
        (CUSTOMERS, "VIEW"),
    ):
        build(sources, development, project, select=["stg_customers"])
        assert (
            spark.catalog.getTable("dev_bronze.stg_customers").tableType == table_type
        )
        assert_rows_equal(spark.table("dev_bronze.stg_customers"), [("ann", "Ann")])


def test_stale_catalog_entries_with_missing_data_are_replaced(spark, sources, tmp_path):
    spark.sql(f"CREATE SCHEMA old_silver LOCATION '{tmp_path}/silver'")
    spark.sql(f"CREATE SCHEMA old_bronze LOCATION '{tmp_path}/bronze'")
    for name in ("old_silver.dim_customers", "old_bronze.source"):
        schema_ddl = to_ddl(SALES["dim_customers"].columns)
        spark.sql(
            f"CREATE TABLE {name} ({schema_ddl}) USING parquet LOCATION '{tmp_path}/expired'"
        )
    spark.sql("CREATE VIEW old_bronze.stg_customers AS SELECT * FROM old_bronze.source")
    spark.sql("DROP TABLE old_bronze.source")

    build(sources, Warehouse(spark, tmp_path, DEV, schema_prefix="old_"), CUSTOMERS)
    assert spark.table("old_bronze.stg_customers").count() == 1
    assert spark.table("old_silver.dim_customers").count() == 1


def test_shared_helper_change_marks_relations_using_it_as_changed(monkeypatch):
    manifest = manifest_of(DAILY)
    monkeypatch.setattr(keys, "NULL_MARK", "?")
    dimensions = {"dim_customers", "dim_locations", "dim_products"}
    assert find_changed_relations(manifest, DAILY) == dimensions | FACTS


def test_selects_transitive_dependents():
    assert with_dependents(["stg_locations"], DAILY) == {
        "stg_locations",
        "dim_locations",
        *FACTS,
    }


def test_definition_hash_includes_bound_arguments():
    versions = [
        replace(
            REPORTS["freshness_gate"], define=partial(freshness, tolerance=tolerance)
        )
        for tolerance in map(timedelta, (1, 1, 2))
    ]
    base_hash, same_args_hash, different_args_hash = map(definition_hash, versions)
    assert base_hash == same_args_hash != different_args_hash


def test_manifest_is_deterministic_across_processes():
    script = (
        "from tillhouse.plans import manifest, relations;"
        "print(manifest.manifest_of(relations.RELATIONS))"
    )
    output = subprocess.check_output(
        [sys.executable, "-c", script], cwd=Path(__file__).parents[1]
    )
    assert output.decode().strip() == str(manifest_of(RELATIONS))
