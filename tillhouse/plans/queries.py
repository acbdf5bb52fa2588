"""End-to-end builds from a data directory, run in sandbox warehouses by default."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillhouse.marts.supplies import make_product_cost_query
from tillhouse.plans.build import build, build_changes
from tillhouse.plans.dictionary import publish_dictionary
from tillhouse.plans.relations import DAILY, SALES
from tillhouse.plans.summaries import cost_comparison, relation_report
from tillhouse.plans.warehouse import DEV, PRD, Warehouse
from tillhouse.sources.tables import Sources


def full_build(
    spark: SparkSession, data_dir: str, target: str = DEV, root: str | None = None
) -> DataFrame:
    """Run the daily build of all three layers and return each relation's row count and test results.

    If ``root`` is given, builds a persistent warehouse in that directory instead of a sandbox.
    """
    warehouse = (
        Warehouse(spark, root, target) if root else Warehouse.sandbox(spark, target)
    )
    outcomes = build(Sources(spark, data_dir), warehouse, DAILY)
    return relation_report(warehouse, outcomes, DAILY).drop("action")


def column_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all three layers, publish the data dictionary, and return the column catalog."""
    warehouse = Warehouse.sandbox(spark)
    build(Sources(spark, data_dir), warehouse, DAILY)
    publish_dictionary(warehouse, DAILY)
    return warehouse["column_catalog"]


def changed_models_build(
    spark: SparkSession, data_dir: str, supply_filter: str = "is_perishable_supply"
) -> DataFrame:
    """Preview the impact of filtering supply costs, rebuilding only the affected relations.

    Returns one row per relation in the sales mart. Rebuilt relations include their total cost in
    production and with the proposed change.
    """
    sources = Sources(spark, data_dir)
    production = Warehouse.sandbox(spark, PRD)
    development = Warehouse.sandbox(spark, DEV)
    build(sources, production, SALES)
    changed = replace(
        SALES["int_product_supply_costs"], define=make_product_cost_query(supply_filter)
    )
    outcomes = build_changes(
        sources, development, production, {**SALES, changed.name: changed}
    )
    return cost_comparison(development, production, outcomes)
