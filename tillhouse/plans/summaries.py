"""DataFrame summaries of build outcomes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import MONEY_TOTAL, sum_money
from tillhouse.operators.frames import create_small_dataframe
from tillhouse.plans.build import BUILT, BuildOutcome
from tillhouse.plans.relations import Project
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import run_together

# Relation name -> its supply cost column.
_COST_COLUMNS = {
    "int_product_supply_costs": "total_supply_cost",
    "dim_products": "supply_cost",
    "fct_order_items": "cost_per_item",
    "fct_orders": "total_supply_cost",
}


def relation_report(
    warehouse: Warehouse, outcomes: Mapping[str, BuildOutcome], project: Project
) -> DataFrame:
    """Return one row per relation with its layer, materialization, build action and test counts.

    ``row_count`` is the size of the current version, or null if the relation was never published.
    """

    def summarize_relation(name: str) -> tuple:
        relation, outcome = project[name], outcomes[name]
        row_count = warehouse[name].count() if name in warehouse else None
        metadata = (name, relation.layer, relation.materialization)
        return (
            *metadata,
            outcome.action,
            row_count,
            outcome.tests_run,
            outcome.tests_failed,
        )

    return create_small_dataframe(
        warehouse.spark,
        run_together(warehouse.spark, summarize_relation, outcomes),
        "relation string, layer string, materialization string, action string, "
        "row_count bigint, tests_run int, tests_failed int",
    )


def check_report(
    spark: SparkSession, outcomes: Mapping[str, BuildOutcome]
) -> DataFrame:
    """Return one row per declared test, including tests skipped after an upstream failure."""
    rows = [
        (name, result.column_name, result.test, result.status, result.failures)
        for name, outcome in outcomes.items()
        for result in outcome.tests
    ]
    schema = "relation string, column_name string, test string, status string, failures bigint"
    return create_small_dataframe(spark, rows, schema)


def cost_comparison(
    development: Warehouse, production: Warehouse, outcomes: Mapping[str, BuildOutcome]
) -> DataFrame:
    """Return one row per relation in a development build, with the row count of the version used.

    Rebuilt relations with a supply cost column also report their production and proposed totals.
    """

    def compare_relation(name: str) -> tuple:
        action = outcomes[name].action
        relation_df = (development if action == BUILT else production)[name]
        if action != BUILT or name not in _COST_COLUMNS:
            return name, action, relation_df.count(), None, None
        total_cost = sum_money(_COST_COLUMNS[name])
        row_count, proposed_cost = relation_df.agg(F.count("*"), total_cost).first()
        return (
            name,
            action,
            row_count,
            production[name].agg(total_cost).first()[0],
            proposed_cost,
        )

    return create_small_dataframe(
        development.spark,
        run_together(development.spark, compare_relation, outcomes),
        "relation string, action string, row_count bigint, "
        f"production_cost {MONEY_TOTAL}, proposed_cost {MONEY_TOTAL}",
    )
