"""Lineage reports for the access log in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.lineage import tables
from tillhouse.plans.live import load_live_relations

_EDGES = "table_lineage_edges"


def table_lineage_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return table dependencies with their statement counts and first and last seen times."""
    return tables.lineage_edges(load_live_relations(spark, data_dir)["access_history"])


def freshness_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each derived table lags its sources enough to require a rebuild."""
    relations = load_live_relations(spark, data_dir)
    return tables.freshness(relations[_EDGES], relations["access_history"])


def rebuild_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stale tables and all their downstream dependents."""
    relations = load_live_relations(spark, data_dir, reused=[_EDGES])
    return tables.to_rebuild(relations[_EDGES], relations["freshness_gate"])


def build_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tables into topologically ordered waves, so each is built after its sources."""
    return tables.waves(load_live_relations(spark, data_dir, reused=[_EDGES])[_EDGES])


def table_build_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's compute cost, with and without its upstream dependencies."""
    relations = load_live_relations(spark, data_dir, reused=[_EDGES])
    return tables.build_costs(
        relations[_EDGES], relations["access_history"], relations["cost_per_query"]
    )
