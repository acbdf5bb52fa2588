"""Derive table lineage from the access log and use it to plan builds.

The planning functions read the output of ``lineage_edges`` several times, so materialise it first.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.monitoring.access import extract_table_names
from tillhouse.monitoring.statements import once
from tillhouse.operators import graph
from tillhouse.operators.joins import lookup
from tillhouse.scratch import materialize

LAG_TOLERANCE = timedelta(minutes=45)


def lineage_edges(access_history: DataFrame) -> DataFrame:
    """Return one edge per pair of distinct tables where a statement read one and wrote the other."""
    tables_read = extract_table_names("base_objects")
    tables_written = extract_table_names("modified_objects")
    return (
        _filter_write_statements(access_history)
        .transform(
            once,
            "query_start_time",
            tables_read.alias("read"),
            tables_written.alias("written"),
        )
        .withColumn("target_table", F.explode("written"))
        .withColumn(
            "source_table", F.explode(F.array_remove("read", F.col("target_table")))
        )
        .groupBy("source_table", "target_table")
        .agg(
            F.count("*").alias("statements"),
            F.min("query_start_time").alias("first_seen"),
            F.max("query_start_time").alias("last_seen"),
        )
    )


def freshness(
    edges: DataFrame, access_history: DataFrame, tolerance: timedelta = LAG_TOLERANCE
) -> DataFrame:
    """Determine whether each derived table needs a rebuild.

    A table is stale if a direct source was last written more than ``tolerance`` after the table.
    """
    last_writes = (
        access_history.withColumn(
            "table", F.explode(extract_table_names("modified_objects"))
        )
        .groupBy("table")
        .agg(F.max("query_start_time"))
    )
    upstream_changes = (
        lookup(edges, last_writes.toDF("source_table", "written_at"), "source_table")
        .groupBy(F.col("target_table").alias("full_table_name"))
        .agg(F.max("written_at").alias("upstream_changed_at"))
    )
    lag = F.col("upstream_changed_at") - F.col("built_at")
    decision = (
        F.when(lag > F.lit(tolerance), "rebuild")
        .when(lag > F.lit(timedelta(0)), "within_tolerance")
        .otherwise("unchanged")
    )
    last_builds = last_writes.toDF("full_table_name", "built_at")
    return last_builds.join(upstream_changes, "full_table_name").withColumn(
        "decision", decision
    )


def to_rebuild(edges: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return tables ``freshness`` marked stale and all dependents, each with its nearest cause."""
    stale_tables = (
        decisions.filter(F.col("decision") == "rebuild")
        .select("full_table_name")
        .toDF("node")
    )
    return graph.nearest_origins(_to_graph_edges(edges), stale_tables).toDF(
        "full_table_name", "hops", "caused_by"
    )


def waves(edges: DataFrame) -> DataFrame:
    """Assign each table a build wave, or null if it is in or downstream of a cycle."""
    in_degrees = edges.groupBy(F.col("target_table").alias("node")).agg(
        F.count("*").alias("sources")
    )
    return lookup(
        graph.longest_path_lengths(_to_graph_edges(edges)), in_degrees, "node"
    ).select(
        F.col("node").alias("full_table_name"),
        F.zeroifnull("sources").alias("direct_sources"),
        F.col("hops").alias("wave"),
        F.col("hops").isNull().alias("blocked_by_cycle"),
    )


def build_costs(
    edges: DataFrame, access_history: DataFrame, costs: DataFrame
) -> DataFrame:
    """Compute each table's own write cost and its total cost including all upstream tables.

    Each statement's cost in ``costs`` is split evenly among the tables it wrote. An upstream table
    is counted once, even if it is reachable through multiple paths.
    """
    allocated_costs = (
        once(
            _filter_write_statements(access_history),
            extract_table_names("modified_objects").alias("written"),
        )
        .join(costs, "query_id")
        .select(
            F.explode("written").alias("node"),
            F.try_divide("compute_cost", F.size("written")).alias("cost"),
        )
        .groupBy("node")
        .agg(F.sum("cost").alias("cost"))
    )
    node_costs = lookup(
        graph.get_nodes(_to_graph_edges(edges)), allocated_costs, "node"
    )
    own_costs = materialize(
        node_costs.select("node", F.zeroifnull("cost").alias("own_cost"))
    )
    total_costs = graph.upstream_totals(
        _to_graph_edges(edges), own_costs.toDF("node", "weight")
    )
    return own_costs.join(total_costs, "node").select(
        F.col("node").alias("full_table_name"),
        "own_cost",
        (F.col("nodes") - 1).alias("upstream_tables"),
        F.col("weight").alias("total_cost"),
    )


def _to_graph_edges(edges: DataFrame) -> DataFrame:
    return edges.select("source_table", "target_table").toDF("source", "target")


def _filter_write_statements(access_history: DataFrame) -> DataFrame:
    """Drop read-only statements before any shuffle, since they make up most of the log."""
    return access_history.filter(F.size("modified_objects") > 0)
