"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

Each step is a per-node minimum and a join. Adjacency lists are never collected, the edge count
never grows, and even a long chain converges in a logarithmic number of steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.steps import materialise
from tillhouse.operators.joins import lookup

_EDGES_PER_FILE = 100_000
# Each iteration joins twice, so broadcast edge tables up to this size to avoid shuffles.
_BROADCAST_BYTES = 4 << 20


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has two columns of the same orderable type. Edge direction, duplicates, self-loops and
    edges with a null endpoint are ignored.
    """
    endpoints = [edges[0], edges[1]]
    current_edges = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    )
    current_edges = materialise(
        current_edges.filter(F.col("node") != F.col("root")).distinct()
    )
    num_files = current_edges.count() // _EDGES_PER_FILE + 1
    while not _is_star_forest(current_edges):
        current_edges = materialise(
            _small_star(_large_star(current_edges)).coalesce(num_files)
        )
    return current_edges


def with_root(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Add the ``root`` of each row's node. An isolated node is its own root."""
    joined = lookup(df, components.withColumnRenamed("node", node_col), node_col)
    return joined.withColumn("root", F.coalesce("root", node_col))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint and its neighbours."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("smallest")
    )
    joined = lookup(edges, min_neighbours, "root", broadcast_bytes=_BROADCAST_BYTES)
    return joined.select("node", F.least("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    new_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = lookup(
        edges, min_neighbours, "node", "inner", broadcast_bytes=_BROADCAST_BYTES
    )
    return joined.select(
        new_node.alias("node"), F.col("smallest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, links_down)"
    )
    not_converged = F.bool_or("links_down") & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(not_converged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
