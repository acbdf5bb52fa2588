"""Traversals of a directed graph given as distinct ``source`` and ``target`` edges.

Each operator iterates on Spark until convergence and supports cycles and arbitrary depth. State is
materialized to shared storage between passes; the driver only collects counts to test termination.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import fits_broadcast, lookup
from tillhouse.scratch import materialize

HOPS_PER_PASS = 6

# A node is a hub if its in-degree times its out-degree exceeds this threshold.
HUB_PAIR_THRESHOLD = 100_000

# Reduces walks (rows with an end ``node`` and a ``hops`` count) to the best one per key.
WalkReducer = Callable[[DataFrame], DataFrame]


def get_nodes(edges: DataFrame) -> DataFrame:
    """Return each distinct ``node`` that is the source or target of an edge."""
    return edges.select(F.explode(F.array("source", "target")).alias("node")).distinct()


def nearest_origins(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from ``origins``, with its minimum distance in ``hops``.

    ``origin`` is the nearest origin, with ties broken by the smallest value.
    """

    def keep_nearest(walks: DataFrame) -> DataFrame:
        best = F.min(F.struct("hops", "origin")).alias("best")
        return walks.groupBy("node").agg(best).select("node", "best.*")

    return _shortest_walks(edges, origins, keep_nearest, ["node"])


def reachable_pairs(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Pair each ``origin`` with every ``node`` reachable from it, including itself."""

    def keep_shortest(walks: DataFrame) -> DataFrame:
        return walks.groupBy("origin", "node").agg(F.min("hops").alias("hops"))

    return _shortest_walks(edges, origins, keep_shortest, ["origin", "node"]).select(
        "origin", "node"
    )


def longest_path_lengths(edges: DataFrame) -> DataFrame:
    """Return the longest path to each ``node`` in ``hops``, or null if reachable from a cycle.

    A node is resolved once its longest walk is shorter than the current depth. Path lengths are
    contiguous, so when a length is missing, all unresolved nodes are on or downstream of a cycle.
    """

    def keep_longest(walks: DataFrame) -> DataFrame:
        return walks.groupBy("node").agg(F.max("hops").alias("hops"))

    transitions = _with_self_loops(edges)
    hops = F.col("hops")
    unresolved = get_nodes(edges).withColumn("hops", F.lit(0))
    resolved, depth = [], 0
    while True:
        walks = materialize(_extend_walks(unresolved, transitions, keep_longest))
        depth += HOPS_PER_PASS
        resolved.append(walks.filter(hops < depth))
        unresolved = walks.filter(hops == depth)
        if walks.filter(hops >= depth - 1).select(hops).distinct().count() < 2:
            return union_by_name([*resolved, unresolved.select("node")])


def upstream_totals(
    edges: DataFrame, weights: DataFrame, hub_threshold: int = HUB_PAIR_THRESHOLD
) -> DataFrame:
    """Count the upstream ``nodes`` of each ``node``, including itself, and sum their ``weight``.

    Node pairs connected through a hub are never enumerated, regardless of the number of hubs. Each
    node is labelled with its downstream (``ahead``) and upstream (``behind``) hubs, and one node
    reaches another through a hub if and only if these labels overlap. Nodes with equal labels are
    therefore aggregated together, and only the remaining pairs are traversed individually.
    """
    hubs = materialize(_find_hubs(edges, hub_threshold))
    reversed_edges = edges.select("target", "source").toDF("source", "target")
    labelled_nodes = weights.withColumn("nodes", F.lit(1))
    for label, directed_edges in (("ahead", reversed_edges), ("behind", edges)):
        hubs_by_node = reachable_pairs(directed_edges, hubs).groupBy("node")
        hub_labels = hubs_by_node.agg(
            F.sort_array(F.collect_list("origin")).alias(label)
        )
        labelled_nodes = labelled_nodes.join(hub_labels, "node", "left")
    labelled_nodes = materialize(labelled_nodes)
    targets = labelled_nodes.select("node", "behind")

    non_hub_edges = edges
    for endpoint in ("source", "target"):
        non_hub_edges = lookup(
            non_hub_edges, hubs.toDF(endpoint), endpoint, "left_anti"
        )
    origins = labelled_nodes.drop("behind").withColumnRenamed("node", "origin")
    reachable = reachable_pairs(non_hub_edges, weights)
    pairs = lookup(lookup(reachable, origins, "origin"), targets, "node")
    non_hub_pairs = pairs.filter(~F.arrays_overlap("ahead", "behind").eqNullSafe(True))
    return _sum_nodes_and_weights(
        union_by_name(
            [
                non_hub_pairs,
                lookup(targets, _aggregate_hub_ancestors(labelled_nodes), "behind"),
            ]
        ),
        "node",
    )


def _find_hubs(edges: DataFrame, hub_threshold: int) -> DataFrame:
    endpoints = edges.select(
        F.posexplode(F.array("source", "target")).alias("is_in", "node")
    )
    pair_counts = endpoints.groupBy("node").agg(
        (F.sum("is_in") * F.sum(1 - F.col("is_in"))).alias("pairs")
    )
    return pair_counts.filter(F.col("pairs") > hub_threshold).select("node")


def _aggregate_hub_ancestors(labelled_nodes: DataFrame) -> DataFrame:
    """For each set of upstream hubs (``behind``), total the nodes that reach any hub in the set."""
    upstream_groups = _sum_nodes_and_weights(labelled_nodes, "ahead").withColumn(
        "hub", F.explode("ahead")
    )
    downstream_groups = (
        labelled_nodes.select("behind")
        .distinct()
        .withColumn("hub", F.explode("behind"))
    )
    return _sum_nodes_and_weights(
        upstream_groups.join(downstream_groups, "hub").drop("hub").distinct(), "behind"
    )


def _sum_nodes_and_weights(df: DataFrame, group_col: str) -> DataFrame:
    return df.groupBy(group_col).agg(
        *[F.sum(column).alias(column) for column in ("nodes", "weight")]
    )


def _shortest_walks(
    edges: DataFrame, origins: DataFrame, reducer: WalkReducer, key_cols: list[str]
) -> DataFrame:
    """Run a breadth-first search from ``origins``, keeping one walk per ``key_cols``.

    Each pass expands only the previous pass's frontier and materializes only the new walks.
    """
    visited = [materialize(origins.selectExpr("node", "0 AS hops", "node AS origin"))]
    transitions, depth = None, 0
    while not (frontier := visited[-1].filter(F.col("hops") == depth)).isEmpty():
        transitions = transitions or _with_self_loops(edges)
        walks = _extend_walks(frontier, transitions, reducer)
        visited.append(
            materialize(walks.join(union_by_name(visited), key_cols, "left_anti"))
        )
        depth += HOPS_PER_PASS
    return union_by_name(visited)


def _with_self_loops(edges: DataFrame) -> DataFrame:
    """Return the edges with ``step`` 1, plus a self-loop with ``step`` 0 for each node.

    Self-loops let each hop reference the state only once, so a pass's query plan grows linearly.
    """
    self_loops = get_nodes(edges).select("node", "node", F.lit(0))
    return materialize(
        edges.select("source", "target", F.lit(1).alias("step")).union(self_loops)
    )


def _extend_walks(
    walks: DataFrame, transitions: DataFrame, reducer: WalkReducer
) -> DataFrame:
    """Extend the walks by up to ``HOPS_PER_PASS`` edges."""
    can_broadcast = fits_broadcast(transitions)
    transitions = F.broadcast(transitions) if can_broadcast else transitions
    updated_cols = {"node": F.col("target"), "hops": F.col("hops") + F.col("step")}
    for _ in range(HOPS_PER_PASS):
        # Without the rebalance, Spark cannot split the skewed partition of a high-fan-out node.
        join_input = walks if can_broadcast else walks.hint("rebalance")
        joined = join_input.join(transitions, F.col("node") == F.col("source"))
        walks = reducer(joined.withColumns(updated_cols))
    return walks
