"""Test connected components against a set-merging reference implementation."""

from __future__ import annotations

from itertools import chain, pairwise
from random import Random

from tests.llm.corpus import find_component_roots
from tests.support.compare import assert_rows_equal
from tests.support.rows import create_df
from tillhouse.llm.components import connected_components


def test_matches_reference_on_path_star_and_random_graphs(spark):
    rng = Random(1)
    path_edges = list(pairwise(rng.sample(range(200), 200)))
    star_edges = [(1500, leaf) for leaf in range(1000, 2000)]
    random_edges = [(rng.randint(-400, -1), rng.randint(-400, -1)) for _ in range(250)]
    edges = path_edges + star_edges + random_edges + random_edges
    roots = find_component_roots(chain.from_iterable(edges), edges)

    edges_df = create_df(
        spark, "root long, node long", [*edges, (None, 1), (None, None)]
    )
    assert_rows_equal(
        connected_components(edges_df), [(n, r) for n, r in roots.items() if n != r]
    )


def test_empty_graph_has_no_components(spark):
    assert connected_components(create_df(spark, "a string, b string", [])).isEmpty()
