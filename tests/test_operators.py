"""Tests for the generic operators, compared with brute-force Python implementations."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta
from itertools import combinations, groupby, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_rows_equal
from tests.support.rows import at, create_df
from tillhouse.functions.clock import MINUTE, to_micros
from tillhouse.operators import clustering, graph
from tillhouse.operators.calendars import collect_distinct_days, fill_days
from tillhouse.operators.changes import REARRANGED, changed_columns, fingerprints
from tillhouse.operators.clustering import cluster
from tillhouse.operators.cooccurrence import frequent_pairs
from tillhouse.operators.intervals import (
    split_by_hour,
    merge_spans,
    compute_concurrency,
)
from tillhouse.operators.running import running_max
from tillhouse.operators.versions import latest, type2_history

NIGHT = at("2025-03-08 23:00")


@pytest.fixture(params=[1, 2])
def random(request) -> Random:
    return Random(request.param)


def minute(number: int):
    return NIGHT + timedelta(minutes=number)


def test_latest_ranks_nulls_lowest_and_removes_duplicates(spark):
    rows = [("a", 1, 9), ("a", 2, None), ("a", 2, -1), ("a", 2, -1), (None, None, None)]
    latest_df = latest(
        create_df(spark, "key string, load int, cost int", rows),
        ["key"],
        ["load", "cost"],
    )
    assert_rows_equal(latest_df, [("a", 2, -1), (None, None, None)])


def test_type2_history_merges_unchanged_states_within_and_across_hours(spark, random):
    observations, expected = [], []
    for key, repeat_prob in (
        (None, 0.3),
        ("often", 0.6),
        ("seldom", 0.95),
        ("never", 1.0),
    ):
        state, key_rows = "a", []
        for offset in sorted(random.sample(range(900), 80)):
            state = (
                state
                if random.random() < repeat_prob
                else random.choice([None, "a", "b"])
            )
            key_rows.append((key, minute(offset), state))
        starts = [next(run) for _, run in groupby(key_rows, key=lambda row: row[2])]
        ends = [*(time for _, time, _ in starts[1:]), None]
        observations += key_rows
        expected += [
            (key, s, t, end, not end)
            for (_, t, s), end in zip(starts, ends, strict=True)
        ]
    df = create_df(spark, "key string, time timestamp_ntz, state string", observations)
    assert_rows_equal(type2_history(df, ["key"], "time", ["state"]), expected)


@pytest.mark.parametrize("strictly", [False, True])
def test_running_max_carries_values_over_empty_buckets(spark, random, strictly):
    rows = [
        (random.choice("ab"), random.randrange(-60, 60), random.choice([None, None, i]))
        for i in range(80)
    ]

    def get_expected_max(key: str, max_position: int) -> int | None:
        values = [
            v for k, p, v in rows if k == key and p <= max_position and v is not None
        ]
        return max(values, default=None)

    df = create_df(spark, "key string, position bigint, value int", rows)
    actual_df = running_max(
        df, ["key"], F.col("position"), F.col("value"), "top", strictly, 7
    )
    assert_rows_equal(
        actual_df, [(k, p, v, get_expected_max(k, p - strictly)) for k, p, v in rows]
    )


def test_concurrency_matches_per_minute_counts(spark, random):
    starts = [random.randrange(300) for _ in range(40)]
    spans = [
        (start, start + random.choice([-5, 0, 1, 20, 60, 150])) for start in starts
    ]
    df = create_df(
        spark, "start timestamp_ntz, end timestamp_ntz", [map(minute, s) for s in spans]
    )
    origin = (
        create_df(spark, "time timestamp_ntz", [(NIGHT,)])
        .select(to_micros("time"))
        .first()[0]
    )
    actual = [
        ((micros - origin) // MINUTE, interval.running)
        for interval in compute_concurrency(
            split_by_hour(df, "start", "end"), []
        ).collect()
        for micros in range(interval.at, interval.at + interval.lasts, MINUTE)
    ]
    assert_rows_equal(
        actual, Counter(offset for span in spans for offset in range(*span)).items()
    )


def test_merge_spans_gives_same_result_for_full_and_partial_merges(spark, random):
    offsets = sorted(random.randrange(0, 1500, 5) for _ in range(60))
    sessions = [[offsets[0]]]
    for previous, offset in pairwise(offsets):
        if offset - previous > 30:
            sessions.append([])
        sessions[-1].append(offset)

    def sessionize(spans_df):
        return merge_spans(
            spans_df, [], "first", "last", timedelta(minutes=30), ["events"]
        )

    batches = [
        create_df(
            spark,
            "first timestamp_ntz, last timestamp_ntz, events bigint",
            [(minute(offset), minute(offset), 1) for offset in offsets[i::2]],
        )
        for i in (0, 1)
    ]
    expected = [
        (minute(session[0]), minute(session[-1]), len(session)) for session in sessions
    ]
    assert_rows_equal(sessionize(batches[0].union(batches[1])), expected)
    assert_rows_equal(
        sessionize(sessionize(batches[0]).union(sessionize(batches[1]))), expected
    )


def test_fill_days_fills_gaps_only_within_date_range_of_each_key(spark):
    rows = [
        ("a", date(2024, 2, 28), 5),
        ("a", date(2024, 3, 1), 7),
        ("b", date(2024, 1, 1), 1),
    ]
    daily_df = create_df(spark, "key string, day date, sold int", rows)
    assert_rows_equal(
        fill_days(daily_df, ["key"], "day"), [*rows, ("a", date(2024, 2, 29), 0)]
    )


def test_partial_day_margin_includes_adjacent_days(spark):
    df = create_df(spark, "time timestamp_ntz", [(NIGHT,), (NIGHT,)])
    assert collect_distinct_days(df, "time", timedelta(hours=1)) == [
        date(2025, 3, day) for day in (7, 8, 9)
    ]


def test_fingerprints_depend_on_content_but_not_on_row_order(spark):
    states = {
        "original": [("x", "1"), ("y", None)],
        "reordered": [("y", None), ("x", "1")],
        "empty for null": [("x", "1"), ("y", "")],
        "swapped between rows": [("x", None), ("y", "1")],
        "swapped between columns": [("x", "1"), (None, "y")],
        "two more copies": [("x", "1"), ("x", "1"), ("x", "1"), ("y", None)],
    }
    rows = [(state, *row) for state, content in states.items() for row in content]
    df = create_df(spark, "state string, a string, b string", rows).repartition(3)
    hashes = {
        row.state: row.fingerprint
        for row in fingerprints(df, ["state"], "ab").collect()
    }
    assert hashes.pop("reordered") == hashes["original"]
    assert len(set(hashes.values())) == len(hashes)


@pytest.mark.parametrize("min_baskets, block_size", [(1, 4), (3, 4), (3, 100)])
def test_frequent_pairs_are_exact_with_large_baskets(
    spark, random, min_baskets, block_size
):
    sizes = [30, 25, 12, 9, 9, *[random.randrange(1, 6) for _ in range(40)]]
    baskets = [sorted(random.sample(range(32), size)) for size in sizes]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    counts = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    pairs_df = frequent_pairs(
        create_df(spark, "basket int, item int", rows), min_baskets, block_size
    )
    assert_rows_equal(
        pairs_df,
        [(*pair, count) for pair, count in counts.items() if count >= min_baskets],
    )


def test_frequent_pairs_avoids_pair_explosion_for_basket_with_all_items(spark):
    num_items = 200_000
    small_baskets_df = spark.range(2 * num_items).selectExpr(
        "id DIV 2 AS basket", f"id % {num_items} AS item"
    )
    full_basket_df = spark.range(num_items).selectExpr("-1 AS basket", "id AS item")
    pairs_df = frequent_pairs(small_baskets_df.union(full_basket_df), min_baskets=3)
    summary_df = pairs_df.groupBy(F.col("item_b") - F.col("item_a"), "baskets").count()
    assert_rows_equal(summary_df, [(1, 3, num_items // 2)])


class TestGraphs:
    """Uses a multi-pass chain with shortcuts, and a cycle with upstream and downstream nodes."""

    EDGES = [
        *pairwise(range(16)),
        (0, 5),
        (3, 9),
        (20, 9),
        (2, 30),
        (30, 31),
        (31, 30),
        (31, 32),
    ]
    NODES = sorted({node for edge in EDGES for node in edge})

    @pytest.fixture
    def edges(self, spark):
        return create_df(spark, "source int, target int", self.EDGES)

    def distances(self, origin: int) -> dict[int, int]:
        hops, queue = {origin: 0}, [origin]
        for node in queue:
            unvisited = [t for s, t in self.EDGES if s == node and t not in hops]
            hops |= dict.fromkeys(unvisited, hops[node] + 1)
            queue += unvisited
        return hops

    def test_nearest_origins(self, spark, edges):
        origins = [1, 3, 20]
        paths = [
            (node, hops, o) for o in origins for node, hops in self.distances(o).items()
        ]
        expected = [
            next(group) for _, group in groupby(sorted(paths), key=lambda path: path[0])
        ]
        assert_rows_equal(
            graph.nearest_origins(edges, create_df(spark, "node int", zip(origins))),
            expected,
        )

    def test_longest_path_lengths(self, edges):
        expected = {
            **{node: node for node in range(16)},
            20: 0,
            30: None,
            31: None,
            32: None,
        }
        assert_rows_equal(graph.longest_path_lengths(edges), expected.items())

    @pytest.mark.parametrize("hub_pairs", [0, 1, graph.HUB_PAIR_THRESHOLD])
    def test_upstream_totals(self, spark, edges, hub_pairs):
        weights_df = create_df(
            spark, "node int, weight bigint", [(n, 2**n) for n in self.NODES]
        )
        upstream = {
            t: [s for s in self.NODES if t in self.distances(s)] for t in self.NODES
        }
        expected = [
            (t, len(nodes), sum(2**n for n in nodes)) for t, nodes in upstream.items()
        ]
        assert_rows_equal(graph.upstream_totals(edges, weights_df, hub_pairs), expected)

    def test_upstream_totals_avoids_pair_explosion_for_single_hub(self, spark):
        size = 30_000
        inbound_df = spark.range(1, size).selectExpr("id AS source", "0L AS target")
        edges_df = inbound_df.union(inbound_df.select("target", "source"))
        weights_df = spark.range(size).selectExpr("id AS node", "2 AS weight")
        totals_df = (
            graph.upstream_totals(edges_df, weights_df)
            .groupBy("nodes", "weight")
            .count()
        )
        assert_rows_equal(totals_df, [(size, 2 * size, size)])

    def test_upstream_totals_avoids_pair_explosion_for_multiple_hubs(self, spark):
        size = 30_000
        spokes_df = spark.range(3 * size).selectExpr("id", f"-1 - id DIV {size} AS hub")
        edges_df = spokes_df.union(spokes_df.selectExpr("hub", f"id + {3 * size}"))
        edges_df = edges_df.union(spark.sql("SELECT -1, -2")).toDF("source", "target")
        weights_df = spark.range(-3, 6 * size).selectExpr("id AS node", "1 AS weight")
        totals_df = (
            graph.upstream_totals(edges_df, weights_df).groupBy("weight").count()
        )
        hub_totals = [(size + 1, 2), (2 * size + 2, 1)]
        downstream_totals = [(size + 2, 2 * size), (2 * size + 3, size)]
        assert_rows_equal(totals_df, [(1, 3 * size), *hub_totals, *downstream_totals])


def test_changed_columns_detects_updates_and_values_swapped_between_rows(spark):
    def get_changes(*rows: tuple) -> list[str]:
        old_df = create_df(spark, "id int, a int, b int", [(1, 10, None), (2, 20, 7)])
        return changed_columns(old_df, create_df(spark, "id int, a int, b int", rows))

    assert get_changes((2, 20, 7), (1, 10, None)) == []
    assert get_changes((1, 11, None), (2, 20, 7)) == ["a"]
    assert get_changes((1, 20, None), (2, 10, 7)) == [REARRANGED]
    assert get_changes((1, 11, 7), (2, 20, None)) == ["a", REARRANGED]


def test_cluster_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(clustering, "_MAX_STEPS", 2)
    monkeypatch.setattr(clustering, "_SETTLED", 0)
    with pytest.raises(RuntimeError, match="not settled"):
        cluster(spark.range(50), [F.col("id")], 4)


def test_cluster_recovers_known_clusters_regardless_of_partitioning(spark, random):
    centroids = [(0, 0), (0, 900), (9, 0), (9, 900)]
    points = [
        (label, x + random.gauss(0, 0.5), y + random.gauss(0, 50), 7.0)
        for label, (x, y) in enumerate(centroids)
        for _ in range(20 * (label + 1))
    ]
    points_df = create_df(
        spark, "corner int, x double, y double, constant double", points
    )
    features = [F.col("x"), F.col("y"), F.col("constant")]
    assignments = [
        set(df.select("corner", cluster(df, features, 4)).collect())
        for df in (points_df.coalesce(1), points_df.repartition(5))
    ]
    assert assignments[0] == assignments[1]
    assert sorted(cluster_id for _, cluster_id in assignments[0]) == [0, 1, 2, 3]


def test_no_cluster_is_empty_with_extreme_outlier(spark):
    df = create_df(spark, "x double", zip([*map(float, range(60)), 10_000.0]))
    assert df.select(cluster(df, [F.col("x")], 4)).distinct().count() == 4
