"""Test benchmark decontamination against a brute-force sliding-window search."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest
import regex

from tests.llm.corpus import documents, apply_random_edits, random_text, read_rows
from tests.support.compare import assert_rows_equal
from tests.support.rows import create_df
from tillhouse.llm.decontamination import (
    MatchCriteria,
    drop_contaminated,
    find_contamination,
)
from tillhouse.llm.item_index import HammingIndex
from tillhouse.llm.queries import benchmark_contamination

ITEM_SCHEMA = "item_id long, text string"


def shingles(text: str | None) -> list[tuple]:
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]


def best_similarity(document: list[tuple], item: list[tuple]) -> float:
    def total_weight(counts: Counter) -> int:
        return sum(
            len("".join(shingle).encode()) * count for shingle, count in counts.items()
        )

    if set(item).isdisjoint(document):
        return 0.0
    starts = range(max(len(document) - len(item), 0) + 1)
    windows = [Counter(document[i : i + len(item)]) for i in starts]
    target = Counter(item)
    return max(
        total_weight(window & target) / total_weight(window | target)
        for window in windows
    )


def brute_force_matches(text: str | None, items: list[tuple]) -> list[tuple]:
    doc_shingles = shingles(text)
    scores = [
        (item_id, best_similarity(doc_shingles, shingles(item)))
        for item_id, item in items
    ]
    return [
        (item_id, similarity) for item_id, similarity in scores if similarity >= 0.8
    ]


def test_query_matches_brute_force(spark, corpus_dir):
    items = read_rows(corpus_dir, "benchmark", "item_id", "text")
    expected = []
    for doc_id, text in read_rows(corpus_dir):
        matches = dict(brute_force_matches(text, items))
        item_ids = ",".join(map(str, sorted(matches)))
        expected.append(
            (
                doc_id,
                bool(matches),
                len(matches),
                item_ids,
                max([0.0, *matches.values()]),
            )
        )
    assert_rows_equal(benchmark_contamination(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    "resemblance, least_recall",
    [
        (MatchCriteria(), 0.98),
        (MatchCriteria(max_distance=30, block_bytes=100_000), 1.0),
    ],
)
def test_finds_edited_and_truncated_items_without_false_positives(
    spark, resemblance, least_recall
):
    rng = Random(9)
    items = [(n, random_text(rng, rng.randint(15, 120))) for n in range(25)]
    rows = [(-1, items[0][1].rpartition(" ")[0])]
    for n in range(200):
        injected = apply_random_edits(rng, rng.choice(items)[1], n % 4)
        injected = injected.upper().replace(" ", "” ,\n") if n % 5 == 0 else injected
        rows.append(
            (n, f"{random_text(rng, n % 30)} {injected} {random_text(rng, n % 7)}")
        )
    expected = {
        (doc_id, *match)
        for doc_id, text in rows
        for match in brute_force_matches(text, items)
    }

    matches_df = find_contamination(
        documents(spark, rows), create_df(spark, ITEM_SCHEMA, items), resemblance
    )
    actual = {
        (r.doc_id, m.item_id, m.similarity)
        for r in matches_df.collect()
        for m in r.matches
    }
    assert actual <= expected and len(actual) >= least_recall * len(expected) > 80


def test_handles_short_empty_and_duplicate_items(spark):
    items = [(1, "Zebra quartz?")] * 2 + [(2, None), (3, " ! "), (None, "a b c d e f")]
    rows = [
        (1, "the ZEBRA, quartz"),
        (2, "zebra and quartz"),
        (3, None),
        (None, "x a b c d e f"),
    ]
    docs = documents(spark, rows)
    benchmark_df = create_df(spark, ITEM_SCHEMA, items)
    matches = dict(
        find_contamination(docs, benchmark_df).select("doc_id", "matches").collect()
    )
    assert matches == {1: [(1, 1.0, 1, 3)], 2: [], 3: [], None: [(None, 1.0, 1, 7)]}
    assert_rows_equal(
        drop_contaminated(docs, benchmark_df), documents(spark, rows[1:3])
    )
    assert_rows_equal(drop_contaminated(docs, create_df(spark, ITEM_SCHEMA, [])), docs)
    small_blocks_df = drop_contaminated(
        docs, benchmark_df, MatchCriteria(block_bytes=4000)
    )
    assert_rows_equal(small_blocks_df, documents(spark, rows[1:3]))


@pytest.mark.parametrize("radius", [0, 5, 17, 24])
def test_hamming_index_radius_search_matches_brute_force(radius):
    rng = Random(radius)
    indexed = np.array([rng.getrandbits(64) for _ in range(200)], np.uint64)
    flips = [
        sum(1 << b for b in rng.sample(range(64), radius + n % 3 // 2))
        for n in range(200)
    ]
    queries = indexed ^ np.array(flips, np.uint64)
    sizes = np.arange(200) % 2
    is_match = (np.bitwise_count(queries[:, None] ^ indexed) <= radius) & (
        sizes[:, None] == sizes
    )
    actual = HammingIndex(indexed, sizes, radius).within_radius(queries, sizes)
    assert actual == set(map(tuple, np.argwhere(is_match).tolist()))
