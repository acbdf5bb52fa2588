"""Test SimHash grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import re
from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    documents,
    apply_random_edits,
    random_text,
    read_rows,
    find_component_roots,
    split_words,
)
from tests.support.compare import assert_rows_equal, get_physical_plan
from tests.support.rows import create_df
from tillhouse.llm.covering import find_hamming_edges, covering_masks
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.queries import simhash_groups


def fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in starts]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_groups(simhashes: set[int], radius: int) -> dict[int, int]:
    edges = [
        (a, b)
        for a, b in combinations(simhashes, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]
    return find_component_roots(simhashes, edges)


def test_query_matches_brute_force(spark, corpus_dir):
    simhashes = [(doc_id, fingerprint(text)) for doc_id, text in read_rows(corpus_dir)]
    roots = brute_force_groups({simhash for _, simhash in simhashes}, 4)

    def get_component_id(simhash: int) -> int | None:
        ids = [
            i
            for i, other in simhashes
            if roots[other] == roots[simhash] and i is not None
        ]
        return min(ids, default=None)

    expected = [
        (doc_id, f"{simhash:016x}", get_component_id(simhash))
        for doc_id, simhash in simhashes
    ]
    assert_rows_equal(simhash_groups(spark, corpus_dir), expected)


def test_any_four_bits_are_excluded_by_at_least_one_mask():
    masks = covering_masks(4)
    excluded_by = [
        sum(1 << n for n, mask in enumerate(masks) if not mask >> b & 1)
        for b in range(64)
    ]
    assert all(a & b & c & d for a, b, c, d in combinations(excluded_by, 4))
    assert min(mask.bit_count() for mask in masks) >= 32


def test_refined_masks_cover_free_bits_and_strictly_extend_parent_mask():
    parent_mask = 0
    while (free_bits := [bit for bit in range(64) if not parent_mask >> bit & 1])[2:]:
        masks = covering_masks(2, parent_mask)
        assert all(mask & parent_mask == parent_mask != mask for mask in masks)
        for bit_a, bit_b in combinations(free_bits, 2):
            assert any(not mask & (1 << bit_a | 1 << bit_b) for mask in masks)
        parent_mask = min(masks, key=int.bit_count)


@pytest.mark.parametrize("radius, bucket_limit", [(4, 4096), (3, 16), (0, 1)])
def test_splitting_oversized_buckets_preserves_components(
    spark, configure, radius, bucket_limit
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "97"})
    rng = Random(2)
    centres = [rng.getrandbits(64) for _ in range(3)]
    flips = [sum(1 << b for b in rng.sample(range(40, 64), n % 9)) for n in range(600)]
    simhashes = {(rng.choice(centres) ^ flip) - 2**63 for flip in flips}
    edges_df = find_hamming_edges(
        create_df(spark, "fingerprint long", zip(simhashes)), radius, bucket_limit
    )
    assert find_component_roots(simhashes, edges_df.collect()) == brute_force_groups(
        simhashes, radius
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rng = Random(3)
    original, other, null_id_text = (random_text(rng, 3000) for _ in range(3))
    unique_rows = [(2, original), (7, other), (None, null_id_text), (8, None)]
    duplicates = [
        (5, apply_random_edits(rng, original)),
        (None, original.upper()),
        (7, other),
        (9, ""),
    ]
    deduped_df = drop_near_duplicates(documents(spark, unique_rows + duplicates))
    assert deduped_df.columns == documents(spark, []).columns
    assert_rows_equal(deduped_df, documents(spark, unique_rows))


def test_document_text_is_shuffled_once(spark):
    rows = [(1, "one text"), (2, "quite another text")]
    deduped_df = drop_near_duplicates(documents(spark, rows * 2))
    assert (
        len(
            re.findall(
                r"\) Exchange\nInput \[\d\]: \[doc#\d+, ", get_physical_plan(deduped_df)
            )
        )
        == 1
    )
    assert_rows_equal(deduped_df, documents(spark, rows))
