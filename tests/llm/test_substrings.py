"""Test substring deduplication against a brute-force n-gram count."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256
from random import Random

import pyarrow as pa
import pytest

from tests.llm.corpus import documents, random_text, read_rows, split_words
from tests.support.compare import assert_rows_equal
from tillhouse.llm.documents import doc_key
from tillhouse.llm.queries import substring_dedup
from tillhouse.llm.substrings import (
    _match_blocks,
    _bucket_ngrams,
    remove_duplicate_substrings,
)


def brute_force_substring_dedup(rows: list[tuple], size: int) -> list[tuple]:
    def get_ngrams(words: list[str]) -> list[tuple]:
        return [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]

    tokenized_docs = [(doc_id, split_words(text)) for doc_id, text in rows]
    ngram_counts = Counter(
        ngram for _, words in tokenized_docs for ngram in get_ngrams(words)
    )
    results = []
    for doc_id, words in tokenized_docs:
        duplicate_starts = [
            i for i, ngram in enumerate(get_ngrams(words)) if ngram_counts[ngram] > 1
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(size)
        }
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        results.append((doc_id, len(words), len(removed_positions), deduped_text))
    return results


def assert_matches_brute_force(
    spark, rows: list[tuple], size: int, passes: int
) -> None:
    actual = remove_duplicate_substrings(documents(spark, rows), size, passes).collect()
    normalized = [
        (r.doc_id, r.n_words, r.n_removed, " ".join(split_words(r.text)))
        for r in actual
    ]
    assert_rows_equal(normalized, brute_force_substring_dedup(rows, size))
    assert all(
        sum(end - start for start, end in r.repeats) == r.n_removed for r in actual
    )


def test_query_matches_brute_force(spark, corpus_dir):
    expected = brute_force_substring_dedup(read_rows(corpus_dir), 35)
    expected_hashed = [
        (*fields, sha256(text.encode()).hexdigest()) for *fields, text in expected
    ]
    assert_rows_equal(substring_dedup(spark, corpus_dir), expected_hashed)


def test_detects_min_length_duplicates_at_every_alignment_and_ignores_shorter_ones(
    spark,
):
    rng, texts = Random(6), []
    for length in (34, 35):
        for first_offset in range(19):
            for second_offset in range(19):
                passage = random_text(rng, length)
                for offset in (first_offset, second_offset):
                    texts.append(
                        f"{random_text(rng, offset)} {passage} {random_text(rng, offset % 3)}"
                    )
    assert_matches_brute_force(spark, list(enumerate(texts)), 35, passes=2)


@pytest.mark.parametrize("size", [1, 8, 9])
def test_removes_overlapping_duplicates_within_and_across_documents(spark, size):
    rng = Random(size)
    rows = [
        (n % 50, " ".join(rng.choices("abé", k=rng.randint(0, 60)))) for n in range(60)
    ]
    assert_matches_brute_force(
        spark, [*rows, (None, "z " * (size + 1)), (99, "y " * size)], size, 1
    )


def test_preserves_whitespace_and_reports_maximal_duplicate_spans(spark):
    rows = [(1, "Title\n\na b c d\te  end\n"), (2, "a b c d e")]
    actual = sorted(
        remove_duplicate_substrings(documents(spark, rows), 3, passes=1).collect()
    )
    assert [(r.text, r.repeats) for r in actual] == [
        ("Title\n\n  end\n", [(1, 6)]),
        ("", [(0, 5)]),
    ]


def test_probes_are_bucketed_into_few_rows_and_match_blocks_across_batches(spark):
    passage = random_text(Random(21), 1800)
    docs_df = documents(spark, [(None, passage), (7, f"shifted {passage}")])
    batches = docs_df.select(doc_key(), "text").toArrow().combine_chunks().to_batches()
    bucketed = pa.Table.from_batches(
        _bucket_ngrams(batches, size=18, part=0, parts=1, buckets=4)
    )
    assert len(bucketed) == 8

    matches = pa.Table.from_batches(
        _match_blocks(bucketed.sort_by("probing").to_batches(max_chunksize=3))
    )
    hits = [(hit["doc_id"], hit["position"]) for hit in matches.to_pylist()]
    block_starts = [*range(0, 1783, 18), *range(17, 1783, 18)]
    assert_rows_equal(
        hits, [hit for n in block_starts for hit in ((None, n), (7, n + 1))]
    )
