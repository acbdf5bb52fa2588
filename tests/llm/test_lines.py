"""Test line deduplication against a brute-force pairwise comparison."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random
from string import ascii_lowercase

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.corpus import documents, random_text, find_component_roots
from tests.support.compare import assert_rows_equal, get_physical_plan
from tests.support.rows import create_df
from tillhouse.llm import steps
from tillhouse.llm.line_segments import find_candidate_pairs


def normalise_line(line: str) -> str | None:
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", regex.sub("[0-9]+", "0", line.lower()))
    return " ".join(words) if regex.search(r"\p{L}", line) else None


def fingerprint(line: str) -> int:
    hashes = np.array(
        [xxh64_intdigest(word.encode(), 42) for word in set(line.split())], "<u8"
    )
    bit_counts = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes())


def edit_distance(left: str, right: str) -> int:
    right_chars = np.array(list(right))
    offsets = np.arange(len(right) + 1)
    row = offsets
    for i, char in enumerate(left, start=1):
        row = np.append(i, np.minimum(row[1:] + 1, row[:-1] + (right_chars != char)))
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def is_similar(left: str, right: str) -> bool:
    return 10 * edit_distance(left, right) <= max(len(left), len(right))


def similar_pairs(lines: set[str]) -> list[tuple[str, str]]:
    """Return all pairs of similar normalised lines.

    The length and trigram filters cause no false negatives, because an edit changes the length by
    at most one and affects at most three trigrams.
    """
    trigrams = {
        line: Counter(line[n : n + 3] for n in range(len(line) - 2)) for line in lines
    }
    return [
        (shorter, longer)
        for shorter, longer in combinations(sorted(lines, key=len), 2)
        if len(longer) - len(shorter) <= len(longer) // 10
        and (trigrams[longer] - trigrams[shorter]).total() <= 3 * (len(longer) // 10)
        and is_similar(shorter, longer)
    ]


def brute_force_line_dedup(rows: list[tuple]) -> list[tuple]:
    doc_lines = {row: (row[1] or "").split("\n") for row in rows}
    normalised = {
        normalise_line(line) for lines in doc_lines.values() for line in lines
    } - {None}
    roots = find_component_roots(normalised, similar_pairs(normalised))
    seen, results = set(), {}
    for row in sorted(doc_lines, key=lambda row: (row[0] is not None, row[0] or 0)):
        unique_lines = []
        for line in doc_lines[row]:
            root = roots.get(normalise_line(line))
            unique_lines += [line] * (root is None or root not in seen)
            seen.add(root)
        results[row] = (
            row[0],
            "\n".join(unique_lines),
            len(doc_lines[row]),
            len(doc_lines[row]) - len(unique_lines),
        )
    return [results[row] for row in rows]


@pytest.mark.parametrize("percent", [70, 90, 95])
def test_candidates_include_all_pairs_at_similarity_threshold(spark, percent):
    # Pair each synthetic line with a copy that has the maximum allowed number of edits.
    rng, texts = Random(percent), []
    for _ in range(1500):
        original = edited = random_text(rng, rng.randint(1, 40))
        edit_ops = rng.sample([("é", 0), ("é", 1), ("", 1)], rng.randint(1, 3))
        num_edits = len(original) * (100 - percent) // 100
        start = rng.choice([0, rng.randint(0, len(original) - num_edits)])
        end = rng.choice([len(original), rng.randint(start + num_edits, len(original))])
        for index in sorted(rng.sample(range(start, end), num_edits), reverse=True):
            inserted, num_deleted = rng.choice(edit_ops)
            edited = edited[:index] + inserted + edited[index + num_deleted :]
        texts += [original, edited] * (original != edited)
    lines_df = create_df(spark, "hash long, spelling string", enumerate(texts))
    line_key = F.struct(F.lit(0).alias("fingerprint"), "hash")
    lines_df = lines_df.select(
        line_key.alias("line"), line_key.alias("root"), "spelling"
    )
    pairs = find_candidate_pairs(lines_df, percent / 100, cell_segments=300).collect()
    actual = {frozenset((pair.line.hash, pair.other.hash)) for pair in pairs}
    assert actual >= {frozenset((n, n + 1)) for n in range(0, len(texts), 2)}


def make_unlinked_lines(spark, texts: list[str]):
    lines_df = create_df(spark, "hash long, spelling string", enumerate(texts))
    line_key = F.struct(F.lit(0).alias("fingerprint"), "hash")
    return lines_df.select(line_key.alias("line"), line_key.alias("root"), "spelling")


def test_lines_sharing_only_a_suffix_are_not_paired(spark):
    rng = Random(18)
    texts = [
        f"{''.join(rng.choices(ascii_lowercase, k=20))} read more" for _ in range(300)
    ]
    assert find_candidate_pairs(make_unlinked_lines(spark, texts), 0.9).count() == 0


def test_lines_sharing_only_a_prefix_are_not_paired(spark):
    rng = Random(21)
    prefix = "thank you for your message"
    texts = [
        f"{prefix} {''.join(rng.choices(ascii_lowercase, k=170))}" for _ in range(20)
    ]
    assert find_candidate_pairs(make_unlinked_lines(spark, texts), 0.9).count() == 0


def test_multi_pass_search_finds_all_pairs(spark):
    # Pair each synthetic line of random letters with a copy that has its first 10% removed.
    rng = Random(19)
    alphabet = f"{ascii_lowercase}éж語𐐨"
    lines = ["".join(rng.choices(alphabet, k=length)) for length in range(95, 125)]
    texts = [text for line in lines for text in (line, line[len(line) // 10 :])]
    pairs_df = find_candidate_pairs(
        make_unlinked_lines(spark, texts), 0.9, pass_characters=3000
    )
    assert len({file.rpartition("/")[0] for file in pairs_df.inputFiles()}) > 1
    actual = [(pair.line.hash, pair.other.hash) for pair in pairs_df.collect()]
    assert_rows_equal(actual, [(n, n + 1) for n in range(0, len(texts), 2)])


def test_processes_fewer_characters_per_pass_for_short_lines(spark):
    # Pair each synthetic line of random letters with a copy that has one character substituted.
    rng = Random(23)
    lengths = [length for length in (60, 100, 3000) for _ in range(3000 // length)]
    lines = ["".join(rng.choices(ascii_lowercase, k=length)) for length in lengths]
    texts = [text for line in lines for text in (line, f"0{line[1:]}")]
    pairs_df = find_candidate_pairs(
        make_unlinked_lines(spark, texts), 0.9, pass_characters=12_000
    )
    pass_dir = F.regexp_replace(F.input_file_name(), "[^/]*$", "")
    assert sorted(Counter(pairs_df.select(pass_dir).collect()).values()) == [31, 50]


def test_segment_probe_join_uses_spillable_sort_merge_join(spark, monkeypatch):
    plans = []
    original_materialize = steps.materialize

    def materialize_spy(df):
        plans.append(get_physical_plan(df))
        return original_materialize(df)

    monkeypatch.setattr(steps, "materialize", materialize_spy)
    line = random_text(Random(20), 12)
    assert (
        find_candidate_pairs(make_unlinked_lines(spark, [line, line[1:]]), 0.9).count()
        == 1
    )
    assert regex.findall(r"\) (\w+Join).*\nLeft keys .*long_key", plans[-1]) == [
        "SortMergeJoin"
    ]
    assert not regex.search(r"partitioning\(.*long_key", plans[-1])
