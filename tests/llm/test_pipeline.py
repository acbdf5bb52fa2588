"""Test that each pipeline stage filters the expected content and handles edge-case rows."""

from __future__ import annotations

from pathlib import Path
from random import Random
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    edge_case_documents,
    random_text,
    read_rows,
    write_documents,
)
from tillhouse.llm.corpus import read_table
from tillhouse.llm.steps import materialise


def test_each_stage_removes_expected_content(spark, tmp_path):
    rng = Random(14)
    item = random_text(rng, 40)
    footer = random_text(rng, 12)
    words = random_text(rng, 4000).split()
    texts = dict(enumerate(f"{random_text(rng, 100)}\n{footer}" for _ in range(40)))
    texts |= {
        50: " ".join(words),
        60: "too short",
        61: random_text(rng, 99).replace(" ", "$$$ "),
    }
    # Swapping the halves of document 50 gives a large edit distance but nearly identical shingles.
    texts[70] = apply_random_edits(
        rng, " ".join(words[2000:]) + "\n" + " ".join(words[:2000])
    )
    texts[80] = f"{random_text(rng, 50)} {item}"
    data_dir = write_documents(tmp_path, texts.items(), [item])

    docs, dropped_ids = read_table(spark, data_dir, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialise(stage(spark, docs, data_dir))
        assert result_df.dtypes == docs.dtypes
        dropped_ids[name] = {
            row.doc_id for row in docs.join(result_df, "doc_id", "left_anti").collect()
        }
        docs = result_df
    assert list(dropped_ids.values()) == [{60, 61}, set(), {70}, {80}]
    assert [row.doc_id for row in docs.collect() if footer in row.text] == [0]
    assert all(row.n_chars == len(row.text) for row in docs.collect())


def test_full_pipeline_packs_most_documents_without_duplicates(spark, corpus_dir):
    input_ids = {doc_id for doc_id, _ in read_rows(corpus_dir) if (doc_id or 0) > 0}
    first_chunks = (
        corpus_pipeline.run(spark, corpus_dir)
        .filter("piece = 0 AND doc_id > 0")
        .collect()
    )
    packed_ids = {chunk.doc_id for chunk in first_chunks}
    assert packed_ids <= input_ids and len(first_chunks) == len(
        packed_ids
    ) >= 0.6 * len(input_ids)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_cases_and_column_name_collisions(spark, small_dir, name):
    docs = documents(spark, edge_case_documents())
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, small_dir)
    assert name == "packing" or result_df.dtypes == docs.dtypes
    assert {None, -6, -7} <= {row.doc_id for row in result_df.collect()}


def test_materialised_text_is_compressed_on_disk(spark):
    rng = Random(20)
    rows = [(doc_id, random_text(rng, 1000)) for doc_id in range(200)]
    files = materialise(documents(spark, rows)).inputFiles()
    bytes_on_disk = sum(Path(urlparse(file).path).stat().st_size for file in files)
    assert bytes_on_disk < 0.75 * sum(len(text) for _, text in rows)
