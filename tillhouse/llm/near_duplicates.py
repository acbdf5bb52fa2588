"""Near-duplicate document detection using SimHash fingerprints and covering LSH."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillhouse.llm.components import connected_components, with_root
from tillhouse.llm.covering import find_hamming_edges
from tillhouse.llm.documents import doc_key, text, with_findings
from tillhouse.llm.steps import make_text_udf, materialise
from tillhouse.llm.words import (
    Words,
    lengths_to_offsets,
    not_space,
    concat_ranges,
    simhashes,
)
from tillhouse.operators.joins import lookup

SHINGLE_SEED = 42


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` (a 64-bit long) and ``component_id``.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than a shingle forms a
    single shingle; null or empty text has fingerprint zero and is matched like any other.
    Fingerprints are connected if their Hamming distance is at most ``max_distance``. The component
    id is the smallest id in the connected component, and is null only if all its ids are null.
    """
    members = materialise(_assign_groups(docs, shingle_words, max_distance))
    component_ids = members.groupBy("root").agg(
        F.min("doc.doc_id").alias("component_id")
    )
    return lookup(members, component_ids, "root").select(
        "doc.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, choosing the smallest id with nulls last."""
    canonical_key = F.min_by("doc", F.struct(F.isnull("doc.doc_id"), "doc")).alias(
        "doc"
    )
    canonical_keys = (
        _assign_groups(docs, shingle_words, max_distance)
        .groupBy("root")
        .agg(canonical_key)
    )
    canonical_keys = materialise(canonical_keys.select("doc"))
    canonical_docs = with_findings(docs, canonical_keys, "left_semi")
    # The join casts the key to its stored type. Use the same cast to avoid reshuffling the text.
    canonical_docs = canonical_docs.withColumn(
        "doc", F.col("doc").cast(canonical_keys.schema["doc"].dataType)
    )
    return canonical_docs.dropDuplicates(["doc"]).select("row.*")


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each document's key, fingerprint and ``root`` (its group's smallest fingerprint)."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    fingerprint_udf = make_text_udf(
        docs.sparkSession, partial(_fingerprints, size=shingle_words), "long"
    )
    fingerprints = materialise(
        docs.select(doc_key(), fingerprint_udf(text()).alias("fingerprint"))
    )
    edges = find_hamming_edges(
        materialise(fingerprints.select("fingerprint").distinct()), max_distance
    )
    return with_root(fingerprints, "fingerprint", connected_components(edges))


def _fingerprints(texts: pa.Array, size: int) -> pa.Array:
    words = Words.of(texts)
    # Normalise to one space after each word so that every shingle is a contiguous byte slice.
    keep_mask = not_space(words.data)
    spaced_bytes = np.where(keep_mask, words.data, np.uint8(ord(" ")))
    keep_mask[words.ends] = True
    normalised = spaced_bytes[keep_mask].tobytes().lower()
    offsets = lengths_to_offsets(words.ends - words.starts + 1)

    shingle_counts = np.maximum(words.window_counts(size), words.counts > 0)
    start_words = concat_ranges(words.bounds[:-1], shingle_counts)
    end_words = np.minimum(
        start_words + size, np.repeat(words.bounds[1:], shingle_counts)
    )
    shingles = zip(
        offsets[start_words].tolist(), (offsets[end_words] - 1).tolist(), strict=True
    )
    hashes = np.fromiter(
        (
            xxh64_intdigest(normalised[start:end], SHINGLE_SEED)
            for start, end in shingles
        ),
        np.uint64,
    )
    bounds = lengths_to_offsets(shingle_counts)
    return pa.array(
        simhashes(hashes, np.ones_like(start_words), bounds[:-1], bounds[1:]).view(
            np.int64
        )
    )
