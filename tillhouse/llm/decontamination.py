"""Detect benchmark items in documents to keep test data from leaking into the training set.

Each text is scanned with item-sized sliding windows. A Hamming index returns every item whose
SimHash is within the radius of a window's, and these candidates are verified by exact weighted
Jaccard similarity over shingles. The benchmark is broadcast one size-bounded block at a time, so
the corpus is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import doc_id, text
from tillhouse.llm.item_index import ItemIndex, normalise_words
from tillhouse.llm.steps import make_text_udf, materialise

_MATCHES_SCHEMA = (
    "array<struct<item_id: long, similarity: double, start: long, end: long>>"
)
_MATCH_ARROW_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "similarity": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
# Estimated index memory per item and per byte of item text, at the default radius.
_INDEX_BYTES_PER_ITEM = 5000
_INDEX_BYTES_PER_BYTE = 16


@dataclass(frozen=True)
class MatchCriteria:
    """Criteria for matching a text window to a benchmark item.

    At the default radius, recall is about 99.5% for windows at the default similarity threshold and
    100% for exact copies. ``block_bytes`` is the size of the index held by each task; a larger
    benchmark requires more passes over the corpus but produces the same result.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    max_distance: int = 17
    block_bytes: int = 128 << 20


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Return each ``doc_id`` with a ``contaminated`` flag and its benchmark ``matches``.

    ``benchmark`` has the columns ``item_id`` and ``text``. Each match holds the item id, similarity
    and half-open word range of the best window, with ties broken by earliest position. Case,
    whitespace and punctuation are ignored. Items shorter than a shingle must appear in full, items
    without words never match, and duplicate items are reported once.
    """
    matched = _with_matches(docs, doc_id(), benchmark, criteria)
    return matched.select(
        "doc_id", (F.size("matches") > 0).alias("contaminated"), "matches"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag."""
    matched = _with_matches(docs, F.struct("*").alias("row"), benchmark, criteria)
    return matched.filter(F.size("matches") == 0).select("row.*")


def _with_matches(
    docs: DataFrame,
    passthrough_col: Column,
    benchmark: DataFrame,
    criteria: MatchCriteria,
) -> DataFrame:
    spark = docs.sparkSession
    df = docs.select(
        passthrough_col, text(), F.array().cast(_MATCHES_SCHEMA).alias("matches")
    )
    for block_idx, items in enumerate(_blocks(benchmark, criteria.block_bytes)):
        # Materialise the previous pass so that a task holds only one block's indexes at a time.
        df = materialise(df) if block_idx else df
        indexes = spark.sparkContext.broadcast(_build_indexes(items, criteria))
        search_udf = make_text_udf(
            spark, partial(_search_indexes, indexes=indexes), _MATCHES_SCHEMA
        )
        block_matches = search_udf(F.make_valid_utf8("text"))
        df = df.withColumn("matches", F.sort_array(F.concat("matches", block_matches)))
    return df


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Deduplicate the items and hash-partition them into blocks based on estimated index size."""
    valid_text = F.make_valid_utf8(text()).alias("text")
    items = benchmark.select(F.col("item_id").cast("long"), valid_text).distinct()
    text_bytes = F.octet_length("text").cast("long")
    index_bytes = F.sum(_INDEX_BYTES_PER_ITEM + _INDEX_BYTES_PER_BYTE * text_bytes)
    num_blocks = -(-(items.agg(index_bytes).first()[0] or 0) // block_bytes)
    for block_idx in range(num_blocks):
        yield items.filter(
            F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block_idx
        ).toArrow()


def _build_indexes(items: pa.Table, criteria: MatchCriteria) -> list[ItemIndex]:
    """Build one index for items at least a shingle long, and one per shorter non-zero word count."""
    word_counts = normalise_words(items["text"].combine_chunks()).counts
    shingle_sizes = np.minimum(word_counts, criteria.shingle_words)
    thresholds = criteria.max_distance, criteria.min_similarity
    return [
        ItemIndex(items.filter(shingle_sizes == n), n, *thresholds)
        for n in set(shingle_sizes.tolist()) - {0}
    ]


def _search_indexes(texts: pa.Array, indexes: Broadcast[list[ItemIndex]]) -> pa.Array:
    words = normalise_words(texts)
    matches = [[] for _ in range(len(texts))]
    for index in indexes.value:
        for text_idx, match in index.search(words):
            matches[text_idx].append(match)
    return pa.array(matches, pa.list_(_MATCH_ARROW_TYPE))
