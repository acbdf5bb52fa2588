"""Test that different texts sharing an ID stay distinct, even when their 32-bit hashes collide."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents
from tests.support.compare import assert_rows_equal
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.substrings import remove_duplicate_substrings


@pytest.fixture(scope="module")
def lookalikes(spark) -> list[str]:
    """Return two synthetic words with the same 32-bit hash.

    A few hundred thousand candidates are enough to produce several collisions.
    """
    word = F.translate(F.md5(F.col("id").cast("string")), "0123456789", "ghijklmnop")
    words_df = spark.range(400_000).select(word.alias("word"))
    buckets_df = words_df.groupBy(F.hash("word")).agg(
        F.sort_array(F.collect_list("word")).alias("words")
    )
    return buckets_df.filter(F.size("words") == 2).agg(F.min("words")).first()[0]


def test_near_dedup_keeps_both_texts_on_hash_collision(spark, lookalikes):
    deduped_df = drop_near_duplicates(
        documents(spark, [(None, text) for text in lookalikes])
    )
    assert_rows_equal(deduped_df.select("text"), [(text,) for text in lookalikes])


def test_substring_dedup_removes_only_duplicate_text_on_hash_collision(
    spark, lookalikes
):
    duplicate, unique = lookalikes
    docs = documents(spark, [(1, duplicate), (2, duplicate), (2, unique)])
    deduped_df = remove_duplicate_substrings(docs, window_words=1, passes=1)
    assert_rows_equal(
        deduped_df.select("doc_id", "text"), [(1, ""), (2, ""), (2, unique)]
    )
