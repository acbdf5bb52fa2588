"""Test shard balance, slot numbering and row movement when the layout changes."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from itertools import pairwise
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, edge_case_documents, read_rows
from tests.support.compare import assert_rows_equal
from tillhouse.llm.queries import hash_tree_shards
from tillhouse.llm.sharding import (
    ShardPlacement,
    assign_shards,
    regular_layout,
    shard_of,
    write_shards,
)

NUM_KEYS = 20_000


def get_shard_assignments(
    spark, *layouts: list[ShardPlacement]
) -> list[tuple[int, ...]]:
    columns = [
        shard_of(F.col("id"), layout).alias(str(n)) for n, layout in enumerate(layouts)
    ]
    return list(zip(*spark.range(NUM_KEYS).select(*columns).collect(), strict=True))


def test_query_returns_metadata_and_shard_for_every_document(
    spark, corpus_dir, built_ins_only
):
    actual = hash_tree_shards(spark, corpus_dir).collect()
    texts = [(doc_id, (text or "").encode()) for doc_id, text in read_rows(corpus_dir)]
    assert_rows_equal(
        [row[:4] for row in actual],
        [(n, len(t) + 1, crc32(t), "key") for n, t in texts],
    )
    for shard in range(8):
        slots = sorted(row.slot for row in actual if row.shard == shard)
        assert slots == list(range(len(slots)))
    assert all(
        0 <= row.shard < 8 and row.grown_shard in (row.shard, 8) for row in actual
    )
    assert len({(row.doc_id, row.shard) for row in actual}) == len(
        {row.doc_id for row in actual}
    )


def test_adding_a_shard_preserves_balance_and_moves_rows_only_to_new_shard(spark):
    assignments = get_shard_assignments(spark, *map(regular_layout, range(1, 13)))
    for num_shards, (before, after) in enumerate(pairwise(assignments), start=1):
        assert all(
            new in (old, num_shards) for old, new in zip(before, after, strict=True)
        )
        expected_counts = dict.fromkeys(
            range(num_shards + 1), NUM_KEYS / (num_shards + 1)
        )
        assert Counter(after) == pytest.approx(expected_counts, rel=0.1)


def test_increasing_shard_weight_moves_rows_only_to_its_region_and_rack(spark):
    layout = regular_layout(12)
    before, after = get_shard_assignments(
        spark, layout, [replace(layout[0], weight=3.0), *layout[1:]]
    )
    expected_counts = {
        shard: NUM_KEYS / 14 * (1 if shard else 3) for shard in range(12)
    }
    assert Counter(after) == pytest.approx(expected_counts, rel=0.1)
    for old, new in {
        move for move in zip(before, after, strict=True) if move[0] != move[1]
    }:
        assert new < (4 if old >= 4 else 2 if old >= 2 else 1)


def test_written_shards_preserve_rows_and_columns_regardless_of_partitioning(
    spark, tmp_path
):
    docs = documents(spark, edge_case_documents())
    stale_df = docs.withColumn("shard", F.lit("stale"))
    sharded_df = assign_shards(stale_df, regular_layout(3), mixed_by=["text"])
    write_shards(sharded_df, str(tmp_path / "shards"))
    expected_df = assign_shards(docs.coalesce(1), regular_layout(3), mixed_by=["text"])
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "shards")).select(expected_df.columns),
        expected_df,
    )
    assert_rows_equal(expected_df.drop("shard", "slot"), docs)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_hot_key_gets_contiguous_slots_across_tasks(spark, configure, broadcast_limit):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    skewed_df = spark.range(6000).select(
        F.when(F.col("id") % 3 == 0, F.col("id")).alias("doc_id")
    )
    sharded_df = assign_shards(skewed_df, regular_layout(3), part_size=100)
    actual = sharded_df.withColumn("task", F.spark_partition_id()).collect()
    for shard in range(3):
        slots = sorted(row.slot for row in actual if row.shard == shard)
        assert slots == list(range(len(slots)))
    hot_slots = [row.slot for row in actual if row.doc_id is None]
    assert (
        len(actual) == 6000
        and max(hot_slots) - min(hot_slots) + 1 == len(hot_slots) == 4000
    )
    assert max(Counter(row.task for row in actual).values()) < 2000


@pytest.mark.parametrize(
    "layout",
    [
        [],
        [ShardPlacement("a", "b", 0, weight=0)],
        [ShardPlacement("a", "b", 0), ShardPlacement("a", "c", 0)],
    ],
)
def test_rejects_invalid_layouts(spark, layout):
    with pytest.raises(ValueError):
        shard_of(F.lit(1), layout)
