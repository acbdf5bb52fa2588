"""Tests that the partition count scales with input size while task size stays bounded."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.support.compare import get_physical_plan
from tillhouse.directory import all_queries
from tillhouse.session import input_sizes, tune_shuffle_partitions
from tillhouse.sources import tables


@pytest.mark.parametrize(
    "name",
    [
        "metric_request",
        "dq_primary_keys",
        "product_pairs",
        "item_cost_at_order_time",
        "metric_orders_by_customer",
        "metric_items_star",
        "top_products_by_store",
        "basket_mix",
        "metric_orders_with_items",
    ],
)
def test_shuffle_partitions_scale_with_input_size(spark, small_dir, monkeypatch, name):
    session = spark.newSession()
    (input_bytes,) = input_sizes(tables.Sources(session, small_dir)["raw_items"])
    monkeypatch.setattr(tables, "PARTITION_BYTES", input_bytes // 20)
    plan = get_physical_plan(all_queries()[name](session, small_dir))
    partition_counts = re.findall(r"hashpartitioning\(.*, (\d+)\), ", plan)
    assert partition_counts and min(map(int, partition_counts)) >= 20


def test_skewed_join_key_is_split_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(0, 400_000, 1, 16).selectExpr(
        "if(id % 20 = 0, id, 0) AS key", "sha2(string(id), 512) AS text"
    )
    tune_shuffle_partitions(skewed_df, tables.PARTITION_BYTES)
    joined_df = skewed_df.join(session.range(400_000).toDF("key"), "key")
    sizes_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.sum(F.length("text")).alias("size")
    )
    assert max(row.size for row in sizes_df.collect()) < 32 << 20


def test_tuning_preserves_explicit_max_partition_bytes(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1g")
    tune_shuffle_partitions(session.range(10), 1 << 20)
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "1g"
    assert session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "16m"
