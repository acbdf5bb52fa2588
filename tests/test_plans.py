"""Tests for the physical plan properties that the jobs need to scale on a cluster."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.support import cafe
from tests.support.compare import (
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
)
from tests.support.rows import create_df, write_tables
from tillhouse.directory import all_queries
from tillhouse.expected import expected_sql
from tillhouse.marts.facts import order_fact
from tillhouse.marts.states import current_orders
from tillhouse.operators.joins import lookup
from tillhouse.plans.live import load_live_relations
from tillhouse.plans.relations import SALES

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# AQE skewed partition thresholds, scaled down to the size of the test data.
LOW_SKEW_THRESHOLDS = {
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


def columns_read(df) -> set[str]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", get_physical_plan(df))
    return {column for schema in schemas for column in re.findall(r"(\w+):", schema)}


def shuffled_columns(df) -> list[str]:
    """Return the input columns of each shuffle in the physical plan."""
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", get_physical_plan(df))


def test_lookup_respects_session_broadcast_threshold(spark, configure):
    df = spark.range(10**9)
    small_df = spark.range(100)
    large_df = spark.range(1000)
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    assert "BroadcastHashJoin" in get_physical_plan(lookup(df, small_df, "id"))
    assert "Broadcast" not in get_physical_plan(lookup(df, large_df, "id"))


def test_lookup_splits_skewed_key_across_partitions(spark, configure):
    configure(NO_BROADCAST | LOW_SKEW_THRESHOLDS)
    num_rows = 60_000
    skewed_df = spark.range(0, num_rows, 1, 16).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "uuid() AS text"
    )
    lookup_df = spark.range(num_rows).groupBy(F.col("id").alias("key")).count()
    joined_pdf = (
        lookup(skewed_df, lookup_df, "key")
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert len(joined_pdf) == num_rows
    assert joined_pdf["task"].value_counts().max() < num_rows / 20


def test_order_fact_shuffles_materialized_item_fact_once(spark, small_dir):
    mart = load_live_relations(spark, small_dir, reused=["fct_order_items"])
    orders_df = order_fact(mart["fct_order_items"], mart["stg_orders"])
    assert sum("customer_sk" in columns for columns in shuffled_columns(orders_df)) == 1


def test_build_does_not_shuffle_orders_by_customer(spark, tmp_path, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "16k"})
    order_customers = {"o2": "stranger", "o3": None}
    extra_rows = {
        "raw_customers": [{"id": f"guest {i}"} for i in range(20_000)],
        "raw_orders": [
            cafe.order(id=order, customer=customer)
            for order, customer in order_customers.items()
        ],
        "raw_items": [
            cafe.item(f"of {order}", "tea", order_id=order) for order in order_customers
        ],
    }
    data_dir = write_tables(tmp_path, **cafe.tables(**extra_rows))
    mart = load_live_relations(spark, data_dir)
    fact = SALES["fct_order_items"]
    fact_df = fact.to_publish(*(mart[upstream] for upstream in fact.inputs))
    assert "partitioning(customer_id" not in get_physical_plan(fact_df)
    assert_matches_sql(fact_df, data_dir, expected_sql("fct_order_items"))


def test_report_prunes_unused_tables_and_columns(spark, small_dir):
    report_df = all_queries()["top_products_by_store"](spark, small_dir)
    assert not any("raw_customers" in file for file in report_df.inputFiles())
    assert "sku" in columns_read(report_df)
    assert not columns_read(report_df) & {"description", "subtotal", "customer"}


def test_cost_per_query_does_not_read_query_text(spark, small_dir):
    scanned_columns = columns_read(
        load_live_relations(spark, small_dir)["cost_per_query"]
    )
    assert "end_time" in scanned_columns and not scanned_columns & {
        "query_text",
        "query_tag",
    }


def test_order_versions_are_partially_deduplicated_before_shuffle(spark, small_dir):
    plan = get_physical_plan(
        current_orders(load_live_relations(spark, small_dir)["raw_orders"])
    )
    assert re.search(r"WindowGroupLimit\n.*\nArguments: .*Partial", plan)


def test_upserted_table_is_not_shuffled_on_read_or_key_lookup(spark, store, configure):
    configure(NO_BROADCAST)
    for rows in ([("a", 1), ("b", 1)], [("b", 2)], [("c", 3)]):
        with store.run() as run:
            run.upsert(
                "table", create_df(spark, "key string, value int", rows), ["key"]
            )
    assert shuffled_columns(store["table"]) == []

    configure({"spark.sql.shuffle.partitions": "31"})
    matched_df = store.current().matching(
        "table", create_df(spark, "key string", zip("bz"))
    )
    assert shuffled_columns(matched_df) and not any(
        "value" in columns for columns in shuffled_columns(matched_df)
    )
    assert_rows_equal(matched_df, [("b", 2)])


@pytest.mark.parametrize(
    "name", ["metric_orders_with_items", "dq_primary_keys", "dq_orphan_keys"]
)
def test_reports_on_both_facts_join_items_and_orders_once(spark, small_dir, name):
    report_df = all_queries()[name](spark, small_dir)
    assert not any("raw_products" in file for file in report_df.inputFiles())
    materialized_dirs = {
        file.rpartition("/")[0] for file in report_df.inputFiles() if "/step-" in file
    }
    assert len(materialized_dirs) == 1


def test_items_are_preaggregated_before_shuffle_by_customer(
    spark, small_dir, configure
):
    configure(NO_BROADCAST)
    plan = get_physical_plan(all_queries()["metric_items_star"](spark, small_dir))
    exchange_pattern = (
        r"\((\d+)\) Exchange\nInput .*sum:.*\n.*partitioning\(key:dim_customers#\d+, 8"
    )
    exchange_ids = re.findall(exchange_pattern, plan)
    assert exchange_ids and all(
        f"({int(node_id) - 1}) HashAggregate" in plan for node_id in exchange_ids
    )
