"""Test that bucketing large fact tables by order limits a build to one shuffle of the items."""

from __future__ import annotations

import re
from collections import defaultdict
from pathlib import Path
from random import Random
from threading import Lock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_matches_sql, get_physical_plan
from tillhouse.directory import all_queries
from tillhouse.expected import expected_sql
from tillhouse.plans import warehouse
from tillhouse.plans.build import build
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.tables import Sources


@pytest.fixture
def item_shuffles(monkeypatch, configure) -> dict[str, list[int]]:
    """Count item shuffles per fact table write, with the bucket size lowered for small data."""
    shuffle_counts = defaultdict(list)
    original_publish = Warehouse.publish
    explain_lock = Lock()

    def publish_spy(target, relation, df, *args):
        if relation.by_month_of:
            with explain_lock:
                exchange_inputs = re.findall(
                    r"\) Exchange\nInput \[\d+\]: (.*)", get_physical_plan(df)
                )
            item_exchanges = [
                columns
                for columns in exchange_inputs
                if re.search("item_id|item_count", columns)
            ]
            shuffle_counts[relation.name].append(len(item_exchanges))
        original_publish(target, relation, df, *args)

    monkeypatch.setattr(Warehouse, "publish", publish_spy)
    monkeypatch.setattr(warehouse, "BUCKET_BYTES", 4096, raising=False)
    configure({"spark.sql.adaptive.coalescePartitions.initialPartitionNum": "101"})
    return shuffle_counts


@pytest.fixture
def wordy_dir(awkward_dir, tmp_path, monkeypatch, configure) -> str:
    """Edge-case tables with synthetic descriptions that make products too large to broadcast."""
    for table_path in Path(awkward_dir).iterdir():
        if table_path.stem != "raw_products":
            (tmp_path / table_path.name).symlink_to(table_path)
    products, rng = pq.read_table(f"{awkward_dir}/raw_products.parquet"), Random(1)
    descriptions = pa.array(
        rng.randbytes(300_000 // len(products)).hex() for _ in products["sku"]
    )
    products = products.set_column(
        products.column_names.index("description"), "description", descriptions
    )
    pq.write_table(products, tmp_path / "raw_products.parquet")
    monkeypatch.setattr("tillhouse.marts.facts._PRODUCT_BYTES", 100_000)
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    return str(tmp_path)


def test_wide_product_dimension_does_not_reshuffle_items(
    spark, wordy_dir, item_shuffles
):
    target = Warehouse.sandbox(spark)
    build(Sources(spark, wordy_dir), target, select=("dim_products", "fct_order_items"))
    assert item_shuffles == {"fct_order_items": [1]}
    assert_matches_sql(
        target["fct_order_items"], wordy_dir, expected_sql("fct_order_items")
    )


def test_column_catalog_with_wide_products_shuffles_items_once(
    spark, wordy_dir, item_shuffles
):
    catalog_df = all_queries()["column_catalog"](spark, wordy_dir)
    assert item_shuffles == {"fct_order_items": [1], "fct_orders": [0]}
    key_stats_df = catalog_df.filter(
        "relation = 'fct_order_items' AND column_name = 'product_sk'"
    )
    count_exprs = "count(*) AS row_count, count(*) - count(product_sk) AS null_count"
    count_sql = f"SELECT {count_exprs} FROM ({expected_sql('fct_order_items')})"
    assert_matches_sql(
        key_stats_df.select("row_count", "null_count"), wordy_dir, count_sql
    )
