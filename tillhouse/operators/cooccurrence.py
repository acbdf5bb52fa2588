"""Exact co-occurrence counts for frequent item pairs.

A basket of n items yields n*n/2 pairs, so candidates are pruned before pairs are generated:

* An item in fewer than ``min_baskets`` baskets cannot be in a frequent pair and is dropped first.
* A frequent pair always shares a basket that is not among the ``min_baskets - 1`` largest of either
  item (the prefix filter of Chaudhuri, Ganti and Kaushik, 2006). Each item's largest baskets are
  therefore deferred and only probed for candidates generated elsewhere, so a single very large
  basket generates no pairs.
* The remainder of a large basket is split into bounded-size tiles, distributed across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import lookup
from tillhouse.scratch import materialize

BLOCK_SIZE = 512


def frequent_pairs(
    basket_items: DataFrame, min_baskets: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return basket counts for pairs ``item_a`` < ``item_b`` that share at least ``min_baskets``.

    ``basket_items`` must have one row per ``basket`` and ``item``. A basket is considered large
    when it has more than ``block_size`` frequent items.
    """
    frequent_items = (
        basket_items.groupBy("item").count().filter(F.col("count") >= min_baskets)
    )
    filtered_items = lookup(basket_items, frequent_items, "item", "left_semi")
    basket_sizes = filtered_items.groupBy("basket").agg(F.count("*").alias("size"))
    large_baskets = materialize(basket_sizes.filter(F.col("size") > block_size))
    items_with_size = lookup(filtered_items, large_baskets, "basket")
    if large_baskets.isEmpty():
        counts = _count_pairs_by_tile(items_with_size, block_size)
    else:
        item_window = Window.partitionBy("item").orderBy(F.desc("size"), "basket")
        large_basket_items = materialize(
            items_with_size.filter(F.col("size").isNotNull())
        )
        deferred = (
            large_basket_items.withColumn("place", F.row_number().over(item_window))
            .filter(F.col("place") < min_baskets)
            .select("basket", "item")
        )
        prefix_items = lookup(
            items_with_size, deferred, ["basket", "item"], "left_anti"
        )
        counts = _add_deferred_counts(
            materialize(_count_pairs_by_tile(prefix_items, block_size)),
            deferred,
            large_basket_items,
        )
    return counts.filter(F.col("baskets") >= min_baskets)


def _count_pairs_by_tile(basket_items: DataFrame, block_size: int) -> DataFrame:
    """Count pairs by self-joining each tile (two blocks of a basket). Small baskets are one tile."""
    num_blocks = F.coalesce(F.ceil(F.col("size") / block_size), F.lit(1))
    block = F.col("block")
    other_block = F.col("other")
    tiled = (
        basket_items.withColumn("block", F.pmod(F.xxhash64("item"), num_blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .withColumn(
            "tile",
            F.least(block, other_block) * num_blocks + F.greatest(block, other_block),
        )
        .select(
            "basket",
            "tile",
            "item",
            F.signum(block - other_block).cast("byte").alias("side"),
        )
    )
    left = tiled.toDF("basket", "tile", "item_a", "side_a")
    right = tiled.toDF("basket", "tile", "item_b", "side_b")
    return (
        left.join(right, ["basket", "tile"])
        .filter(
            (F.col("item_a") < F.col("item_b")) & (F.col("side_a") == -F.col("side_b"))
        )
        .groupBy("item_a", "item_b")
        .agg(F.count("*").alias("baskets"))
    )


def _add_deferred_counts(
    pairs: DataFrame, deferred: DataFrame, large_basket_items: DataFrame
) -> DataFrame:
    """Add to each pair's count the shared baskets in which either item was deferred."""
    probes = union_by_name(
        pairs.join(deferred.withColumnRenamed("item", join_key), join_key).select(
            "item_a", "item_b", "basket", F.col(probe_col).alias("item")
        )
        for join_key, probe_col in (("item_a", "item_b"), ("item_b", "item_a"))
    )
    shared_baskets = (
        probes.join(large_basket_items, ["basket", "item"], "left_semi")
        .drop("item")
        .distinct()
    )
    return (
        union_by_name([pairs, shared_baskets.withColumn("baskets", F.lit(1))])
        .groupBy("item_a", "item_b")
        .agg(F.sum("baskets").alias("baskets"))
    )
