"""Assign rows to shards in a hierarchy of regions and racks, using only built-in Spark functions.

At each level, every child draws ``-log(u) / weight``, where ``u`` is a hash of the key and the
child's name. The lowest draw wins, as in CRUSH (Weil et al., 2006). Children are selected in
proportion to their weights, and their draws are independent. A weight change therefore only moves
rows into, out of or within the affected subtrees.

A placement can be vacant. It keeps its weight in the tree, and the rows it would have received fall
back to the next-best shard overall. Filling the vacancy only moves rows into the new shard.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import blake2b

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.steps import materialise
from tillhouse.operators.joins import lookup

# Slots are numbered within 2**12 hash ranges per shard, so that no task has to sort a whole shard.
RANGE_BITS = 12

# Within a shard, rows that share these columns get consecutive slots, numbered by a single task.
_RUN_KEY = ("range", "crowd", "part")


@dataclass(frozen=True)
class ShardPlacement:
    """A shard's location in the hierarchy and its relative weight."""

    region: str
    rack: str
    shard: int
    weight: float = 1.0
    vacant: bool = False


def regular_layout(
    shards: int, racks_per_region: int = 2, shards_per_rack: int = 2
) -> list[ShardPlacement]:
    """Build a layout of equal-weight shards numbered from 0, padding the last region with vacancies.

    For any shard count, adding a shard moves only the rows assigned to the new shard.
    """
    per_region = racks_per_region * shards_per_rack
    return [
        ShardPlacement(
            f"region-{n // per_region}",
            f"rack-{n // shards_per_rack}",
            n,
            vacant=n >= shards,
        )
        for n in range(math.ceil(shards / per_region) * per_region)
    ]


def shard_of(key: Column, layout: Sequence[ShardPlacement]) -> Column:
    """Return the shard for a key. Equal keys, including nulls, map to the same shard."""
    if all(placement.vacant for placement in layout) or any(
        placement.weight <= 0 for placement in layout
    ):
        raise ValueError(
            "a layout needs a shard that is not vacant, and positive weights"
        )
    if len({placement.shard for placement in layout}) < len(layout):
        raise ValueError("a shard can stand in only one place")
    key_hash = F.xxhash64(key)
    level, selected_index = [_Subtree((), tuple(layout))], F.lit(0)
    while level[0].children:
        selected_index = _select_child(key_hash, level, selected_index)
        level = [child for parent in level for child in parent.children]
    return F.expr(f"array({', '.join(str(leaf.places[0].shard) for leaf in level)})")[
        selected_index
    ]


def assign_shards(
    df: DataFrame,
    layout: Sequence[ShardPlacement],
    key: str = "doc_id",
    mixed_by: Sequence[str] = (),
    part_size: int = 100_000,
) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, replacing any existing columns with those names.

    Slots are contiguous from 0, ordered by a hash of the key and the ``mixed_by`` columns. This
    shuffles each shard deterministically for training. Rows with equal values in all of these
    columns get adjacent slots, and a single task numbers at most about ``part_size`` of them.
    """
    sort_hash = F.xxhash64(F.lit("slot"), key, *mixed_by)
    sharded_df = df.select(
        F.struct("*").alias("row"),
        shard_of(F.col(key), layout).alias("shard"),
        F.shiftright(sort_hash, 64 - RANGE_BITS).alias("range"),
        sort_hash.alias("order"),
        F.monotonically_increasing_id().alias("serial"),
    )
    # Materialise first so that the generated serial numbers are stable across task retries.
    sharded_df = _split_skewed_groups(materialise(sharded_df), part_size)
    cumulative_window = Window.partitionBy("shard").orderBy(*_RUN_KEY)
    offsets_df = sharded_df.groupBy("shard", *_RUN_KEY).count()
    offsets_df = offsets_df.withColumn(
        "first", F.sum("count").over(cumulative_window) - F.col("count")
    )
    index_in_run = (
        F.row_number().over(Window.partitionBy("shard", *_RUN_KEY).orderBy("order")) - 1
    )
    slotted_df = lookup(sharded_df, offsets_df, ["shard", *_RUN_KEY]).withColumn(
        "slot", F.col("first") + index_in_run
    )
    row = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", F.col("slot"))
    )
    return slotted_df.select(row.alias("row")).select("row.*")


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with a sorted slot range in each file."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(folder)


def _split_skewed_groups(sharded_df: DataFrame, part_size: int) -> DataFrame:
    """Salt groups of more than ``part_size`` rows that share an ``order`` value.

    ``crowd`` identifies the skewed group and ``part`` is a 1-based salt. Both are 0 for other rows.
    """
    part_counts_df = sharded_df.groupBy("order").agg(
        F.ceil(F.count("*") / part_size).alias("parts")
    )
    skewed_df = materialise(
        part_counts_df.filter("parts > 1").withColumn("crowd", F.col("order"))
    )
    salt = F.pmod(F.xxhash64("serial"), "parts") + 1
    return (
        lookup(sharded_df, skewed_df, "order")
        .withColumn("part", salt)
        .fillna(0, ["crowd", "part"])
    )


@dataclass(frozen=True)
class _Subtree:
    path: tuple
    places: tuple[ShardPlacement, ...]

    @property
    def children(self) -> list[_Subtree]:
        by_path = defaultdict(list)
        for placement in self.places:
            by_path[
                (placement.region, placement.rack, placement.shard)[
                    : len(self.path) + 1
                ]
            ].append(placement)
        return [
            _Subtree(path, tuple(placements))
            for path, placements in by_path.items()
            if path != self.path
        ]

    @property
    def salt(self) -> int:
        return int.from_bytes(blake2b(repr(self.path).encode(), digest_size=7).digest())

    @property
    def weight(self) -> float:
        return math.fsum(placement.weight for placement in self.places)

    @property
    def has_vacancy(self) -> bool:
        return any(placement.vacant for placement in self.places)


def _exponential_draw(key_hash: Column, salt: Column, weight: Column) -> Column:
    uniform = (
        F.shiftrightunsigned(F.xxhash64(key_hash, salt.cast("long")), 12) + 0.5
    ) / 2**52
    return -F.log(uniform) / weight


def _vacancy_penalty(key_hash: Column, subtree: _Subtree) -> Column:
    """Return the gap between the subtree's best non-vacant draw and its best draw overall.

    The exponential distribution is memoryless, so adding this penalty is equivalent to drawing
    with only the weight of the subtree's non-vacant shards.
    """
    if not subtree.has_vacancy:
        return F.lit(0.0)
    if all(placement.vacant for placement in subtree.places):
        return F.lit(math.inf)
    draws = {
        c: _exponential_draw(key_hash, F.lit(c.salt), F.lit(c.weight))
        for c in subtree.children
    }
    penalised_draws = [
        draw + _vacancy_penalty(key_hash, child) for child, draw in draws.items()
    ]
    return F.array_min(F.array(*penalised_draws)) - F.array_min(
        F.array(*draws.values())
    )


def _select_child(
    key_hash: Column, parents: Sequence[_Subtree], parent_index: Column
) -> Column:
    """Select a child of ``parents[parent_index]`` and return its index within the next level."""
    children: list[_Subtree] = []
    sibling_arrays = []
    for siblings in (subtree.children for subtree in parents):
        struct_exprs = (
            f"named_struct('number', {index}, 'salt', {child.salt}L, 'weight', {child.weight}D)"
            for index, child in enumerate(siblings, len(children))
        )
        sibling_arrays.append(f"array({', '.join(struct_exprs)})")
        children += siblings

    def score_child(child: Column) -> Column:
        penalty = F.lit(0.0)
        for index, subtree in enumerate(children):
            if subtree.has_vacancy:
                subtree_penalty = _vacancy_penalty(key_hash, subtree)
                penalty = F.when(child["number"] == index, subtree_penalty).otherwise(
                    penalty
                )
        draw = _exponential_draw(key_hash, child["salt"], child["weight"]) + penalty
        return F.struct(draw.alias("draw"), child["number"].alias("number"))

    candidates = F.expr(f"array({', '.join(sibling_arrays)})")[parent_index]
    return F.array_min(F.transform(candidates, score_child))["number"]
