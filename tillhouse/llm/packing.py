"""Pack documents into fixed-length training sequences, keeping padding low.

Document pieces are hashed into groups of bounded size, and each group is bin-packed with best-fit
decreasing. Nearly full bins are final. Underfull bins become the items of the next level, which
merges them in far fewer groups, as in a tree aggregation.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import count, pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import doc_id, text
from tillhouse.llm.steps import prepare_workers, materialise
from tillhouse.llm.tokens import encode_batches, broadcast_tokenizer
from tillhouse.llm.words import concat_ranges

_PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length``, ``ids_crc32`` (of the ids as
    little-endian 32-bit integers) and ``ids``. Null or empty text produces only ``end_id``.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    split_batches = partial(
        _split_batches, tokenizer=tokenizer, end_id=end_id, capacity=capacity
    )
    texts = docs.select(doc_id(), F.make_valid_utf8(text()).alias("text"))
    return texts.mapInArrow(split_batches, f"{_PIECE_SCHEMA}, ids array<int>")


def pack(
    pieces: DataFrame,
    capacity: int,
    fill_threshold: float = 0.99,
    group_size: int = 100_000,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, laid out contiguously from 0.

    Only piece metadata is shuffled and returned, not the token ids. Duplicate pieces are placed
    separately. The result is independent of row order and partitioning. Each task packs about
    ``group_size`` items at a time; levels are added until one group holds all underfull bins, or
    until no two bins in any group can be merged.
    """
    prepare_workers(pieces.sparkSession)
    piece_counts = materialise(pieces.groupBy(*_PIECE_COLUMNS).count())
    num_pieces, max_length = piece_counts.agg(F.sum("count"), F.max("length")).first()
    if num_pieces and max_length > capacity:
        raise ValueError(
            f"a piece of {max_length} tokens does not fit a sequence of {capacity}"
        )
    num_groups = _group_count(num_pieces or 0, group_size)
    items = _expand_copies(piece_counts, group_size, num_groups)
    placement = _pack_groups(items, num_groups, capacity, level=0)
    bins = placement.filter("offset = 0")
    placement = placement.select(*_PIECE_COLUMNS, "sequence_id", "offset")
    for level in count(1):
        if num_groups == 1:
            break
        underfull = bins.filter(F.col("filled") < fill_threshold * capacity)
        items = underfull.select(
            F.col("sequence_id").alias("bin"), F.col("filled").alias("length")
        )
        num_groups = _group_count(items.count(), group_size)
        merged = _pack_groups(items, num_groups, capacity, level)
        if (moves := merged.filter("offset > 0")).isEmpty():
            break
        placement = materialise(_apply_moves(placement, moves))
        bins = merged.filter("offset = 0")
    return placement


def assemble_sequences(pieces: DataFrame, placement: DataFrame) -> DataFrame:
    """Concatenate pieces into sequences with ``sequence_id``, ``ids`` and piece ``offsets``."""
    join_key = F.struct(*_PIECE_COLUMNS).alias("key")
    piece_tokens = pieces.select(join_key, "ids").dropDuplicates(["key"])
    joined = placement.select(join_key, "sequence_id", "offset").join(
        piece_tokens.hint("rebalance"), "key"
    )
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    return (
        joined.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id", "flatten(parts.ids) AS ids", "parts.offset AS offsets"
        )
    )


def pack_best_fit(
    lengths: Sequence[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, in order, to the fullest bin with enough free space.

    Returns each item's bin id (the index of the bin's first item) and its offset in that bin.
    """
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    free_space_mask = 0  # Bit n is set while some bin has exactly n free slots.
    bin_ids, offsets = [], []
    for index, length in enumerate(lengths):
        bin_id, free_space = index, capacity
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        bin_ids.append(bin_id)
        offsets.append(capacity - free_space)
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << free_space - length
    return np.array(bin_ids, np.int64), np.array(offsets, np.int64)


def _group_count(num_items: int, group_size: int) -> int:
    return max(1, -(-num_items // group_size))


def _expand_copies(
    piece_counts: DataFrame, batch_size: int, num_partitions: int
) -> DataFrame:
    """Emit a row per ``copy`` of a piece, repartitioning all but its first batch to limit skew."""
    batches = piece_counts.withColumn(
        "first", F.explode(F.sequence(F.lit(1), "count", F.lit(batch_size)))
    )
    extra_batches = batches.filter("first > 1").repartition(
        num_partitions, *_PIECE_COLUMNS, "first"
    )
    copy_numbers = F.sequence(
        "first", F.least(F.col("first") + batch_size - 1, "count")
    )
    return (
        batches.filter("first = 1")
        .union(extra_batches)
        .select(*_PIECE_COLUMNS, F.explode(copy_numbers).alias("copy"))
    )


def _pack_groups(
    items: DataFrame, num_groups: int, capacity: int, level: int
) -> DataFrame:
    """Bin-pack each group, adding ``sequence_id``, ``offset`` and sequence length (``filled``)."""
    bucketed = items.withColumn(
        "group", F.pmod(F.xxhash64(F.lit(level), *items.columns), num_groups)
    )
    added_fields = "sequence_id long, offset long, filled long"
    schema = ", ".join(
        [*(f"{name} {dtype}" for name, dtype in bucketed.dtypes), added_fields]
    )

    def pack_group(table: pa.Table) -> pa.Table:
        tiebreakers = [(name, "ascending") for name in table.column_names]
        table = table.sort_by([("length", "descending"), *tiebreakers])
        lengths = table["length"].to_numpy()
        bin_ids, offsets = pack_best_fit(lengths.tolist(), capacity)
        # New bins are numbered within their group; a merged bin keeps the id of its first bin.
        sequence_ids = (
            table["bin"].take(bin_ids)
            if level
            else [table["group"].to_numpy() << 32 | bin_ids]
        )
        sequence_lengths = np.bincount(bin_ids, lengths).astype(np.int64)[bin_ids]
        table = table.append_column("sequence_id", sequence_ids).append_column(
            "offset", [offsets]
        )
        return table.append_column("filled", [sequence_lengths])

    return materialise(bucketed.groupBy("group").applyInArrow(pack_group, schema))


def _apply_moves(placement: DataFrame, moves: DataFrame) -> DataFrame:
    moves = moves.selectExpr(
        "bin AS sequence_id", "sequence_id AS target", "offset AS shift"
    )
    return placement.join(moves, "sequence_id", "left").select(
        *_PIECE_COLUMNS,
        F.coalesce("target", "sequence_id").alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
    )


def _split_batches(
    batches: Iterable[pa.RecordBatch],
    tokenizer: Broadcast[str],
    end_id: int,
    capacity: int,
) -> Iterator[pa.RecordBatch]:
    for doc_ids, ids, bounds in encode_batches(batches, tokenizer.value, end_id):
        piece_counts = -(-np.diff(bounds) // capacity)
        doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
        piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        piece_bounds = np.append(
            bounds[doc_indices] + piece_indices * capacity, len(ids)
        )
        ids = ids.astype("<i4")
        yield pa.record_batch(
            {
                "doc_id": doc_ids.take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": np.diff(piece_bounds),
                "ids_crc32": pa.array(
                    [crc32(ids[a:b]) for a, b in pairwise(piece_bounds)], pa.int64()
                ),
                "ids": pa.ListArray.from_arrays(piece_bounds, ids),
            }
        )
