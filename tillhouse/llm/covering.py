"""Connect 64-bit fingerprints within a Hamming radius using covering LSH (Pagh, 2016).

Each bit position gets a non-zero label of ``radius + 1`` bits, and each non-zero vector of that size
defines a mask: the positions whose label has an odd dot product with it. For any ``radius`` labels,
some vector is orthogonal to all of them, so its mask clears every bit in which two fingerprints
within the radius differ. They are therefore guaranteed to share a bucket.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache, partial, reduce
from itertools import count, cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.steps import prepare_workers, materialise
from tillhouse.operators.joins import lookup

BUCKET_LIMIT = 4096

_ROWS_PER_TASK = 1_000_000
_BUCKET_KEY = ["mask", "masked"]


@cache
def covering_masks(radius: int, agreed: int = 0) -> tuple[int, ...]:
    """Return masks that all include ``agreed``; at least one clears any ``radius`` other bits."""
    vectors = range(1, 2 << radius)
    # Unit vectors go first, so that every mask gains a bit; odd weights keep the masks balanced.
    labels = sorted(
        vectors, key=lambda label: (label.bit_count() % 2 == 0, label.bit_count())
    )
    free_bit_labels = list(
        zip((bit for bit in range(64) if not agreed >> bit & 1), cycle(labels))
    )
    return tuple(
        agreed
        | sum(
            1 << bit
            for bit, label in free_bit_labels
            if (label & vector).bit_count() % 2
        )
        for vector in vectors
    )


def find_hamming_edges(
    fingerprints: DataFrame, radius: int, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Return edges with the same connected components as all pairs within Hamming ``radius``.

    ``fingerprints`` holds distinct ``fingerprint`` values. Each bucket emits a spanning forest rather
    than all pairs. Buckets larger than ``bucket_limit`` are split again on their remaining free
    bits, which roughly halve each round. This bounds the group size per task without losing matches.
    """
    if not 0 <= radius < bucket_limit.bit_length():
        raise ValueError(
            "the radius must be at least 0, and bucket_limit at least 2**radius"
        )
    prepare_workers(fingerprints.sparkSession)
    masked = F.col("fingerprint").bitwiseAND(F.col("mask"))
    members = fingerprints.select(F.lit(0).cast("long").alias("mask"), "fingerprint")
    small_bucket_entries = []
    while True:
        # Repartition first: one input split would expand into too many rows for a single task.
        num_partitions = (
            members.count() * len(covering_masks(radius)) // _ROWS_PER_TASK + 1
        )
        members = members.repartition(num_partitions, "fingerprint")
        entries = members.mapInArrow(
            partial(_expand_masks, radius=radius), "mask long, fingerprint long"
        )
        entries = entries.withColumn("masked", masked)
        bucket_sizes = entries.groupBy(*_BUCKET_KEY).count()
        oversized = materialise(
            bucket_sizes.filter(F.col("count") > bucket_limit).select(*_BUCKET_KEY)
        )
        small_bucket_entries.append(
            lookup(entries, oversized, _BUCKET_KEY, "left_anti").drop("masked")
        )
        if oversized.isEmpty():
            break
        members = materialise(
            lookup(entries, oversized, _BUCKET_KEY, "left_semi").drop("masked")
        )
    return (
        reduce(DataFrame.unionByName, small_bucket_entries)
        .repartition(masked, "mask")
        .sortWithinPartitions(masked, "mask")
        .mapInArrow(partial(_link_buckets, radius=radius), "one long, other long")
    )


def _expand_masks(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Emit each fingerprint once per covering mask that refines its current mask."""
    for batch in batches:
        masks, fingerprints = _to_unsigned_array(batch)
        unique_masks, inverse = np.unique(masks, return_inverse=True)
        refined_masks = np.array(
            [covering_masks(radius, int(mask)) for mask in unique_masks], np.uint64
        )
        yield _to_signed_batch(
            mask=refined_masks[inverse].ravel(),
            fingerprint=fingerprints.repeat((2 << radius) - 1),
        )


def _link_buckets(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Emit edges for rows sorted by bucket, carrying each batch's last bucket into the next batch."""
    carryover = np.empty((2, 0), np.uint64)
    for batch in batches:
        masks, fingerprints = rows = np.concatenate(
            [carryover, _to_unsigned_array(batch)], axis=1
        )
        is_boundary = (np.diff(masks) != 0) | (np.diff(masks & fingerprints) != 0)
        buckets = np.concatenate([[0], np.cumsum(is_boundary)])
        last_bucket_start = np.searchsorted(buckets, buckets[-1])
        yield _spanning_forest(
            buckets[:last_bucket_start], fingerprints[:last_bucket_start], radius
        )
        carryover = rows[:, last_bucket_start:]
    yield _spanning_forest(np.zeros(carryover.shape[1]), carryover[1], radius)


def _spanning_forest(
    buckets: np.ndarray, fingerprints: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Build a spanning forest of matches by comparing rows in each bucket at increasing offsets."""
    nodes, row_to_node = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    bucket_ends = np.searchsorted(buckets, buckets, side="right")
    rows = np.arange(len(fingerprints))
    for offset in count(1):
        rows = rows[rows + offset < bucket_ends[rows]]
        if not len(rows):
            break
        matched_rows = rows[
            np.bitwise_count(fingerprints[rows] ^ fingerprints[rows + offset]) <= radius
        ]
        _union_trees(
            roots, row_to_node[matched_rows], row_to_node[matched_rows + offset]
        )
    is_non_root = nodes != nodes[roots]
    return _to_signed_batch(one=nodes[is_non_root], other=nodes[roots[is_non_root]])


def _union_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the union-find trees of each node pair in place, with full path compression."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]


def _to_unsigned_array(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack([batch[name].to_numpy() for name in ("mask", "fingerprint")]).view(
        np.uint64
    )


def _to_signed_batch(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {name: values.view(np.int64) for name, values in columns.items()}
    )
