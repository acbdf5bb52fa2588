"""Remove duplicate substrings, using fixed-size blocks as anchors to find them.

1. Split each text into blocks of half a window, so every window fully contains a block.
2. Probe the block index with the block-sized word n-gram at every position. Given two equal
   windows, one contains a block and the other a matching probe, so both get a hit.
3. Expand each hit in both directions into candidate windows. Discard candidates that occur only
   once (``dead_ends``) and merge the rest into maximal repeats.

Candidates are grouped by content rather than compared pairwise, so a passage in a million documents
costs a million rows. Windows are compared by a 96-bit hash.

There is one probe per word, so probes and blocks are shuffled as packed binary arrays rather than
as individual rows. Each task indexes the blocks in its anchor hash bucket, then streams that
bucket's probes against the index.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import doc_key, text, texts_with_findings
from tillhouse.llm.steps import prepare_workers, materialise
from tillhouse.llm.words import Words, lengths_to_offsets, coverage_mask, slice_by_bytes
from tillhouse.session import estimate_partition_count, tune_shuffle_partitions

# Target bytes of stored documents per anchor bucket, and per partition in all other shuffles.
_BUCKET_BYTES = 32 << 20
_PARTITION_BYTES = 16 << 20
_NGRAM_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("version", "<i8"),
        ("no_id", "?"),
        ("position", "<i4"),
        ("anchor", "<u8"),
    ]
)
_POSITION_SCHEMA = "doc_id long, version long, position int"
_RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long,"
    " repeats array<struct<start: long, end: long>>"
)


def remove_duplicate_substrings(
    docs_df: DataFrame, window_words: int = 35, passes: int = 3
) -> DataFrame:
    """Remove every sequence of ``window_words`` consecutive words that occurs more than once.

    Words are split on ASCII whitespace and compared without normalisation. All occurrences are
    removed, including repeats within a document and in duplicate rows. Texts shorter than a window
    are unchanged.

    Returns ``doc_id``, the remaining ``text`` with its original spacing, ``n_words``, ``n_removed``
    and ``repeats`` as half-open ranges of word positions. There is one probe per word, so the
    shuffle is split into ``passes`` parts. More passes use less disk and give the same result.
    """
    if window_words < 1 or passes < 1:
        raise ValueError("window_words and passes must be at least 1")
    prepare_workers(docs_df.sparkSession)
    tune_shuffle_partitions(docs_df, _PARTITION_BYTES)
    texts_df = docs_df.select(doc_key(), text())
    pass_dfs = [
        materialise(_find_block_hits(texts_df, window_words, part, passes))
        for part in range(passes)
    ]
    all_hits = F.flatten(F.collect_list("hits")).alias("hits")
    hits_df = materialise(
        reduce(DataFrame.unionByName, pass_dfs).groupBy("doc").agg(all_hits)
    )
    findings_df = materialise(
        hits_df.join(
            _find_unique_windows(docs_df, hits_df, window_words), "doc", "left"
        )
    )
    return texts_with_findings(docs_df, findings_df).mapInArrow(
        partial(_remove_duplicate_spans, size=window_words), _RESULT_SCHEMA
    )


def _block_size(window_words: int) -> int:
    return (window_words + 1) // 2


def _find_block_hits(
    texts_df: DataFrame, window_words: int, part: int, parts: int
) -> DataFrame:
    """Find the positions in each document where a probe matches a block elsewhere, or vice versa."""
    size = _block_size(window_words)
    buckets = estimate_partition_count(texts_df, _BUCKET_BYTES)
    packed_df = texts_df.mapInArrow(
        partial(_bucket_ngrams, size=size, part=part, parts=parts, buckets=buckets),
        "bucket int, probing boolean, runs binary",
    )
    blocks_first_df = packed_df.repartitionById(buckets, "bucket").sortWithinPartitions(
        "probing"
    )
    return _collect_positions(
        blocks_first_df.mapInArrow(_match_blocks, _POSITION_SCHEMA), "hits"
    )


def _find_unique_windows(
    docs_df: DataFrame, hits_df: DataFrame, window_words: int
) -> DataFrame:
    """Find the candidate windows around each document's hits that occur only once."""
    windows_df = texts_with_findings(docs_df, hits_df, "inner").mapInArrow(
        partial(_expand_hit_windows, size=window_words),
        f"{_POSITION_SCHEMA}, hash long, check int",
    )
    return _collect_positions(
        _count_occurrences(windows_df, "hash", "check").where("copies = 1"), "dead_ends"
    )


def _count_occurrences(positions_df: DataFrame, *keys: str) -> DataFrame:
    """Count the ``copies`` of each key. The location columns are only meaningful for unique keys."""
    location_cols = [
        F.min(name).alias(name) for name in ("doc_id", "version", "position")
    ]
    return positions_df.groupBy(*keys).agg(F.count("*").alias("copies"), *location_cols)


def _collect_positions(positions_df: DataFrame, output_col: str) -> DataFrame:
    grouped_df = positions_df.groupBy("doc_id", "version").agg(
        F.collect_set("position").alias(output_col)
    )
    return grouped_df.select(F.struct("doc_id", "version").alias("doc"), output_col)


def _split_into_words(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Words]]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            yield batch[row_slice], Words.of(batch["text"][row_slice])


def _bucket_ngrams(
    batches: Iterable[pa.RecordBatch], size: int, part: int, parts: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Pack the ``size``-word n-grams that hash to ``part`` by bucket, blocks and probes separately."""
    for batch, words in _split_into_words(batches):
        starts = words.window_starts(size)
        anchors = words.window_hashes(size)[starts]
        part_indices = np.flatnonzero(anchors % parts == part)
        starts = starts[part_indices]
        anchors = anchors[part_indices]
        text_indices = words.text_of[starts]
        positions = starts - words.bounds[text_indices]
        group_ids = 2 * ((anchors >> 32) % buckets).astype(np.int32) + (
            positions % size != 0
        )
        order = np.argsort(
            group_ids.astype(np.min_scalar_type(2 * buckets)), kind="stable"
        )

        doc_ids = batch["doc"].field("doc_id")
        doc_records = np.zeros(len(batch), _NGRAM_DTYPE)
        doc_records["doc_id"], doc_records["version"] = doc_ids.fill_null(0), batch[
            "doc"
        ].field("version")
        doc_records["no_id"] = doc_ids.is_null()
        ngrams = doc_records.take(text_indices[order])
        ngrams["position"], ngrams["anchor"] = positions[order], anchors[order]

        counts = np.bincount(group_ids)
        nonempty_groups = np.flatnonzero(counts).astype(np.int32)
        buffers = map(
            pa.py_buffer,
            (
                lengths_to_offsets(counts[nonempty_groups]) * _NGRAM_DTYPE.itemsize,
                ngrams.view(np.uint8),
            ),
        )
        packed = pa.Array.from_buffers(
            pa.large_binary(), len(nonempty_groups), [None, *buffers]
        )
        yield pa.record_batch(
            {
                "bucket": nonempty_groups // 2,
                "probing": nonempty_groups % 2 == 1,
                "runs": packed.cast(pa.binary()),
            }
        )


def _match_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the positions of n-grams that match a block elsewhere, and of the matched blocks.

    The input must be sorted with blocks before probes.
    """
    batches = iter(batches)
    block_chunks = [np.empty(0, _NGRAM_DTYPE)]
    for batch in batches:
        block_chunks.append(_unpack_runs(batch, probing=False))
        if batch["probing"].true_count:
            batches = chain([batch], batches)
            break
    blocks = np.concatenate(block_chunks)
    anchor_codes, anchors = pd.factorize(blocks["anchor"].copy())
    index = pd.Index(anchors)
    is_hit = np.bincount(anchor_codes) > 1
    for batch in batches:
        probes = _unpack_runs(batch, probing=True)
        match_indices = index.get_indexer(probes["anchor"].copy())
        is_hit[match_indices[match_indices >= 0]] = True
        yield _to_position_batch(probes[match_indices >= 0])
    yield _to_position_batch(blocks[is_hit[anchor_codes]])


def _unpack_runs(batch: pa.RecordBatch, probing: bool) -> np.ndarray:
    packed = batch["runs"].filter(pc.equal(batch["probing"], probing))
    return np.frombuffer(b"".join(packed.to_pylist()), _NGRAM_DTYPE)


def _to_position_batch(ngrams: np.ndarray) -> pa.RecordBatch:
    doc_ids = pa.array(ngrams["doc_id"].copy(), mask=ngrams["no_id"].copy())
    return pa.record_batch(
        {"doc_id": doc_ids, **{c: ngrams[c].copy() for c in ("version", "position")}}
    )


def _expand_hit_windows(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for batch, words in _split_into_words(batches):
        starts = _windows_around_hits(batch, words, size)
        hashes = words.window_hashes(size)[starts].view(np.int64)
        check_hashes = words.window_hashes(size, seed=1)[starts].astype(np.int32)
        yield _build_window_batch(batch, words, starts, hash=hashes, check=check_hashes)


def _remove_duplicate_spans(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for batch, words in _split_into_words(batches):
        starts = _windows_around_hits(batch, words, size)
        starts = starts[~np.isin(starts, _to_word_indices(batch["dead_ends"], words))]
        removed = np.flatnonzero(coverage_mask(starts, starts + size, len(words)))
        # Add the text index to create a gap between texts, so spans never merge across documents.
        shifted = removed + words.text_of[removed]
        first = removed[np.diff(shifted, prepend=-2) != 1]
        last = removed[np.diff(shifted, append=-2) != 1]
        text_starts = words.bounds[words.text_of[first]]
        spans = pa.StructArray.from_arrays(
            [first - text_starts, last + 1 - text_starts], ["start", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc"].field("doc_id"),
                "text": _remove_byte_ranges(
                    words, words.starts[first], words.ends[last]
                ),
                "n_words": words.counts,
                "n_removed": np.diff(np.searchsorted(removed, words.bounds)),
                "repeats": pa.ListArray.from_arrays(
                    np.searchsorted(first, words.bounds), spans
                ),
            }
        )


def _windows_around_hits(batch: pa.RecordBatch, words: Words, size: int) -> np.ndarray:
    """Return the start indices of all windows that fully contain a hit."""
    hits = _to_word_indices(batch["hits"], words)
    is_candidate = coverage_mask(
        np.maximum(hits - (size - _block_size(size)), 0), hits + 1, len(words)
    )
    starts = words.window_starts(size)
    return starts[is_candidate[starts]]


def _to_word_indices(positions: pa.ListArray, words: Words) -> np.ndarray:
    """Convert per-text positions to batch-wide word indices. Null lists are treated as empty."""
    counts = pc.list_value_length(positions).fill_null(0).to_numpy()
    return positions.flatten().to_numpy() + np.repeat(words.bounds[:-1], counts)


def _build_window_batch(
    batch: pa.RecordBatch, words: Words, starts: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    text_indices = words.text_of[starts]
    key_cols = {
        name: batch["doc"].field(name).take(text_indices)
        for name in ("doc_id", "version")
    }
    positions = (starts - words.bounds[text_indices]).astype(np.int32)
    return pa.record_batch({**key_cols, "position": positions, **columns})


def _remove_byte_ranges(words: Words, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Return the texts with the given byte ranges removed. Ranges must be sorted and disjoint."""
    boundaries = np.column_stack([starts, ends]).ravel()
    lengths = np.diff(boundaries, prepend=0, append=len(words.data))
    keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
    keep_mask[words.text_offsets[1:] - 1] = False
    removed_before = lengths_to_offsets(ends - starts)[
        np.searchsorted(starts, words.text_offsets)
    ]
    offsets = words.text_offsets - removed_before - np.arange(len(removed_before))
    buffers = map(pa.py_buffer, (offsets.astype(np.int32), words.data[keep_mask]))
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)
