"""Executor-side index over a block of benchmark items for finding similar text windows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.words import (
    Words,
    lengths_to_offsets,
    coverage_mask,
    in_range,
    concat_ranges,
    simhashes,
)

_HAMMING_BLOCKS = 6
_BLOCK_BITS = list(
    pairwise(64 * n // _HAMMING_BLOCKS for n in range(_HAMMING_BLOCKS + 1))
)
_WINDOW_BATCH_SIZE = 4096


def normalise_words(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric words, discarding whitespace and punctuation."""
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
    )
    return Words.of(
        normalised,
        lambda data: (data >= 0x80)
        | in_range(data, "a", "z")
        | in_range(data, "0", "9"),
    )


@dataclass(frozen=True)
class Shingles:
    """Shingles for a batch of texts. Each is weighted by the byte length of its words, which
    down-weights sequences of short, common words."""

    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: Words, size: int) -> Shingles:
        starts = words.window_starts(size)
        byte_offsets = lengths_to_offsets(words.ends - words.starts)
        weights = byte_offsets[starts + size] - byte_offsets[starts]
        return cls(
            words.window_hashes(size)[starts],
            weights,
            lengths_to_offsets(words.window_counts(size)),
        )

    def fingerprints(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute the weighted SimHash of each range of shingles."""
        covered = np.flatnonzero(coverage_mask(starts, ends, len(self.hashes)))
        starts = np.searchsorted(covered, starts)
        ends = np.searchsorted(covered, ends)
        return simhashes(self.hashes[covered], self.weights[covered], starts, ends)

    def bag(self, start: int, end: int) -> Counter:
        """Return the total weight of each distinct shingle in a range."""
        bag = Counter()
        hashes = self.hashes[start:end].tolist()
        weights = self.weights[start:end].tolist()
        for shingle, weight in zip(hashes, weights, strict=True):
            bag[shingle] += weight
        return bag


class HammingIndex:
    """Multi-index hashing (Norouzi et al., 2012) over fingerprints grouped by size.

    Fingerprints within the radius differ by at most ``radius // blocks`` bits in at least one block.
    Each block is indexed under every value within that distance, so exact lookups find all matches.
    """

    def __init__(self, fingerprints: np.ndarray, sizes: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        entries = []
        for (low, high), block_keys in zip(
            _BLOCK_BITS, self._keys(fingerprints, sizes), strict=True
        ):
            flip_masks = np.arange(1 << high - low)
            flip_masks = flip_masks[
                np.bitwise_count(flip_masks) <= radius // _HAMMING_BLOCKS
            ]
            entries.append(block_keys[:, None] ^ flip_masks)
        keys = np.hstack(entries)
        order = np.argsort(keys, axis=None)
        self._sorted_keys = keys.ravel()[order]
        self._owners = (order // keys.shape[1]).astype(np.int32)

    def within_radius(
        self, fingerprints: np.ndarray, sizes: np.ndarray
    ) -> set[tuple[int, int]]:
        """Return all (query index, entry index) pairs of the same size within the Hamming radius."""
        pairs = set()
        for keys in self._keys(fingerprints, sizes):
            starts = np.searchsorted(self._sorted_keys, keys)
            counts = np.searchsorted(self._sorted_keys, keys, side="right") - starts
            query_idx = np.repeat(np.arange(len(keys)), counts)
            entry_idx = self._owners[concat_ranges(starts, counts)]
            distances = np.bitwise_count(
                fingerprints[query_idx] ^ self._fingerprints[entry_idx]
            )
            is_match = distances <= self._radius
            pairs.update(
                zip(
                    query_idx[is_match].tolist(),
                    entry_idx[is_match].tolist(),
                    strict=True,
                )
            )
        return pairs

    @staticmethod
    def _keys(fingerprints: np.ndarray, sizes: np.ndarray) -> Iterator[np.ndarray]:
        for block, (low, high) in enumerate(_BLOCK_BITS):
            value = (fingerprints >> low & (1 << high - low) - 1).astype(np.int64)
            yield (sizes * _HAMMING_BLOCKS + block) << 16 | value


class ItemIndex:
    """Similarity search index over items that each have at least ``shingle_words`` words."""

    def __init__(
        self, items: pa.Table, shingle_words: int, radius: int, min_similarity: float
    ):
        self._ids = items["item_id"].to_pylist()
        self._shingle_words = shingle_words
        self._min_similarity = min_similarity
        self._items = Shingles.of(
            normalise_words(items["text"].combine_chunks()), shingle_words
        )
        starts = self._items.bounds[:-1]
        ends = self._items.bounds[1:]
        self._sizes = np.unique(ends - starts)
        self._hamming = HammingIndex(
            self._items.fingerprints(starts, ends), ends - starts, radius
        )
        self._lightest = np.diff(
            lengths_to_offsets(self._items.weights)[self._items.bounds]
        ).min()
        self._vocabulary = np.unique(self._items.hashes)
        self._sieve = np.zeros(32 << len(self._vocabulary).bit_length(), bool)
        self._sieve[self._items.hashes & len(self._sieve) - 1] = True

    def search(self, words: Words) -> Iterator[tuple[int, dict]]:
        """Yield (text index, match) for the best window per text and item, the earliest on ties."""
        shingles = Shingles.of(words, self._shingle_words)
        best_matches: dict[tuple[int, int], tuple[float, int, int]] = {}
        for start, end, item_idx in self._candidates(shingles):
            window_bag = shingles.bag(start, end)
            item_bag = self._items.bag(*self._items.bounds[item_idx : item_idx + 2])
            intersection = (window_bag & item_bag).total()
            similarity = intersection / (
                window_bag.total() + item_bag.total() - intersection
            )
            if similarity >= self._min_similarity:
                key = (
                    int(np.searchsorted(shingles.bounds, start, side="right")) - 1,
                    item_idx,
                )
                best_matches[key] = min(
                    best_matches.get(key, (0.0, 0, 0)), (-similarity, start, end)
                )
        for (text_idx, item_idx), (neg_similarity, start, end) in best_matches.items():
            text_offset = int(shingles.bounds[text_idx])
            span = {
                "start": start - text_offset,
                "end": end - text_offset + self._shingle_words - 1,
            }
            yield text_idx, {
                "item_id": self._ids[item_idx],
                "similarity": -neg_similarity,
                **span,
            }

    def _candidates(self, shingles: Shingles) -> Iterator[tuple[int, int, int]]:
        """Yield (start, end, item index) for each window and item within the Hamming radius."""
        for starts, ends, sizes in self._windows(shingles):
            fingerprints = shingles.fingerprints(starts, ends)
            for offset in range(0, len(fingerprints), _WINDOW_BATCH_SIZE):
                batch = slice(offset, offset + _WINDOW_BATCH_SIZE)
                for window_idx, item_idx in self._hamming.within_radius(
                    fingerprints[batch], sizes[batch]
                ):
                    yield int(starts[offset + window_idx]), int(
                        ends[offset + window_idx]
                    ), item_idx

    def _windows(self, shingles: Shingles) -> Iterator[np.ndarray]:
        """Yield the starts, ends and sizes of item-sized windows that could pass verification.

        The fraction of a window's weight found in any item is an upper bound on its similarity, so
        pruning windows below the threshold loses no matches. A text shorter than the window size is
        treated as a single window.
        """
        cum_weight = lengths_to_offsets(shingles.weights)
        cum_overlap = lengths_to_offsets(
            shingles.weights * self._occurs(shingles.hashes)
        )
        is_candidate = (
            np.diff(cum_overlap[shingles.bounds]) / self._lightest
            >= self._min_similarity
        )
        text_starts = shingles.bounds[:-1][is_candidate]
        text_ends = shingles.bounds[1:][is_candidate]
        buffer, num_buffered = [], 0
        for size in self._sizes:
            window_counts = np.maximum(text_ends - text_starts - size + 1, 1)
            starts = concat_ranges(text_starts, window_counts)
            ends = np.minimum(starts + size, np.repeat(text_ends, window_counts))
            upper_bound = (cum_overlap[ends] - cum_overlap[starts]) / (
                cum_weight[ends] - cum_weight[starts]
            )
            starts, ends = (
                offsets[upper_bound >= self._min_similarity]
                for offsets in (starts, ends)
            )
            buffer.append(np.stack([starts, ends, np.full_like(starts, size)]))
            num_buffered += len(starts)
            if num_buffered > len(shingles.hashes) or (
                num_buffered and size == self._sizes[-1]
            ):
                yield np.hstack(buffer)
                buffer, num_buffered = [], 0

    def _occurs(self, hashes: np.ndarray) -> np.ndarray:
        in_vocabulary = self._sieve[hashes & len(self._sieve) - 1]
        candidates = np.flatnonzero(in_vocabulary)
        positions = np.searchsorted(self._vocabulary, hashes[candidates]) % len(
            self._vocabulary
        )
        in_vocabulary[candidates] = self._vocabulary[positions] == hashes[candidates]
        return in_vocabulary
