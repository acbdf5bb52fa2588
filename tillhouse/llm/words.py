"""Vectorized word splitting, window hashing and SimHash on UTF-8 bytes. Runs in executor tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_BOTH_HALVES = np.uint64(1 | 1 << 32)


def slice_by_bytes(texts: pa.Array, size: int = 1 << 20) -> Iterator[slice]:
    """Yield slices of whole texts, each about ``size`` bytes plus at most one longer text."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    split_points = np.flatnonzero(np.diff(starts // size)) + 1
    return (slice(*pair) for pair in pairwise([0, *split_points.tolist(), len(texts)]))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any half-open range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def in_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes between two ASCII characters, inclusive."""
    return (data >= ord(first)) & (data <= ord(last))


def not_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != ord(" ")) & ~in_range(data, "\t", "\r")


@dataclass(frozen=True)
class Words:
    """Flattened words of a batch of texts. Text ``t`` spans words ``bounds[t]:bounds[t + 1]``."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, in_word: Callable[[np.ndarray], np.ndarray] = not_space
    ) -> Words:
        """Split texts, which must be non-null. Each text is followed by a newline in ``data``."""
        empty, newline = (pa.scalar(value, pa.large_string()) for value in ("", "\n"))
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.large_string()), empty, newline
        )
        offsets = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
        data = np.frombuffer(terminated.buffers()[2], np.uint8, offsets[-1])
        boundaries = np.flatnonzero(np.diff(in_word(data), prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(data, offsets, starts, ends, np.searchsorted(starts, offsets))

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed by summing the hashes of its 8-byte chunks."""
        n_chunks = (self.ends - self.starts + 7) >> 3
        offsets = lengths_to_offsets(n_chunks)
        positions = 8 * np.arange(offsets[-1]) + np.repeat(
            self.starts - 8 * offsets[:-1], n_chunks
        )
        remaining = np.repeat(self.ends, n_chunks) - positions
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        values = uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return np.add.reduceat(
            mix(mix(values) + remaining.astype(np.uint64)), offsets[:-1]
        )

    def window_counts(self, size: int) -> np.ndarray:
        """Count the sliding windows of ``size`` words in each text."""
        return np.maximum(self.counts - size + 1, 0)

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of each ``size``-word window that fits within a single text."""
        return concat_ranges(self.bounds[:-1], self.window_counts(size))

    def window_hashes(self, size: int, seed: int = 0) -> np.ndarray:
        """Hash the ``size``-word window starting at each word, by doubling shorter windows."""
        hashes, width = self.hashes + np.uint64(seed), 1
        while width < size:
            step = min(width, size - width)
            hashes = mix(hashes[:-step] * _HASH_MULTIPLIER + hashes[step:])
            width = width + step
        return hashes


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def simhashes(
    hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute the SimHash of each feature range by a strict weighted majority vote per bit.

    Ranges may overlap at no extra cost, since the votes are differences of prefix sums. Each sum
    packs the counters for two bits, so a range's total weight must stay below 2**32.
    """
    cum_weights = lengths_to_offsets(weights)
    threshold = (cum_weights[ends] - cum_weights[starts]).astype(np.uint64) // 2
    weights = weights.astype(np.uint64)
    cum_votes = np.zeros(len(hashes) + 1, np.uint64)
    fingerprints = np.zeros(len(starts), np.uint64)
    for bit in range(32):
        np.cumsum((hashes >> bit & _BOTH_HALVES) * weights, out=cum_votes[1:])
        votes = cum_votes[ends] - cum_votes[starts]
        fingerprints |= ((votes & 0xFFFFFFFF) > threshold).astype(np.uint64) << bit
        fingerprints |= ((votes >> 32) > threshold).astype(np.uint64) << bit + 32
    return fingerprints
