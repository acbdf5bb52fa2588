"""Tokenize texts using a ``tokenizers`` definition file. Used in executor tasks."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillhouse.llm.steps import prepare_workers
from tillhouse.llm.words import lengths_to_offsets, slice_by_bytes

Encoded = tuple[np.ndarray, np.ndarray]

_SLICE_BYTES = 4 << 20
_LIBRARY_BYTES = 1 << 16
_WORD_CACHE_SIZE = 1 << 20
_WORDS_PER_CALL = 200
_SEPARATOR = "\x01"
_SPACING_PROBE = " One two,  three\t4\n\nfive's\vsix.\f(seven)\r\neight "


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[str]:
    """Broadcast a tokenizer file's contents so that executors don't need access to the file."""
    prepare_workers(spark)
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def encode_batches(
    batches: Iterable[pa.RecordBatch], definition: str, end_id: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield ``(doc_ids, token_ids, offsets)`` per chunk, appending ``end_id`` to each text."""
    for batch in batches:
        encoder = _get_encoder(definition)
        for chunk in slice_by_bytes(batch["text"], _SLICE_BYTES):
            ids, offsets = encoder.encode(batch["text"][chunk])
            terminated_ids = np.insert(ids, offsets[1:], end_id)
            yield batch["doc_id"][chunk], terminated_ids, offsets + np.arange(
                len(offsets)
            )
    pa.default_memory_pool().release_unused()


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    """Return this Python worker's encoder, which is reused across tasks with its word cache."""
    return Encoder(definition)


class Encoder:
    """Produces the same token ids as ``tokenizers``, without adding special tokens.

    If the tokenizer drops whitespace and no token spans it, a text's ids are the concatenation of
    its words' ids. Each distinct word is then encoded only once, which is several times faster.
    """

    def __init__(self, definition: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        text_ids, word_ids = (
            self._ids(t)[0] for t in ([_SPACING_PROBE], _SPACING_PROBE.split())
        )
        self._by_word = np.array_equal(text_ids, word_ids)
        self._separator = self._ids([_SEPARATOR])[0]
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> Encoded:
        """Return the token ids of all texts as one flat array, with each text's offsets into it."""
        if not self._by_word:
            id_lists = self._in_slices(texts, self._ids)
            return id_lists.values.to_numpy(), id_lists.offsets.to_numpy().astype(
                np.int64
            )
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.values.dictionary_encode()
        id_lists = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        offsets = id_lists.offsets.to_numpy()[words.offsets.to_numpy()]
        return id_lists.values.to_numpy(), offsets.astype(np.int64)

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Return token ids for distinct words, caching the first seen (mostly the common ones)."""
        indices = np.full(len(words), -1)
        matches = pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        uncached = words.filter(indices < 0)
        indices[indices < 0] = len(self._words) + np.arange(len(uncached))
        word_ids = pa.concat_arrays(
            [self._word_ids, self._in_slices(uncached, self._ids_of_words)]
        )
        self._words = pa.concat_arrays([self._words, uncached])[:_WORD_CACHE_SIZE]
        self._word_ids = word_ids[:_WORD_CACHE_SIZE]
        return word_ids.take(indices)

    def _ids_of_words(self, words: list[str]) -> Encoded:
        """Encode words in delimited batches, or individually if the separator id is ambiguous."""
        sep = f" {_SEPARATOR} "
        starts = range(0, len(words), _WORDS_PER_CALL)
        ids, _ = self._ids(
            [sep.join([*words[i : i + _WORDS_PER_CALL], ""]) for i in starts]
        )
        is_sep = np.isin(ids, self._separator)
        if len(self._separator) != 1 or is_sep.sum() != len(words):
            return self._ids(words)
        return ids[~is_sep], np.append(
            0, np.flatnonzero(is_sep) - np.arange(len(words))
        )

    def _ids(self, texts: list[str]) -> Encoded:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_offsets(
            [*map(len, ids)]
        )

    @staticmethod
    def _in_slices(
        texts: pa.Array, encode: Callable[[list[str]], Encoded]
    ) -> pa.ListArray:
        """Encode in small chunks, because ``tokenizers`` needs 100x its input size in memory."""
        chunks = (
            encode(texts[span].to_pylist())
            for span in slice_by_bytes(texts, _LIBRARY_BYTES)
        )
        return pa.concat_arrays(
            [pa.ListArray.from_arrays(offsets, ids) for ids, offsets in chunks]
        )
