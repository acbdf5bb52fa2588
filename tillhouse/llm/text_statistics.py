"""Word, line and character counts used to assess text quality."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession

from tillhouse.llm.steps import make_text_udf
from tillhouse.llm.words import Words, coverage_mask, in_range, mix, not_space

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

COUNTS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a window of REPEAT_WINDOW that the text has more than once",
    "n_lines": "lines with a word",
    "n_capitals": "letters A to Z",
    "n_digits": "digits 0 to 9",
    "n_punctuation": "other ASCII characters in words that are no letters, symbols included",
}


def text_statistics(spark: SparkSession, text: Column) -> Column:
    """Return a struct with one field per entry in ``COUNTS``. ``text`` must not be null."""
    return make_text_udf(
        spark, _compute_counts, ", ".join(f"{name} long" for name in COUNTS)
    )(text)


def _compute_counts(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    data = words.data

    def count_per_text(
        mask: np.ndarray, bounds: np.ndarray = words.text_offsets
    ) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))

    in_word = not_space(data)
    is_upper = in_range(data, "A", "Z")
    is_digit = in_range(data, "0", "9")
    is_alphanumeric = is_upper | is_digit | in_range(data, "a", "z") | (data >= 0x80)
    is_continuation_byte = (data & 0xC0) == 0x80
    lines_per_text = [
        [line for line in text.split(b"\n") if line and not line.isspace()]
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    counts = {
        "n_words": words.counts,
        "word_chars": np.diff(words.text_offsets)
        - count_per_text(~in_word | is_continuation_byte),
        "n_symbols": count_per_text(
            np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
        ),
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": count_per_text(_repeated_window_mask(words), words.bounds),
        "n_lines": [len(lines) for lines in lines_per_text],
        "n_capitals": count_per_text(is_upper),
        "n_digits": count_per_text(is_digit),
        "n_punctuation": count_per_text(in_word & ~is_alphanumeric),
    }
    columns = [pa.array(counts[name], pa.int64()) for name in COUNTS]
    return pa.StructArray.from_arrays(columns, list(COUNTS))


def _repeated_window_mask(words: Words) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW)
    keys = words.window_hashes(REPEAT_WINDOW)[starts] ^ mix(
        words.text_of[starts].astype(np.uint64)
    )
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    return coverage_mask(repeated_starts, repeated_starts + REPEAT_WINDOW, len(words))
