"""Column expressions that find and replace text spans by code point offset.

A span is a struct with a ``start`` and an exclusive ``end``. All expressions run in subquadratic
time in both the text length and the number of spans.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute cumulative sums or maxima over an array of non-negative integers.

    Uses a prefix scan that doubles the stride at each step.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda total, i: combine(
                total, F.coalesce(F.get(acc, i - stride), F.lit(0))
            ),
        )

    def scan(values: Column) -> Column:
        last_step = F.log2(F.size(values) + 0.5).cast("int")
        return F.aggregate(
            F.sequence(F.lit(0), F.greatest(last_step, F.lit(0))), values, scan_step
        )

    return let(numbers, scan)


def matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches as spans with their ``value``."""

    def to_spans(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        segment_lengths = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        spans = F.zip_with(
            values,
            running(segment_lengths, lambda a, b: a + b),
            lambda value, end: F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )
        return F.when(F.size(values) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), to_spans)


def encode_fixed_width(text: Column) -> Column:
    """Encode text at four bytes per code point, giving ``slice_fixed_width`` random access."""
    return F.encode(text, "UTF-32")


def slice_fixed_width(encoded: Column, start: Column, end: Column) -> Column:
    """Extract a substring from ``encode_fixed_width`` output. It is empty if ``end <= start``."""
    sliced = F.substring(encoded, 4 * start + 1, 4 * F.greatest(end - start, F.lit(0)))
    # The decoder strips one leading byte order mark, so prepend one to preserve any in the text.
    return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), sliced), "UTF-32")


def replace(
    text: Column, spans: Column, filler: Callable[[Column, Column], Column]
) -> Column:
    """Replace each span in the text with ``filler(span, length)``.

    Where spans overlap, the overlap belongs to the earlier span. ``length`` is the span's length
    after trimming that overlap, and spans with no remaining length are skipped.
    """

    def rewrite(encoded: Column, sorted_spans: Column, prev_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            length = span["end"] - F.greatest(span["start"], prev_ends[i])
            replacement = F.when(length > 0, filler(span, length)).otherwise("")
            return F.concat(
                slice_fixed_width(encoded, prev_ends[i], span["start"]), replacement
            )

        suffix = slice_fixed_width(encoded, F.element_at(prev_ends, -1), F.length(text))
        return F.concat(
            F.array_join(F.transform(sorted_spans, build_segment), ""), suffix
        )

    def replace_sorted(sorted_spans: Column) -> Column:
        max_ends = F.array_prepend(running(sorted_spans["end"], F.greatest), 0)
        return let(
            max_ends,
            lambda prev_ends: let(
                encode_fixed_width(text),
                lambda encoded: rewrite(encoded, sorted_spans, prev_ends),
            ),
        )

    return F.when(
        F.size(spans) > 0, let(F.sort_array(spans), replace_sorted)
    ).otherwise(text)
