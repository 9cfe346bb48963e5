"""Column expressions for text spans: arrays of structs with ``start``, ``end`` and ``kind``.

Offsets are 0-based code point positions, and ``end`` is exclusive. Each expression runs in roughly
linear time in the length of the text, regardless of the number of spans.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    call_function,
    coalesce,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    get,
    greatest,
    length,
    lit,
    log2,
    sequence,
    sha2,
    size,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

# Prepended before decoding so that a UTF-32 slice that begins with U+FEFF keeps that character.
_BYTE_ORDER_MARK = bytes([0x00, 0x00, 0xFE, 0xFF])


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` only once, even if ``body`` references it for every element of an array."""
    return transform(F.array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of an array of non-negative integers in O(log n) passes."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(array) + 1).cast("int")), array, scan_step
        )

    return let(values, scan)


def merged(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into (``start``, ``end``) intervals. Spans must be sorted by ``start``."""

    def merge_intervals(starts: Column, max_ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: coalesce(start > get(max_ends, i - 1), lit(True))
        )
        merged_ends = F.filter(
            max_ends, lambda end, i: coalesce(get(starts, i + 1) > end, lit(True))
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    bounds = let(
        spans,
        lambda array: F.array(array["start"], prefix_scan(array["end"], greatest)),
    )
    return let(bounds, lambda pair: merge_intervals(pair[0], pair[1]))


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span in the text with ``replacement(span)``. Spans must be sorted by ``start``.

    Every covered character is removed, even where spans overlap. A span nested in another gets no replacement.
    """

    def rebuild_text(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            encoded = substring(utf32, 4 * start + 1, 4 * greatest(end - start, lit(0)))
            return decode(concat(lit(_BYTE_ORDER_MARK), encoded), "UTF-32")

        def render_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            return when(
                span["end"] > prev_end,
                concat(slice_text(prev_end, span["start"]), replacement(span)),
            )

        tail = slice_text(element_at(max_ends, -1), length(text))
        return concat(array_join(transform(spans, render_segment), ""), tail)

    # UTF-32 is fixed-width and allows random access, whereas slicing a string scans from its start.
    inputs = struct(
        encode(text, "UTF-32").alias("wide"),
        prefix_scan(spans["end"], greatest).alias("covered"),
    )
    return when(
        size(spans) > 0, let(inputs, lambda x: rebuild_text(x.wide, x.covered))
    ).otherwise(text)


def span_report(spans: Column, base_kinds: Sequence[str]) -> list[Column]:
    """Return summary columns for spans with a ``base`` flag, for comparing runs without exposing any text.

    ``n_<kind>`` counts the base spans of a kind, ``spans`` lists all spans as ``kind:start:end``, and
    ``base_sha256`` is the digest of that list for the base spans only.
    """

    def format_spans(array: Column) -> Column:
        return array_join(
            transform(
                array, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_kind(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter(spans, lambda span: span.base)
    return [
        *map(count_kind, base_kinds),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
