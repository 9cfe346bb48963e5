"""Corpus-wide deduplication of lines and passages, keeping the first occurrence of each.

Texts are split into segments, whose normalised words are hashed and grouped across the corpus. Every
non-blank line is a segment. A passage that was pasted mid-line or rewrapped shares no line with its
source, so fixed-length excerpts are segments too. They are selected by content alone (winnowing;
Schleimer et al., 2003), so the same excerpts are selected in every copy.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    sort_array,
    struct,
    when,
)

from kerbside.llm.corpus import (
    Columns,
    flat_map_chunks,
    select_keyed_texts,
    row_key,
    temp_column_name,
    sanitised_text,
    with_text,
)
from kerbside.llm.flat import (
    SPACE,
    CharMap,
    Chars,
    Words,
    concat_ranges,
    mix64,
    sequence_hashes,
    window_hashes,
)
from kerbside.llm.spans import merged, replace_spans
from kerbside.operators.skew import skew_safe_join
from kerbside.sources.scratch import as_table

_MAX_RANK = 2**63 - 1
_LOWER_CASE = CharMap(lambda char: SPACE if char.isspace() else ord(char.lower()[0]))

HashedSpans = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class RepeatOptions:
    """Thresholds for detecting duplicates that are not whole lines. Duplicate lines are detected at any length.

    A duplicate of at least ``passage_words`` words is detected at any position. For such a passage within a
    line, at least ``excerpt_words`` are removed and at most ``passage_words - excerpt_words`` remain at each end.
    """

    excerpt_words: int = 32
    passage_words: int = 50

    def __post_init__(self) -> None:
        if not 1 <= self.excerpt_words <= self.passage_words:
            raise ValueError("Needs 1 <= excerpt_words <= passage_words")


def find_repeats(
    docs: DataFrame, options: RepeatOptions = RepeatOptions()
) -> DataFrame:
    """Return each duplicate segment's ``doc`` (a ``row_key``), ``start``, ``end``, ``is_line`` and ``source_id``.

    Occurrences are ordered by ``doc_id``, nulls last, then by offset; ``source_id`` is the document of the
    first. Rows with the same id tie, so they are not duplicates of each other. Matching ignores only case
    and the amount of whitespace: words are whitespace-delimited and include punctuation. Blank lines are
    kept. Segments are considered equal if their 64-bit digests match.
    """

    def extract_segments(chunk: pa.RecordBatch) -> Columns:
        chars = Chars.of(chunk["text"].to_pylist())
        lowered = chars.mapped(_LOWER_CASE)
        words = Words.runs(lowered, lowered.points != SPACE)
        lines = _hash_lines(chars, words)
        digests, starts, ends = map(
            np.concatenate, zip(lines, _winnow_excerpts(words, options))
        )
        text_indices = np.searchsorted(chars.bounds, starts, side="right") - 1
        seen_in_doc = np.ones(len(text_indices), bool)
        seen_in_doc[np.unique(digests + mix64(text_indices), return_index=True)[1]] = (
            False
        )
        return {
            "doc_id": chunk["doc_id"].take(text_indices),
            "text_hash": chunk["text_hash"].take(text_indices),
            "digest": digests.view(np.int64),
            "start": starts - chars.bounds[text_indices],
            "end": np.minimum(ends, chars.bounds[text_indices + 1] - 1)
            - chars.bounds[text_indices],
            "is_line": np.arange(len(text_indices)) < len(lines[0]),
            "again": seen_in_doc,
        }

    schema = "doc_id bigint, text_hash int, digest bigint, start int, end int, is_line boolean, again boolean"
    segments = as_table(
        flat_map_chunks(select_keyed_texts(docs), extract_segments, schema)
    )
    rank = coalesce("doc_id", lit(_MAX_RANK))
    first_per_doc = segments.filter("NOT again").drop("again")
    earliest = first_per_doc.groupBy("digest").agg(
        F.min(rank).alias("source_id"), count("*").alias("uses")
    )
    # Materialise before the join so that both sides are reshuffled and Spark can split skewed partitions.
    duplicate_digests = as_table(earliest.filter("uses > 1").drop("uses"))
    cross_doc = first_per_doc.join(duplicate_digests, "digest").filter(
        rank > col("source_id")
    )
    within_doc = (
        segments.filter("again").drop("again").withColumn("source_id", col("doc_id"))
    )
    doc_key = struct("doc_id", "text_hash").alias("doc")
    return cross_doc.unionByName(within_doc).select(
        doc_key, "start", "end", "is_line", "source_id"
    )


def remove_repeats(
    docs: DataFrame, options: RepeatOptions = RepeatOptions()
) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from ``text``, and add them as ``removed`` with original offsets.

    ``removed_lines`` holds only the spans removed as whole lines. Every row is kept, even if its text becomes
    empty, and duplicate rows get the same result. Null and empty texts are unchanged.
    """
    key_col = temp_column_name()
    spans_col = temp_column_name()
    span = struct("start", "end")
    span_exprs = {"removed": span, "removed_lines": when(col("is_line"), span)}
    spans = struct(
        *(
            merged(sort_array(collect_set(expr))).alias(name)
            for name, expr in span_exprs.items()
        )
    )
    spans_per_doc = (
        find_repeats(docs, options)
        .groupBy(col("doc").alias(key_col))
        .agg(spans.alias(spans_col))
    )
    annotated = skew_safe_join(
        docs.withColumn(key_col, row_key()), spans_per_doc, [key_col]
    )
    annotated = annotated.withColumns(
        {name: coalesce(col(spans_col)[name], array()) for name in span_exprs}
    )
    return with_text(
        annotated, replace_spans(sanitised_text(), col("removed"), lambda span: lit(""))
    ).drop(key_col, spans_col)


def _hash_lines(chars: Chars, words: Words) -> HashedSpans:
    """Return the digest, start and end of each non-blank line. The span includes the line break."""
    line_starts = np.append(0, np.flatnonzero(chars.points == ord("\n")) + 1)
    bounds = np.searchsorted(words.starts, line_starts)
    non_blank = np.flatnonzero(np.diff(bounds))
    return (
        sequence_hashes(words.hashes, bounds)[non_blank],
        line_starts[non_blank],
        line_starts[non_blank + 1],
    )


def _winnow_excerpts(words: Words, options: RepeatOptions) -> HashedSpans:
    """Return the digest, start and end of the minimum-digest excerpt in each window of ``passage_words`` words."""
    digests = mix64(window_hashes(words.hashes, options.excerpt_words))
    selected = concat_ranges(
        words.bounds[:-1],
        np.maximum(np.diff(words.bounds) - options.passage_words + 1, 0),
    )
    if len(selected):
        windows = sliding_window_view(
            digests, options.passage_words - options.excerpt_words + 1
        )
        selected += windows.argmin(axis=1)[selected]
        selected = selected[np.diff(selected, prepend=-1) > 0]
    return (
        digests[selected],
        words.starts[selected],
        words.ends[selected + options.excerpt_words - 1],
    )
