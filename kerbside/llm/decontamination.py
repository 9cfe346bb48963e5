"""Detect exact and approximate benchmark contamination using a q-gram filter and banded alignment.

By the q-gram lemma, a passage of m characters that occurs with at most k edits shares at least
m + 1 - q(k + 1) q-grams with the matching text, all on k + 1 adjacent diagonals. Counting shared
q-grams in a sliding window over overlapping diagonal bands therefore has no false negatives,
regardless of the passage's offset in its item, and leaves few candidates to align.
"""

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    every,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from kerbside.llm.corpus import (
    Columns,
    chunks,
    flat_map_chunks,
    select_keyed_texts,
    row_key,
    temp_column_name,
    stream,
    sanitised_text,
)
from kerbside.llm.flat import (
    LOWER_CASE_WORDS,
    Chars,
    sizes_to_bounds,
    find,
    group_indices,
    concat_ranges,
    window_hashes,
)
from kerbside.operators.skew import skew_safe_join
from kerbside.sources.scratch import as_table, materialise_with_size

_SECTION_FILE_BYTES = 1 << 26
_TEXT_BATCH_BYTES = 1 << 25
_HITS_AT_ONCE = 1 << 20
_BANDS_AT_ONCE = 1 << 12
_PASSAGES_PER_SECTION = 1 << 12
_PASSAGES_PER_RUN = 32


@dataclass(frozen=True)
class LeakOptions:
    """Leak detection settings. Lengths are measured after normalising case, punctuation and whitespace.

    A passage is any substring of ``passage_chars`` characters in an item, or the whole item if shorter.
    A match allows ``error_rate`` edits per character; for very short passages the edit budget is capped
    so that one q-gram stays intact. Items shorter than ``min_chars`` require an exact whole-word match.

    These short items may be everyday phrases. One is treated as *common* rather than leaked if the number
    of distinct texts containing it exceeds both ``common_texts`` and ``common_share`` of the documents.
    """

    error_rate: float = 0.1
    passage_chars: int = 100
    min_chars: int = 20
    q: int = 8
    common_texts: int = 100
    common_share: float = 0.001

    def __post_init__(self) -> None:
        if not (
            1 <= self.q <= self.min_chars <= self.passage_chars
            and 0 <= self.error_rate * self.q < 1
        ):
            raise ValueError(
                "Needs 1 <= q <= min_chars <= passage_chars and 0 <= error_rate < 1 / q"
            )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    options: LeakOptions = LeakOptions(),
    passages_per_block: int = 20_000,
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) with a matching passage.

    ``doc`` is the document's ``row_key``, ``edits`` is the minimum edit distance of any passage, and
    ``start`` and ``end`` give the approximate span of the matches in the original text. ``is_common``
    flags matches of common items. Duplicate rows count once, null ids are treated as ordinary ids,
    and texts or items with no letters or digits never match.

    Documents are scanned once and never shuffled. Each task streams the materialised benchmark in
    blocks about the size of ``passages_per_block`` concatenated passages and searches its texts for each.
    """
    sections = materialise_with_size(
        _split_into_sections(benchmark, options).distinct()
    )
    observation = Observation()
    block_bytes = passages_per_block * options.passage_chars
    files = _distribute_to_executors(sections.frame, sections.size_bytes)
    is_single_block = (
        len(files) == 1
        and sections.size_bytes < block_bytes
        and sections.rows <= passages_per_block
    )

    def read_blocks() -> Iterator[_BenchmarkBlock]:
        for file in files:
            batches = pq.ParquetFile(SparkFiles.get(file)).iter_batches(
                passages_per_block, use_threads=False
            )
            yield from (
                _BenchmarkBlock(block, options)
                for block in chunks(batches, block_bytes)
            )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for text_batches in [batches] if is_single_block else _windows(batches):
            for block in read_blocks():
                yield from map(block.search, chunks(text_batches))

    schema = "doc_id bigint, text_hash int, item_id bigint, is_short boolean, edits int, start bigint, end bigint"
    observed_docs = select_keyed_texts(docs).observe(
        observation, count("*").alias("docs")
    )
    matches = as_table(stream(observed_docs, search_partition, schema)).withColumn(
        "item", struct("item_id", "is_short")
    )
    text_counts = materialise_with_size(
        matches.filter("is_short")
        .groupBy("item")
        .agg(count_distinct("text_hash").alias("texts"))
    )
    common_threshold = (
        max(options.common_texts, options.common_share * observation.get["docs"])
        if text_counts.rows
        else 0
    )
    return (
        matches.join(text_counts.join_side, "item", "left")
        .groupBy(struct("doc_id", "text_hash").alias("doc"), "item_id")
        .agg(
            *map(
                F.expr,
                ("min(edits) AS edits", "min(start) AS start", "max(end) AS end"),
            ),
            every(coalesce("texts", lit(0)) > common_threshold).alias("is_common"),
        )
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, options: LeakOptions = LeakOptions()
) -> DataFrame:
    """Add a ``contaminated`` flag, the ``find_leaks`` matches as ``leaks``, and the ignored ``common_items``.

    Returns one row per input row.
    """
    join_key = temp_column_name()
    matches_col = temp_column_name()
    is_common = col("is_common")
    match_exprs = {
        "leaks": when(~is_common, struct("item_id", "edits", "start", "end")),
        "common_items": when(is_common, col("item_id")),
    }
    match_lists = struct(
        *(
            sort_array(collect_list(expr)).alias(name)
            for name, expr in match_exprs.items()
        )
    )
    doc_matches = (
        find_leaks(docs, benchmark, options)
        .groupBy(col("doc").alias(join_key))
        .agg(match_lists.alias(matches_col))
    )
    new_columns = {
        name: coalesce(col(matches_col)[name], array()) for name in match_exprs
    }
    joined = skew_safe_join(
        docs.withColumn(join_key, row_key()), doc_matches, [join_key]
    )
    return joined.withColumns(
        {"contaminated": size(new_columns["leaks"]) > 0, **new_columns}
    ).drop(join_key, matches_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, options: LeakOptions = LeakOptions()
) -> DataFrame:
    """Drop rows that ``find_leaks`` matches to a non-common item, leaving the rest unchanged."""
    join_key = temp_column_name()
    contaminated_keys = (
        find_leaks(docs, benchmark, options)
        .filter("NOT is_common")
        .select(col("doc").alias(join_key))
        .distinct()
    )
    return skew_safe_join(
        docs.withColumn(join_key, row_key()), contaminated_keys, [join_key], "left_anti"
    ).drop(join_key)


def _distribute_to_executors(rows: DataFrame, size_bytes: int) -> list[str]:
    """Write rows to a few files, distribute them to all current and future executors, and return the file names."""
    paths = as_table(
        rows.repartition(max(1, math.ceil(size_bytes / _SECTION_FILE_BYTES)))
    ).inputFiles()
    for path in paths:
        rows.sparkSession.sparkContext.addFile(path)
    return [path.rpartition("/")[2] for path in paths]


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """Buffer text batches into groups large enough to amortise indexing every benchmark block."""
    for first_batch in batches:
        buffer = [first_batch]
        while sum(batch.nbytes for batch in buffer) < _TEXT_BATCH_BYTES and (
            next_batch := next(batches, None)
        ):
            buffer.append(next_batch)
        yield buffer


def _normalise_texts(texts: pa.Array) -> tuple[Chars, np.ndarray]:
    """Return the texts as lower-case words, each followed by a space, and each character's original offset."""
    chars = Chars.of(texts.to_pylist()).mapped(LOWER_CASE_WORDS)
    positions = chars.single_spaced()
    normalised = chars.only(positions)
    return normalised, positions - np.repeat(
        chars.bounds[:-1], np.diff(normalised.bounds)
    )


def _split_into_sections(benchmark: DataFrame, options: LeakOptions) -> DataFrame:
    """Normalise items and split very long ones into overlapping sections, so every passage fits within a section."""
    step = _PASSAGES_PER_SECTION
    overlap = options.passage_chars - 1

    def split_items(chunk: pa.RecordBatch) -> Columns:
        item_ids, sections = [], []
        for item_id, text in zip(
            chunk["item_id"].to_pylist(),
            map(str.rstrip, _normalise_texts(chunk["text"])[0].strings()),
        ):
            if text:
                starts = range(0, max(1, len(text) - overlap), step)
                item_ids += [item_id] * len(starts)
                sections += [text[start : start + step + overlap] for start in starts]
        return {"item_id": item_ids, "section": sections}

    return flat_map_chunks(
        benchmark.select("item_id", sanitised_text()),
        split_items,
        "item_id bigint, section string",
    )


def _iter_batches(matrix: np.ndarray) -> Iterator[np.ndarray]:
    return (
        matrix[:, start : start + _BANDS_AT_ONCE]
        for start in range(0, matrix.shape[1], _BANDS_AT_ONCE)
    )


def _merge_matches(matches: np.ndarray) -> np.ndarray:
    """Aggregate matches by text and section, taking the minimum edits, earliest start and latest end."""
    texts, sections, edits, starts, ends = matches[:, np.lexsort(matches[:2])]
    group_starts = np.flatnonzero(np.diff(sections << 32 | texts, prepend=-1))
    minima = (np.minimum.reduceat(values, group_starts) for values in (edits, starts))
    return np.stack(
        [
            texts[group_starts],
            sections[group_starts],
            *minima,
            np.maximum.reduceat(ends, group_starts),
        ]
    )


class _BenchmarkBlock:
    """A block of benchmark sections, indexed for exact and approximate matching."""

    def __init__(self, sections: pa.RecordBatch, options: LeakOptions):
        is_short = pc.less(pc.utf8_length(sections["section"]), options.min_chars)
        long = sections.filter(pc.invert(is_short))
        short = sections.filter(is_short)
        self._item_ids = pa.concat_arrays([long["item_id"], short["item_id"]])
        self._first_short = len(long)
        self._passages = _PassageIndex(long["section"].to_pylist(), options)
        self._phrases = ahocorasick.Automaton()
        for section_idx, phrase in enumerate(short["section"].to_pylist(), len(long)):
            # East Asian wide-character scripts do not separate words with spaces.
            prefix, suffix = (
                "" if unicodedata.east_asian_width(phrase[pos]) == "W" else " "
                for pos in (0, -1)
            )
            pattern = prefix + phrase + suffix
            self._phrases.add_word(
                pattern,
                [
                    *self._phrases.get(pattern, []),
                    (section_idx, len(phrase), len(suffix)),
                ],
            )
        self._phrases.make_automaton()

    def search(self, chunk: pa.RecordBatch) -> Columns:
        """Return one row per document and section with a passage that matches within its edit budget."""
        chars, original_offsets = _normalise_texts(chunk["text"])
        matches = np.concatenate(
            [self._exact_matches(chars), *self._passages.search(chars)], axis=1
        )
        texts, sections, edits, starts, ends = _merge_matches(matches)
        return {
            "doc_id": chunk["doc_id"].take(texts),
            "text_hash": chunk["text_hash"].take(texts),
            "item_id": self._item_ids.take(sections),
            "is_short": sections >= self._first_short,
            "edits": edits,
            "start": original_offsets[starts],
            "end": original_offsets[ends - 1] + 1,
        }

    def _exact_matches(self, chars: Chars) -> np.ndarray:
        matches = [
            (
                text_idx,
                section_idx,
                0,
                chars.bounds[text_idx] + end - padding - length,
                chars.bounds[text_idx] + end - padding,
            )
            for text_idx, text in enumerate(
                chars.strings() if len(self._phrases) else []
            )
            for end, phrases in self._phrases.iter(" " + text)
            for section_idx, length, padding in phrases
        ]
        return np.array(matches, np.int64).reshape(-1, 5).T


class _PassageIndex:
    """A hash index from q-grams to their offsets in one block of sections.

    Hash collisions only inflate counts, and alignment removes the resulting false positives. A diagonal is
    a text position minus a section offset. A band is two adjacent strips of diagonals, each wider than the
    largest edit budget. A run is a group of candidate passages at consecutive offsets in one band.
    """

    def __init__(self, sections: list[str], options: LeakOptions):
        self._chars = Chars.of(sections, ending="")
        self._q = options.q
        lengths = np.diff(self._chars.bounds)
        self._sizes = np.minimum(lengths, options.passage_chars)
        self._last_offsets = lengths - self._sizes
        self._budgets = np.minimum(
            (self._sizes * options.error_rate + 1e-9).astype(int),
            self._sizes // self._q - 1,
        )
        self._needed = self._sizes + 1 - self._q * (self._budgets + 1)
        self._strip = int(self._budgets.max(initial=0)) + 1
        self._reach = options.passage_chars + 2 * self._strip
        self._least_diagonal = -int(lengths.max(initial=0)) - 2 * self._strip

        gram_counts = lengths - self._q + 1
        self._slot_bits = int(gram_counts.sum()).bit_length() + 3
        slots = self._slots(self._chars.points)[
            concat_ranges(self._chars.bounds[:-1], gram_counts)
        ]
        order = np.argsort(slots)
        self._gram_sections = group_indices(sizes_to_bounds(gram_counts))[order].astype(
            np.int32
        )
        self._gram_offsets = concat_ranges(0, gram_counts)[order].astype(np.int32)
        self._slot_bounds = sizes_to_bounds(
            np.bincount(slots, minlength=1 << self._slot_bits)
        ).astype(np.int32)

    def search(self, chars: Chars) -> Iterator[np.ndarray]:
        """Yield batches of (text, section, edits, start, end) for passages found in the normalised texts."""
        for hits in self._shared_grams(chars.points):
            for runs in _iter_batches(self._per_text(chars, self._full_runs(*hits))):
                yield from (
                    _merge_matches(self._matches(chars, *batch))
                    for batch in _iter_batches(self._hopeful(chars, runs))
                )

    def _slots(self, code_points: np.ndarray) -> np.ndarray:
        return (
            window_hashes(code_points, self._q) >> np.uint64(64 - self._slot_bits)
        ).view(np.int64)

    def _shared_grams(
        self, code_points: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the strip and offset of each shared q-gram, in overlapping batches of bounded size.

        The upper 32 bits of a strip id, and of the band starting at that strip, hold the section index.
        """
        slots = self._slots(code_points)
        slot_starts = self._slot_bounds.take(slots)
        counts = self._slot_bounds[1:].take(slots) - slot_starts
        positions = np.flatnonzero(counts)
        slot_starts = slot_starts[positions]
        counts = counts[positions]
        batch_starts = np.flatnonzero(
            np.diff(np.cumsum(counts) // _HITS_AT_ONCE, prepend=-1)
        )
        for start, end in zip(batch_starts, [*batch_starts[1:], len(positions)]):
            batch = slice(
                start, np.searchsorted(positions, positions[end - 1] + self._reach)
            )
            grams = concat_ranges(slot_starts[batch], counts[batch])
            offsets = self._gram_offsets[grams]
            strips = (
                np.repeat(positions[batch] - self._least_diagonal, counts[batch])
                - offsets
            ) // self._strip
            yield self._gram_sections[grams].astype(np.int64) << 32 | strips, offsets

    def _full_bands(self, strips: np.ndarray) -> np.ndarray:
        """Return the bands whose total hit count meets the q-gram lemma's threshold."""
        strips, counts = np.unique(strips, return_counts=True)
        candidate_strips = strips[2 * counts >= self._needed[strips >> 32]]
        bands = np.union1d(candidate_strips - 1, candidate_strips)
        counts = np.append(counts, 0)
        return bands[
            counts[find(strips, bands)] + counts[find(strips, bands + 1)]
            >= self._needed[bands >> 32]
        ]

    def _full_runs(self, strips: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return (section, first diagonal, first offset, length) for each run whose passages pass the q-gram filter."""
        bands, has_band = self._full_bands(strips), np.zeros(len(self._sizes), bool)
        has_band[bands >> 32] = True
        candidates = np.flatnonzero(has_band[strips >> 32])
        hits = np.concatenate(
            [
                find(bands, strips[candidates] - shift) << 32 | offsets[candidates]
                for shift in (0, 1)
            ]
        )
        hits = np.unique(hits[hits >> 32 < len(bands)])
        sections = bands[hits >> 32] >> 32
        band_bases = hits >> 32 << 32

        # For each hit, find the passages that have it as their first hit and also cover the last required hit.
        last_required_hits = np.append(hits, (len(bands) + 1) << 32).take(
            np.arange(len(hits)) + self._needed[sections] - 1, mode="clip"
        )
        starts = np.maximum(
            last_required_hits + self._q - self._sizes[sections], band_bases
        )
        starts[1:] = np.maximum(starts[1:], hits[:-1] + 1)
        ends = np.minimum(hits, band_bases + self._last_offsets[sections]) + 1
        starts, ends = starts[starts < ends], ends[starts < ends]
        starts, ends = (
            starts[starts != np.roll(ends, 1)],
            ends[ends != np.roll(starts, -1)],
        )

        run_counts = -((starts - ends) // _PASSAGES_PER_RUN)
        run_starts = (
            np.repeat(starts, run_counts)
            + concat_ranges(0, run_counts) * _PASSAGES_PER_RUN
        )
        lengths, bands = (
            np.minimum(np.repeat(ends, run_counts) - run_starts, _PASSAGES_PER_RUN),
            bands[run_starts >> 32],
        )
        diagonals = (bands & 0xFFFFFFFF) * self._strip + self._least_diagonal
        return np.stack([bands >> 32, diagonals, run_starts & 0xFFFFFFFF, lengths])

    def _per_text(self, chars: Chars, runs: np.ndarray) -> np.ndarray:
        """Repeat each run for every overlapping text long enough to contain a passage, prepending the text index."""
        sections, diagonals, offsets, lengths = runs
        spans = [
            diagonals + offsets,
            diagonals + offsets + lengths + self._sizes[sections] + 2 * self._strip,
        ]
        first, last = (
            np.searchsorted(
                chars.bounds, np.clip(spans, 0, len(chars.points) - 1), side="right"
            )
            - 1
        )
        texts = concat_ranges(first, last - first + 1)
        run_indices = group_indices(sizes_to_bounds(last - first + 1))
        is_long_enough = (
            np.diff(chars.bounds)[texts]
            >= (self._sizes - self._budgets)[sections[run_indices]]
        )
        return np.vstack([texts, runs[:, run_indices]])[:, is_long_enough]

    def _hopeful(self, chars: Chars, runs: np.ndarray) -> np.ndarray:
        """Return (text, section, diagonal, offset) for each passage in runs whose shared substring is within budget.

        A substring's edit distance is a lower bound for the passage, so one alignment can prune a whole run.
        """
        texts, sections, diagonals, offsets, lengths = runs
        shared_spans = offsets + lengths - 1, np.maximum(
            self._sizes[sections] - lengths + 1, 0
        )
        edits, _ = self._align(chars, texts, sections, diagonals, *shared_spans)
        lengths = np.where(edits <= self._budgets[sections], lengths, 0)
        return np.vstack(
            [np.repeat(runs[:3], lengths, axis=1), concat_ranges(offsets, lengths)]
        )

    def _matches(
        self,
        chars: Chars,
        texts: np.ndarray,
        sections: np.ndarray,
        diagonals: np.ndarray,
        offsets: np.ndarray,
    ) -> np.ndarray:
        """Return (text, section, edits, start, end) for each passage whose best alignment is within the edit budget."""
        sizes = self._sizes[sections]
        edits, ends = self._align(chars, texts, sections, diagonals, offsets, sizes)
        # A passage of a longer item can extend past the quoted text, costing at least one edit per two characters.
        overhang = np.minimum(
            2 * edits, np.minimum(self._last_offsets[sections], sizes // 4)
        )
        starts = np.clip(
            ends - sizes + overhang, chars.bounds[texts], chars.bounds[texts + 1] - 2
        )
        ends = np.clip(ends - overhang, starts + 1, chars.bounds[texts + 1] - 1)
        return np.stack([texts, sections, edits, starts, ends])[
            :, edits <= self._budgets[sections]
        ]

    def _align(
        self,
        chars: Chars,
        texts: np.ndarray,
        sections: np.ndarray,
        diagonals: np.ndarray,
        offsets: np.ndarray,
        sizes: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the edit distance and end position of the best banded alignment of each section substring.

        Vectorised across bands, advancing one substring character at a time. ``cost`` holds the minimum
        edit distance on each diagonal. Positions outside a band's own text are masked so they never match.
        """
        starts = self._chars.bounds[sections] + offsets
        width = 2 * self._strip
        num_rows = int(sizes.max())
        positions = diagonals + offsets + np.arange(num_rows + width)[:, None]
        in_bounds = (positions >= chars.bounds[texts]) & (
            positions < chars.bounds[texts + 1] - 1
        )
        text_points = np.where(in_bounds, chars.points.take(positions, mode="clip"), 0)
        gaps = [1 << power for power in range((width - 1).bit_length())]
        cost, final_cost = np.zeros(
            (2, width, len(texts)), np.min_scalar_type(num_rows + width)
        )
        for row in range(num_rows):
            prev_cost = cost
            cost = cost + (
                text_points[row : row + width]
                != self._chars.points.take(starts + row, mode="clip")
            )
            np.minimum(cost[:-1], prev_cost[1:] + 1, out=cost[:-1])
            for gap in gaps:
                np.minimum(cost[gap:], cost[:-gap] + gap, out=cost[gap:])
            if len(done := np.flatnonzero(sizes == row + 1)):
                final_cost[:, done] = cost[:, done]
        return (
            final_cost.min(axis=0).astype(np.int64),
            diagonals + offsets + final_cost.argmin(axis=0) + sizes,
        )
