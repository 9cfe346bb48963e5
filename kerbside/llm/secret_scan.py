"""Credential detection using regex rules, plus grammars learnt from their matches to find others of the same format."""

import re
import string
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, length, split, xxhash64

from kerbside.llm import automata
from kerbside.llm.corpus import Columns, annotate, flat_map_chunks, sanitised_text
from kerbside.llm.flat import CharMap, Chars, concat_ranges, find_true_runs
from kerbside.sources.scratch import checkpoint

# Maps each kind to a regex whose last group captures the credential, and that group's minimum length.
BASE_RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}

# Character set and minimum length of an assigned credential. A character's symbol is its 1-based index.
ALPHABET = string.digits + string.ascii_letters + "+/_.=-"
MIN_CANDIDATE_LENGTH = 12

# UUIDs look as random as credentials, but are only identifiers.
ALLOWLIST_PATTERN = "(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"

_SYMBOLS = CharMap(lambda char: ALPHABET.find(char) + 1)
_SYMBOL_COUNT = len(ALPHABET) + 1
_DOT, _EQUALS = (ALPHABET.index(char) + 1 for char in ".=")


@dataclass(frozen=True)
class SecretFormats:
    """An automaton for each kind of credential, and a background model of the corpus (``ordinary``)."""

    kinds: Mapping[str, automata.Automaton]
    ordinary: automata.Automaton


def extract_labelled_credentials(docs: DataFrame) -> DataFrame:
    """Return the ``kind`` and ``credential`` of every base rule match."""

    def extract_chunk(chunk: pa.RecordBatch) -> Columns:
        matches = list(_find_base_matches(chunk["text"]))
        return {
            "kind": [kind for _, kind, _ in matches],
            "credential": [match[match.lastindex] for *_, match in matches],
        }

    return flat_map_chunks(
        docs.select(sanitised_text()), extract_chunk, "kind string, credential string"
    )


def learn_formats(
    docs: DataFrame,
    credentials: DataFrame,
    examples_per_kind: int = 500,
    max_example_length: int = 256,
) -> SecretFormats:
    """Infer the format of each ``kind`` of ``credential``, and fit the background model on all of ``docs``.

    Each kind is fitted on at most ``examples_per_kind`` distinct examples, sampled by hash from those of
    up to ``max_example_length`` characters. Examples with a null kind or credential are ignored.
    """
    runs = credentials.dropna(subset=["kind", "credential"]).select(
        "kind", explode(split("credential", f"[^{ALPHABET}]+")).alias("run")
    )
    examples = checkpoint(
        runs.filter(length("run").between(1, max_example_length)).distinct()
    )

    def infer_format(kind: str) -> automata.Automaton:
        sample = (
            examples.filter(col("kind") == kind)
            .orderBy(xxhash64("run"), "run")
            .take(examples_per_kind)
        )
        return automata.infer_automaton(
            ([ALPHABET.index(char) + 1 for char in row.run] for row in sample),
            _SYMBOL_COUNT,
        )

    automata_by_kind = {
        kind: infer_format(kind)
        for (kind,) in sorted(examples.select("kind").distinct().collect())
    }
    return SecretFormats(
        automata_by_kind, automata.from_pair_counts(_count_symbol_bigrams(docs))
    )


def find_secrets(
    docs: DataFrame, formats: SecretFormats, min_log_odds: float = 25
) -> DataFrame:
    """Add ``secrets``: spans with ``start``, ``end``, ``kind``, ``base`` and ``log_odds``, ordered by start and kind.

    Base spans are full matches of ``BASE_RULES`` and are always kept. A candidate is a sufficiently long run of
    ``ALPHABET`` characters outside ``ALLOWLIST_PATTERN`` matches, minus a trailing dot, or a part of such a run
    delimited by ``.`` or ``=``. It is added as ``<kind>_format`` if its log-odds for that kind against the background
    model reach ``min_log_odds``, unless it overlaps a higher-scoring candidate or is fully covered by base spans.

    Every row is kept, including duplicates and rows with a null ``doc_id``. Null and empty texts have no spans.
    """

    def scan_texts(texts: pa.Array) -> Columns:
        chars = _encode_symbols(texts)
        spans: list[list[tuple]] = [[] for _ in texts]
        base_mask, accepted_mask = np.zeros((2, len(chars.points)), bool)
        for text_index, kind, match in _find_base_matches(texts):
            spans[text_index].append((*match.span(), kind, True, None))
            base_mask[slice(*chars.bounds[text_index] + match.span())] = True
        for start, end, kind, log_odds in _find_likely_secrets(
            chars.points, formats, min_log_odds
        ):
            if not (base_mask[start:end].all() or accepted_mask[start:end].any()):
                accepted_mask[start:end] = True
                text_index = np.searchsorted(chars.bounds, start, side="right") - 1
                spans[text_index].append(
                    (
                        *(start, end) - chars.bounds[text_index],
                        f"{kind}_format",
                        False,
                        log_odds,
                    )
                )
        return {
            "secrets": [sorted(text_spans, key=itemgetter(0)) for text_spans in spans]
        }

    schema = "secrets array<struct<start: int, end: int, kind: string, base: boolean, log_odds: double>>"
    return annotate(docs, sanitised_text(), scan_texts, schema)


def _matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield (text index, match) pairs. Arrow prefilters the texts so that Python scans only the few that match."""
    for text_index in pc.indices_nonzero(
        pc.match_substring_regex(texts, pattern)
    ).to_pylist():
        for match in re.finditer(pattern, texts[text_index].as_py(), re.ASCII):
            yield text_index, match


def _find_base_matches(texts: pa.Array) -> Iterator[tuple[int, str, re.Match]]:
    for kind, (pattern, min_length) in BASE_RULES.items():
        for text_index, match in _matches(texts, pattern):
            if len(match[match.lastindex]) >= min_length:
                yield text_index, kind, match


def _encode_symbols(texts: pa.Array) -> Chars:
    chars = Chars.of(texts.to_pylist()).mapped(_SYMBOLS)
    for text_index, match in _matches(texts, ALLOWLIST_PATTERN):
        chars.points[slice(*chars.bounds[text_index] + match.span())] = automata.END
    return chars


def _find_candidate_spans(symbols: np.ndarray) -> np.ndarray:
    """Return the start and end offsets of the candidates, which may overlap."""
    in_alphabet = symbols != automata.END
    full_runs = find_true_runs(in_alphabet)
    sub_runs = find_true_runs(in_alphabet & (symbols != _DOT) & (symbols != _EQUALS))
    full_runs[1] -= symbols[full_runs[1] - 1] == _DOT
    starts, ends = np.hstack(
        [
            runs[:, runs[1] - runs[0] >= MIN_CANDIDATE_LENGTH]
            for runs in (full_runs, sub_runs)
        ]
    )
    return np.stack(np.divmod(np.unique(starts << 32 | ends), 1 << 32))


def _find_likely_secrets(
    symbols: np.ndarray, formats: SecretFormats, min_log_odds: float
) -> Iterator[tuple]:
    """Yield (start, end, most likely kind, log-odds) for candidates that reach ``min_log_odds``, highest first."""
    if not formats.kinds:
        return
    starts, ends = _find_candidate_spans(symbols)
    candidates = symbols[concat_ranges(starts, ends - starts + 1)]
    candidates[np.cumsum(ends - starts + 1) - 1] = automata.END
    log_odds = np.array(
        [automaton.log_likelihoods(candidates) for automaton in formats.kinds.values()]
    )
    log_odds -= formats.ordinary.log_likelihoods(candidates)
    kinds = list(formats.kinds)
    max_log_odds = log_odds.max(axis=0)
    for i in sorted(
        np.flatnonzero(max_log_odds >= min_log_odds), key=lambda i: -max_log_odds[i]
    ):
        yield starts[i], ends[i], kinds[log_odds[:, i].argmax()], max_log_odds[i]


def _count_symbol_bigrams(docs: DataFrame) -> np.ndarray:
    """Return the matrix of symbol bigram counts over all texts, excluding candidate spans."""

    def count_chunk(chunk: pa.RecordBatch) -> Columns:
        chars = Chars.of(chunk["text"].to_pylist()).mapped(_SYMBOLS)
        starts, ends = _find_candidate_spans(chars.points)
        chars.points[concat_ranges(starts, ends - starts)] = automata.END
        counts = np.bincount(np.roll(chars.points, 1) * _SYMBOL_COUNT + chars.points)
        bigrams = np.flatnonzero(counts[1:]) + 1
        return {"pair": bigrams, "times": counts[bigrams]}

    totals = np.zeros(_SYMBOL_COUNT**2)
    counts = flat_map_chunks(
        docs.select(sanitised_text()), count_chunk, "pair int, times bigint"
    )
    for bigram, count in counts.groupBy("pair").sum("times").collect():
        totals[bigram] = count
    return totals.reshape(_SYMBOL_COUNT, _SYMBOL_COUNT)
