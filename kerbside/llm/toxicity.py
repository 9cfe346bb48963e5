"""Toxicity scoring with a weighted lexicon, using Aho-Corasick matching on deobfuscated text."""

import math
import unicodedata
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit, struct, xxhash64

from kerbside.llm.corpus import Columns, annotate, flat_map_chunks, sanitised_text
from kerbside.llm.flat import (
    SPACE,
    CharMap,
    Chars,
    is_word_char,
    concat_ranges,
    find_true_runs,
)
from kerbside.operators.skew import prefiltered_join
from kerbside.sources.scratch import as_table, checkpoint_with_metrics

# Allowlist of harmless English phrases that contain a word also used as an insult.
EXCEPTION_PHRASES = (
    "circus clown",
    "clown fish",
    "dumb waiter",
    "garbage collection",
    "garbage collector",
    "idiot proof",
    "pathetic fallacy",
    "soap scum",
    "trash bag",
    "trash bin",
    "trash can",
)

# Cyrillic and Greek homoglyphs of each Latin letter.
HOMOGLYPHS = {
    "a": "аАαΑ",
    "b": "вВβΒ",
    "c": "сСϲ",
    "d": "ԁ",
    "e": "еЕεΕ",
    "h": "нНһΗ",
    "i": "іІιΙı",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "ηΝ",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}

# Leetspeak digits and symbols. "l" is folded into "i" because "1" can represent either.
SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "l": "i",
}
SIGN_SUBSTITUTIONS = {"@": "a", "$": "s"}

# Candidate length normalisation exponents tried during training.
LENGTH_POWERS = (0.25, 0.5, 0.75, 1.0)

_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_INVISIBLE = 0
_STEM_LENGTHS = range(4, 9)
_COUNTING_BYTES = 1 << 20
_MIN_SHARE = 1e-6


def _normalise_char(char: str) -> int:
    if unicodedata.category(char) == "Cf" or "\u0300" <= char <= "\u036f":
        return _INVISIBLE
    nfkc = unicodedata.normalize("NFKC", char)
    char = nfkc if len(nfkc) == 1 else char
    char = _HOMOGLYPH_TO_LATIN.get(char, char).lower()[0]
    return ord(char) if is_word_char(char) or char in SIGN_SUBSTITUTIONS else SPACE


_NORMALISATION_MAP = CharMap(_normalise_char)
_SUBSTITUTION_MAP = CharMap(
    lambda char: ord((SUBSTITUTIONS | SIGN_SUBSTITUTIONS).get(char, char))
)


def normalise_texts(texts: Sequence[str]) -> list[str]:
    """Normalise each text to lowercase, deobfuscated words, each followed by a single space.

    Homoglyphs are mapped to Latin letters and invisible characters are removed. Digits are substituted
    only in words that contain a letter, and symbols only before a letter, so numbers and "word$$$" do not
    turn into new words. Accents are preserved because they distinguish words in many languages.
    """
    chars = Chars.of([unicodedata.normalize("NFC", text) for text in texts]).mapped(
        _NORMALISATION_MAP
    )
    if not chars.points.all():
        chars = chars.only(np.flatnonzero(chars.points))
    code_points = chars.points
    starts, ends = find_true_runs(
        np.isin(code_points, list(map(ord, SIGN_SUBSTITUTIONS)), kind="sort")
    )
    is_trailing = code_points[ends] < ord("a")
    code_points[concat_ranges(starts[is_trailing], (ends - starts)[is_trailing])] = (
        SPACE
    )
    starts, ends = find_true_runs((code_points >= ord("0")) & (code_points <= ord("9")))
    is_number = (code_points[starts - 1] == SPACE) & (code_points[ends] == SPACE)
    result = chars.mapped(_SUBSTITUTION_MAP)
    digit_idx = concat_ranges(starts[is_number], (ends - starts)[is_number])
    result.points[digit_idx] = code_points[digit_idx]
    return result.only(result.single_spaced()).strings()


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms: whole words, phrases, or stems that end in ``*``.

    A text's score is ``1 - exp(-w / n ** length_power)``, where ``n`` is its word count and ``w`` is the
    total weight of its matches. Matches inside an exception phrase are ignored.
    """

    weights: Mapping[str, float]
    length_power: float = 0.5
    exceptions: Sequence[str] = EXCEPTION_PHRASES


class _Matcher:
    """Finds all terms and exception phrases in a single pass over a normalised text."""

    def __init__(self, terms: Sequence[str], exceptions: Sequence[str]):
        self._automaton = ahocorasick.Automaton()
        entries = [*enumerate(terms), *((None, phrase) for phrase in exceptions)]
        for (term_id, entry), normalised in zip(
            entries, normalise_texts([entry for _, entry in entries])
        ):
            if normalised:
                pattern = " " + (
                    normalised.rstrip() if entry.endswith("*") else normalised
                )
                self._automaton.add_word(pattern, (term_id, len(pattern)))
        self._automaton.make_automaton()

    def terms_in(self, normalised_text: str) -> list[int]:
        """Return the term index of each match that is not inside an exception phrase."""
        matches = (
            list(self._automaton.iter(" " + normalised_text))
            if len(self._automaton)
            else []
        )
        exception_ends: dict[int, int] = {}
        for end, (term_id, length) in matches:
            if term_id is None:
                exception_ends.update(dict.fromkeys(range(end - length, end), end))
        return [
            term_id
            for end, (term_id, length) in matches
            if exception_ends.get(end - length, -1) < end
        ]


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add a ``score`` between 0 and 1, along with ``n_words``, ``n_matches`` and the distinct matched ``terms``.

    All rows are preserved, including duplicates and rows with a null ``doc_id``. A null or empty text
    scores 0. The score depends only on the text.
    """
    terms = list(lexicon.weights)
    weights = list(lexicon.weights.values())
    matcher = _Matcher(terms, lexicon.exceptions)

    def score_batch(texts: pa.Array) -> Columns:
        normalised = normalise_texts(texts.to_pylist())
        matches = [matcher.terms_in(text) for text in normalised]
        word_counts = np.array([text.count(" ") for text in normalised])
        total_weights = np.array(
            [sum(weights[term_id] for term_id in term_ids) for term_ids in matches],
            float,
        )
        return {
            "score": 1
            - np.exp(
                -total_weights / np.maximum(word_counts, 1) ** lexicon.length_power
            ),
            "n_words": word_counts,
            "n_matches": [len(term_ids) for term_ids in matches],
            "terms": [
                sorted({terms[term_id] for term_id in term_ids}) for term_ids in matches
            ],
        }

    return annotate(
        docs,
        sanitised_text(),
        score_batch,
        "score double, n_words bigint, n_matches bigint, terms array<string>",
    )


def drop_toxic(docs: DataFrame, lexicon: Lexicon, threshold: float = 0.5) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged. Null and empty texts are kept."""
    scored = score_toxicity(docs.select(struct("*").alias("row"), "text"), lexicon)
    return scored.filter(col("score") < threshold).select("row.*")


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    exceptions: Sequence[str] = EXCEPTION_PHRASES,
    max_fit_rows: int = 100_000,
) -> Lexicon:
    """Learn terms and weights from the documents whose ``doc_id`` has a ``toxic`` flag in ``labels``.

    Words and stems are counted over all labelled documents, and those significantly associated with toxicity
    become terms. Weights are fitted on a hash-based sample of at most ``max_fit_rows`` distinct texts.
    Null flags are ignored, and documents with conflicting flags are treated as toxic. The lexicon is
    empty unless there are both toxic and clean examples.
    """
    flags = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(expr("max(int(toxic)) > 0 AS toxic"))
    )
    examples = as_table(
        prefiltered_join(docs.select("doc_id", "text"), flags, ["doc_id"]).select(
            "toxic", sanitised_text()
        )
    )
    terms = _select_discriminative_terms(examples)
    if not terms:
        return Lexicon({}, exceptions=exceptions)
    matcher = _Matcher(terms, exceptions)

    def count_matches(texts: pa.Array) -> Columns:
        normalised = normalise_texts(texts.to_pylist())
        matches = [list(Counter(matcher.terms_in(text)).items()) for text in normalised]
        return {"n_words": [text.count(" ") for text in normalised], "matches": matches}

    sample = (
        annotate(
            examples,
            col("text"),
            count_matches,
            "n_words bigint, matches array<struct<term: int, times: int>>",
        )
        .filter("size(matches) > 0")
        .select(xxhash64("text").alias("draw"), "toxic", "n_words", "matches")
        .distinct()
        .orderBy("draw", "toxic")
        .limit(max_fit_rows)
        .toArrow()
    )
    _, power, weights = max(
        _fit_weights(sample, len(terms), power) for power in LENGTH_POWERS
    )
    return Lexicon(
        {term: weight for term, weight in zip(terms, weights) if weight >= 1e-3},
        power,
        exceptions,
    )


def _select_discriminative_terms(examples: DataFrame) -> list[str]:
    """Return the words and stems that occur mostly in toxic texts and pass a significance test.

    A term's log-likelihood ratio must exceed both the Bayesian information criterion (BIC) penalty for
    one parameter and ``_MIN_SHARE`` of the maximum attainable over all toxic occurrences. The threshold
    therefore scales with the corpus, which keeps the number of selected terms bounded.
    """

    def count_words(chunk: pa.RecordBatch) -> Columns:
        words = pc.split_pattern(
            pa.array(normalise_texts(chunk["text"].to_pylist())), " "
        )
        encoded = words.flatten().dictionary_encode()
        vocab_size = len(encoded.dictionary)
        doc_word_keys = np.sort(
            pc.list_parent_indices(words).to_numpy() * vocab_size
            + encoded.indices.to_numpy()
        )
        doc_idx, word_ids = np.divmod(
            doc_word_keys[np.diff(doc_word_keys, prepend=-1) > 0], vocab_size
        )
        is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)[doc_idx]
        return {
            "term": encoded.dictionary,
            "toxic": np.bincount(word_ids[is_toxic], minlength=vocab_size),
            "clean": np.bincount(word_ids[~is_toxic], minlength=vocab_size),
        }

    agg_exprs = ("sum(toxic) AS toxic", "sum(clean) AS clean")
    counts = flat_map_chunks(
        examples,
        count_words,
        "term string, toxic bigint, clean bigint",
        _COUNTING_BYTES,
    ).filter("term != ''")
    words, totals = checkpoint_with_metrics(
        counts.groupBy("term").agg(*map(expr, agg_exprs)), *agg_exprs
    )
    if not (totals["toxic"] and totals["clean"]):
        return []
    stems = (
        words.select("*", explode(lit(list(_STEM_LENGTHS))).alias("letters"))
        .filter("letters <= length(term)")
        .groupBy(expr("left(term, letters) || '*' AS term"))
        .agg(*map(expr, agg_exprs), expr("count_if(toxic > 0) AS forms"))
        .filter("forms >= 3")
        .drop("forms")
    )
    llr = sum(
        expr(
            f"if({label} > 0, {label} * ln({label} / (toxic + clean) / {count / sum(totals.values())}D), 0)"
        )
        for label, count in totals.items()
    )
    candidates = (
        words.unionByName(stems)
        .filter("toxic >= 3 AND toxic > 2 * clean")
        .withColumn("surprise", llr)
    )
    max_llr = totals["toxic"] * math.log(sum(totals.values()) / totals["toxic"])
    significant = candidates.filter(
        col("surprise") > max(math.log(examples.count()) / 2, _MIN_SHARE * max_llr)
    )
    return sorted(significant.select("term").toArrow()["term"].to_pylist())


def _fit_weights(
    sample: pa.Table, terms: int, power: float, steps: int = 200
) -> tuple[float, float, list[float]]:
    """Fit term weights by maximum likelihood and return the log-likelihood, ``power`` and the weights.

    The score is a noisy-OR of the matches, so expectation-maximisation splits the responsibility for each
    toxic text among them. Words that merely co-occur with real insults receive little weight.
    """
    matches = sample["matches"].combine_chunks()
    doc_idx = pc.list_parent_indices(matches).to_numpy()
    is_toxic = sample["toxic"].to_numpy()
    term_ids, term_counts = (field.to_numpy() for field in matches.flatten().flatten())
    term_freqs = term_counts / sample["n_words"].to_numpy()[doc_idx] ** power
    smoothed_totals = np.bincount(term_ids, term_freqs, terms) + (
        term_freqs.mean() if len(term_freqs) else 1
    )

    def compute_raw_scores(weights: np.ndarray) -> np.ndarray:
        return (
            np.bincount(doc_idx, term_freqs * weights[term_ids], len(is_toxic)) + 1e-3
        )

    def log_likelihood(weights: np.ndarray) -> float:
        # The probability floor keeps a few mislabelled examples from dominating the likelihood.
        p_clean = np.exp(-compute_raw_scores(weights))
        return float(
            np.log(0.01 + 0.99 * np.where(is_toxic, 1 - p_clean, p_clean)).sum()
        )

    weights = np.full(terms, 1e-2)
    for _ in range(steps):
        responsibility = is_toxic / -np.expm1(-compute_raw_scores(weights))
        weights *= (
            np.bincount(term_ids, term_freqs * responsibility[doc_idx], terms)
            / smoothed_totals
        )
    weights = max(
        (weights * scale for scale in (1, 1.5, 2, 3, 4, 6, 8)), key=log_likelihood
    )
    return log_likelihood(weights), power, weights.tolist()
