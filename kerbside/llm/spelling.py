"""Spelling variant grouping: each word maps to a much more frequent word at edit distance 1.

Neighbours are found with a ``frequency_trie`` whose upper levels act as the Spark partition key: a word's
first few letter counts identify its subtree, and it probes every subtree within its edit budget. Each task
builds the lower levels of one subtree and continues the searches there. A subtree with too many indexed
words or probes is split into blocks, so a task holds at most one block of each.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    least,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    split,
    translate,
    when,
)

from kerbside.llm.corpus import sanitised_text
from kerbside.llm.flat import CharMap, Chars
from kerbside.llm.frequency_trie import (
    BOTH_LEFT,
    MAX_COUNT,
    SPENT,
    SURPLUS_LEFT,
    FrequencyTrie,
    frequency_vectors,
)
from kerbside.operators.skew import repartition_across_cores, skew_safe_join
from kerbside.sources.scratch import (
    as_table,
    materialise_with_size,
    checkpoint_with_metrics,
)

LATIN_LETTERS = r"[A-Za-zÀ-ÿ]+"

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LETTER_GROUPS = 32

# Blocks shrink so that every task gets work, but below this size building the trie is not worth the cost.
_MIN_BLOCK_WORDS = 500

# The subtree key is a long with four bits per level.
_MAX_UPPER_LEVELS = 15


@dataclass(frozen=True)
class VariantOptions:
    """Options for grouping spelling variants.

    A word must meet ``min_letters`` and ``min_count``, and maps only to one at least ``dominance`` times as frequent.
    A task holds up to about ``block_words`` indexed words and eight times as many probes.
    """

    min_letters: int = 5
    min_count: int = 3
    dominance: float = 2
    block_words: int = 20_000

    def __post_init__(self) -> None:
        if self.dominance <= 1 or self.min_letters < 1:
            raise ValueError(
                "Needs a dominance above 1, or forms could run in a circle, and min_letters of 1 or more"
            )


def extract_words(docs: DataFrame, pattern: str = LATIN_LETTERS) -> DataFrame:
    """Return a row with ``doc_id`` and ``word`` for each match in the full text. Only A to Z are lower-cased.

    Null and empty texts have no words, and duplicate rows emit their words each time.
    """
    word = col("word")
    # The first two branches are only fast paths that skip the slow translate for most words.
    lowered = (
        when(octet_length(word) == length(word), lower(word))
        .when(~word.rlike("[A-Z]"), word)
        .otherwise(translate(word, _CAPITALS, _CAPITALS.lower()))
    )
    words = docs.select(
        "doc_id",
        explode(regexp_extract_all(sanitised_text(), lit(pattern), 0)).alias("word"),
    )
    return words.withColumn("word", lowered)


def group_variants(
    words: DataFrame, options: VariantOptions = VariantOptions()
) -> DataFrame:
    """Return one row for each distinct ``word`` that meets the length and count thresholds.

    ``n`` counts its occurrences, and ``n_near`` the words that differ from it by one inserted, deleted
    or replaced code point. ``form`` is the most frequent of those, with ties going to the first in code point
    order, provided its count ``form_n`` meets the dominance ratio; otherwise both are null. ``root`` is the
    end of the chain of forms, or the word itself if it has no form.

    Null words and other columns are ignored, words may be of any length, and empty input gives no rows.
    """
    counts = (
        words.filter(length("word") >= options.min_letters)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    vocabulary = as_table(counts.filter(col("n") >= options.min_count))
    symmetric_pairs = (
        "stack(2, word, other, other_n, other, word, n) AS (word, form, form_n)"
    )
    neighbours = (
        find_one_edit_pairs(vocabulary, options.block_words)
        .selectExpr(symmetric_pairs)
        .groupBy("word")
        .agg(
            F.count("*").alias("n_near"),
            expr("min(struct(-form_n AS rank, form, form_n)) AS best"),
        )
    )
    dominant = when(col("best.form_n") >= options.dominance * col("n"), col("best"))
    with_forms = (
        vocabulary.join(neighbours, "word", "left")
        .withColumn("best", dominant)
        .fillna(0, "n_near")
    )
    with_forms = as_table(
        with_forms.select("word", "best.form", "n", "n_near", "best.form_n")
    )
    with_roots = skew_safe_join(with_forms, _resolve_roots(with_forms), ["word"])
    return with_roots.select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def find_one_edit_pairs(
    vocabulary: DataFrame, block_words: int = VariantOptions.block_words
) -> DataFrame:
    """Return each pair of words at edit distance 1 once, as ``word``, ``n``, ``other`` and ``other_n``.

    ``vocabulary`` must have one row per distinct, non-empty ``word``, with its count ``n``.
    """
    materialised = materialise_with_size(vocabulary.select("word", "n"))
    n_partitions = int(vocabulary.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_words = min(
        block_words, max(materialised.rows // n_partitions, _MIN_BLOCK_WORDS)
    )
    letter_counts = (
        materialised.frame.select(explode(split("word", "")).alias("letter"))
        .groupBy("letter")
        .count()
    )
    by_frequency = sorted(
        letter_counts.collect(), key=lambda row: (-row["count"], row.letter)
    )
    groups = [by_frequency[offset::_LETTER_GROUPS] for offset in range(_LETTER_GROUPS)]
    group_ids = {
        row.letter: group_id for group_id, group in enumerate(groups) for row in group
    }
    group_map = CharMap(group_ids.get)
    upper_levels = _estimate_upper_levels(
        [sum(row["count"] for row in group) for group in groups],
        materialised.rows,
        block_words,
    )

    def search_block(block: pa.Table) -> pa.Table:
        def vectorise(words: pa.Table) -> tuple[Chars, np.ndarray]:
            chars = Chars.of(words["word"].to_pylist(), ending="")
            return (
                chars,
                frequency_vectors(chars, group_map, _LETTER_GROUPS)[upper_levels:],
            )

        indexed = block.filter(block["budget"].is_null())
        probes = block.filter(block["budget"].is_valid())
        matches = [np.zeros((3, 0), np.int64)]
        if len(indexed):
            matches += FrequencyTrie(*vectorise(indexed)).near(
                *vectorise(probes), probes["budget"].to_numpy()
            )
        left, right, budgets = np.concatenate(matches, axis=1)
        left = probes.take(left)
        right = indexed.take(right)
        pairs = pa.table(
            {
                "word": left["word"],
                "n": left["n"],
                "other": right["word"],
                "other_n": right["n"],
            }
        )
        # Words in the same leaf match each other and themselves, so drop mirrored pairs and self-matches.
        return pairs.filter(
            pc.or_(
                pa.array(budgets != BOTH_LEFT), pc.less(pairs["word"], pairs["other"])
            )
        )

    key_groups = [
        "".join(row.letter for row in group) for group in groups[:upper_levels]
    ]
    keyed_words = as_table(
        materialised.frame.withColumn("subtree", _subtree_key(key_groups))
    )
    block_keys = ["subtree", "word_block", "visitor_block"]
    blocks = repartition_across_cores(
        _assign_blocks(keyed_words, upper_levels, block_words), *block_keys
    ).groupBy(*block_keys)
    return blocks.applyInArrow(
        search_block, "word string, n bigint, other string, other_n bigint"
    )


def _estimate_upper_levels(
    letters_per_group: list[int], n_words: int, block_words: int
) -> int:
    """Estimate the trie depth at which a word's subtree fits in a block, assuming Poisson-distributed counts."""
    expected_size, levels = n_words, 0
    while (
        expected_size > block_words
        and levels < _MAX_UPPER_LEVELS
        and letters_per_group[levels]
    ):
        mean = min(letters_per_group[levels] / n_words, MAX_COUNT)
        expected_size *= sum(
            (math.exp(-mean) * mean**count / math.factorial(count)) ** 2
            for count in range(40)
        )
        levels += 1
    return levels


def _subtree_key(groups: list[str]) -> Column:
    counts = (
        length("word") - length(translate("word", letters, "")) for letters in groups
    )
    digits = (
        least(count, lit(MAX_COUNT)).cast("bigint") * 16**level
        for level, count in enumerate(counts)
    )
    return sum(digits, lit(0).cast("bigint"))


def _assign_blocks(
    keyed_words: DataFrame, upper_levels: int, block_words: int
) -> DataFrame:
    """Return each block's indexed words, with a null ``budget``, and its probes, with their remaining budget."""
    probe_exprs = [f"struct(subtree, {BOTH_LEFT} AS budget)"]
    for level in range(upper_levels):
        for increment, budget in [
            (0, SURPLUS_LEFT),
            *(
                (16**deeper_level, SPENT)
                for deeper_level in range(level + 1, upper_levels)
            ),
        ]:
            probe_expr = f"struct(subtree - {16**level}L + {increment}L AS subtree, {budget} AS budget)"
            probe_exprs.append(
                f"if(subtree & {15 * 16**level}L > 0, {probe_expr}, NULL)"
            )
    probes = keyed_words.selectExpr(
        "word", "n", f"inline(array_compact(array({', '.join(probe_exprs)})))"
    )
    block_counts = probes.groupBy("subtree").agg(
        ceil(count_if(col("budget") == BOTH_LEFT) / block_words).alias("word_blocks"),
        ceil(F.count("*") / (8 * block_words)).alias("visitor_blocks"),
    )
    block_counts = materialise_with_size(
        block_counts.filter("word_blocks > 0")
    ).join_side

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        block_exprs = (
            f"pmod(xxhash64(word), {salt_col}s) AS {salt_col}",
            f"explode(sequence(0, {replica_col}s - 1)) AS {replica_col}",
        )
        return df.join(block_counts, "subtree").selectExpr(*df.columns, *block_exprs)

    indexed = salt_and_replicate(keyed_words, "word_block", "visitor_block")
    return salt_and_replicate(probes, "visitor_block", "word_block").unionByName(
        indexed, allowMissingColumns=True
    )


def _resolve_roots(with_forms: DataFrame) -> DataFrame:
    """Find the ``root`` of each word that has a form by pointer jumping, which doubles the hops on every pass."""
    links = with_forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        joined = skew_safe_join(links, links.toDF("root", "beyond"), ["root"])
        joined, metrics = checkpoint_with_metrics(joined, "count(beyond) AS moved")
        links = joined.selectExpr("word", "coalesce(beyond, root) AS root")
        if not metrics["moved"]:
            return links
