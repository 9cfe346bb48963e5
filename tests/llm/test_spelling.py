"""Tests that the trie search matches brute-force enumeration of all single-character edits."""

import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbside.llm import frequency_trie
from kerbside.llm.flat import CharMap, Chars
from kerbside.llm.frequency_trie import BOTH_LEFT, FrequencyTrie, frequency_vectors
from kerbside.llm.spelling import VariantOptions, group_variants, extract_words
from tests.llm.plain_versions import find_spelling_variants
from tests.llm.samples import documents, make_docs_with_ids, with_conflicting_columns
from tests.support import assert_same_rows


def count_near_matches(words: list[str], num_groups: int) -> list[int]:
    chars = Chars.of(words, ending="")
    vectors = frequency_vectors(
        chars, CharMap(lambda letter: ord(letter) % num_groups), num_groups
    )
    matches = FrequencyTrie(chars, vectors).near(
        chars, vectors, np.full(len(words), BOTH_LEFT)
    )
    left, right, budget = np.concatenate(list(matches), axis=1)
    unique_mask = (budget != BOTH_LEFT) | (left < right)
    return np.bincount(
        np.append(left[unique_mask], right[unique_mask]), minlength=len(words)
    ).tolist()


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.text("ab😀", max_size=4), min_size=1, unique=True),
    st.integers(1, 4),
    st.integers(5, 20),
)
def test_search_finds_all_pairs_for_any_letter_grouping(infixes, num_groups, padding):
    words = [
        "a" * (padding // 2) + infix + "a" * (padding - padding // 2)
        for infix in infixes
    ]
    assert count_near_matches(words, num_groups) == [
        row[4] for row in find_spelling_variants(words * 3)
    ]


def test_anagram_heavy_input_is_exact_without_comparing_all_pairs(monkeypatch):
    comparison_counts = []
    original_compare = frequency_trie._within_one_edit

    def counting_compare(chars, words, *args):
        comparison_counts.append(len(words))
        return original_compare(chars, words, *args)

    monkeypatch.setattr(frequency_trie, "_within_one_edit", counting_compare)
    words = [
        "".join(letters)
        for length in (12, 13)
        for letters in itertools.product("ab", repeat=length)
    ]
    assert count_near_matches(words, 2) == [
        row[4] for row in find_spelling_variants(words * 3)
    ]
    assert sum(comparison_counts) < 100 * len(words)


@pytest.mark.parametrize("block_words", [20_000, 12])
def test_forms_and_roots_match_brute_force(spark, request, block_words):
    if block_words < 100:
        request.getfixturevalue("as_if_large")
    rng = random.Random(0)
    spellings = {
        "".join(rng.choices("eeeanntéÿ", k=rng.randint(4, 7))) for _ in range(3000)
    }
    words = [
        word
        for word in sorted(spellings)
        for _ in range(rng.choice([2, 3, 3, 5, 6, 12, 12, 24, 50]))
    ]
    docs = documents(spark, (" ".join(words[offset::7]) for offset in range(7)))
    expected = find_spelling_variants(words)
    assert sum(form not in (None, root) for _, form, root, *_ in expected) > 50
    assert_same_rows(
        group_variants(extract_words(docs), VariantOptions(block_words=block_words)),
        expected,
    )


def test_long_variant_chain_resolves_to_most_frequent_word(spark):
    chain = ["b" * step + "a" * (10 - step) for step in range(11)]
    docs = documents(
        spark, [f"{word} " * (3 << step) for step, word in enumerate(chain)]
    )
    actual = group_variants(extract_words(docs)).select("word", "form", "root")
    assert_same_rows(
        actual, zip(chain, [*chain[1:], None], itertools.repeat(chain[-1]))
    )


def test_handles_edge_case_rows(spark):
    long_word = "xyz" * 100_000
    rows = [
        (1, None),
        (2, ""),
        (None, "ÉCOLE, École;école"),
        (3, "ÉcolE1école"),
        (3, "ÉcolE1école"),
    ]
    rows += [
        (
            4,
            f"{long_word} " * 6
            + f"{long_word[:150_000]}{long_word[150_001:]} " * 3
            + "tiny " * 9,
        )
    ]
    shortened = long_word[:150_000] + long_word[150_001:]
    expected = [
        ("École", None, "École", 4, 1, None),
        ("école", None, "école", 3, 1, None),
    ]
    expected += [
        (long_word, None, long_word, 6, 1, None),
        (shortened, long_word, long_word, 3, 1, 6),
    ]
    assert_same_rows(
        group_variants(
            extract_words(with_conflicting_columns(make_docs_with_ids(spark, rows)))
        ),
        expected,
    )


def test_rejects_dominance_that_allows_cycles():
    with pytest.raises(ValueError, match="dominance"):
        VariantOptions(dominance=1)
