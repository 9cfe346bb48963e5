"""Tests that the banded Jaccard join matches a brute-force comparison of all pairs."""

import itertools
import random

import pytest

from kerbside.llm import jaccard
from kerbside.llm.jaccard import JaccardOptions, drop_near_duplicates, jaccard_join
from kerbside.llm.links import find_component_roots, tally_links
from tests.llm.samples import (
    component_labels,
    documents,
    make_docs_with_ids,
    random_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows


def brute_force_dedup(texts):
    tokenized = list(map(words_of, texts))
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in tokenized
    ]
    pairs = itertools.combinations(range(len(texts)), 2)
    links = [
        (a, b)
        for a, b in pairs
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    ]
    roots = component_labels(len(texts), links)
    return [
        (n, root, roots.count(root), sum(n in link for link in links), root == n)
        for n, root in enumerate(roots)
    ]


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = random_text(rng.randrange(10**6), 1)
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    words = random_text(99, 400).split()
    near_threshold = [
        apply_random_edits(random_text(n % 12, 150), n % 5, rng) for n in range(80)
    ]
    dense_cluster = [
        apply_random_edits(random_text(50, 120), 1, rng) for _ in range(60)
    ]
    sliding_windows = [
        " ".join(words[start : start + 100]) for start in range(0, 300, 8)
    ]
    boundary_cases = [
        random_text(70, 44),
        random_text(70, 54),
        random_text(71, 43),
        random_text(71, 54),
    ]
    texts = [
        *near_threshold,
        *dense_cluster,
        *sliding_windows,
        *boundary_cases,
        "Two words",
        "two, WORDS!",
        "two words more",
    ]
    rng.shuffle(texts)
    return texts


def test_clusters_and_links_match_brute_force(spark, texts):
    assert_same_rows(jaccard_join(documents(spark, texts)), brute_force_dedup(texts))


def test_splitting_skewed_buckets_into_blocks_preserves_links(
    spark, texts, as_if_large
):
    assert_same_rows(
        jaccard_join(documents(spark, texts), JaccardOptions(block_docs=7)),
        brute_force_dedup(texts),
    )


def test_shuffle_volume_is_bounded_for_large_near_duplicate_cluster(spark, monkeypatch):
    shuffle_counts = []
    rng = random.Random(1)
    original = random_text(60, 300)
    n_docs = 4000

    def tally_links_spy(assignments, link_fn):
        shuffle_counts.append(assignments.groupBy().sum("other_shards").first()[0])
        return tally_links(assignments, link_fn)

    monkeypatch.setattr(jaccard, "tally_links", tally_links_spy)
    texts = [apply_random_edits(original, 1, rng) for _ in range(n_docs - 1)] + [
        apply_random_edits(original, 5, rng)
    ]
    clusters_df = (
        jaccard_join(documents(spark, texts))
        .groupBy("class_id", "class_size", "n_links")
        .count()
    )
    assert_same_rows(clusters_df, [(0, n_docs, n_docs - 1, n_docs)])
    assert shuffle_counts[0] < 2 * n_docs


@pytest.mark.parametrize(
    "threshold, recall", [(0.8, 0.9999), (0.5, 0.99), (0.95, 0.9), (1.0, 0.999)]
)
def test_banding_meets_target_recall(threshold, recall):
    bands, rows = JaccardOptions(threshold=threshold, recall=recall).banding()
    assert bands * rows <= 192 and 1 - (1 - threshold**rows) ** bands >= recall


def test_keeps_one_row_per_cluster_with_edge_case_rows(spark):
    long_text = random_text(1, 150_000)
    other_text = random_text(2, 40)
    expected = [
        (1, None),
        (3, "twice"),
        (3, "same id"),
        (4, long_text),
        (None, "no id"),
        (9, other_text),
    ]
    docs = with_conflicting_columns(
        make_docs_with_ids(
            spark,
            [
                (2, ""),
                (3, "twice"),
                (5, long_text + " more"),
                (None, other_text),
                *expected,
            ],
        )
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(deduped_df.select("doc_id", "text"), expected)


def test_component_root_is_min_node_for_chain_and_star_graphs(spark):
    nodes = random.Random(0).sample(range(120), 120)
    links = [*zip(nodes[:80], nodes[1:80]), *((nodes[80], leaf) for leaf in nodes[81:])]
    edges = spark.createDataFrame(
        [(max(link), min(link)) for link in links], "node long, parent long"
    )
    expected = [
        (node, root)
        for node, root in enumerate(component_labels(120, links))
        if node != root
    ]
    assert_same_rows(find_component_roots(edges), expected)
