"""Tests that LSH collision counting finds the same pairs as brute-force cosine comparison."""

import math

import numpy as np
import pytest

from kerbside.llm import embedding_dedup
from kerbside.llm.embedding_dedup import CosineOptions, Dealing, link_embeddings
from tests.llm.samples import component_labels, with_conflicting_columns
from tests.support import assert_same_rows


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def turned(
    vectors: np.ndarray, cosine: float | np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Return a random unit vector with the given cosine similarity to each input vector."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    return cosine * unit_vectors + np.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


@pytest.mark.parametrize("cell_rows", [4096, 20])
def test_links_and_components_match_brute_force(spark, cell_rows):
    rng = np.random.default_rng(0)
    base = rng.normal(size=(100, 32))
    cluster = turned(
        np.repeat(base[:1], 120, axis=0), rng.uniform(0.93, 0.999, (120, 1)), rng
    )
    vectors = np.concatenate(
        [base, 7 * turned(base, rng.uniform(0.85, 1, (100, 1)), rng), cluster, base[:9]]
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    roots = component_labels(len(vectors), np.argwhere(np.triu(adjacency, 1)).tolist())
    expected = [
        (n, int(adjacency[n].sum()) - 1, roots[n], roots[n] == n)
        for n in range(len(vectors))
    ]
    options = CosineOptions(recall=0.999999, cell_rows=cell_rows)
    assert_same_rows(
        link_embeddings(table(spark, list(enumerate(vectors.tolist()))), options),
        expected,
    )


def test_recalls_pairs_just_above_threshold_and_links_none_below(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(2000, 64))
    vectors = np.concatenate(
        [
            base,
            turned(base[:1500], 0.9 + 1e-9, rng),
            turned(base[1500:], 0.9 - 1e-9, rng),
        ]
    )
    result = link_embeddings(
        table(spark, list(enumerate(vectors.tolist()))), CosineOptions(cell_rows=500)
    )
    link_counts = np.array([row.n_links for row in result.orderBy("vec_id").collect()])
    assert (
        link_counts[:1500].mean() >= 0.995
        and link_counts.max() == 1
        and not link_counts[1500:2000].any()
    )


def make_correlated_vectors(count: int, rng: np.random.Generator) -> np.ndarray:
    """Return unit vectors with a pairwise cosine similarity of about 0.7."""
    return turned(np.ones((count, 64)), math.sqrt(0.7), rng)


@pytest.mark.parametrize("shared, most_listed", [(False, 0.07), (True, 0.5)])
def test_candidate_pair_fraction_is_bounded_even_for_correlated_vectors(
    shared, most_listed
):
    rng = np.random.default_rng(2)
    unit_vectors = (
        make_correlated_vectors(1000, rng)
        if shared
        else turned(rng.normal(size=(1000, 64)), 1.0, rng)
    )
    lsh = Dealing.calibrated(unit_vectors, 1_000_000, CosineOptions())
    buckets, positions = lsh.place(unit_vectors[:300], lsh.deals)
    collisions = (buckets[:, None] == buckets) & (
        np.abs(positions[:, None] - positions) <= lsh.half_window
    )
    assert collisions.sum(axis=2)[np.triu_indices(300, 1)].mean() < most_listed


def test_recalls_pairs_among_correlated_vectors(spark):
    rng = np.random.default_rng(3)
    direction = np.full(64, 1 / 8)
    base = make_correlated_vectors(1000, rng)
    residuals = base - math.sqrt(0.7) * direction
    rotated = turned(residuals, 0.69, rng)
    rotated -= np.outer(rotated @ direction, direction)
    vectors = np.concatenate(
        [base, math.sqrt(0.7) * direction + math.sqrt(0.3) * rotated]
    )
    unit_vectors = turned(vectors, 1.0, rng)
    expected = (unit_vectors @ unit_vectors.T >= 0.9).sum(axis=1) - 1
    result = link_embeddings(
        table(spark, list(enumerate(vectors.tolist()))), CosineOptions(cell_rows=20)
    )
    link_counts = np.array([row.n_links for row in result.orderBy("vec_id").collect()])
    assert (
        expected.min() >= 1
        and (link_counts <= expected).all()
        and link_counts.sum() >= 0.995 * expected.sum()
    )


def test_centroid_and_hash_table_count_use_all_vectors(spark, monkeypatch):
    rng = np.random.default_rng(4)
    original_visits = embedding_dedup._visits
    captured_args = []
    monkeypatch.setattr(
        embedding_dedup,
        "_visits",
        lambda nodes, *args: captured_args.extend(args)
        or original_visits(nodes, *args),
    )
    # Place two similar vectors on opposite sides of the shared direction, where hyperplanes separate them most often.
    cosine = math.sqrt(0.9501)
    left = turned(np.ones((1, 64)), cosine, rng)
    unit_vectors = np.concatenate(
        [left, 2 * cosine / 8 - left, make_correlated_vectors(10_000, rng)]
    )
    result = link_embeddings(
        table(spark, list(enumerate(unit_vectors.tolist()))),
        CosineOptions(cell_rows=256),
    )

    lsh, options = captured_args
    expected = Dealing.calibrated(unit_vectors, len(unit_vectors), options)
    assert lsh.middle == pytest.approx(unit_vectors.mean(axis=0), abs=1e-8)
    assert (lsh.deals, lsh.cuts, lsh.half_window) == (
        expected.deals,
        expected.cuts,
        expected.half_window,
    )
    assert [row.component_id for row in result.filter("vec_id < 2").collect()] == [0, 0]


def test_invalid_vectors_have_no_links(spark, either_size):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    valid_rows = [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (None, [1e200, 2e200]),
        (21, [1e-200, 2e-200]),
        (22, [1.0, 2.0, 0.0]),
    ]
    result = link_embeddings(
        with_conflicting_columns(
            table(spark, [*enumerate(invalid_vectors), *valid_rows])
        )
    )
    linked_rows = [
        (20, 3, 20, True),
        (20, 3, 20, True),
        (None, 3, 20, False),
        (21, 3, 20, False),
    ]
    assert_same_rows(
        result, [*((n, 0, n, True) for n in [*range(12), 22]), *linked_rows]
    )
