"""Test distinct counts within a radius against brute-force results for dense and sparse points."""

import numpy as np
import pytest

from kerbside.operators.reach import count_kinds_within, aggregate_coverage_by_group
from tests.brute_force import distance_matrix
from tests.support import DEGREES_PER_METRE, assert_same_rows

SOURCES = "lat double, lon double, kind int"
SPOTS = "lat double, lon double, weight int"


def make_clustered_points(rng, *north_offsets_m: float) -> np.ndarray:
    """Generate a dense cluster at each offset north of a point on the date line, plus scattered points."""
    clusters = [rng.normal((north_m, 0), 1.5, (300, 2)) for north_m in north_offsets_m]
    points = (0, 180) + np.concatenate(
        [*clusters, rng.uniform(-400, 400, (60, 2))]
    ) * DEGREES_PER_METRE
    points[:, 1] = (points[:, 1] + 180) % 360 - 180
    return points


def test_counts_are_exact_when_radius_partially_covers_cluster(spark, either_size):
    rng = np.random.default_rng(0)
    # Some sources of a given kind cover the entire target cluster, while others cover only part of it.
    source_points = make_clustered_points(rng, 96, 100, 102)
    target_points = make_clustered_points(rng, 0)
    kinds = rng.zipf(1.2, len(source_points)) % 500
    weights = rng.integers(1, 9, len(target_points))
    sources = spark.createDataFrame(
        list(zip(*source_points.T.tolist(), kinds.tolist())), SOURCES
    )
    targets = spark.createDataFrame(
        list(zip(*target_points.T.tolist(), weights.tolist())), SPOTS
    )

    in_range = distance_matrix(source_points, target_points) <= 100
    coverage = {
        kind: in_range[kinds == kind].any(axis=0) for kind in set(kinds.tolist())
    }
    totals = [
        (kind, int(mask @ weights)) for kind, mask in coverage.items() if mask.any()
    ]
    counts = [
        (*point, count)
        for point, count in zip(target_points.tolist(), sum(coverage.values()).tolist())
        if count
    ]
    assert_same_rows(aggregate_coverage_by_group(sources, targets, 100), totals)
    assert_same_rows(count_kinds_within(targets, sources, 100, "kinds"), counts)


def test_counts_null_kind_and_ignores_duplicates_and_null_coordinates(spark):
    rows = [
        (50.0, 9.0, None),
        (50.0, 9.0, 1),
        (50.0, 9.0, 1),
        (50 + DEGREES_PER_METRE, 9.0, 1),
        (None, 9.0, 2),
        (10.0, 9.0, 3),
    ]
    sources = spark.createDataFrame(rows, SOURCES)
    targets = spark.createDataFrame(
        [
            (50.0, 9.0, 5),
            (50 + 100.5 * DEGREES_PER_METRE, 9.0, 2),
            (0.0, 0.0, 7),
            (None, None, 1),
        ],
        SPOTS,
    )
    assert_same_rows(
        aggregate_coverage_by_group(sources, targets, 100), [(None, 5), (1, 7)]
    )
    counts = count_kinds_within(targets.union(targets), sources, 100, "kinds")
    assert_same_rows(counts, [(50.0, 9.0, 2), (50 + 100.5 * DEGREES_PER_METRE, 9.0, 1)])


@pytest.mark.parametrize("source_rows, spot_rows", [(0, 1), (1, 0)])
def test_empty_input_returns_no_rows(spark, source_rows, spot_rows):
    sources = spark.createDataFrame([(50.0, 9.0, 1)] * source_rows, SOURCES)
    targets = spark.createDataFrame([(50.0, 9.0, 1)] * spot_rows, SPOTS)
    assert (
        aggregate_coverage_by_group(sources, targets, 100).isEmpty()
        and count_kinds_within(targets, sources, 100, "kinds").isEmpty()
    )
