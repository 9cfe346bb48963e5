import numpy as np
import pytest

from kerbside.operators import neighbourhood
from tests import brute_force
from tests.support import DEGREES_PER_METRE, make_edge_case_points, make_site_df, towns


def run_greedy_spacing(spark, points, spacing_m):
    rows = [(priority, *point) for priority, point in enumerate(points.tolist())]
    candidates = spark.createDataFrame(rows, "turn int, lat double, lon double")
    return sorted(
        row.turn
        for row in neighbourhood.select_with_min_spacing(
            candidates, ["turn"], spacing_m
        ).collect()
    )


def test_spacing_matches_sequential_greedy_with_small_districts_and_batches(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbourhood, "_DISTRICT_SPACINGS", [3])
    monkeypatch.setattr(neighbourhood, "_CONTENDERS_PER_PASS", 10)
    points = np.concatenate([towns(1), make_edge_case_points(1)])
    assert run_greedy_spacing(spark, points, 200) == brute_force.greedy_spacing(
        points, 200
    )


def test_spacing_resolves_long_dependency_chain(spark):
    points = np.column_stack(
        [50 + np.arange(400) * 150 * DEGREES_PER_METRE, np.full(400, 9.0)]
    )
    assert run_greedy_spacing(spark, points, 200) == list(range(0, 400, 2))


def test_outlier_score_is_high_for_isolated_site_and_one_for_colocated_sites(spark):
    points = np.array([(50, 9)] * 6 + [(50 + 500 * DEGREES_PER_METRE, 9)])
    scored = neighbourhood.local_outlier_factor(
        make_site_df(spark, points), 4
    ).collect()
    assert sorted(row.outlier_score for row in scored) == pytest.approx([1] * 6 + [500])


def test_outlier_score_is_null_with_too_few_sites(spark):
    scores = neighbourhood.local_outlier_factor(
        make_site_df(spark, towns(1)[:4]), 4
    ).drop("site_id")
    assert [tuple(row) for row in scores.collect()] == [(None, None)] * 4
