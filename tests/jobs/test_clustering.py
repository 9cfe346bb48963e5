"""Test the HDBSCAN-based jobs against the brute-force reference implementation."""

import numpy as np
import pytest

from kerbside.jobs import JOBS
from kerbside.operators.clustering import lineup
from kerbside.settings import DEFAULT_CLUSTERING, ClusterOptions
from tests.brute_force import distance_matrix, hdbscan
from tests.support import assert_same_rows


def expected_labels(sites):
    clusters = hdbscan(sites, DEFAULT_CLUSTERING)
    return {site[0]: -1 for site in sites} | {
        site_id: label for label, ids in enumerate(clusters) for site_id in ids
    }


def expected_areas(sites):
    labels = expected_labels(sites)
    for label in set(labels.values()) - {-1}:
        members = np.array([site[1:] for site in sites if labels[site[0]] == label])
        bbox = (*members.min(axis=0) - 0.003, *members.max(axis=0) + 0.003)
        yield f"cluster_{label}", "cluster", len(members), *bbox, None, None, None
    for site_id, lat, lon in sites:
        if labels[site_id] == -1:
            yield f"site_{site_id}", "site", 1, None, None, None, None, lat, lon, 100


def test_parameter_sweep_returns_settings_for_empty_input(spark, empty_dir):
    result = JOBS["cluster_parameter_sweep"](spark, empty_dir, [DEFAULT_CLUSTERING])
    assert_same_rows(result, [(0.1, 5, 4, 0, 0, 0, 0, None)])


def test_auto_tuning_runs_nearest_neighbour_search_once(
    spark, odd_dir, tmp_path, monkeypatch
):
    nearest, k_values = lineup.nearest, []
    monkeypatch.setattr(
        lineup,
        "nearest",
        lambda points, targets, k: k_values.append(k) or nearest(points, targets, k),
    )
    settings = [
        ClusterOptions(0.1, 3, 3),
        ClusterOptions(1.0, 3, 3),
        ClusterOptions(0.1, 5, 4),
    ]
    assert (
        JOBS["auto_tune_clustering"](
            spark, odd_dir, 500, settings, str(tmp_path)
        ).count()
        == 3
    )
    assert k_values == [4]
