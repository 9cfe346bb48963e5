import numpy as np
import pytest
from pyspark.sql.functions import collect_list

from kerbside.kernels.linkage import Forest, Linkage
from kerbside.operators.clustering import lineup, rims
from kerbside.operators.clustering.hdbscan import cluster_positions, label_clusters
from kerbside.operators.tiles import ROWS_PER_TILE_SETTING
from kerbside.settings import ClusterOptions
from tests import brute_force
from tests.support import (
    DEGREES_PER_METRE,
    assert_same_rows,
    make_edge_case_points,
    session_settings,
    make_site_df,
    make_site_rows,
    towns,
)

SETTINGS = [
    ClusterOptions(eps_km, min_cluster_size, min_samples)
    for eps_km in (0, 0.1, 0.6, 900)
    for min_cluster_size, min_samples in ((2, 1), (5, 1), (3, 4), (5, 4), (70, 4))
]

random = np.random.default_rng(7)
LAYOUTS = {
    "towns": towns(1),
    "even spread": random.uniform((52, 13), (52.03, 13.05), (700, 2)),
    "a third on one spot": towns(2, count=12, stacked=150),
    "crowds a few metres wide": np.concatenate(
        [
            towns(6, count=5),
            *(
                random.normal(
                    (50, 9 + gap * DEGREES_PER_METRE), DEGREES_PER_METRE, (200, 2)
                )
                for gap in (0, 9, 20)
            ),
        ]
    ),
    "a road with widening steps": np.column_stack(
        [
            50
            + np.cumsum(random.exponential(np.linspace(5, 300, 400)))
            * DEGREES_PER_METRE,
            np.full(400, 9.0),
        ]
    ),
    "poles and date line": make_edge_case_points(3)[:-2],
}


def clusters_by_setting(spark, points, settings):
    sites = make_site_df(spark, points)
    members = cluster_positions(sites, settings).join(sites, ["lat", "lon"])
    clusters = members.groupBy("setting", "cluster", "cluster_size").agg(
        collect_list("site_id")
    )
    found = {options: [] for options in settings}
    for setting, _, size, ids in clusters.collect():
        assert size == len(ids)
        found[settings[setting]].append(sorted(ids))
    return {options: sorted(clusters) for options, clusters in found.items()}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_many_tiles_give_the_clusters_of_the_definition(spark, layout):
    points = LAYOUTS[layout]
    with session_settings(spark, {ROWS_PER_TILE_SETTING: "45"}):
        found = clusters_by_setting(spark, points, SETTINGS)
    for options in SETTINGS:
        assert found[options] == brute_force.hdbscan(
            make_site_rows(points), options
        ), options


def test_a_tile_that_is_linked_in_parts_gives_the_clusters_of_the_definition(spark):
    points = towns(4, count=70)
    options = ClusterOptions()
    found = clusters_by_setting(spark, points, [options])
    assert found[options] == brute_force.hdbscan(make_site_rows(points), options)


def test_no_task_holds_a_whole_line_of_sites(spark, monkeypatch):
    def bounded(kind):
        class Bounded(kind):
            def __init__(self, *columns):
                assert len(columns[0]) <= 2 * 150, "a task holds too many points"
                super().__init__(*columns)

        return Bounded

    for module, kind in ((lineup, Linkage), (rims, Linkage), (rims, Forest)):
        monkeypatch.setattr(module, kind.__name__, bounded(kind))
    along = (
        np.cumsum(np.random.default_rng(0).exponential(80, 1500)) * DEGREES_PER_METRE
    )
    points = np.column_stack([50 + along, 9 + along])
    options = ClusterOptions()
    with session_settings(spark, {ROWS_PER_TILE_SETTING: "150"}):
        found = clusters_by_setting(spark, points, [options])
    assert found[options] == brute_force.hdbscan(make_site_rows(points), options)


def test_clusters_are_numbered_by_their_smallest_site(spark, either_size):
    points = towns(5)
    clusters = brute_force.hdbscan(make_site_rows(points), ClusterOptions())
    labels = {
        site: (number, len(ids)) for number, ids in enumerate(clusters) for site in ids
    }
    expected = [
        (*site, *labels.get(site[0], (-1, None))) for site in make_site_rows(points)
    ]
    assert len(clusters) > 8
    assert_same_rows(
        label_clusters(make_site_df(spark, points).repartition(5)), expected
    )


@pytest.mark.parametrize(
    "points", [[], [(50, 9)], [(50, 9), (50, 9.1), (50.1, 9)], [(50, 9)] * 20]
)
def test_too_few_positions_are_all_noise(spark, points):
    labelled = label_clusters(make_site_df(spark, np.array(points, float))).collect()
    assert [(row.cluster_id, row.cluster_size) for row in labelled] == [
        (-1, None)
    ] * len(points)


@pytest.mark.parametrize(
    "option",
    [
        {"eps_km": -0.1},
        {"eps_km": float("nan")},
        {"eps_km": "0.1"},
        {"min_cluster_size": 1},
        {"min_cluster_size": 2.5},
        {"min_samples": 0},
    ],
)
def test_invalid_options_are_named_in_the_error(option):
    with pytest.raises(ValueError, match=next(iter(option))):
        ClusterOptions(**option)
