import numpy as np
from pyspark.sql.functions import collect_list

from kerbside.operators.components import label_spatial_components, connected_components
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_edge_case_points,
    make_site_df,
    make_site_rows,
    towns,
)

EDGE_SCHEMA = "a string, b string, curve bigint"


def test_path_spanning_many_tiles_is_one_component(spark, as_if_large):
    node_ids = [
        f"n{number:04d}" for number in np.random.default_rng(0).permutation(1500)
    ]
    edges = spark.createDataFrame(
        list(zip(node_ids, node_ids[1:], range(1500))), EDGE_SCHEMA
    )
    assert_same_rows(
        connected_components(edges), [(node_id, "n0000") for node_id in node_ids]
    )


def test_graph_without_locality_matches_brute_force(spark, as_if_large):
    endpoints = np.random.default_rng(1).integers(0, 300, (170, 2))
    adjacency = np.zeros((300, 300), bool)
    adjacency[endpoints[:, 0], endpoints[:, 1]] = adjacency[
        endpoints[:, 1], endpoints[:, 0]
    ] = True
    edges = spark.createDataFrame(
        [(f"{a:03d}", f"{b:03d}", index) for index, (a, b) in enumerate(endpoints)],
        EDGE_SCHEMA,
    )
    groups = brute_force.components(adjacency)
    expected = [
        (f"{node:03d}", f"{group[0]:03d}")
        for group in groups
        for node in group
        if node in endpoints
    ]
    assert_same_rows(connected_components(edges), expected)


def test_spatial_components_match_flood_fill(spark, either_size):
    points = np.concatenate([towns(1), make_edge_case_points(1)])
    site_ids = np.array([row[0] for row in make_site_rows(points)])
    expected = brute_force.components(brute_force.distance_matrix(points, points) <= 60)
    groups = (
        label_spatial_components(make_site_df(spark, points), 60)
        .groupBy("component")
        .agg(collect_list("site_id"))
    )
    assert sorted(sorted(row[1]) for row in groups.collect()) == sorted(
        sorted(site_ids[group]) for group in expected
    )
