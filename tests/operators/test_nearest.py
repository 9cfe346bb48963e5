import numpy as np
from pyspark.sql.functions import col, explode, lit

from kerbside.operators import pooling
from kerbside.operators.nearest import nearest
from tests.brute_force import distance_matrix
from tests.support import (
    assert_same_rows,
    make_edge_case_points,
    make_site_df,
    make_site_rows,
    towns,
)

COLUMNS = ["lat", "lon", "rank", "distance_m", "site_id"]


def brute_force_knn(query_points, targets, k):
    query_points, target_ids = np.unique(query_points, axis=0), [
        row[0] for row in make_site_rows(targets)
    ]
    return [
        (*point, rank, *neighbour)
        for point, distances in zip(
            query_points.tolist(), distance_matrix(query_points, targets).tolist()
        )
        for rank, neighbour in enumerate(sorted(zip(distances, target_ids))[:k], 1)
    ]


def test_nearest_matches_brute_force_for_clustered_colocated_and_global_points(
    spark, either_size
):
    query_points = np.concatenate([towns(1), make_edge_case_points(1, each=10)])
    targets = np.concatenate(
        [towns(2), towns(1)[::3], make_edge_case_points(2, each=10)[:-5]]
    )
    actual = nearest(
        make_site_df(spark, query_points), make_site_df(spark, targets), 4, ["site_id"]
    )
    assert_same_rows(actual.select(COLUMNS), brute_force_knn(query_points, targets, 4))


def test_finds_sparse_neighbours_for_tiles_without_targets(spark, as_if_large):
    query_points = towns(3)
    targets = np.array([(-50.1, -170.8), (50.1, 9.2)])
    actual = nearest(
        make_site_df(spark, query_points), make_site_df(spark, targets), 5, ["site_id"]
    )
    expected = brute_force_knn(query_points, targets, 5)
    assert_same_rows(actual.filter("rank = 1").select(COLUMNS), expected[::2])
    # Loosen the tolerance: the last bit of a sine varies by CPU and shifts antipodal distances by a micrometre.
    in_decametres = (
        actual.filter("rank > 1")
        .withColumn("distance_m", col("distance_m") / 10)
        .select(COLUMNS)
    )
    assert_same_rows(
        in_decametres, [(*row[:3], row[3] / 10, row[4]) for row in expected[1::2]]
    )


def test_query_points_match_only_targets_of_same_kind(spark, as_if_large):
    query_points = towns(4, count=8)
    targets = {"common": towns(5), "rare": towns(6)[:2]}
    query_df = make_site_df(spark, query_points).withColumn(
        "need", explode(lit(["common", "rare", "absent"]))
    )
    common_df, rare_df = (
        make_site_df(spark, points).withColumn("need", lit(kind))
        for kind, points in targets.items()
    )
    actual = nearest(query_df, common_df.union(rare_df), ties=["site_id"], kind="need")
    expected = [
        (kind, *row)
        for kind, points in targets.items()
        for row in brute_force_knn(query_points, points, 1)
    ]
    assert_same_rows(actual.select("need", *COLUMNS), expected)


def test_pooling_finds_all_neighbours_for_colocated_and_global_points(
    spark, monkeypatch
):
    monkeypatch.setattr(pooling, "CROWD_ROWS", 2)
    query_points = np.concatenate([towns(1), make_edge_case_points(1, each=10)])
    targets = np.concatenate([towns(2), make_edge_case_points(2, each=10)[10:-5]])
    actual = nearest(
        make_site_df(spark, query_points), make_site_df(spark, targets), 12, ["site_id"]
    )
    assert_same_rows(actual.select(COLUMNS), brute_force_knn(query_points, targets, 12))


def test_join_size_is_bounded_for_spatially_skewed_targets(spark, joined_rows):
    rng = np.random.default_rng(0)
    query_points = rng.uniform((47, 6), (55, 15), (20_000, 2))
    targets = rng.uniform((53.5, 9.9), (53.6, 10.1), (20_000, 2))
    actual = (
        nearest(
            make_site_df(spark, query_points),
            make_site_df(spark, targets),
            1,
            ["site_id"],
        )
        .select(COLUMNS)
        .collect()
    )
    assert len(actual) == len(query_points) and sum(joined_rows) < 300 * len(
        query_points
    )
    sampled_rows = actual[::100]
    assert_same_rows(
        sampled_rows,
        brute_force_knn(np.array([row[:2] for row in sampled_rows]), targets, 1),
    )
