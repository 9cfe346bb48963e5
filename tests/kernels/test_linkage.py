import numpy as np
import pytest

from kerbside.kernels.linkage import Linkage
from kerbside.kernels.sphere import curve_position
from kerbside.operators.tiles import with_z_order_index
from tests.support import make_edge_case_points, make_site_df


def test_spark_and_numpy_z_order_indexes_match(spark):
    points = make_edge_case_points(1)
    actual = [
        row.curve for row in with_z_order_index(make_site_df(spark, points)).collect()
    ]
    assert actual == curve_position(*points.T).tolist()


@pytest.mark.parametrize(
    "degrees", [1, 1e-5], ids=["a region", "a patch within one core distance"]
)
def test_boundary_point_count_grows_sublinearly_with_tile_size(degrees):
    def count_boundary_points(num_points: int) -> int:
        lat, lon = (
            np.random.default_rng(0)
            .uniform((50, 9), (50 + degrees, 9 + 2 * degrees), (num_points, 2))
            .T
        )
        order = np.argsort(curve_position(lat, lon))
        lat = lat[order]
        lon = lon[order]
        ones = np.ones(num_points)
        linkage = Linkage(
            lat,
            lon,
            curve_position(lat, lon),
            ones * 1e-7,
            np.full(num_points, -1),
            ones * np.inf,
        )
        linkage.link_in_parts(np.arange(num_points))
        return linkage.exposed.sum()

    assert count_boundary_points(32_000) < 5 * count_boundary_points(2_000) < 32_000 / 8


@pytest.mark.parametrize(
    "degrees, apart, most_compared",
    [(1, 1, 150), (1, 0, 600), (1e-7, 1, 600)],
    ids=["side by side", "mingled", "all within one core distance"],
)
def test_cross_block_edges_complete_minimum_spanning_tree(
    monkeypatch, degrees, apart, most_compared
):
    rng = np.random.default_rng(0)
    points = np.arange(600)
    left, right = np.split(points, 2)
    lat = 50 + degrees * rng.random(600)
    lon = 9 + degrees * (rng.random(600) + apart * (points >= 300))
    linkage = Linkage(
        lat,
        lon,
        points,
        rng.choice([1e-7, 5e-4, 1e-3], 600),
        np.full(600, -1),
        np.full(600, np.inf),
    )
    build_mst = linkage.spanning_links
    compared_points = []
    monkeypatch.setattr(
        linkage,
        "spanning_links",
        lambda indices: compared_points.extend(indices) or build_mst(indices),
    )

    edges = zip(build_mst(left), build_mst(right), linkage.crossing_links(left, right))
    linkage.join(points, *map(np.concatenate, edges))
    assert sorted(linkage.weight) == [*sorted(build_mst(points)[2]), np.inf]
    assert len(compared_points) <= most_compared
