"""Tests that bounding box splitting matches a recursive quadtree reference implementation."""

import numpy as np
import pytest

from kerbside.operators.areas import split_boxes
from tests.support import make_site_df, towns


def build_quadtree_leaves(path, low, high, points, capacity, max_depth):
    if len(points) > capacity and len(path) <= max_depth:
        midpoint = (low + high) / 2
        for quadrant, is_upper_half in enumerate(
            [(False, False), (False, True), (True, False), (True, True)]
        ):
            corners = np.where(is_upper_half, midpoint, low), np.where(
                is_upper_half, high, midpoint
            )
            quadrant_points = points[
                ((points >= midpoint) == is_upper_half).all(axis=1)
            ]
            yield from build_quadtree_leaves(
                f"{path}{quadrant}", *corners, quadrant_points, capacity, max_depth
            )
    elif len(points):
        yield path, *low, *high, len(points)


@pytest.mark.parametrize("max_depth", [0, 6, 16])
def test_split_boxes_matches_recursive_quadtree(spark, max_depth):
    boundary_points = [(50.25, 9.25), (50.125, 9.375), (50.0, 9.0), (50.5, 9.5)]
    points = np.concatenate([towns(0), boundary_points])
    bounds = {
        "towns": (50.0, 9.0, 50.5, 9.5),
        "all": (47.0, 5.9, 55.1, 15.0),
        "spot": (50.25, 9.25) * 2,
    }
    expected = []
    for area_id, box in bounds.items():
        low, high = np.reshape(box, (2, 2))
        box_points = points[((low <= points) & (points <= high)).all(axis=1)]
        expected += [
            (area_id, *leaf)
            for leaf in build_quadtree_leaves("q", low, high, box_points, 10, max_depth)
        ]

    schema = (
        "area_id string, min_lat double, min_lon double, max_lat double, max_lon double"
    )
    boxes = spark.createDataFrame(
        [(area_id, *box) for area_id, box in bounds.items()], schema
    )
    assert sorted(
        split_boxes(boxes, make_site_df(spark, points), 10, max_depth).collect()
    ) == sorted(expected)
