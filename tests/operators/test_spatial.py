import numpy as np
import pytest
from pyspark.sql.functions import greatest, least

from kerbside.operators import spatial
from tests.brute_force import distance_matrix
from tests.support import (
    assert_same_rows,
    make_edge_case_points,
    get_physical_plan,
    towns,
)

CENTRES = np.concatenate([make_edge_case_points(1), towns(1)])
POINTS = np.concatenate([make_edge_case_points(2), towns(1) + 0.0002])
DISTANCES = distance_matrix(CENTRES, POINTS)


def make_indexed_df(spark, id_column, *columns, schema="lat double, lon double"):
    rows = [
        (index, *row) for index, row in enumerate(np.column_stack(columns).tolist())
    ]
    return spark.createDataFrame(rows, f"{id_column} int, {schema}")


def expected_pairs(matches):
    return [(a, b, DISTANCES[a, b]) for a, b in np.argwhere(matches).tolist()]


def random_boxes(seed):
    rng = np.random.default_rng(seed)
    anchors = POINTS[rng.integers(0, len(POINTS), 150)]
    offsets = 10 ** rng.uniform(-5, 2.5, (150, 1)) * rng.uniform(0, 1, (150, 4)).round(
        1
    )
    return np.hstack([anchors - offsets[:, :2], anchors + offsets[:, 2:]])


def make_box_df(spark, boxes):
    return make_indexed_df(
        spark,
        "box_id",
        boxes,
        schema=", ".join(f"{column} double" for column in spatial.BOX_COLUMNS),
    )


@pytest.mark.parametrize("radius_m", [0.5, 100, 7000, 12e6])
def test_radius_join_finds_every_pair_once(spark, either_size, radius_m):
    pairs = spatial.radius_join(
        make_indexed_df(spark, "a", CENTRES[:300]),
        make_indexed_df(spark, "b", POINTS),
        radius_m,
    )
    assert_same_rows(
        pairs.select("a", "b", "distance_m"),
        expected_pairs(DISTANCES[:300] <= radius_m),
    )


def test_radius_join_uses_equi_join_without_python_udfs(spark, either_size):
    plan = get_physical_plan(
        spatial.radius_join(
            make_indexed_df(spark, "a", CENTRES),
            make_indexed_df(spark, "b", POINTS),
            100,
        )
    )
    assert not any(
        operator in plan for operator in ("NestedLoop", "Cartesian", "EvalPython")
    )


def test_null_coordinates_do_not_match(spark):
    df = spark.createDataFrame(
        [(None, 0.0), (0.0, None), (0.0, 0.0)], "lat double, lon double"
    )
    assert spatial.radius_join(df, df, 100).count() == 1


def test_rejects_negative_radius(spark):
    with pytest.raises(ValueError, match="radius_m"):
        spatial.radius_join(spark.range(1), spark.range(1), -1)


def test_circle_join_handles_sub_metre_to_global_radii(spark, either_size):
    radii = 10 ** np.random.default_rng(3).uniform(-1, 7.5, len(CENTRES))
    circles = make_indexed_df(
        spark, "a", CENTRES, radii, schema="lat double, lon double, radius_m double"
    )
    pairs = spatial.circle_join(circles, make_indexed_df(spark, "b", POINTS))
    assert_same_rows(
        pairs.select("a", "b", "distance_m"),
        expected_pairs(DISTANCES <= radii[:, None]),
    )


def test_box_join_includes_boundary_points(spark, either_size):
    boxes = random_boxes(4)
    inside = ((boxes[:, None, :2] <= POINTS) & (POINTS <= boxes[:, None, 2:])).all(
        axis=2
    )
    pairs = spatial.box_join(
        make_box_df(spark, boxes), make_indexed_df(spark, "b", POINTS)
    )
    assert_same_rows(pairs.select("box_id", "b"), np.argwhere(inside).tolist())


def test_overlapping_boxes_of_any_size_are_paired_once(spark, either_size):
    boxes = random_boxes(5)
    starts_before_end = (boxes[:, None, :2] <= boxes[None, :, 2:]).all(axis=2)
    actual = spatial.find_overlapping_boxes(make_box_df(spark, boxes), "box_id")
    id_columns = "box.box_id", "other.box_id"
    expected = np.argwhere(np.triu(starts_before_end & starts_before_end.T, 1)).tolist()
    assert_same_rows(actual.select(least(*id_columns), greatest(*id_columns)), expected)


def test_radius_prefilter_keeps_all_matches_and_drops_distant_points(spark):
    candidates = spatial.prefilter_by_radius(
        make_indexed_df(spark, "b", POINTS),
        make_indexed_df(spark, "a", CENTRES[::9]),
        100,
    )
    min_distances = DISTANCES[::9].min(axis=0)
    required_ids, allowed_ids = (
        set(np.flatnonzero(min_distances <= radius_m)) for radius_m in (100, 500)
    )
    assert required_ids <= {row.b for row in candidates.collect()} <= allowed_ids
