import math

import pytest

from kerbside.functions.geo import (
    haversine_m,
    parse_coordinates,
    valid_latitude,
    valid_longitude,
    within,
)
from kerbside.settings import GERMANY_BOUNDS


def evaluate(spark, schema, rows, column):
    return [
        row[0] for row in spark.createDataFrame(rows, schema).select(column).collect()
    ]


def test_haversine_matches_known_distances(spark):
    cases = {
        (53.5, 10.0, 53.5, 10.0): 0,
        (0.0, 0.0, 0.0, 1.0): 111_194.927,
        (0.0, 0.0, 0.0, 180.0): 20_015_086.796,
        (0.0, 179.9998, 0.0, -179.9998): 44.478,
        (50.0, 10.0, 50.000899, 10.0): 99.964,
        (50.0, 10.0, 50.0009, 10.0): 100.075,
        (None, 0.0, 0.0, 0.0): None,
        (0.0, 0.0, 0.0, None): None,
        (math.nan, 0.0, 0.0, 0.0): math.nan,
    }
    actual = evaluate(
        spark,
        "a double, b double, c double, d double",
        list(cases),
        haversine_m(*"abcd"),
    )
    assert actual == pytest.approx(list(cases.values()), abs=0.001, nan_ok=True)


def test_haversine_is_not_nan_for_antipodal_points(spark):
    pairs = spark.range(9000).selectExpr(
        "id / 100D AS a", "10D AS b", "-id / 100D AS c", "-170D AS d"
    )
    distances = [row[0] for row in pairs.select(haversine_m(*"abcd")).collect()]
    assert distances == pytest.approx([20_015_086.796] * 9000, abs=0.5)


def test_parse_coordinates_returns_longitude_first(spark):
    valid_inputs = [
        "[10.0, 53.5]",
        "(10, 53.5)",
        "[10.0,53.5, 7]",
        " [ 1e1 ,\t5.35E+1 ]\n",
        f"[10, 53.5{', 0' * 20_000}]",
    ]
    actual = evaluate(
        spark,
        "text string",
        [(text,) for text in valid_inputs],
        parse_coordinates("text"),
    )
    assert [coordinates[:2] for coordinates in actual] == [[10.0, 53.5]] * len(
        valid_inputs
    )


def test_parse_coordinates_returns_null_for_malformed_input(spark):
    malformed_inputs = [
        None,
        "",
        "oops",
        "[10.0]",
        "[10.0, 53.5,]",
        "[nan, nan]",
        "[10.0, 53.5)",
        "10.0, 53.5",
        "[1d, 2]",
    ]
    actual = evaluate(
        spark,
        "text string",
        [(text,) for text in malformed_inputs],
        parse_coordinates("text"),
    )
    assert actual == [None] * len(malformed_inputs)


def test_bounds_are_inclusive(spark):
    cases = {
        (47.2, 5.9): True,
        (55.1, 15.0): True,
        (47.199999, 10.0): False,
        (10.0, 53.5): False,
        (math.nan, 10.0): False,
        (None, 10.0): False,
    }
    assert evaluate(
        spark, "lat double, lon double", list(cases), within(GERMANY_BOUNDS)
    ) == list(cases.values())


def test_validation_returns_null_for_invalid_coordinates(spark):
    rows = [
        (text,)
        for text in ("90", "-90", " 53.5 ", "90.0001", "-180.0001", "x", "NaN", None)
    ]
    assert (
        evaluate(spark, "text string", rows, valid_latitude("text"))
        == [90, -90, 53.5] + [None] * 5
    )
    assert (
        evaluate(spark, "text string", rows, valid_longitude("text"))
        == [90, -90, 53.5, 90.0001] + [None] * 4
    )
