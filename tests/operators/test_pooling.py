import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from kerbside.jobs import JOBS
from kerbside.operators.enrich import add_nearby_poi_stats
from kerbside.operators.pooling import pooled_radius_join, radius_anti_join
from tests.brute_force import distance_matrix
from tests.support import DEGREES_PER_METRE, assert_same_rows

HOTSPOT_SIZE = 20_000


def crowd(spark, seed):
    """Return distinct points in a 20 m wide hotspot, as an array and as a DataFrame indexed by ``n``."""
    points = np.random.default_rng(seed).uniform(
        (50, 10),
        (50 + 20 * DEGREES_PER_METRE, 10 + 30 * DEGREES_PER_METRE),
        (HOTSPOT_SIZE, 2),
    )
    return points, spark.createDataFrame(
        pa.table({"n": range(HOTSPOT_SIZE), "lat": points[:, 0], "lon": points[:, 1]})
    )


@pytest.mark.parametrize(
    "middle", [(50, 9), (0, 180), (89.9995, 0)], ids=["city", "date line", "pole"]
)
def test_pooled_join_preserves_sums_with_fewer_rows(spark, either_size, middle):
    rng = np.random.default_rng(0)
    # Three hotspots; the first two are one radius apart, so only some of their pairs are in range.
    hotspots = [rng.normal((north_m, 0), 1.5, (300, 2)) for north_m in (0, -100, -40)]
    points = (
        middle
        + np.concatenate([*hotspots, rng.uniform(-200, 50, (100, 2))])
        * DEGREES_PER_METRE
    )
    points[:, 1] = (points[:, 1] + 180) % 360 - 180
    weights = rng.integers(1, 9, len(points))
    kinds = rng.integers(0, 2, len(points))
    rows = zip(range(len(points)), *points.T.tolist(), weights.tolist(), kinds.tolist())
    df = spark.createDataFrame(
        list(rows), "id int, lat double, lon double, weight int, kind int"
    )

    joined = pooled_radius_join(
        df.drop("weight"), df.drop("id"), 100, "weight", ["kind"]
    )
    in_range = (distance_matrix(points, points) <= 100) & np.equal.outer(kinds, kinds)
    assert_same_rows(
        joined.groupBy("id").agg(F.sum("weight")),
        enumerate((in_range @ weights).tolist()),
    )
    assert joined.count() < in_range.sum() / 2


def test_hotspot_competitor_stats_are_exact_without_all_pairs_join(
    spark, tmp_path, joined_rows
):
    points, sites = crowd(spark, 0)
    register = sites.selectExpr(
        "string(n) AS id",
        "string(n % 3) AS operator_id",
        "string(array(lon, lat)) AS geo_coordinates",
    )
    register.write.parquet(f"{tmp_path}/charging_sites.parquet")
    actual = JOBS["competitor_sites"](spark, str(tmp_path)).filter("int(site_id) < 30")
    same_operator = np.equal.outer(np.arange(30) % 3, np.arange(HOTSPOT_SIZE) % 3)
    competitor_distances = np.where(
        same_operator, np.inf, distance_matrix(points[:30], points)
    )
    expected = [
        (
            str(n),
            same_operator[n].sum() - 1,
            HOTSPOT_SIZE - same_operator[n].sum(),
            2,
            str(distances.argmin()),
            distances.min(),
        )
        for n, distances in enumerate(competitor_distances)
    ]
    assert_same_rows(actual, expected)
    assert sum(joined_rows) < 600 * HOTSPOT_SIZE


def test_hotspot_poi_stats_are_exact_without_all_pairs_join(spark, joined_rows):
    (site_points, sites), (poi_points, pois) = crowd(spark, 1), crowd(spark, 2)
    summary = add_nearby_poi_stats(
        sites, pois.withColumn("category", expr("if(n % 4 = 0, 'fuel', 'fast_food')"))
    )
    expected = [
        (
            n,
            HOTSPOT_SIZE,
            HOTSPOT_SIZE // 4,
            "fast_food" if distances.argmin() % 4 else "fuel",
            distances.min(),
        )
        for n, distances in enumerate(distance_matrix(site_points[:30], poi_points))
    ]
    columns = [
        "n",
        "total_num_pois",
        "num_fuel_stations",
        "closest_category",
        "closest_m",
    ]
    assert_same_rows(summary.filter("n < 30").select(columns), expected)
    assert (
        radius_anti_join(sites, pois, 100).isEmpty()
        and sum(joined_rows) < 600 * HOTSPOT_SIZE
    )
