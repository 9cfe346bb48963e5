"""Test that skew (a third of the rows on one key or location) neither changes results nor overloads one task."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, lit, rand, spark_partition_id

from kerbside.operators.clustering.dbscan import dbscan
from kerbside.operators.enrich import add_nearby_poi_stats
from kerbside.operators.neighbourhood import with_nearest_sites
from kerbside.operators.ordered import SLICE_COLUMN, SlicedWindow
from kerbside.operators.skew import (
    skew_safe_join,
    prefiltered_join,
    salted_join,
    top_per_group,
)
from kerbside.sources.scratch import BROADCAST_LIMIT_SETTING
from tests.support import assert_same_rows, get_physical_plan, session_settings

HOT_KEY_ROWS = 200_000


@pytest.fixture
def skewed(spark):
    return spark.range(3000).selectExpr(
        "if(id % 3 = 0, 0, nullif(id % 500, 1)) AS key", "id", "id % 7 AS value"
    )


@pytest.fixture
def crowd(spark):
    """Return enough sites with identical coordinates to make an all-pairs join infeasible."""
    return spark.range(HOT_KEY_ROWS).selectExpr(
        "string(id) AS site_id", "50D AS lat", "9D AS lon"
    )


def test_salting_distributes_hot_key_across_tasks(skewed, as_if_large):
    left = skewed.select("key", "id")
    right = skewed.selectExpr("key", "id AS other")
    partition_counts = (
        salted_join(left, right, ["key"])
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    sizes = [row["count"] for row in partition_counts]
    assert sum(sizes) == left.join(right, "key").count()
    assert max(sizes) < sum(sizes) / 4


def test_aqe_splits_hot_key_in_skew_safe_join(spark, as_if_large):
    df = spark.range(300_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    settings = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with session_settings(spark, settings):
        joined = skew_safe_join(df, df.groupBy("key").count(), ["key"])
        partition_ids = joined.withColumn("task", spark_partition_id()).toPandas()[
            "task"
        ]
    assert len(partition_ids) == 300_000 and partition_ids.value_counts().max() < 60_000


def test_broadcasts_only_when_measured_size_is_within_limit(spark, skewed):
    def is_broadcast(text_length):
        lookup_df = spark.range(10).selectExpr(
            "id AS key", f"array(repeat('x', {text_length})) AS text"
        )
        return "Broadcast" in get_physical_plan(
            skew_safe_join(skewed, lookup_df, ["key"])
        )

    with session_settings(
        spark,
        {BROADCAST_LIMIT_SETTING: "5000", "spark.sql.autoBroadcastJoinThreshold": "0"},
    ):
        assert is_broadcast(10) and not is_broadcast(1000)


@pytest.mark.parametrize(
    ("limit", "key_type", "is_filtered"),
    [
        (10**6, "bigint", False),
        (1000, "bigint", True),
        (1000, "int", False),
        (10, "bigint", False),
    ],
    ids=["values fit", "filter fits", "keys hash differently", "nothing fits"],
)
def test_prefiltered_join_matches_inner_join(
    spark, skewed, limit, key_type, is_filtered
):
    lookup_df = spark.range(0, 500, 5).selectExpr(
        f"cast(nullif(id, 5) AS {key_type}) AS key", "id AS mark"
    )
    df = skewed.withColumn("_word", lit("kept"))
    with session_settings(
        spark,
        {
            BROADCAST_LIMIT_SETTING: str(limit),
            "spark.sql.autoBroadcastJoinThreshold": "0",
        },
    ):
        joined = prefiltered_join(df, lookup_df, ["key"])
        assert ("LeftSemi" in get_physical_plan(joined)) == is_filtered
        assert_same_rows(joined, df.join(lookup_df, "key"))
        assert prefiltered_join(df, lookup_df.limit(0), ["key"]).isEmpty()


def test_top_per_group_limits_rows_before_shuffle(skewed):
    assert "Partial" in get_physical_plan(top_per_group(skewed, ["key"], ["id"], 3))


def test_sliced_window_matches_native_window(skewed, as_if_large):
    window = SlicedWindow(["key"], ["id"])
    native_window = Window.partitionBy("key").orderBy("id")
    sliced = window.slice(skewed)
    assert sliced.where("key = 0").select(SLICE_COLUMN).distinct().count() >= 3

    actual = window.running_total(sliced, col("value"), "total")
    actual = window.following(
        window.previous(actual, ["id"], "before"), ["id"], "after"
    )
    expected = skewed.select(
        "id",
        *(expr.over(native_window) for expr in (F.sum("value"), lag("id"), lead("id"))),
    )
    assert_same_rows(actual.select("id", "total", "before.id", "after.id"), expected)


def test_poi_stats_for_colocated_sites_and_pois(crowd):
    summary = add_nearby_poi_stats(crowd, crowd.withColumn("category", lit("fuel")))
    assert_same_rows(
        summary.groupBy("total_num_pois", "closest_category").count(),
        [(HOT_KEY_ROWS, "fuel", HOT_KEY_ROWS)],
    )


@pytest.mark.parametrize("scatter", [0, 1e-5], ids=["on one spot", "within a metre"])
def test_dbscan_assigns_hotspot_to_single_cluster(crowd, scatter):
    crowd = crowd.withColumns(
        {"lat": 50 + scatter * rand(1), "lon": 9 + scatter * rand(99)}
    )
    assert_same_rows(
        dbscan(crowd, 0.1, 4).groupBy("neighbours", "cluster_key").count(),
        [(HOT_KEY_ROWS, "0", HOT_KEY_ROWS)],
    )


def test_nearest_sites_in_hotspot(crowd):
    nearest_site_counts = (
        with_nearest_sites(crowd, 1).groupBy(col("neighbours")[0]["site_id"]).count()
    )
    assert_same_rows(nearest_site_counts, [("0", HOT_KEY_ROWS - 1), ("1", 1)])
