import math

from kerbside.operators.areas import plan_areas
from kerbside.operators.enrich import (
    count_pois_per_site,
    enrich_sites,
    extract_poi_features,
    build_proximity_pairs,
)
from kerbside.operators.pois import stage_pois
from kerbside.operators.sites import clean_sites
from kerbside.sources.schemas import INPUT_SCHEMAS
from tests.odd_tables import BURGERS, FUEL, at, make_bronze_rows, node, site, way
from tests.support import DEGREES_PER_METRE, assert_same_rows


def mart(spark, sites, bronze_rows):
    sites = clean_sites(
        spark.createDataFrame(sites, INPUT_SCHEMAS["charging_sites"])
    ).select("site_id", "lat", "lon")
    pois = stage_pois(
        spark.createDataFrame(bronze_rows, INPUT_SCHEMAS["fetched_pois"]), "tags"
    )
    return enrich_sites(
        sites, build_proximity_pairs(sites, pois), extract_poi_features(pois)
    ).drop("lat", "lon")


def test_keeps_duplicate_feature_rows_and_one_null_row_for_unmatched_site(spark):
    bronze_rows = make_bronze_rows(
        "cluster_0",
        node(1, at(10), BURGERS),
        node(2, at(99.9), BURGERS),
        node(3, at(100.1), FUEL),
    )
    matched = ("busy", 2, 2, 0, 0, "fast_food", False, False, False, False, None)
    unmatched = ("bare", 0, 0, 0, 0, None, None, None, None, None, None)
    assert_same_rows(
        mart(spark, [site("busy", at(0)), site("bare", at(5000))], bronze_rows),
        [matched, matched, unmatched],
    )


def test_node_and_way_with_same_id_keep_separate_features(spark):
    bronze_rows = make_bronze_rows(
        "cluster_0",
        node(1, at(10), {**FUEL, "brand": "Node"}),
        way(1, at(20), [], {**FUEL, "wifi": "yes"}),
    )
    actual = mart(spark, [site("s", at(0))], bronze_rows).select("brand", "has_wifi")
    assert_same_rows(actual, [("Node", False), (None, True)])


def test_poi_deduplication_prefers_cluster_record(spark):
    bronze_rows = [
        row
        for area in ("site_s", "cluster_9")
        for row in make_bronze_rows(area, node(1, at(10), {**FUEL, "brand": area}))
    ]
    assert_same_rows(
        mart(spark, [site("s", at(0))], bronze_rows).select("total_num_pois", "brand"),
        [(1, "cluster_9")],
    )


def test_closest_category_breaks_ties_alphabetically(spark):
    bronze_rows = make_bronze_rows(
        "cluster_0", node(1, at(10), FUEL), node(2, at(10), BURGERS)
    )
    assert {
        row.closest_category
        for row in mart(spark, [site("s", at(0))], bronze_rows).collect()
    } == {"fast_food"}


def test_total_count_and_closest_category_include_all_categories(spark):
    pairs_by_site = {
        "other": [("convenience", 5.0)],
        "mixed": [
            ("fuel", 9.0),
            ("fuel", 9.0),
            ("bakery", 3.0),
            (None, 4.0),
            ("Fuel", 50.0),
        ],
        "unnamed": [(None, 1.0), ("fuel", 2.0)],
        "tied": [(None, 1.0), ("supermarket", 1.0), ("zoo", 1.0)],
        "unmeasured": [("bakery", None), ("cafe", math.nan), ("fuel", 7000.0)],
        "all unmeasured": [("fuel", None), ("fast_food", math.nan)],
    }
    rows = [
        (site_id, *pair) for site_id, pairs in pairs_by_site.items() for pair in pairs
    ]
    assert_same_rows(
        count_pois_per_site(
            spark.createDataFrame(
                rows, "site_id string, category string, distance_m double"
            )
        ),
        [
            ("other", 1, 0, 0, 0, "convenience"),
            ("mixed", 5, 0, 2, 0, "bakery"),
            ("unnamed", 2, 0, 1, 0, None),
            ("tied", 3, 0, 0, 1, "supermarket"),
            ("unmeasured", 3, 0, 1, 0, "fuel"),
            ("all unmeasured", 2, 1, 1, 0, "fast_food"),
        ],
    )


def test_bounding_box_is_padded_by_larger_of_margin_and_radius(spark):
    rows = [("a", 59.99, 10.0, 0), ("b", 60.0, 10.2, 0), ("c", 50.0, 9.0, -1)]
    labelled = spark.createDataFrame(
        rows, "site_id string, lat double, lon double, cluster_id bigint"
    )
    expected_box = (
        "cluster_0",
        "cluster",
        2,
        59.987,
        9.997,
        60.003,
        10.203,
        None,
        None,
        None,
    )
    assert_same_rows(
        plan_areas(labelled),
        [expected_box, ("site_c", "site", 1, None, None, None, None, 50.0, 9.0, 100)],
    )

    wide_box = plan_areas(labelled, radius_m=1000).filter("scope = 'cluster'").first()
    assert (
        wide_box.max_lat > 60 + 999.9 * DEGREES_PER_METRE
        and wide_box.max_lon > 10.2 + 2000 * DEGREES_PER_METRE
    )
