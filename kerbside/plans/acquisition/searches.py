"""Plan search areas and query them against the map extract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, greatest, least, min_by, struct

from kerbside.operators.areas import plan_areas, split_boxes, valid_boxes, valid_circles
from kerbside.operators.changes import (
    SITE_PRECEDENCE,
    get_active_sites,
    to_site_change_records,
)
from kerbside.operators.clustering.hdbscan import label_clusters
from kerbside.operators.pois import ELEMENT_KEY
from kerbside.operators.skew import skew_safe_join
from kerbside.operators.spatial import (
    BOX_COLUMNS,
    POSITION_COLUMNS,
    box_join,
    circle_join,
    count_in_boxes,
    find_overlapping_boxes,
    distinct_positions,
)
from kerbside.plans.inputs import Inputs
from kerbside.settings import DEFAULT_CLUSTERING, ClusterOptions
from kerbside.sources.scratch import checkpoint

# Margins in degrees, equivalent to slightly over 100 m anywhere in the country.
LAT_MARGIN_DEGREES = 0.0009
LON_MARGIN_DEGREES = 0.0016


def search_areas(
    spark: SparkSession, data_dir: str, options: ClusterOptions = DEFAULT_CLUSTERING
) -> DataFrame:
    """Plan the lookups: a padded bounding box per cluster and a 100 m circle per unclustered site."""
    sites = Inputs(spark, data_dir).site_positions()
    return plan_areas(label_clusters(sites, options))


def box_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidates inside each search box, including those on its boundary."""
    inputs = Inputs(spark, data_dir)
    matches = box_join(valid_boxes(inputs.table("fetch_areas")), inputs.candidates())
    return matches.select("area_id", *ELEMENT_KEY, "category")


def circle_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidates within each search circle's radius."""
    inputs = Inputs(spark, data_dir)
    matches = circle_join(
        valid_circles(inputs.table("fetch_areas")), inputs.candidates()
    )
    return matches.select("area_id", *ELEMENT_KEY, "category", "distance_m")


def split_dense_boxes(
    spark: SparkSession, data_dir: str, capacity: int = 50
) -> DataFrame:
    """Recursively split boxes into quadrants until none has more candidates than one lookup can return."""
    inputs = Inputs(spark, data_dir)
    return split_boxes(
        valid_boxes(inputs.table("fetch_areas")), inputs.candidates(), capacity
    )


def box_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of overlapping boxes and count the candidates fetched by both."""
    inputs = Inputs(spark, data_dir)
    intersection = struct(*BOX_COLUMNS)
    is_contained = [
        intersection == col(side).dropFields("area_id") for side in ("box", "other")
    ]
    overlaps = find_overlapping_boxes(
        valid_boxes(inputs.table("fetch_areas")), "area_id"
    ).select(
        least("box.area_id", "other.area_id").alias("area_a"),
        greatest("box.area_id", "other.area_id").alias("area_b"),
        *BOX_COLUMNS,
        (is_contained[0] | is_contained[1]).alias("is_nested"),
    )
    with_counts = count_in_boxes(overlaps, inputs.candidates(), "shared_candidates")
    return with_counts.select(*overlaps.columns, "shared_candidates")


def assign_new_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each newly registered site to the smallest existing box that covers it and its search margin.

    Only sites without a covering box need their own lookup.
    """
    inputs = Inputs(spark, data_dir)
    changed_sites = get_active_sites(
        SITE_PRECEDENCE.winners(to_site_change_records(inputs.table("site_changes")))
    )
    new_sites = checkpoint(
        changed_sites.join(inputs.sites(), "site_id", "anti").select(
            "site_id", *POSITION_COLUMNS
        )
    )
    box_area = expr("(max_lat - min_lat) * (max_lon - min_lon)")
    coverage = (
        box_join(
            valid_boxes(inputs.table("fetch_areas")), distinct_positions(new_sites)
        )
        .filter(
            f"lat - {LAT_MARGIN_DEGREES}D >= min_lat AND lat + {LAT_MARGIN_DEGREES}D <= max_lat"
        )
        .filter(
            f"lon - {LON_MARGIN_DEGREES}D >= min_lon AND lon + {LON_MARGIN_DEGREES}D <= max_lon"
        )
        .groupBy(*POSITION_COLUMNS)
        .agg(
            count("*").alias("boxes"),
            min_by("area_id", struct(box_area, "area_id")).alias("area_id"),
        )
    )
    return skew_safe_join(new_sites, coverage, POSITION_COLUMNS).selectExpr(
        "site_id",
        "ifnull(boxes, 0) AS covering_boxes",
        "area_id",
        "boxes IS NULL AS needs_lookup",
    )
