"""Building geometry and proximity based on outlines rather than centre points."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from kerbside.functions.geo import haversine_m, valid_latitude, valid_longitude
from kerbside.functions.text import null_to_false, size_or_zero
from kerbside.operators.skew import skew_safe_join
from kerbside.operators.spatial import POSITION_COLUMNS
from kerbside.operators.ways import find_outlines_within_radius, resolve_way_vertices
from kerbside.plans.inputs import Inputs
from kerbside.settings import SEARCH_RADIUS_M
from kerbside.sources.scratch import checkpoint


def way_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each way's length and bounding-box midpoint from its nodes, and the offset of its stored centre."""
    map_elements = Inputs(spark, data_dir).table("map_elements")
    ways = map_elements.filter("type = 'way'").select(
        col("id").alias("way_id"),
        "nodes",
        valid_latitude("center.lat").alias("center_lat"),
        valid_longitude("center.lon").alias("center_lon"),
    )
    segment_length_m = haversine_m("from_lat", "from_lon", "to_lat", "to_lon")
    geometry_stats = (
        resolve_way_vertices(ways.select("way_id", "nodes").distinct(), map_elements)
        .groupBy("way_id")
        .agg(
            count("*").alias("located_nodes"),
            *(
                expr(f"(min(from_{axis}) + max(from_{axis})) / 2 AS mid_{axis}")
                for axis in POSITION_COLUMNS
            ),
            F.sum(segment_length_m).alias("length_m"),
        )
    )
    is_closed = expr(
        "size(nodes) >= 4 AND try_element_at(nodes, 1) = try_element_at(nodes, -1)"
    )
    annotated_ways = ways.withColumns(
        {"listed_nodes": size_or_zero("nodes"), "is_closed": null_to_false(is_closed)}
    )
    return (
        annotated_ways.drop("nodes")
        .distinct()
        .join(geometry_stats, "way_id", "left")
        .fillna(0, ["located_nodes", "length_m"])
        .select(
            "way_id",
            "listed_nodes",
            expr("int(listed_nodes - located_nodes) AS unlocated_nodes"),
            "is_closed",
            "mid_lat",
            "mid_lon",
            "length_m",
            haversine_m("mid_lat", "mid_lon", "center_lat", "center_lon").alias(
                "center_offset_m"
            ),
        )
    )


def way_outline_proximity(
    spark: SparkSession, data_dir: str, radius_m: float = SEARCH_RADIUS_M
) -> DataFrame:
    """Join sites to buildings whose outline is within ``radius_m``, and flag those whose centre is not."""
    inputs = Inputs(spark, data_dir)
    sites = inputs.sites().select("site_id", *POSITION_COLUMNS)
    ways = inputs.candidates("nodes").filter("type = 'way'")
    ways = checkpoint(
        ways.selectExpr("poi_id AS way_id", "nodes", "lat AS way_lat", "lon AS way_lon")
    )
    nearby_outlines = find_outlines_within_radius(
        sites, resolve_way_vertices(ways, inputs.table("map_elements")), radius_m
    )
    distances = nearby_outlines.join(ways.drop("nodes"), "way_id").select(
        *POSITION_COLUMNS,
        col("way_id").alias("poi_id"),
        "outline_m",
        haversine_m(*POSITION_COLUMNS, "way_lat", "way_lon").alias("center_m"),
    )
    pairs = skew_safe_join(sites, distances, POSITION_COLUMNS, "inner").drop(
        *POSITION_COLUMNS
    )
    return pairs.withColumn(
        "missed_by_center", ~null_to_false(col("center_m") <= radius_m)
    )
