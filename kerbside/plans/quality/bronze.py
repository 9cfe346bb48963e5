"""Data quality checks for the fetched POIs in the bronze layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    nanvl,
    struct,
    when,
)

from kerbside.functions import tags
from kerbside.functions.geo import haversine_m, coordinate_or_center
from kerbside.functions.text import folded, null_to_false
from kerbside.operators.pois import ELEMENT_KEY, POI_KEY, classify_bronze_pois
from kerbside.operators.pooling import radius_semi_join
from kerbside.operators.skew import skew_safe_join
from kerbside.operators.spatial import (
    POSITION_COLUMNS,
    count_per_position,
    drop_null_positions,
    radius_join,
)
from kerbside.plans.inputs import Inputs
from kerbside.settings import SEARCH_RADIUS_M
from kerbside.sources.scratch import checkpoint


def invalid_poi_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each staged POI coordinate that failed validation, with its source file."""
    raw_coordinates = [
        nanvl(coordinate_or_center(axis), lit(None)).alias(f"raw_{axis}")
        for axis in POSITION_COLUMNS
    ]
    unpivot_expr = (
        "stack(2, 'lat', lat, raw_lat, 'lon', lon, raw_lon) AS (axis, value, raw_value)"
    )
    reason = "if(raw_value IS NULL, 'missing', 'out_of_range') AS reason"
    coordinates = (
        Inputs(spark, data_dir)
        .staged_pois(*raw_coordinates)
        .selectExpr(*POI_KEY, "area_id", unpivot_expr)
    )
    return coordinates.filter("value IS NULL").selectExpr(
        *POI_KEY, "axis", "area_id", reason, "raw_value"
    )


def poi_duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate bronze rows and POIs with conflicting duplicates, per category."""
    # Adding zero normalises -0.0 to 0.0, so both serialise to the same JSON.
    content_hash = expr(
        "xxhash64(to_json(struct(lat + 0, lon + 0, sort_array(map_entries(tags)))))"
    )
    pois = (
        classify_bronze_pois(Inputs(spark, data_dir).table("fetched_pois"), "tags")
        .select(*POI_KEY, content_hash.alias("content"))
        .groupBy(*POI_KEY)
        .agg(
            count("*").alias("copies"),
            expr("min(content) != max(content) AS is_conflicting"),
        )
    )
    node_or_way_id = when(col("type").isin("node", "way"), col("poi_id"))
    return pois.groupBy("category").agg(
        expr("sum(copies) AS copies"),
        expr("count(*) AS pois"),
        expr("sum(copies - 1) AS surplus_copies"),
        expr("count_if(copies > 1) AS repeated_pois"),
        expr("max(copies) AS max_copies"),
        expr("count_if(is_conflicting) AS conflicting_pois"),
        (count(node_or_way_id) - count_distinct(node_or_way_id)).alias("shared_ids"),
    )


def fetch_completeness_audit(
    spark: SparkSession, data_dir: str, radius_m: float = SEARCH_RADIUS_M
) -> DataFrame:
    """Reconcile the bronze POIs near each site with the map extract and classify each discrepancy.

    A POI with the same position in both cannot differ for any site, so it is excluded from the spatial join.
    """
    inputs = Inputs(spark, data_dir)
    fetched = drop_null_positions(inputs.staged_pois()).select(
        *POI_KEY, struct(*POSITION_COLUMNS).alias("fetched")
    )
    mapped = inputs.map_pois().select(
        *POI_KEY, struct(*POSITION_COLUMNS).alias("mapped")
    )
    mismatches = checkpoint(
        fetched.join(mapped, POI_KEY, "full").filter("fetched IS DISTINCT FROM mapped")
    )

    def classify_mismatches(
        position_col: str,
        other_position_col: str,
        other_table: str,
        absent_label: str,
        present_label: str,
    ) -> DataFrame:
        known_keys = inputs.table(other_table).selectExpr(
            "type", "id AS poi_id", "true AS is_known"
        )
        known_keys = skew_safe_join(
            known_keys, mismatches.select(*ELEMENT_KEY), ELEMENT_KEY, "semi"
        ).distinct()
        finding = (
            when(col("is_known"), present_label)
            .otherwise(absent_label)
            .alias("finding")
        )
        return mismatches.join(known_keys, ELEMENT_KEY, "left").select(
            *POI_KEY,
            f"{position_col}.*",
            col(other_position_col).alias("elsewhere"),
            finding,
        )

    expected = classify_mismatches(
        "mapped", "fetched", "fetched_pois", "not_fetched", "fetched_differently"
    )
    actual = classify_mismatches(
        "fetched", "mapped", "map_elements", "gone_from_map", "changed_on_map"
    )
    pairs = radius_join(
        inputs.sites().select("site_id", *POSITION_COLUMNS),
        expected.union(actual),
        radius_m,
    )
    is_in_both = null_to_false(
        haversine_m(*POSITION_COLUMNS, "elsewhere.lat", "elsewhere.lon") <= radius_m
    )
    return pairs.filter(~is_in_both).select(
        "site_id", *POI_KEY, "distance_m", "finding"
    )


def bronze_file_audit(
    spark: SparkSession, data_dir: str, radius_m: float = SEARCH_RADIUS_M
) -> DataFrame:
    """Flag orphaned and empty bronze areas, and count each area's exclusive elements and those near a site."""
    inputs = Inputs(spark, data_dir)
    area_elements = inputs.table("fetched_pois").groupBy(
        "area_id", "type", col("id").alias("poi_id")
    )
    area_elements = checkpoint(
        area_elements.agg(F.max("fetched_at").alias("fetched_at"))
    )
    pois = checkpoint(inputs.staged_pois().select(*ELEMENT_KEY, *POSITION_COLUMNS))
    pois_near_sites = radius_semi_join(pois, inputs.sites(), radius_m)
    element_stats = (
        area_elements.selectExpr(*ELEMENT_KEY, "1 AS areas", "false AS is_useful")
        .union(pois_near_sites.selectExpr(*ELEMENT_KEY, "0", "true"))
        .groupBy(*ELEMENT_KEY)
        .agg(F.sum("areas").alias("areas"), bool_or("is_useful").alias("is_useful"))
    )
    file_stats = (
        skew_safe_join(area_elements, element_stats, ELEMENT_KEY)
        .groupBy("area_id")
        .agg(
            count("*").alias("elements"),
            count_if(col("areas") == 1).alias("exclusive_elements"),
            count_if("is_useful").alias("useful_elements"),
            avg(col("is_useful").cast("int")).alias("useful_share"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )
    planned_areas = inputs.table("fetch_areas").selectExpr(
        "area_id", "true AS is_planned"
    )
    status = (
        when(isnull("is_planned"), "leftover")
        .when(isnull("elements"), "no_rows")
        .otherwise("current")
    )
    audit = planned_areas.join(file_stats, "area_id", "full").select(
        "area_id", status.alias("file_status"), *file_stats.columns[1:]
    )
    return audit.fillna(0, ["elements", "exclusive_elements", "useful_elements"])


def node_way_twins(
    spark: SparkSession, data_dir: str, max_distance_m: float = 50
) -> DataFrame:
    """Find POIs mapped as both a node and a way, and count the sites that double-count them.

    Pairs are matched on category and name. Their ids differ, so deduplicating by key misses them.
    """
    inputs = Inputs(spark, data_dir)
    join_keys = ["category", "name_key"]
    named_pois = inputs.staged_pois(folded(tags.tag("name")).alias("name_key")).filter(
        "name_key != ''"
    )
    named_pois = checkpoint(named_pois.drop("area_id", "file_pos"))
    nodes, ways = (
        named_pois.filter(col("type") == element_type).selectExpr(
            *join_keys, *POSITION_COLUMNS, f"poi_id AS {element_type}_id"
        )
        for element_type in ("node", "way")
    )
    duplicate_pairs = radius_join(nodes, ways, max_distance_m, join_keys)
    duplicate_pairs = checkpoint(
        duplicate_pairs.withColumnsRenamed(
            {"near_lat": "way_lat", "near_lon": "way_lon"}
        )
    )

    pair_position_cols = [*POSITION_COLUMNS, "way_lat", "way_lon"]
    affected_site_counts = (
        radius_join(
            duplicate_pairs.select(*pair_position_cols).distinct(),
            count_per_position(inputs.sites(), "sites"),
            SEARCH_RADIUS_M,
        )
        .filter(
            haversine_m("near_lat", "near_lon", "way_lat", "way_lon") <= SEARCH_RADIUS_M
        )
        .groupBy(*pair_position_cols)
        .agg(F.sum("sites").alias("sites"))
    )
    return skew_safe_join(
        duplicate_pairs, affected_site_counts, pair_position_cols
    ).selectExpr(
        "category",
        "node_id",
        "way_id",
        "name_key",
        "distance_m",
        "ifnull(sites, 0) AS sites_counting_both",
    )
