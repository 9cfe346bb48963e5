"""Nearest-neighbour and distance queries for sites, with no maximum search radius."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_min,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
)

from kerbside.functions import tags
from kerbside.functions.geo import haversine_m
from kerbside.operators.enrich import (
    CATEGORY_COUNT_COLUMNS,
    COUNT_COLUMNS,
    count_pois_per_position,
    aggregate_category_counts,
)
from kerbside.operators.nearest import nearest
from kerbside.operators.pois import ELEMENT_KEY, POI_KEY
from kerbside.operators.pooling import AggregationSpec, find_pooled_pairs
from kerbside.operators.skew import skew_safe_join
from kerbside.operators.spatial import POSITION_COLUMNS, prepare_circle_search
from kerbside.plans.inputs import Inputs
from kerbside.settings import CATEGORY_NAMES, SEARCH_RADIUS_M
from kerbside.sources.scratch import checkpoint

# Threshold for sending all state seats to every task; larger sets are hashed into blocks of about this size.
SEATS_PER_BLOCK = 1000


def nearest_pois(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the ``k`` nearest map POIs for each site, with no distance limit."""
    inputs = Inputs(spark, data_dir)
    sites = inputs.site_positions()
    neighbours = nearest(sites, inputs.map_pois(), k, ELEMENT_KEY)
    neighbours = neighbours.selectExpr(
        *POSITION_COLUMNS, "rank AS poi_rank", *POI_KEY, "distance_m"
    )
    return skew_safe_join(sites, neighbours, POSITION_COLUMNS, "inner").drop(
        *POSITION_COLUMNS
    )


def nearest_poi_per_need(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest POI per site and ``need``: each category, a toilet, and 24-hour opening."""
    inputs = Inputs(spark, data_dir)
    needs_met = expr(
        "array(category, if(has_toilet, 'toilet', NULL), if(open_24hr, 'open_24hr', NULL))"
    )
    pois = inputs.map_pois(tags.has_toilet(), tags.open_24hr())
    pois_by_need = pois.select(
        *ELEMENT_KEY, *POSITION_COLUMNS, explode(array_compact(needs_met)).alias("need")
    )
    exploded_needs = explode(lit([*CATEGORY_NAMES, "toilet", "open_24hr"])).alias(
        "need"
    )
    site_needs = inputs.site_positions().select("*", exploded_needs)
    neighbours = nearest(
        site_needs, pois_by_need, ties=ELEMENT_KEY, kind="need"
    ).select(*POSITION_COLUMNS, "need", *ELEMENT_KEY, "distance_m")
    return skew_safe_join(site_needs, neighbours, [*POSITION_COLUMNS, "need"]).select(
        "site_id", "need", *ELEMENT_KEY, "distance_m"
    )


def adaptive_radius_enrichment(
    spark: SparkSession, data_dir: str, first_radius_m: int = SEARCH_RADIUS_M
) -> DataFrame:
    """Enrich each site using the smallest radius that contains a map POI, doubling from ``first_radius_m``.

    The radius is derived from the distance to the nearest POI, which avoids repeated searches.
    """
    inputs = Inputs(spark, data_dir)
    sites = inputs.site_positions()
    poi_counts = checkpoint(count_pois_per_position(inputs.map_pois()))
    candidate_radii = lit([first_radius_m << exponent for exponent in range(26)]).cast(
        "array<bigint>"
    )
    radius_m = array_min(
        F.filter(candidate_radii, lambda radius: radius >= col("distance_m"))
    )
    circles = nearest(sites, poi_counts.select(*POSITION_COLUMNS)).select(
        *POSITION_COLUMNS, radius_m.alias("radius_m")
    )
    pooled_pairs = find_pooled_pairs(
        prepare_circle_search(circles, poi_counts, is_wide=True),
        AggregationSpec(sums=CATEGORY_COUNT_COLUMNS, nearest=1),
    )
    enriched = skew_safe_join(
        sites,
        aggregate_category_counts(pooled_pairs, circles.columns),
        POSITION_COLUMNS,
    )
    return enriched.fillna(0, COUNT_COLUMNS).select(
        "site_id", "radius_m", *COUNT_COLUMNS, "closest_category", "closest_m"
    )


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile distance to the nearest POI, per state and category.

    The distances are exact; a quantile sketch avoids sorting all of a state's distances.
    """
    inputs = Inputs(spark, data_dir)
    site_categories = inputs.site_positions("state").withColumn(
        "category", explode(lit(list(CATEGORY_NAMES)))
    )
    join_keys = [*POSITION_COLUMNS, "category"]
    neighbours = nearest(
        site_categories, inputs.map_pois().select(*join_keys), kind="category"
    ).select(*join_keys, "distance_m")
    quantiles = percentile_approx("distance_m", [0.5, 0.9, 0.99], 10_000)
    return (
        skew_safe_join(site_categories, neighbours, join_keys, "inner")
        .groupBy("state", "category")
        .agg(count("*").alias("sites"), quantiles.alias("at"))
        .selectExpr(
            "state",
            "category",
            "sites",
            "at[0] AS p50_m",
            "at[1] AS p90_m",
            "at[2] AS p99_m",
        )
    )


def site_seat_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance from every site to every state seat, ranked nearest first.

    A small set of seats is sorted as an array within each site's row, avoiding a join and a shuffle.
    """
    inputs = Inputs(spark, data_dir)
    sites = inputs.sites().select("site_id", *POSITION_COLUMNS)
    seats = inputs.table("state_borders").select("state", "seat_lat", "seat_lon")
    seat_list = collect_list(struct(*seats.columns)).alias("seats")
    distances = transform(
        "seats",
        lambda seat: struct(
            haversine_m(*POSITION_COLUMNS, seat["seat_lat"], seat["seat_lon"]).alias(
                "distance_m"
            ),
            seat["state"].alias("seat_state"),
        ),
    )
    num_blocks = 1 + seats.count() // SEATS_PER_BLOCK
    if num_blocks == 1:
        sites_with_seats = sites.withColumn("seats", seats.agg(seat_list).scalar())
        ranked = sites_with_seats.select(
            "site_id", posexplode(sort_array(distances)).alias("ahead", "seat")
        )
    else:
        seat_blocks = seats.groupBy(
            pmod(F.hash("state"), num_blocks).alias("block")
        ).agg(seat_list)
        replicated_sites = sites.withColumn(
            "block", explode(sequence(lit(0), lit(num_blocks - 1)))
        )
        seat_distances = skew_safe_join(
            replicated_sites, seat_blocks, ["block"], "inner"
        ).select("site_id", explode(distances).alias("seat"))
        ranked = seat_distances.withColumn(
            "ahead",
            row_number().over(Window.partitionBy("site_id").orderBy("seat")) - 1,
        )
    return ranked.selectExpr(
        "site_id", "seat.seat_state", "seat.distance_m", "ahead + 1 AS seat_rank"
    )
