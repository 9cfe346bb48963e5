"""Fixed-radius proximity queries between sites and POIs."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
)

from kerbside.functions import tags
from kerbside.functions.geo import within
from kerbside.operators.brands import normalise_brands
from kerbside.operators.enrich import (
    CATEGORY_COUNT_COLUMNS,
    COUNT_COLUMNS,
    any_nearby,
    count_pois_per_position,
    add_nearby_poi_stats,
)
from kerbside.operators.pois import POI_KEY, classify_by_rules
from kerbside.operators.pooling import (
    AggregationSpec,
    find_pooled_pairs,
    radius_anti_join,
)
from kerbside.operators.reach import count_kinds_within
from kerbside.operators.sites import SITE_COLUMNS, flag_outliers
from kerbside.operators.skew import skew_safe_join
from kerbside.operators.spatial import (
    POSITION_COLUMNS,
    count_per_position,
    drop_null_positions,
    distinct_positions,
    radius_join,
    prepare_radius_search,
)
from kerbside.operators.unions import sum_counts_by_key
from kerbside.plans.inputs import Inputs
from kerbside.session import run_concurrently
from kerbside.settings import CATEGORY_NAMES, WORLD_BOUNDS, SEARCH_RADIUS_M
from kerbside.sources.scratch import checkpoint


def build_amenity_rollup(inputs: Inputs, *site_columns: str) -> DataFrame:
    """Build the ``site_amenity_rollup`` result, with ``site_columns`` added after ``site_id``."""
    pois = normalise_brands(
        inputs.staged_pois(*tags.amenity_flags(), tags.brand()),
        inputs.table("brand_names"),
    )
    site_stats = add_nearby_poi_stats(
        inputs.sites(), pois, [*tags.AMENITY_FLAGS, "has_big_brand"]
    )
    flags = map(any_nearby, ("has_toilet", "has_wifi", "has_seating", "has_big_brand"))
    closest_columns = ("closest_category", "closest_m")
    return site_stats.select(
        "site_id",
        *site_columns,
        *COUNT_COLUMNS,
        *closest_columns,
        "num_open_24hr",
        *flags,
    )


def site_amenity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per site with its POI counts, closest category and nearby amenity flags."""
    return build_amenity_rollup(Inputs(spark, data_dir))


def sites_without_pois(
    spark: SparkSession, data_dir: str, radius_m: float = SEARCH_RADIUS_M
) -> DataFrame:
    """Return the sites that have no fast food, fuel station or supermarket within ``radius_m``."""
    inputs = Inputs(spark, data_dir)
    return radius_anti_join(inputs.sites(), inputs.staged_pois(), radius_m).select(
        *SITE_COLUMNS
    )


def worldwide_proximity(
    spark: SparkSession, data_dir: str, radius_m: float = SEARCH_RADIUS_M
) -> DataFrame:
    """Join sites to nearby map POIs worldwide; ``is_outlier`` flags sites outside the country bounds."""
    inputs = Inputs(spark, data_dir)
    valid_sites = flag_outliers(inputs.table("charging_sites")).filter(
        within(WORLD_BOUNDS)
    )
    pairs = radius_join(
        valid_sites.selectExpr("id AS site_id", "is_outlier", *POSITION_COLUMNS),
        inputs.map_pois(),
        radius_m,
    )
    return pairs.select("site_id", *POI_KEY, "distance_m", "is_outlier")


def rule_category_counts(
    spark: SparkSession, data_dir: str, radius_m: float = SEARCH_RADIUS_M
) -> DataFrame:
    """Count the POIs near each site by the user-defined categories in the ``category_rules`` table."""
    inputs = Inputs(spark, data_dir)
    sites = inputs.sites().select("site_id", *POSITION_COLUMNS)
    classified = classify_by_rules(
        inputs.table("map_elements"), inputs.table("category_rules")
    )
    search = prepare_radius_search(
        distinct_positions(sites),
        count_per_position(classified, "pois", "category"),
        radius_m,
    )
    counts = (
        find_pooled_pairs(
            search,
            AggregationSpec(
                sums=["pois"], per=["category"], nearest=1, of_each_kind=True
            ),
        )
        .groupBy(*POSITION_COLUMNS, "category")
        .agg(F.sum("pois").alias("pois"), F.min("distance_m").alias("closest_m"))
    )
    return skew_safe_join(sites, counts, POSITION_COLUMNS, "inner").drop(
        *POSITION_COLUMNS
    )


def poi_catchments(
    spark: SparkSession, data_dir: str, radius_m: float = SEARCH_RADIUS_M
) -> DataFrame:
    """Count the sites and operators within ``radius_m`` of each POI, and find its nearest site.

    ``dependent_sites`` counts the sites that have no other POI in range.
    """
    inputs = Inputs(spark, data_dir)
    pois = checkpoint(
        drop_null_positions(inputs.staged_pois()).select(*POI_KEY, *POSITION_COLUMNS)
    )
    served_sites = checkpoint(
        add_nearby_poi_stats(inputs.sites(), pois, radius_m=radius_m)
        .filter("total_num_pois > 0")
        .selectExpr(
            *POSITION_COLUMNS,
            "site_id",
            "operator_id",
            "total_num_pois = 1 AS is_dependent",
        )
    )
    sum_columns = ["sites", "dependent_sites"]
    site_counts = served_sites.groupBy(*POSITION_COLUMNS).agg(
        count("*").alias("sites"),
        count_if("is_dependent").alias("dependent_sites"),
        F.min("site_id").alias("site_id"),
    )
    closest_site = F.min(when(isnotnull("distance_m"), struct("distance_m", "site_id")))
    catchments = (
        find_pooled_pairs(
            prepare_radius_search(distinct_positions(pois), site_counts, radius_m),
            AggregationSpec(sum_columns, nearest=1),
        )
        .groupBy(*POSITION_COLUMNS)
        .agg(
            *(F.sum(column).alias(column) for column in sum_columns),
            closest_site.alias("closest"),
        )
    )
    operator_counts = count_kinds_within(
        pois,
        served_sites.select(*POSITION_COLUMNS, "operator_id").dropna(),
        radius_m,
        "operators",
    )
    return skew_safe_join(
        pois,
        catchments.join(operator_counts, POSITION_COLUMNS, "left"),
        POSITION_COLUMNS,
    ).selectExpr(
        *POI_KEY,
        "ifnull(sites, 0) AS sites",
        "ifnull(operators, 0) AS operators",
        "closest.site_id AS nearest_site_id",
        "closest.distance_m AS nearest_m",
        "ifnull(dependent_sites, 0) AS dependent_sites",
    )


def radius_sensitivity(
    spark: SparkSession,
    data_dir: str,
    radii_m: Sequence[int] = (50, 100, 200, 300, 500),
) -> DataFrame:
    """Compute pair counts and coverage at each search radius, per category and overall (``any``).

    Two searches at the largest radius cover all radii: one sums the POIs around each site by distance
    ring, and the other finds the innermost ring around each POI that contains a site. Only these
    aggregates are replicated for the radii that include the ring; pairs are never materialised.
    """
    inputs = Inputs(spark, data_dir)
    categories = [*CATEGORY_NAMES, "any"]
    group_keys = ["radius_m", "category"]
    poi_counts = count_pois_per_position(inputs.map_pois()).withColumnsRenamed(
        dict(zip(CATEGORY_COUNT_COLUMNS, CATEGORY_NAMES))
    )
    join_sides = count_per_position(inputs.sites(), "sites"), poi_counts.withColumn(
        "any", expr(" + ".join(CATEGORY_NAMES))
    )
    site_counts, poi_counts = run_concurrently(
        spark, *(partial(checkpoint, df) for df in join_sides)
    )
    exploded_radii = explode(lit(list(radii_m))).alias("radius_m")

    def find_pairs_by_ring(
        centres: DataFrame, points: DataFrame, sum_columns: Sequence[str]
    ) -> DataFrame:
        return find_pooled_pairs(
            prepare_radius_search(centres, points, max(radii_m), is_wide=True),
            AggregationSpec(sum_columns, rings_m=radii_m),
        )

    def expand_by_category_and_radius(rings: DataFrame) -> DataFrame:
        counts = rings.unpivot(
            rings.drop(*categories).columns, categories, "category", "pois"
        ).filter("pois > 0")
        return counts.select("*", exploded_radii).filter("ring_m <= radius_m")

    site_rings = find_pairs_by_ring(site_counts, poi_counts, categories).groupBy(
        *POSITION_COLUMNS, "sites", "ring_m"
    )
    covered_sites = (
        expand_by_category_and_radius(
            site_rings.agg(
                *(F.sum(category).alias(category) for category in categories)
            )
        )
        .groupBy(*POSITION_COLUMNS, *group_keys)
        .agg(expr("sum(sites * pois) AS pairs"), F.max("sites").alias("covered_sites"))
    )
    poi_rings = (
        find_pairs_by_ring(poi_counts, site_counts, ["sites"])
        .groupBy(*POSITION_COLUMNS, *categories)
        .agg(F.min("ring_m").alias("ring_m"))
    )
    reached_pois = expand_by_category_and_radius(poi_rings).withColumnRenamed(
        "pois", "reached_pois"
    )

    all_combinations = (
        spark.range(1)
        .select(exploded_radii)
        .withColumn("category", explode(lit(categories)))
    )
    totals = sum_counts_by_key(
        [covered_sites, reached_pois, all_combinations],
        group_keys,
        ["pairs", "covered_sites", "reached_pois"],
    )
    return totals.withColumn(
        "coverage",
        try_divide("covered_sites", site_counts.agg(F.sum("sites")).scalar()),
    )
