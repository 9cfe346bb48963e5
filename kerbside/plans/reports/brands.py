"""Reports on the brands near charging sites."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, expr, lit

from kerbside.functions import tags
from kerbside.functions.text import folded
from kerbside.operators.brands import chain_spellings, normalise_brands
from kerbside.operators.pooling import find_groups_within_radius, radius_semi_join
from kerbside.operators.reach import aggregate_coverage_by_group
from kerbside.operators.skew import skew_safe_join
from kerbside.operators.spatial import (
    POSITION_COLUMNS,
    count_per_position,
    distinct_positions,
)
from kerbside.operators.unions import sum_counts_by_key
from kerbside.plans.inputs import Inputs
from kerbside.settings import SEARCH_RADIUS_M
from kerbside.sources.scratch import checkpoint, materialise_with_size


def brand_reach(
    spark: SparkSession, data_dir: str, radius_m: float = SEARCH_RADIUS_M
) -> DataFrame:
    """Normalise brand spellings, then count each brand's POIs and the sites within ``radius_m`` of them."""
    inputs = Inputs(spark, data_dir)
    pois = checkpoint(_load_branded_pois(inputs))
    site_counts = checkpoint(count_per_position(inputs.sites(), "sites"))
    site_coverage = aggregate_coverage_by_group(
        pois.select("brand", *POSITION_COLUMNS), site_counts, radius_m
    )
    pois_near_sites = radius_semi_join(pois, site_counts, radius_m).withColumn(
        "pois_near_sites", lit(1)
    )
    reach = sum_counts_by_key(
        [site_coverage, pois_near_sites], ["brand"], ["pois_near_sites", "sites"]
    )
    brand_counts = pois.groupBy("brand").agg(
        count("*").alias("pois"), count_distinct("raw_brand").alias("raw_spellings")
    )
    curated_brands = (
        inputs.table("brand_names")
        .groupBy("brand")
        .agg(bool_or("is_big").alias("is_big"))
    )
    return (
        brand_counts.join(reach, "brand", "left")
        .join(curated_brands, "brand", "left")
        .fillna({"is_big": False, "pois_near_sites": 0, "sites": 0})
        .select("brand", "is_big", "pois", "raw_spellings", "pois_near_sites", "sites")
    )


def operator_brand_affinity(
    spark: SparkSession, data_dir: str, radius_m: float = SEARCH_RADIUS_M
) -> DataFrame:
    """Measure operator and brand co-location; a ``lift`` above 1 means more often than expected by chance."""
    inputs = Inputs(spark, data_dir)
    site_counts = checkpoint(
        count_per_position(
            inputs.sites().filter("operator_id IS NOT NULL"), "sites", "operator_id"
        )
    )
    nearby_brands = find_groups_within_radius(
        distinct_positions(site_counts),
        _load_branded_pois(inputs).select("brand", *POSITION_COLUMNS),
        radius_m,
    )
    cooccurrences = skew_safe_join(
        site_counts, nearby_brands, POSITION_COLUMNS, "inner"
    )
    cooccurrences = checkpoint(
        cooccurrences.groupBy("operator_id", "brand").agg(F.sum("sites").alias("sites"))
    )

    operator_totals = site_counts.groupBy("operator_id").agg(
        F.sum("sites").alias("operator_sites")
    )
    brand_totals = cooccurrences.groupBy("brand").agg(
        F.sum("sites").alias("brand_sites")
    )
    lift = expr("sites / operator_sites") / (
        col("brand_sites") / site_counts.agg(F.sum("sites")).scalar()
    )
    return (
        cooccurrences.join(operator_totals, "operator_id")
        .join(brand_totals, "brand")
        .select(
            "operator_id",
            "brand",
            "sites",
            "operator_sites",
            "brand_sites",
            lift.alias("lift"),
        )
    )


def discover_brand_aliases(
    spark: SparkSession, data_dir: str, big_chain_min_share: float = 0.01
) -> DataFrame:
    """Cluster the map's brand and name spellings into chains, and flag the big chains.

    Returns one row per ``spelling``. ``chain`` is the most frequent spelling in its cluster, and
    ``is_big`` is true if the chain has at least ``big_chain_min_share`` of all chain locations.
    The curated brand list is joined for comparison only, as ``listed_brand`` and
    ``listed_as_big``, which are null for unlisted spellings.
    """
    inputs = Inputs(spark, data_dir)
    aliases = checkpoint(chain_spellings(inputs.table("map_elements")))
    chains = materialise_with_size(
        aliases.groupBy("chain_id").agg(
            expr("min_by(spelling, struct(-as_brand - as_name, spelling)) AS chain"),
            F.sum("places").alias("chain_places"),
        )
    )
    is_big = (
        col("chain_places")
        >= big_chain_min_share * chains.frame.agg(F.sum("chain_places")).scalar()
    )
    curated_brands = inputs.table("brand_names").selectExpr(
        "spelling AS folded", "brand AS listed_brand", "is_big AS listed_as_big"
    )
    return (
        aliases.join(chains.join_side, "chain_id")
        .withColumns({"folded": folded("spelling"), "is_big": is_big})
        .join(curated_brands, "folded", "left")
        .select(
            "spelling",
            "chain",
            "as_brand",
            "as_name",
            "chain_places",
            "is_big",
            "listed_brand",
            "listed_as_big",
        )
    )


def _load_branded_pois(inputs: Inputs) -> DataFrame:
    normalised = normalise_brands(
        inputs.staged_pois(tags.brand()), inputs.table("brand_names")
    )
    return normalised.filter("brand IS NOT NULL").select(
        "brand", "raw_brand", *POSITION_COLUMNS
    )
