"""Reliability checks for the enrichment's source data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, count, count_if, expr, lit, xxhash64

from kerbside.operators.enrich import add_nearby_poi_stats
from kerbside.operators.ordered import SlicedWindow
from kerbside.operators.reach import count_kinds_within, aggregate_coverage_by_group
from kerbside.operators.sites import get_rejected_sites
from kerbside.operators.skew import null_safe_join
from kerbside.operators.spatial import POSITION_COLUMNS, count_per_position
from kerbside.operators.unions import sum_counts_by_key
from kerbside.plans.inputs import Inputs
from kerbside.settings import SEARCH_RADIUS_M
from kerbside.sources.scratch import checkpoint, materialise_with_size


def coordinate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise coordinate validity for the sites and for each category of staged POIs."""
    inputs = Inputs(spark, data_dir)
    finding = expr(
        "array('valid', 'no_latitude', 'no_longitude', 'no_position')[int(lat IS NULL) + 2 * int(lon IS NULL)]"
    )
    findings = (
        inputs.sites()
        .selectExpr("'sites' AS subject", "'valid' AS finding")
        .union(
            get_rejected_sites(inputs.table("charging_sites")).selectExpr(
                "'sites'", "reason"
            )
        )
        .union(inputs.staged_pois().select("category", finding))
    )
    counts = findings.groupBy("subject", "finding").agg(count("*").alias("records"))
    return counts.withColumn(
        "share", expr("records / sum(records) OVER (PARTITION BY subject)")
    )


def editor_reliance(
    spark: SparkSession, data_dir: str, stale_before: str = "2022-01-01T00:00:00Z"
) -> DataFrame:
    """Count the POIs and sites that depend on each map editor, and the sites with no other source.

    Anonymous edits count as one editor, with a null ``uid``.
    """
    inputs = Inputs(spark, data_dir)
    is_stale = (col("edited_at") < lit(stale_before).cast("timestamp")).alias(
        "is_stale"
    )
    poi_counts = checkpoint(
        inputs.map_pois("uid", is_stale)
        .groupBy(*POSITION_COLUMNS, "uid")
        .agg(count("*").alias("pois"), count_if("is_stale").alias("stale_pois"))
    )
    site_counts = checkpoint(count_per_position(inputs.sites(), "sites"))
    editor_positions = poi_counts.select(*POSITION_COLUMNS, "uid")
    site_counts = site_counts.join(
        count_kinds_within(site_counts, editor_positions, SEARCH_RADIUS_M, "editors"),
        POSITION_COLUMNS,
    )
    site_counts = site_counts.selectExpr(
        *POSITION_COLUMNS, "sites", "if(editors = 1, sites, 0) AS sole_source_sites"
    )
    coverage = aggregate_coverage_by_group(
        editor_positions, site_counts, SEARCH_RADIUS_M
    )

    elements = (
        inputs.table("map_elements")
        .select("uid", "type", "id")
        .distinct()
        .withColumn("elements", lit(1))
    )
    count_cols = ["elements", "pois", "stale_pois", "sites", "sole_source_sites"]
    return sum_counts_by_key([elements, poi_counts, coverage], ["uid"], count_cols)


def inspection_sample(
    spark: SparkSession, data_dir: str, sites_per_sample: int = 20, seed: int = 0
) -> DataFrame:
    """Sample one in ``sites_per_sample`` sites for manual map review, stratified by state and closest category.

    Sites are selected in the order of a hash of their id, so the sample is deterministic.
    ``weight`` is the number of sites that each sampled site represents.
    """
    inputs = Inputs(spark, data_dir)
    stratum_cols = ["state", "closest_category"]
    sample_hash = xxhash64("site_id", lit(seed)).alias("lot")
    sites = checkpoint(
        add_nearby_poi_stats(inputs.sites(), inputs.staged_pois()).select(
            "site_id", *stratum_cols, sample_hash
        )
    )
    stratum_sizes = materialise_with_size(
        sites.groupBy(*stratum_cols).agg(count("*").alias("stratum_sites"))
    )
    ranked_sites = SlicedWindow(stratum_cols, ["lot", "site_id"]).row_number(
        sites, "turn"
    )
    return (
        null_safe_join(ranked_sites, stratum_sizes.join_side, stratum_cols)
        .withColumn("drawn", ceil(col("stratum_sites") / sites_per_sample))
        .filter("turn <= drawn")
        .selectExpr(
            "site_id", *stratum_cols, "stratum_sites", "stratum_sites / drawn AS weight"
        )
    )
