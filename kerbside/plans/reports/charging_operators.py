"""Reports comparing charging site operators."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    when,
    xxhash64,
)

from kerbside.operators.pois import ELEMENT_KEY
from kerbside.operators.pooling import pooled_radius_join
from kerbside.operators.skew import first_per_group, null_safe_join
from kerbside.operators.spatial import POSITION_COLUMNS, count_per_position
from kerbside.operators.unions import sum_counts_by_key, union_all
from kerbside.plans.inputs import Inputs
from kerbside.plans.proximity.surroundings import build_amenity_rollup
from kerbside.sources.scratch import checkpoint

SHARE_CONDITIONS = {
    "poi_share": "total_num_pois > 0",
    "toilet_share": "any_toilet",
    "wifi_share": "any_wifi",
    "seating_share": "any_seating",
    "open_24hr_share": "num_open_24hr > 0",
    "big_brand_share": "any_big_brand",
}

# A sketch has 2 ** 14 registers, which gives a standard error below 1 %.
_SKETCH_BITS = 14


def operator_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare operators by the POIs and amenities near their sites."""
    site_counts = checkpoint(
        build_amenity_rollup(Inputs(spark, data_dir), "operator_id", "operator_name")
        .groupBy("operator_id", "operator_name", "total_num_pois")
        .agg(
            count("*").alias("sites"),
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in SHARE_CONDITIONS.items()
            ),
        )
    )
    scores = _compute_operator_scores(site_counts)
    named_scores = null_safe_join(
        scores, _get_most_common_names(site_counts), ["operator_id"], "left"
    )
    return named_scores.select("operator_id", "operator_name", *scores.columns[1:])


def approx_operator_reach(
    spark: SparkSession, data_dir: str, radius_m: float = 500
) -> DataFrame:
    """Estimate the distinct POI count within walking distance of each operator's sites, per state and overall.

    Each POI is aggregated directly into the HyperLogLog sketch of every operator and state with a nearby
    site. Higher rollup levels merge those sketches, so site-POI pairs are never shuffled.
    """
    inputs = Inputs(spark, data_dir)
    group_cols = ["operator_id", "state"]
    site_counts = checkpoint(count_per_position(inputs.sites(), "sites", *group_cols))
    # Pre-aggregate co-located POIs into one row with its own sketch before the join.
    poi_hash = xxhash64(*ELEMENT_KEY)
    position_sketch = when(count("*") > 1, hll_sketch_agg(poi_hash, _SKETCH_BITS))
    pois_by_position = (
        inputs.map_pois()
        .groupBy(*POSITION_COLUMNS)
        .agg(F.min(poi_hash).alias("first"), position_sketch.alias("several"))
    )
    first_poi_sketch = hll_sketch_agg("first", _SKETCH_BITS)
    colocated_sketch = hll_union_agg("several")
    merged_sketch = when(
        count("several") > 0, hll_union(first_poi_sketch, colocated_sketch)
    ).otherwise(first_poi_sketch)
    sketches = (
        pooled_radius_join(pois_by_position, site_counts, radius_m, "sites")
        .groupBy(*group_cols)
        .agg(merged_sketch.alias("pois"))
    )
    site_totals = site_counts.groupBy(*group_cols).agg(F.sum("sites").alias("sites"))
    level = "array('operator_state', 'operator', 'all')[grouping(operator_id) + grouping(state)] AS level"
    estimate = hll_sketch_estimate(hll_union_agg("pois", allowDifferentLgConfigK=True))
    rollup = union_all([site_totals, sketches]).rollup(*group_cols)
    reach = rollup.agg(
        expr(level), F.sum("sites").alias("sites"), estimate.alias("approx_pois")
    )
    # Always emit the grand total row, even when there are no sites.
    return sum_counts_by_key(
        [reach, spark.sql("SELECT 'all' AS level")],
        ["level", *group_cols],
        ["sites", "approx_pois"],
    )


def _get_most_common_names(site_counts: DataFrame) -> DataFrame:
    name_counts = sum_counts_by_key(
        [site_counts.filter("operator_name IS NOT NULL")],
        ["operator_id", "operator_name"],
        ["sites"],
    )
    return first_per_group(
        name_counts, ["operator_id"], [desc("sites"), "operator_name"]
    ).drop("sites")


def _compute_operator_scores(site_counts: DataFrame) -> DataFrame:
    """Compute operator metrics from a small histogram, keeping the exact median cheap even for large operators."""
    histogram = sum_counts_by_key(
        [site_counts], ["operator_id", "total_num_pois"], ["sites", *SHARE_CONDITIONS]
    )
    operator_window = Window.partitionBy("operator_id")
    cumulative_sites = F.sum("sites").over(operator_window.orderBy("total_num_pois"))
    is_median_bin = (F.sum("sites").over(operator_window) / 2).between(
        cumulative_sites - col("sites"), cumulative_sites
    )
    return (
        histogram.withColumn("holds_middle", is_median_bin)
        .groupBy("operator_id")
        .agg(
            expr("sum(sites) AS sites"),
            expr("sum(sites * total_num_pois) / sum(sites) AS mean_pois"),
            expr("avg(total_num_pois) FILTER (WHERE holds_middle) AS median_pois"),
            *(expr(f"sum({name}) / sum(sites) AS {name}") for name in SHARE_CONDITIONS),
        )
    )
