"""POI coverage reports by region."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, desc, explode, expr, lit

from kerbside.functions import tags
from kerbside.operators.enrich import CATEGORY_COUNT_COLUMNS, add_nearby_poi_stats
from kerbside.operators.reach import aggregate_coverage_by_group
from kerbside.operators.skew import top_per_group
from kerbside.operators.spatial import (
    POSITION_COLUMNS,
    count_per_position,
    drop_null_positions,
)
from kerbside.operators.unions import sum_counts_by_key
from kerbside.plans.inputs import Inputs
from kerbside.settings import CATEGORIES, CATEGORY_NAMES, SEARCH_RADIUS_M
from kerbside.sources.scratch import checkpoint

REGION_COLUMNS = ["state", "locality"]


def regional_coverage(
    spark: SparkSession, data_dir: str, radius_m: float = SEARCH_RADIUS_M
) -> DataFrame:
    """Report sites and their POI coverage per locality, per state and for the whole country."""
    inputs = Inputs(spark, data_dir)
    sites = checkpoint(inputs.sites().select(*REGION_COLUMNS, *POSITION_COLUMNS))
    pois = checkpoint(inputs.staged_pois().select("category", *POSITION_COLUMNS))
    level = expr(
        "array('locality', 'state', 'country')[grouping(state) + grouping(locality)] AS level"
    )
    totals = (
        add_nearby_poi_stats(sites, pois, radius_m=radius_m)
        .rollup(*REGION_COLUMNS)
        .agg(
            level,
            expr("count(*) AS sites"),
            expr("count_if(total_num_pois = 0) AS sites_without_pois"),
            *(
                expr(
                    f"count_if({category.count_column} > 0) AS sites_with_{category.name}"
                )
                for category in CATEGORIES
            ),
            expr("sum(total_num_pois) AS pairs"),
        )
    )
    # Each POI has one position, so summing over the distinct positions in range gives the distinct POI count.
    region_positions = sites.groupingSets(
        [[*REGION_COLUMNS[:depth], *POSITION_COLUMNS] for depth in (2, 1, 0)],
        *REGION_COLUMNS,
        *POSITION_COLUMNS,
    ).agg(level)
    distinct_poi_counts = aggregate_coverage_by_group(
        region_positions, count_per_position(pois, "distinct_pois"), radius_m
    )
    # Always emit the country row, even when there are no sites.
    country_row = spark.sql("SELECT 'country' AS level")
    count_cols = [*totals.drop("level", *REGION_COLUMNS).columns, "distinct_pois"]
    report = sum_counts_by_key(
        [totals, distinct_poi_counts, country_row],
        ["level", *REGION_COLUMNS],
        count_cols,
    )
    return report.withColumn(
        "coverage", expr("try_divide(sites - sites_without_pois, sites)")
    )


def top_sites_per_locality(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the top ``k`` sites per locality, ranked by number of amenity types, then categories, then POIs."""
    inputs = Inputs(spark, data_dir)
    sites = inputs.sites().filter("locality IS NOT NULL")
    summary = add_nearby_poi_stats(
        sites, inputs.staged_pois(*tags.amenity_flags()), tags.AMENITY_FLAGS
    )
    scored = summary.filter("total_num_pois > 0").withColumns(
        {
            "amenities": expr(
                " + ".join(f"int(num_{flag} > 0)" for flag in tags.AMENITY_FLAGS)
            ),
            "categories": expr(
                " + ".join(
                    f"int({count_col} > 0)" for count_col in CATEGORY_COUNT_COLUMNS
                )
            ),
        }
    )
    ranking_cols = ["amenities", "categories", "total_num_pois"]
    top_sites = top_per_group(
        scored, REGION_COLUMNS, [*map(desc, ranking_cols), "site_id"], k, "site_rank"
    )
    return top_sites.select(*REGION_COLUMNS, "site_rank", "site_id", *ranking_cols)


def density_grid(
    spark: SparkSession, data_dir: str, zoom_levels: Sequence[int] = (1, 10, 100)
) -> DataFrame:
    """Count sites, sites without POIs and POIs per grid cell at each zoom level (in cells per degree)."""
    inputs = Inputs(spark, data_dir)
    pois = checkpoint(
        drop_null_positions(inputs.staged_pois()).select("category", *POSITION_COLUMNS)
    )
    sites = add_nearby_poi_stats(inputs.sites(), pois).select(
        "total_num_pois", *POSITION_COLUMNS
    )
    return (
        sites.unionByName(pois, allowMissingColumns=True)
        .withColumn("cells_per_degree", explode(lit(list(zoom_levels))))
        .groupBy(
            "cells_per_degree",
            expr("int(floor(lat * cells_per_degree)) AS cell_y"),
            expr("int(floor(lon * cells_per_degree)) AS cell_x"),
        )
        .agg(
            count("total_num_pois").alias("sites"),
            count_if(col("total_num_pois") == 0).alias("sites_without_pois"),
            *(count_if(col("category") == name).alias(name) for name in CATEGORY_NAMES),
        )
    )
