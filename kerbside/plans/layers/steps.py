"""Steps of the enrichment pipeline.

Each step is idempotent: it reads the previous step's stored output and fully overwrites its own.
An interrupted run can therefore be restarted without leaving stale or duplicate data.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if, expr

from kerbside.operators.areas import (
    query_areas,
    split_areas_to_capacity,
    plan_areas,
    scope,
    searchable_elements,
)
from kerbside.operators.clustering.hdbscan import label_clusters
from kerbside.operators.enrich import (
    enrich_sites,
    extract_poi_features,
    build_proximity_pairs,
)
from kerbside.operators.pois import (
    classify_elements,
    deduplicate_pois,
    classify_bronze_pois,
)
from kerbside.operators.sites import flag_outliers, select_staging_columns
from kerbside.operators.spatial import POSITION_COLUMNS
from kerbside.session import run_concurrently
from kerbside.settings import (
    CATEGORY_NAMES,
    DEFAULT_CLUSTERING,
    GERMANY_BOUNDS,
    SEARCH_RADIUS_M,
    Bounds,
    ClusterOptions,
)
from kerbside.sources.files import load_saved_table, save_and_load
from kerbside.sources.flat_silver import FlatSilver
from kerbside.sources.layers import Bronze, Silver
from kerbside.sources.register import read_register_csv
from kerbside.sources.scratch import checkpoint
from kerbside.sources.wide import create_case_sensitive_session

log = logging.getLogger(__name__)

MART_NAME = "enriched_site_data.csv"


def store_sites(
    register: DataFrame, silver: Silver, bounds: Bounds = GERMANY_BOUNDS
) -> int:
    """Write the register's cleaned sites to silver, and return the number of outliers dropped."""
    metrics = Observation()
    flagged = flag_outliers(register, bounds).observe(
        metrics, count_if("is_outlier").alias("outliers")
    )
    silver.write_sites(select_staging_columns(flagged.filter("NOT is_outlier")))
    log.info(
        "Dropped %d sites without a readable position inside %s",
        metrics.get["outliers"],
        bounds,
    )
    return metrics.get["outliers"]


def ingest_pois(
    sites: DataFrame,
    map_elements: DataFrame,
    bronze: Bronze,
    options: ClusterOptions = DEFAULT_CLUSTERING,
    radius_m: int = SEARCH_RADIUS_M,
    box_capacity: int | None = None,
) -> None:
    """Cluster the sites, search around each cluster and unclustered site, and write the results to bronze.

    If ``box_capacity`` is set, bounding boxes are first split until each contains at most that many elements.
    """

    def build_search_areas() -> DataFrame:
        return checkpoint(
            plan_areas(
                label_clusters(sites.select("site_id", *POSITION_COLUMNS), options),
                radius_m,
            )
        )

    areas, elements = run_concurrently(
        bronze.spark, build_search_areas, partial(searchable_elements, map_elements)
    )
    if box_capacity:
        areas = checkpoint(
            split_areas_to_capacity(areas, classify_elements(elements), box_capacity)
        )
    bronze.write(areas, query_areas(areas, elements).select("*", scope()))


def store_pois(elements: DataFrame, silver: Silver) -> dict[str, int]:
    """Deduplicate bronze POIs into silver, and return counts of duplicates and invalid coordinates."""
    pois = deduplicate_pois(
        classify_bronze_pois(elements, "nodes", "tags"), copies=count("*")
    )
    duplicate_count_exprs = (
        f"ifnull(sum(if(category = '{category}', copies - 1, 0)), 0) AS surplus_{category}_copies"
        for category in CATEGORY_NAMES
    )
    invalid_count_exprs = (
        f"count_if({axis} IS NULL) AS invalid_{axis}" for axis in POSITION_COLUMNS
    )
    metrics = Observation()
    silver.write_pois(
        pois.observe(
            metrics, *map(expr, [*duplicate_count_exprs, *invalid_count_exprs])
        ).drop("copies")
    )
    log.info("Staged POIs: %s", metrics.get)
    return metrics.get


def write_proximity(silver: Silver, radius_m: float = SEARCH_RADIUS_M) -> None:
    """Write the proximity pairs of the stored sites and POIs, completing the silver layer."""
    silver.write_proximity(
        build_proximity_pairs(silver.sites(), silver.pois(), radius_m)
    )
    log.info("Silver tables: %s", silver.tables)


def write_mart(silver: Silver, mart_dir: str) -> DataFrame:
    """Build the gold mart from silver, write it as CSV and return it as stored."""
    return _save_mart(
        enrich_sites(
            silver.sites(), silver.proximity(), extract_poi_features(silver.pois())
        ),
        mart_dir,
    )


def write_mart_from_flat_silver(
    spark: SparkSession, silver: FlatSilver, mart_dir: str
) -> DataFrame:
    """Build and write the mart like ``write_mart``, from five caller-supplied tables that are not modified.

    Stored pairs are used without filtering by distance or category. Each pair is joined to POIs on
    category and id, regardless of element type (node or way). Unmatched pairs are kept with null features.
    """
    case_sensitive_spark = create_case_sensitive_session(spark)
    mart = enrich_sites(
        silver.read_sites(case_sensitive_spark),
        silver.read_pairs(case_sensitive_spark),
        extract_poi_features(silver.read_pois(case_sensitive_spark)),
    )
    return load_saved_table(
        spark, f"{mart_dir}/{MART_NAME}", _save_mart(mart, mart_dir).schema
    )


def build_silver(
    register: DataFrame,
    elements: DataFrame,
    staging_dir: str,
    radius_m: float = SEARCH_RADIUS_M,
    bounds: Bounds = GERMANY_BOUNDS,
) -> Silver:
    """Build silver under ``staging_dir`` from a register and previously fetched elements."""
    silver = Silver(register.sparkSession, f"{staging_dir}/silver")
    run_concurrently(
        silver.spark,
        partial(store_sites, register, silver, bounds),
        partial(store_pois, elements, silver),
    )
    write_proximity(silver, radius_m)
    return silver


def run_etl(
    spark: SparkSession,
    register_path: str,
    map_elements: DataFrame,
    staging_dir: str,
    options: ClusterOptions = DEFAULT_CLUSTERING,
    radius_m: int = SEARCH_RADIUS_M,
    bounds: Bounds = GERMANY_BOUNDS,
    box_capacity: int | None = None,
) -> Silver:
    """Build bronze and silver under ``staging_dir`` from a register CSV and a map extract."""
    bronze = Bronze(spark, f"{staging_dir}/bronze")
    silver = Silver(spark, f"{staging_dir}/silver")
    store_sites(read_register_csv(spark, register_path), silver, bounds)
    ingest_pois(silver.sites(), map_elements, bronze, options, radius_m, box_capacity)
    store_pois(bronze.elements(), silver)
    write_proximity(silver, radius_m)
    return silver


def preview_mart(mart: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` rows of a mart, sorted by all columns for a deterministic result."""
    return mart.orderBy(*mart.columns).limit(num_rows)


def _save_mart(mart: DataFrame, mart_dir: str) -> DataFrame:
    saved_mart = save_and_load(mart, f"{mart_dir}/{MART_NAME}")
    log.info("Mart: %s/%s", mart_dir, MART_NAME)
    return saved_mart
