"""Jobs that build the bronze, silver and gold layers."""

import logging

from pyspark.sql import DataFrame, SparkSession

from kerbside.functions import tags
from kerbside.functions.text import size_or_zero
from kerbside.operators.enrich import enrich_sites, build_proximity_pairs
from kerbside.operators.pois import ELEMENT_KEY, classify_elements
from kerbside.operators.spatial import POSITION_COLUMNS
from kerbside.plans.inputs import Inputs
from kerbside.plans.layers import steps
from kerbside.settings import DEFAULT_CLUSTERING, TUNED_CLUSTERING, ClusterOptions
from kerbside.sources.layers import Bronze, Silver
from kerbside.sources.register import export_register
from kerbside.sources.scratch import checkpoint, new_scratch_path

log = logging.getLogger(__name__)


def site_enrichment_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: ClusterOptions = DEFAULT_CLUSTERING,
) -> DataFrame:
    """Run the full pipeline from register CSV to CSV mart: clustering, search, bronze, silver and gold.

    The clustering options affect how the map is searched, never the contents of the mart.
    ``python -m kerbside enrich`` runs the same pipeline with custom paths.
    """
    output_dir = output_dir or new_scratch_path(spark, "run")
    mart = steps.write_mart(
        _run_etl(Inputs(spark, data_dir), output_dir, options), f"{output_dir}/gold"
    )
    if log.isEnabledFor(logging.INFO):
        log.info(
            "The mart begins:\n%s",
            steps.preview_mart(mart).toPandas().to_string(index=False),
        )
    return mart


def bronze_silver_etl(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: ClusterOptions = TUNED_CLUSTERING,
) -> DataFrame:
    """Rebuild bronze and silver from the register CSV, and return the site-POI pairs."""
    return _run_etl(
        Inputs(spark, data_dir), output_dir or new_scratch_path(spark, "etl"), options
    ).proximity()


def bronze_acquisition(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: ClusterOptions = DEFAULT_CLUSTERING,
    box_capacity: int | None = None,
) -> DataFrame:
    """Ingest map elements as JSON, using a bounding box per cluster and a circle per unclustered site.

    Returns one row per stored area and element. Areas overlap, so an element can appear more than
    once. If ``box_capacity`` is set, boxes are split until each contains at most that many elements.
    """
    inputs = Inputs(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark, "acquisition")
    bronze = Bronze(spark, f"{output_dir}/bronze")
    silver = Silver(spark, f"{output_dir}/silver")
    steps.store_sites(inputs.table("charging_sites"), silver)
    steps.ingest_pois(
        silver.sites(),
        inputs.table("map_elements"),
        bronze,
        options,
        box_capacity=box_capacity,
    )
    ingested = classify_elements(
        bronze.elements(), "area_id", size_or_zero("tags").alias("tag_count")
    )
    return ingested.select("area_id", *ELEMENT_KEY, *POSITION_COLUMNS, "tag_count")


def silver_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build silver from previously fetched POIs, and return every site-POI pair within 100 m."""
    return _build_silver(
        Inputs(spark, data_dir), output_dir or new_scratch_path(spark, "silver")
    ).proximity()


def gold_enriched_sites(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the CSV mart: each site with its POI counts and the amenities of every nearby POI.

    A site has one row per POI within 100 m, or a single row if there is none.
    """
    output_dir = output_dir or new_scratch_path(spark, "gold")
    return steps.write_mart(
        _build_silver(Inputs(spark, data_dir), output_dir), f"{output_dir}/gold"
    )


def mart_preview(spark: SparkSession, data_dir: str, num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` rows of the mart without writing any layer."""
    inputs = Inputs(spark, data_dir)
    pois = checkpoint(inputs.staged_pois(*tags.amenity_flags(), tags.brand()))
    return steps.preview_mart(
        enrich_sites(inputs.sites(), build_proximity_pairs(inputs.sites(), pois), pois),
        num_rows,
    )


def _run_etl(inputs: Inputs, output_dir: str, options: ClusterOptions) -> Silver:
    register_path = export_register(inputs.table("charging_sites"), output_dir)
    return steps.run_etl(
        inputs.spark, register_path, inputs.table("map_elements"), output_dir, options
    )


def _build_silver(inputs: Inputs, output_dir: str) -> Silver:
    return steps.build_silver(
        inputs.table("charging_sites"), inputs.table("fetched_pois"), output_dir
    )
