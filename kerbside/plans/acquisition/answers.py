"""Ingest raw map service responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit, when

from kerbside.functions import tags
from kerbside.operators.areas import query_areas, scope, scope_id, searchable_elements
from kerbside.operators.responses import (
    validate_responses,
    get_latest_valid_responses,
    get_latest_valid_file_responses,
    select_valid_elements,
    parse_entries,
)
from kerbside.plans.inputs import Inputs
from kerbside.sources.answer_files import read_response_files
from kerbside.sources.files import save_and_load, save_table
from kerbside.sources.layers import Bronze
from kerbside.sources.scratch import checkpoint, new_scratch_path


def ingest_responses(responses: DataFrame, output_dir: str) -> DataFrame:
    """Write the elements of each area's latest valid response and return the saved table.

    Failed responses and entries that identify no element are quarantined with their ``problem``.
    """
    validated = validate_responses(responses)
    validated = checkpoint(
        validated.withColumn("body", when(isnotnull("problem"), col("body")))
    )
    _quarantine_failed_responses(validated, output_dir)
    return _store_entries(
        parse_entries(get_latest_valid_responses(validated)), output_dir
    )


def ingest_response_files(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Like ``ingest_responses``, but for a directory of ``<area_id>.json`` files.

    File size does not affect which records are ingested or quarantined. A malformed file is
    quarantined once, by path and without a copy of its body.
    """
    parts = checkpoint(
        validate_responses(read_response_files(spark, input_dir)).drop("body")
    )
    _quarantine_failed_responses(parts.drop("part", "is_last"), output_dir)
    entries = parse_entries(get_latest_valid_file_responses(parts), "first_pos")
    return _store_entries(
        entries.withColumn("file_pos", expr("first_pos + file_pos")).drop("first_pos"),
        output_dir,
    )


def poi_json_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    answers_dir: str | None = None,
) -> DataFrame:
    """Parse raw JSON responses into typed bronze rows, quarantining failed or malformed records.

    Reads the ``<area_id>.json`` files in ``answers_dir`` if given, otherwise the ``area_responses`` table.
    """
    output_dir = output_dir or new_scratch_path(spark, "ingest")
    if answers_dir:
        elements = ingest_response_files(spark, answers_dir, output_dir)
    else:
        elements = ingest_responses(
            Inputs(spark, data_dir).table("area_responses"), output_dir
        )
    return elements.select(
        "area_id",
        "file_pos",
        scope(),
        scope_id(),
        "type",
        col("id").alias("poi_id"),
        "lat",
        "lon",
        col("center.lat").alias("center_lat"),
        col("center.lon").alias("center_lon"),
        *tags.summary_columns(),
    )


def resume_acquisition(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resume an interrupted refresh: reuse valid responses and query the extract for the remaining areas.

    An area whose response is an empty array is complete; one with a failed or truncated response is not.
    """
    inputs = Inputs(spark, data_dir)
    areas = inputs.table("fetch_areas")
    responses = get_latest_valid_responses(
        validate_responses(inputs.table("area_responses"))
    )
    origin = when(isnull("elements"), "extract").otherwise("response")
    area_status = checkpoint(
        areas.join(responses, "area_id", "left").withColumn("origin", origin)
    )

    response_elements = select_valid_elements(parse_entries(area_status)).withColumn(
        "origin", lit("response")
    )
    extract_elements = query_areas(
        area_status.filter("origin = 'extract'"),
        searchable_elements(inputs.table("map_elements")),
    )
    elements = response_elements.unionByName(
        extract_elements.withColumn("origin", lit("extract")), allowMissingColumns=True
    )

    bronze = Bronze(spark, f"{output_dir or new_scratch_path(spark, 'resume')}/bronze")
    bronze.write(area_status.drop("elements"), elements.select("*", scope()))
    return (
        bronze.elements()
        .selectExpr("area_id", "type", "id AS poi_id", "origin")
        .distinct()
    )


def _quarantine_failed_responses(validated: DataFrame, output_dir: str) -> None:
    failed = validated.filter("problem IS NOT NULL").drop("elements").distinct()
    save_table(failed, f"{output_dir}/quarantine/responses.parquet")


def _store_entries(entries: DataFrame, output_dir: str) -> DataFrame:
    entries = checkpoint(entries)
    invalid_entries = entries.filter("problem IS NOT NULL").select(
        "area_id", "file_pos", "raw", "problem"
    )
    save_table(invalid_entries, f"{output_dir}/quarantine/entries.parquet")
    return save_and_load(
        select_valid_elements(entries), f"{output_dir}/elements.parquet"
    )
