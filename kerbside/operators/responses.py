"""Validation of raw map service responses and parsing of their elements into typed columns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    desc,
    exists,
    explode,
    expr,
    from_json,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    regexp_replace,
    schema_of_variant,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)

from kerbside.functions.text import ColumnOrName, is_full_match
from kerbside.operators.skew import (
    repartition_across_cores,
    skew_safe_join,
    first_per_group,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Variants preserve the JSON types of the key fields. Coordinates are read as strings, as some arrive that way.
_RAW_ELEMENT_SCHEMA = (
    "type variant, id variant, lat string, lon string, center struct<lat: string, lon: string>, "
    "nodes array<string>, tags map<string, string>"
)
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_DECIMAL_NUMBER_PATTERN = r" *[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *"


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add ``elements``, the JSON text of each array entry, and ``problem``, which is null for a valid response.

    A valid response has status 200 and a body that is exactly one JSON array, possibly empty.
    """
    problem = (
        when(isnull("status"), "no_answer")
        .when(col("status") != 200, concat(lit("status_"), "status"))
        .when(isnull("elements"), "broken_body")
    )
    # Use a generator to parse the body once; a plain projection would be re-evaluated by each downstream filter.
    elements = explode(array(_parse_json_array("body")))
    return responses.withColumn("elements", elements).withColumn("problem", problem)


def get_latest_valid_responses(
    validated: DataFrame, *extra_columns: ColumnOrName
) -> DataFrame:
    """Return ``area_id``, ``elements`` and ``extra_columns`` from each area's latest valid response."""
    valid_responses = validated.filter("problem IS NULL").select(
        "area_id", "response_id", "elements", *extra_columns
    )
    return first_per_group(valid_responses, ["area_id"], [desc("response_id")]).drop(
        "response_id"
    )


def get_latest_valid_file_responses(validated: DataFrame) -> DataFrame:
    """Return the parts of each area's latest valid response file. A file is valid only if all of its parts are.

    ``first_pos`` is the index within the file of the first entry in a row's ``elements``.
    """
    parts = validated.withColumn(
        "entries", expr("if(problem IS NULL, size(elements) - int(NOT is_last), 0)")
    )
    files = parts.groupBy("area_id", "response_id", "file").agg(
        count("problem").alias("problems")
    )
    latest_files = first_per_group(
        files.filter("problems = 0"), ["area_id"], [desc("response_id"), "file"]
    )
    part_offset = F.sum("entries").over(
        Window.partitionBy("file").orderBy("part")
    ) - col("entries")
    offsets = parts.join(latest_files, "file", "semi").select(
        "file", "part", part_offset.alias("first_pos")
    )
    return skew_safe_join(parts, offsets, ["file", "part"], "inner").selectExpr(
        "area_id", "first_pos", "slice(elements, 1, entries) AS elements"
    )


def parse_entries(responses: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per array entry with its index, its ``raw`` text, the element fields and any ``problem``."""
    # One response can contain a whole city, so repartition its entries before parsing them.
    entries = repartition_across_cores(
        responses.select(
            "area_id", *extra_columns, posexplode("elements").alias("file_pos", "raw")
        )
    )
    parsed = entries.select(
        "*", inline(array(from_json("raw", _RAW_ELEMENT_SCHEMA, _STRICT_JSON_OPTIONS)))
    )
    center = struct(
        _number("center.lat").alias("lat"), _number("center.lon").alias("lon")
    )
    typed = parsed.withColumns(
        {
            "file_pos": col("file_pos").cast("long"),
            "type": _cast_if_json_type("type", "STRING"),
            "id": _cast_if_json_type("id", "BIGINT"),
            "lat": _number("lat"),
            "lon": _number("lon"),
            "center": when(isnotnull("center"), center),
            "nodes": col("nodes").try_cast("array<bigint>"),
        }
    )
    return typed.withColumn(
        "problem", when(isnull("type"), "no_type").when(isnull("id"), "no_id")
    )


def select_valid_elements(entries: DataFrame) -> DataFrame:
    """Return the entries that have a valid ``type`` and ``id``, as bronze rows."""
    return entries.filter("problem IS NULL").drop("raw", "problem")


def _parse_json_array(json_column: str) -> Column:
    """Parse a JSON array into the text of its entries, or return null unless the input is exactly one array.

    Spark ignores content after the first JSON value. To detect it, the input is wrapped in an outer array and
    followed by its own hash as a sentinel, which is the second element only if the input was one complete value.
    """
    sentinel = xxhash64(json_column).cast("string")
    wrapped = concat(lit("["), json_column, lit(",["), sentinel, lit("]]"))
    parsed = array(from_json(wrapped, "array<array<string>>", _STRICT_JSON_OPTIONS))

    def extract_entries(outer: Column) -> Column:
        # A string entry either does not look like an object, or starts with a brace or escape in the raw JSON.
        may_contain_string = col(json_column).rlike(r'"[{\\]') | exists(
            outer[0], lambda entry: ~entry.startswith("{")
        )
        raw_entries = when(
            may_contain_string, _requote_string_entries(outer[0], json_column)
        ).otherwise(outer[0])
        return when(get(outer, 1) == array(sentinel), raw_entries)

    return transform(parsed, extract_entries)[0]


def _requote_string_entries(entries: Column, json_column: str) -> Column:
    """Restore the quotes on string entries, so that a string containing JSON is not mistaken for an object."""
    masked_entries = from_json(
        regexp_replace(json_column, _JSON_STRING_PATTERN, '""'),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )

    def requote_if_string(entry: Column, masked_entry: Column) -> Column:
        quoted = regexp_replace(to_json(array(entry)), r"\A\[|\]\z", "")
        return when(masked_entry == "", quoted).otherwise(entry)

    return zip_with(entries, masked_entries, requote_if_string)


def _cast_if_json_type(variant_column: str, sql_type: str) -> Column:
    return when(
        schema_of_variant(variant_column) == sql_type,
        col(variant_column).try_cast(sql_type),
    )


def _number(column: str) -> Column:
    return when(
        is_full_match(column, _DECIMAL_NUMBER_PATTERN), col(column).try_cast("double")
    )
