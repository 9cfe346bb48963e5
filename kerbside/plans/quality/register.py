"""Data quality checks for the site register."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    struct,
    trim,
    when,
)

from kerbside.functions import tags
from kerbside.functions.geo import parse_coordinates
from kerbside.functions.text import empty_to_null, folded, is_full_match
from kerbside.operators.components import label_spatial_components
from kerbside.operators.neighbourhood import local_outlier_factor
from kerbside.operators.polygons import find_containing_rings
from kerbside.operators.pooling import pooled_radius_join
from kerbside.operators.sites import flag_outliers, get_rejected_sites
from kerbside.operators.skew import skew_safe_join
from kerbside.operators.spatial import (
    POSITION_COLUMNS,
    count_per_position,
    drop_null_positions,
    distinct_positions,
)
from kerbside.plans.inputs import Inputs
from kerbside.settings import SEARCH_RADIUS_M
from kerbside.sources.files import save_and_load, save_table
from kerbside.sources.scratch import checkpoint, new_scratch_path

POSTAL_CODE_PATTERN = "[0-9]{5}"


def site_outliers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the sites rejected during cleaning and list the rejection reasons for their owners."""
    rejected = get_rejected_sites(Inputs(spark, data_dir).table("charging_sites"))
    quarantined = save_and_load(
        rejected,
        f"{output_dir or new_scratch_path(spark, 'outliers')}/quarantine/sites.parquet",
    )
    return quarantined.selectExpr(
        "id AS site_id", "geo_coordinates", "lon", "lat", "reason"
    )


def suggest_site_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a position for each site rejected during cleaning, for its owner to confirm.

    Swapped coordinates are swapped back. Otherwise the suggestion is the centroid of the valid
    sites with the same locality and postal code, falling back to the same locality and state.
    ``witnesses`` is the number of sites used to compute the centroid.
    """
    inputs = Inputs(spark, data_dir)
    sites = checkpoint(inputs.sites())
    rejected = get_rejected_sites(inputs.table("charging_sites"))
    for method in ("postal_code", "state"):
        centroid_expr = f"struct('{method}' AS method, avg(lon) AS lon, avg(lat) AS lat, count(*) AS witnesses)"
        centroids = sites.groupBy("locality", method).agg(
            expr(centroid_expr).alias(f"by_{method}")
        )
        rejected = skew_safe_join(rejected, centroids, ["locality", method])
    swapped_position = expr(
        "struct('swap' AS method, lat AS lon, lon AS lat, 0L AS witnesses)"
    )
    proposal = coalesce(
        when(col("reason") == "swapped", swapped_position), "by_postal_code", "by_state"
    )
    return rejected.withColumn("proposal", proposal).selectExpr(
        "id AS site_id", "reason", "proposal.*"
    )


def site_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw register column: null, blank and distinct counts, and the most frequent value."""
    register = Inputs(spark, data_dir).table("charging_sites")
    unpivoted = register.unpivot(
        [], register.columns, "column_name", "value"
    ).withColumn("rows", lit(1))
    placeholder_rows = spark.range(1).select(
        explode(lit(register.columns)), lit(None), lit(0)
    )
    value_counts = (
        unpivoted.union(placeholder_rows)
        .groupBy("column_name", "value")
        .agg(F.sum("rows").alias("rows"))
    )
    return value_counts.groupBy("column_name").agg(
        expr("sum(rows) AS total_rows"),
        expr("sum(if(value IS NULL, rows, 0)) AS null_values"),
        expr("sum(if(trim(value) = '', rows, 0)) AS blank_values"),
        expr("count(value) AS distinct_values"),
        expr("max(length(value)) AS max_length"),
        expr("min_by(value, struct(value IS NULL, -rows, value)) AS top_value"),
        expr("max(if(value IS NULL, 0, rows)) AS top_count"),
    )


def site_type_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List each register value that fails type validation. Blank values pass.

    Valid rows are written to a typed table. Invalid rows are quarantined with all their raw values.
    """
    output_dir = output_dir or new_scratch_path(spark, "types")
    parsed_cols = {
        "postal_code": _parse_column("postal_code", POSTAL_CODE_PATTERN, "string"),
        "geo_coordinates": parse_coordinates("geo_coordinates"),
        "charge_points": _parse_column("charge_points", "[0-9]+", "int"),
        "max_power_kw": _parse_column("max_power_kw", r"[0-9]+(?:\.[0-9]+)?", "double"),
        "opened_on": _parse_column(
            "opened_on", "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", "date"
        ),
    }
    failures = [
        when(
            (trim(name) != "") & value.isNull(),
            struct(lit(name).alias("column_name"), col(name).alias("raw_value")),
        )
        for name, value in parsed_cols.items()
    ]
    register = Inputs(spark, data_dir).table("charging_sites")
    checked = register.withColumn("failures", array_compact(array(*failures)))
    valid_sites = (
        checked.filter("size(failures) = 0").drop("failures").withColumns(parsed_cols)
    )
    save_table(valid_sites, f"{output_dir}/typed_sites.parquet")
    invalid_sites = save_and_load(
        checked.filter("size(failures) > 0"),
        f"{output_dir}/quarantine/untyped_sites.parquet",
    )
    return invalid_sites.selectExpr("id AS site_id", "inline(failures)")


def site_state_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each site with parseable coordinates lies within its declared state."""
    inputs = Inputs(spark, data_dir)
    sites = drop_null_positions(flag_outliers(inputs.table("charging_sites"))).select(
        col("id").alias("site_id"),
        empty_to_null("state").alias("declared_state"),
        *POSITION_COLUMNS,
    )
    containing_rings = find_containing_rings(
        sites, inputs.table("state_borders"), "state"
    )
    located_states = containing_rings.groupBy(*POSITION_COLUMNS).agg(
        F.min("state").alias("located_state")
    )
    verdict = (
        when(isnull("located_state"), "outside")
        .when(isnull("declared_state"), "undeclared")
        .when(folded("declared_state") == folded("located_state"), "match")
        .otherwise("mismatch")
    )
    return (
        skew_safe_join(sites, located_states, POSITION_COLUMNS)
        .withColumn("verdict", verdict)
        .drop(*POSITION_COLUMNS)
    )


def postal_code_check(
    spark: SparkSession, data_dir: str, radius_m: float = SEARCH_RADIUS_M
) -> DataFrame:
    """Validate and suggest site postal codes using the most frequent code among nearby POIs."""
    inputs = Inputs(spark, data_dir)
    sites = inputs.sites().select("site_id", "postal_code", *POSITION_COLUMNS)
    poi_codes = inputs.staged_pois(tags.tag("addr:postcode").alias("code")).filter(
        is_full_match("code", POSTAL_CODE_PATTERN)
    )
    suggestions = (
        pooled_radius_join(
            distinct_positions(sites),
            count_per_position(poi_codes, "votes", "code"),
            radius_m,
            "votes",
        )
        .groupBy(*POSITION_COLUMNS, "code")
        .agg(F.sum("votes").alias("votes"))
        .groupBy(*POSITION_COLUMNS)
        .agg(
            expr("min_by(code, struct(-votes, code)) AS suggested_code"),
            F.max("votes").alias("votes"),
            F.sum("votes").alias("total_votes"),
        )
    )
    verdict = (
        when(isnull("postal_code"), "missing")
        .when(col("postal_code") == col("suggested_code"), "match")
        .otherwise("mismatch")
    )
    return (
        skew_safe_join(sites, suggestions, POSITION_COLUMNS, "inner")
        .withColumn("verdict", verdict)
        .drop(*POSITION_COLUMNS)
    )


def duplicate_site_groups(
    spark: SparkSession, data_dir: str, radius_m: float = 10
) -> DataFrame:
    """Group co-located sites that one operator has listed repeatedly or once per charging post."""
    sites = Inputs(spark, data_dir).sites().filter("operator_id IS NOT NULL")
    key_cols = [*POSITION_COLUMNS, "operator_id"]
    site_counts = sites.groupBy(*key_cols).agg(
        count("*").alias("sites"), F.min("site_id").alias("first")
    )
    components = checkpoint(
        label_spatial_components(site_counts, radius_m, on="operator_id")
    )
    groups = components.groupBy("component").agg(
        F.min("first").alias("group_key"), F.sum("sites").alias("group_size")
    )
    duplicates = skew_safe_join(
        components.select(*key_cols, "component"),
        groups.filter("group_size > 1"),
        ["component"],
        "inner",
    )
    return skew_safe_join(sites, duplicates, key_cols, "inner").select(
        "site_id", "group_key", "group_size", "operator_id"
    )


def site_outlier_scores(
    spark: SparkSession, data_dir: str, neighbours: int = 4
) -> DataFrame:
    """Compute each site's local outlier factor to detect plausible but incorrect coordinates."""
    return local_outlier_factor(Inputs(spark, data_dir).site_positions(), neighbours)


def _parse_column(name: str, pattern: str, sql_type: str) -> Column:
    """Trim a column and cast it to ``sql_type``; return null if it does not match ``pattern`` or the cast fails."""
    return when(is_full_match(trim(name), pattern), trim(name).try_cast(sql_type))
