"""Cleaning the site register."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, get, isnull, when

from kerbside.functions.geo import parse_coordinates, within
from kerbside.functions.text import empty_to_null
from kerbside.settings import GERMANY_BOUNDS, WORLD_BOUNDS, Bounds

SITE_ATTRIBUTES = ["locality", "postal_code", "state", "operator_id", "operator_name"]
SITE_COLUMNS = ["site_id", *SITE_ATTRIBUTES, "lon", "lat"]


def flag_outliers(register: DataFrame, bounds: Bounds = GERMANY_BOUNDS) -> DataFrame:
    """Add ``lon``, ``lat`` and ``is_outlier``. The coordinates are null if ``geo_coordinates`` cannot be parsed."""
    # Use a generator to parse the string once; a plain projection would be re-evaluated by each downstream filter.
    coordinates = explode(array(parse_coordinates("geo_coordinates")))
    return (
        register.withColumn("_numbers", coordinates)
        .withColumns({"lon": get("_numbers", 0), "lat": get("_numbers", 1)})
        .withColumn("is_outlier", ~within(bounds))
        .drop("_numbers")
    )


def select_staging_columns(flagged: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``SITE_COLUMNS`` and ``extra_columns`` from flagged register rows, converting empty attributes to null."""
    attributes = [empty_to_null(name).alias(name) for name in SITE_ATTRIBUTES]
    return flagged.select(
        col("id").alias("site_id"), *attributes, "lon", "lat", *extra_columns
    )


def clean_sites(
    register: DataFrame, *extra_columns: str, bounds: Bounds = GERMANY_BOUNDS
) -> DataFrame:
    """Return the sites with valid coordinates inside ``bounds``, in the staging schema."""
    return select_staging_columns(
        flag_outliers(register, bounds).filter("NOT is_outlier"), *extra_columns
    )


def get_rejected_sites(
    register: DataFrame, bounds: Bounds = GERMANY_BOUNDS
) -> DataFrame:
    """Return the rows that ``clean_sites`` drops, with all source columns plus ``lon``, ``lat`` and ``reason``."""
    reason = (
        when(isnull(empty_to_null("geo_coordinates")), "missing")
        .when(isnull("lat"), "unreadable")
        .when(within(bounds, lat="lon", lon="lat"), "swapped")
        .when(~within(WORLD_BOUNDS), "off_globe")
        .otherwise("outside")
    )
    outliers = flag_outliers(register, bounds).filter("is_outlier")
    return outliers.withColumn("reason", reason).drop("is_outlier")
