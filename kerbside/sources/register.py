"""Reader and writer for the site register in its source format, CSV with a header."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.sources.delimited import read_csv
from kerbside.sources.files import save_table

REQUIRED_COLUMNS = (
    "id",
    "locality",
    "postal_code",
    "state",
    "operator_id",
    "operator_name",
    "geo_coordinates",
)

# Alternative column names used by some source files.
HEADER_ALIASES = {
    "postalCode": "postal_code",
    "operatorId": "operator_id",
    "operatorName": "operator_name",
    "geoCoordinates": "geo_coordinates",
}


def read_register_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a register file or directory with all columns as strings.

    Columns are resolved by name or alias, in any order. Extra columns are preserved.
    """
    register = read_csv(spark, path, HEADER_ALIASES)
    if missing := set(REQUIRED_COLUMNS) - set(register.columns):
        raise ValueError(
            f"The site register at {path} lacks the columns {sorted(missing)}"
        )
    return register


def export_register(register: DataFrame, output_dir: str) -> str:
    """Export a register DataFrame in the source CSV format and return the output path."""
    path = f"{output_dir}/site_register.csv"
    save_table(register, path)
    return path
