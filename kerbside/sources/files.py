"""Table readers and writers that infer the file format from the path's extension."""

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, regexp_replace
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from kerbside.functions.text import empty_to_null
from kerbside.sources import delimited
from kerbside.sources.schemas import INPUT_SCHEMAS

# An explicit line separator preserves carriage returns inside values.
_FORMAT_OPTIONS = {
    "csv": {**delimited.CSV_OPTIONS, "multiLine": "true", "lineSep": "\n"},
    "parquet": {},
}


def infer_table_format(path: str) -> str:
    """Return the file format for a path's extension, raising ``ValueError`` if it is unsupported."""
    _, dot, extension = path.rstrip("/").rpartition(".")
    if not dot or extension not in _FORMAT_OPTIONS:
        raise ValueError(
            f"A table's name must end in .csv or .parquet, unlike {path!r}"
        )
    return extension


def save_table(df: DataFrame, path: str) -> None:
    """Write a table as a directory of part files, overwriting any existing data."""
    file_format = infer_table_format(path)
    df.write.save(path, file_format, mode="overwrite", **_FORMAT_OPTIONS[file_format])


def load_table(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a table written by any tool, resolving the columns of ``schema`` by name.

    Without a schema, CSV is read as string columns named by the header; see ``delimited.read_csv``.
    """
    if infer_table_format(path) == "parquet":
        return spark.read.load(path, "parquet", schema)
    df = delimited.read_csv(spark, path)
    return df if schema is None else conform_to_schema(df, schema, path)


def load_saved_table(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a table that ``save_table`` wrote with this schema, without scanning the files first."""
    file_format = infer_table_format(path)
    return spark.read.load(
        path,
        file_format,
        schema,
        **_FORMAT_OPTIONS[file_format],
        **delimited.KEEP_EMPTY_STRING_OPTIONS,
    )


def save_and_load(df: DataFrame, path: str) -> DataFrame:
    """Write a table and read it back."""
    save_table(df, path)
    return load_saved_table(df.sparkSession, path, df.schema)


def conform_to_schema(df: DataFrame, schema: StructType | str, path: str) -> DataFrame:
    """Select and cast the columns of ``schema`` from a DataFrame that was read from ``path``.

    Missing columns raise an error unless there are no rows, since an empty file has no header. Strings
    like ``7.0`` are accepted as integers, because some tools store nullable integers as floats.
    """
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if missing := {name.lower() for name in target_schema.names} - {
        name.lower() for name in df.columns
    }:
        if not df.isEmpty():
            raise ValueError(f"The table at {path} lacks the columns {sorted(missing)}")
        return df.sparkSession.createDataFrame([], target_schema)
    string_columns = {name.lower() for name, dtype in df.dtypes if dtype == "string"}

    def cast_column(field: StructField) -> Column:
        column = col("`" + field.name.replace("`", "``") + "`")
        if field.name.lower() in string_columns and not isinstance(
            field.dataType, StringType
        ):
            is_integral = isinstance(field.dataType, IntegralType)
            column = empty_to_null(
                regexp_replace(column, r"\.0\z", "") if is_integral else column
            )
        return column.cast(field.dataType).alias(field.name)

    return df.select(*map(cast_column, target_schema))


def load_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``<data_dir>/<name>.parquet`` with its declared schema."""
    return load_table(spark, f"{data_dir}/{name}.parquet", INPUT_SCHEMAS[name])


def with_success_marker(writer: DataFrameWriter) -> DataFrameWriter:
    """Configure a writer to overwrite partial output and write ``_SUCCESS``, regardless of cluster defaults."""
    return writer.mode("overwrite").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob on any Hadoop-compatible file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    statuses = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(status.getPath().toString() for status in statuses or ())
