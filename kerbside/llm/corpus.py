"""Corpus table schemas and helpers for applying NumPy functions to text in chunks of bounded size."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbside.sources.files import load_table

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<double>, label int",
}

# Small enough for a chunk's working arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 18

# Lower than Spark's 64 MB default, as the executor and each Python worker hold several copies of a batch.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20

Columns = Mapping[str, Any]


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<data_dir>/<name>.parquet`` with its declared schema."""
    return load_table(spark, f"{data_dir}/{name}.parquet", TABLES[name])


def sanitised_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")


def row_key() -> Column:
    """Return a key for joining results back to their source rows, even if ``doc_id`` is null or not unique."""
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"), F.hash("text").alias("text_hash")
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``row_key`` fields and the ``sanitised_text``."""
    return docs.select(
        "doc_id", row_key()["text_hash"].alias("text_hash"), sanitised_text()
    )


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column, preserving nulls. If present, ``n_chars`` is recomputed for changed rows."""
    temp_col = temp_column_name()
    is_changed = col(temp_col) != col("text")
    updates = {"text": when(is_changed, col(temp_col)).otherwise(col("text"))}
    if "n_chars" in docs.columns:
        updates["n_chars"] = when(is_changed, length(temp_col)).otherwise(
            col("n_chars")
        )
    return docs.withColumn(temp_col, text).withColumns(updates).drop(temp_col)


def chunks(
    batches: Iterable[pa.RecordBatch], chunk_size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries so that the last column holds about ``chunk_size`` bytes or list elements."""
    for batch in batches:
        last_column = batch.columns[-1]
        length_func = (
            pc.list_value_length
            if pa.types.is_list(last_column.type)
            else pc.binary_length
        )
        cumulative_sizes = np.cumsum(
            length_func(last_column).to_numpy() + 1, dtype=np.int64
        )
        starts = np.flatnonzero(np.diff(cumulative_sizes // chunk_size, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)
    # Python workers are reused across tasks and would otherwise hold these buffers through all later stages.
    pa.default_memory_pool().release_unused()


def annotate(
    df: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], Columns],
    schema: str,
    chunk_size: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to chunks of ``input_col``, with one result per row.

    ``input_col`` must not contain nulls. It is the only column that leaves the JVM, and there is no shuffle.
    """
    _limit_arrow_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in chunks(
            (pa.record_batch([array], ["source"]) for array in arrays), chunk_size
        ):
            yield pa.RecordBatch.from_pydict(
                func(chunk["source"]), arrow_schema
            ).to_struct_array()

    # Mark the UDF as nondeterministic so that a filter on an added column does not evaluate it twice.
    result = arrow_udf(process_partition, spark_schema).asNondeterministic()(input_col)
    temp_col = temp_column_name()
    return (
        df.withColumn(temp_col, result)
        .withColumns({field: col(temp_col)[field] for field in spark_schema.names})
        .drop(temp_col)
    )


def flat_map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_size: int = CHUNK_BYTES,
) -> DataFrame:
    """Map each chunk to any number of rows with ``func``. The text or list column to chunk by must come last."""
    return stream(df, lambda batches: map(func, chunks(batches, chunk_size)), schema)


def stream(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batch iterator, so that it can keep state across batches."""
    _limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            if len(output_batch := pa.RecordBatch.from_pydict(columns, arrow_schema)):
                yield output_batch

    return df.mapInArrow(process_partition, schema)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set the session's maximum Arrow batch size, unless one is already configured."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
