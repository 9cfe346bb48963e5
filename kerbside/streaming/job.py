"""Shared feed readers and the base class for exactly-once micro-batch processing."""

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kerbside.operators import grid
from kerbside.operators.spatial import explode_nearby_cells, prefilter_by_radius
from kerbside.sources.files import load_input, with_success_marker, glob_paths
from kerbside.sources.schemas import INPUT_SCHEMAS
from kerbside.sources.scratch import new_scratch_path
from kerbside.sources.versioned import VersionedTable

# Sort columns that define each feed's arrival order.
ARRIVAL_ORDER = {
    "fetched_pois": ("fetched_at", "area_id", "file_pos"),
    "area_responses": ("requested_at", "response_id"),
    "site_changes": ("received_at", "change_id"),
    "element_changes": ("received_at", "change_id"),
}

REPLAY_BATCHES = 3
_ROWS_PER_FILE = 100_000

# Partition expressions for the stored tables. Change ids increase over time, so a batch touches few id ranges.
_REGION_GRID = grid.fixed_grid(200_000)
REGION_PARTITION_EXPR = _REGION_GRID.cell_at("lat", "lon")
CHANGE_PARTITION_EXPR = "change_id DIV 1000000"
ELEMENT_PARTITION_EXPR = "poi_id DIV 4000000"


def read_feed(
    spark: SparkSession, name: str, feed_dir: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from ``feed_dir`` using the schema of the feed ``name``."""
    return (
        spark.readStream.schema(INPUT_SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(feed_dir)
    )


def read_nearby_partitions(
    table: VersionedTable, version: int, centres: DataFrame, radius_m: float
) -> DataFrame:
    """Return a superset of the rows within ``radius_m`` of any centre, reading only nearby partitions.

    ``table`` must be partitioned by ``REGION_PARTITION_EXPR``.
    """
    regions = explode_nearby_cells(centres, _REGION_GRID, radius_m)
    return prefilter_by_radius(
        table.read_for(regions, version, grid.CELL_COLUMN), centres, radius_m
    )


class StreamJob(ABC):
    """Applies a feed's micro-batches to versioned tables under ``output_dir``.

    Rows can arrive weeks late and must still be processed, so no watermark could safely evict streaming
    state. History is stored in Parquet tables instead, and each batch reads only the partitions it
    touches. Batch ``n`` reads table version ``n`` and commits version ``n + 1``. After a crash, Spark
    retries the batch, which reads the same versions and writes only the missing commits.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        self.spark = spark
        self.output_dir = output_dir or new_scratch_path(spark, "stream")

    @abstractmethod
    def update(self, batch: DataFrame, version: int) -> None:
        """Process one micro-batch and commit its changes as ``version``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def prepare(self, feed: DataFrame) -> DataFrame:
        """Apply the streaming transformations whose output is passed to ``update``."""
        return feed

    def start(self, feed: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the query, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        return (
            self.prepare(feed)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(lambda batch, batch_id: self.update(batch, batch_id + 1))
            .option("checkpointLocation", f"{self.output_dir}/progress")
            .trigger(**(trigger or {"processingTime": "1 minute"}))
            .start()
        )

    def catch_up(self, feed: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the result."""
        self.start(feed, availableNow=True).awaitTermination()
        return self.result()

    def replay(
        self, data_dir: str, name: str, num_batches: int = REPLAY_BATCHES
    ) -> DataFrame:
        """Replay a stored feed as a stream of about ``num_batches`` micro-batches.

        Each file holds a contiguous range of the feed, but files may be read in any order. They are
        written once under ``output_dir``, so a restarted job reads the same files.
        """
        feed_dir = f"{self.output_dir}/feeds/{name}"
        if not glob_paths(self.spark, f"{feed_dir}/_SUCCESS"):
            feed = load_input(self.spark, data_dir, name)
            num_files = num_batches * max(
                1, math.ceil(feed.count() / (num_batches * _ROWS_PER_FILE))
            )
            with_success_marker(
                feed.repartitionByRange(num_files, *ARRIVAL_ORDER[name]).write
            ).parquet(feed_dir)
        num_files = len(glob_paths(self.spark, f"{feed_dir}/*.parquet"))
        return read_feed(self.spark, name, feed_dir, math.ceil(num_files / num_batches))

    def table(
        self,
        name: str,
        schema: str,
        keys: Sequence[str] = (),
        part: str = VersionedTable.part,
    ) -> VersionedTable:
        """Return the versioned table ``name`` under the job's output directory."""
        return VersionedTable(
            self.spark, f"{self.output_dir}/{name}", schema, keys, part
        )
