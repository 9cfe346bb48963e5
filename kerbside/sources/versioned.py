"""A merge-on-read Parquet table that is updated by appending changes instead of rewriting data."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from kerbside.sources.files import with_success_marker, glob_paths

# A prime, so regularly spaced partition values, such as grid cells, spread evenly across buckets.
MOST_FOLDERS = 31


@dataclass(frozen=True)
class VersionedTable:
    """An append-only Parquet table partitioned by ``_version`` and ``_part``.

    Each version's rows replace all earlier rows with the same ``keys``, or are appended if there are no
    keys. A version becomes visible only once its ``_SUCCESS`` marker exists, so an interrupted write
    can safely be retried. Concurrent writers are not supported, and data is never physically deleted.

    ``part`` is an integer SQL expression, such as an id range or a grid cell. It may reference the keys,
    or any column if there are no keys. Its values are bucketed into at most ``MOST_FOLDERS`` partition
    directories per version, because commits move directories one at a time and reads list all of them.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str] = ()
    part: str = "0"

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max(self._versions(), default=-1)

    def start_with(self, rows: DataFrame) -> None:
        """Initialise the table with ``rows`` as version 0, unless it already exists."""
        if self.version() < 0:
            self.commit(rows)

    def commit(
        self,
        rows: DataFrame,
        removed: DataFrame | None = None,
        version: int | None = None,
    ) -> None:
        """Atomically write ``rows`` and delete the earlier rows whose keys are in ``removed``.

        Recommitting the latest version is a no-op, so batches can be retried. An older version is rejected:
        it means a stream lost its checkpoint, and its new batches would be mistaken for replays.
        """
        latest_version = self.version()
        version = latest_version + 1 if version is None else version
        if version < latest_version:
            raise ValueError(
                f"{self.path} is at version {latest_version} and cannot take version {version}"
            )
        if version == latest_version:
            return
        changes = rows.select(*self._columns, lit(False).alias("_is_removal"))
        if removed is not None:
            tombstones = removed.select(*self.keys, lit(True).alias("_is_removal"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        changes = changes.withColumn("_part", _partition_bucket(self.part))
        if self.part != VersionedTable.part:
            changes = changes.hint("rebalance", "_part")
        with_success_marker(changes.write).partitionBy("_part").parquet(
            f"{self.path}/_version={version}"
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the one as of ``version``. Later commits do not affect the result."""
        return self._content(version, lit(True))

    def read_for(
        self, rows: DataFrame, version: int, part: str | None = None
    ) -> DataFrame:
        """Like ``read``, but prune to the partitions that ``rows`` map to, using ``part`` if given."""
        buckets = rows.select(_partition_bucket(part or self.part)).distinct().collect()
        return self._content(
            version, _partition_bucket("_part").isin([bucket for (bucket,) in buckets])
        )

    def copy_to(self, path: str) -> "VersionedTable":
        """Create a compacted copy with the same content and version but no history, for faster reads."""
        compacted = replace(self, path=path)
        compacted.commit(self.read(), version=self.version())
        return compacted

    @property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _versions(self) -> list[int]:
        markers = glob_paths(self.spark, f"{self.path}/_version=*/_SUCCESS")
        return [
            int(marker.removesuffix("/_SUCCESS").rpartition("=")[2])
            for marker in markers
        ]

    def _content(self, version: int | None, partition_filter: Column) -> DataFrame:
        versions = [v for v in self._versions() if version is None or v <= version]
        if not versions:
            return self.spark.read.schema(self.schema).parquet()
        reader = self.spark.read.schema(
            f"{self.schema}, _is_removal boolean, _version bigint, _part bigint"
        )
        rows = reader.parquet(self.path).filter(
            col("_version").isin(versions) & partition_filter
        )
        if self.keys and len(versions) > 1:
            # Exclude the base version from the aggregation: it holds most rows and supersedes none.
            changes = rows.filter(col("_version") > min(versions))
            latest_versions = changes.groupBy(*self.keys).agg(
                F.max("_version").alias("_newest")
            )
            rows = rows.join(latest_versions, list(self.keys), "left").filter(
                "_version = coalesce(_newest, _version)"
            )
        return rows.filter("NOT _is_removal").select(*self._columns)


def _partition_bucket(part: str) -> Column:
    return expr(f"pmod(coalesce(bigint({part}), -1), {MOST_FOLDERS})")
