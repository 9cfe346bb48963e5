"""Spatial partitioning into tiles: geographically compact partitions of similar row count, even on skewed data.

A tile is a contiguous range of the Z-order curve, produced by range partitioning. Dense regions
get many small tiles and sparse regions a few large ones.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from kerbside.kernels.sphere import BIT_SPREAD, CURVE_STEPS
from kerbside.session import get_parallelism
from kerbside.sources.scratch import SizedFrame, materialise_with_size

ROWS_PER_TILE_SETTING = "spark.kerbside.rowsPerTile"
DEFAULT_ROWS_PER_TILE = 250_000

# Smaller tiles are not worth the per-task overhead.
_MIN_ROWS_PER_TILE = 1000

# monotonically_increasing_id() starts at a multiple of this value in each partition.
_ROWS_PER_PARTITION_ID = 1 << 33


def with_z_order_index(
    points: DataFrame, lat: str = "lat", lon: str = "lon"
) -> DataFrame:
    """Add a ``curve`` column with the Z-order index of ``lat``, ``lon``."""
    columns = [f"`{name}`" for name in points.columns]
    points = points.selectExpr(
        *columns,
        f"floor(({lat} + 90) / 180 * {CURVE_STEPS}) AS _y",
        f"floor(({lon} + 180) / 360 * {CURVE_STEPS}) AS _x",
    )
    for shift, mask in BIT_SPREAD:
        spread_exprs = (
            f"({axis} | shiftleft({axis}, {shift})) & {mask} AS {axis}"
            for axis in ("_y", "_x")
        )
        points = points.selectExpr(*columns, *spread_exprs)
    return points.selectExpr(*columns, "_y * 2 + _x AS curve")


def get_rows_per_tile(spark: SparkSession) -> int:
    """Return the per-task row limit configured by ``spark.kerbside.rowsPerTile``."""
    return int(spark.conf.get(ROWS_PER_TILE_SETTING, str(DEFAULT_ROWS_PER_TILE)))


def compute_tile_count(sized_frame: SizedFrame) -> int:
    """Return a tile count that keeps tiles near or below ``get_rows_per_tile`` and, given enough rows, uses all cores."""
    spark = sized_frame.frame.sparkSession
    effective_parallelism = min(
        get_parallelism(spark), sized_frame.rows // _MIN_ROWS_PER_TILE
    )
    return max(
        1, effective_parallelism, math.ceil(sized_frame.rows / get_rows_per_tile(spark))
    )


def partition_into_tiles(
    df: DataFrame, num_tiles: int, *sort_columns: str
) -> DataFrame:
    """Range-partition and sort ``df`` into ``num_tiles`` partitions, adding the partition ID as ``tile``."""
    partitioned = df.repartitionByRange(num_tiles, *sort_columns).sortWithinPartitions(
        *sort_columns
    )
    return partitioned.withColumn("tile", spark_partition_id())


def map_tiles(
    tiled: DataFrame, func: Callable[[pa.Table], Iterable[pa.Table]], schema: str
) -> DataFrame:
    """Apply ``func`` to each non-empty partition as an Arrow table."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            for result in func(pa.Table.from_batches(batches)):
                yield from result.to_batches()

    return tiled.mapInArrow(process_partition, schema)


def reduce_tile_reports(
    reports: DataFrame, func: Callable[[pa.Table], Iterable[pa.Table]], schema: str
) -> SizedFrame:
    """Reduce the small per-tile summaries in ``reports`` to the cross-tile context each tile needs.

    ``func`` receives all reports and sets the target ``tile`` on each output row. Pass the result to
    ``map_tiles_with_context``. No data is collected to the driver.
    """
    context = map_tiles(reports.repartition(1), func, schema)
    return materialise_with_size(
        context.groupBy("tile").agg(collect_list(struct("*")).alias("_notes"))
    )


def map_tiles_with_context(
    tiled: DataFrame,
    context: SizedFrame,
    func: Callable[[pa.Table, pa.Table], Iterable[pa.Table]],
    schema: str,
) -> DataFrame:
    """Like ``map_tiles``, but ``func`` also receives its tile's ``context`` rows. Tiles must be checkpointed.

    The context is joined to each tile's first row. If it is too large to broadcast, the join shuffles
    the rows, so they are regrouped by tile and restored to their original order.
    """
    with_row_id = tiled.withColumn("_row", monotonically_increasing_id())
    flagged = with_row_id.withColumn(
        "_is_first", col("_row") % _ROWS_PER_PARTITION_ID == 0
    )
    joined = flagged.join(
        context.join_side.withColumn("_is_first", lit(True)),
        ["tile", "_is_first"],
        "left",
    )

    def apply_with_context(tile: pa.Table) -> Iterable[pa.Table]:
        tile_context = pa.Table.from_struct_array(tile["_notes"].chunk(0).flatten())
        return func(tile.drop_columns(["_row", "_is_first", "_notes"]), tile_context)

    if context.fits_broadcast:
        return map_tiles(joined, apply_with_context, schema)

    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in apply_with_context(
            pa.Table.from_batches(batches).sort_by("_row")
        ):
            yield from result.to_batches()

    return joined.groupBy("tile").applyInArrow(process_group, schema)
