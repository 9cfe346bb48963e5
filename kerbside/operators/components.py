"""Connected components of spatial graphs."""

import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, expr, lit

from kerbside.functions.geo import EARTH_RADIUS_M
from kerbside.kernels.linkage import build_component_table
from kerbside.operators.pooling import pooled_radius_join
from kerbside.operators.skew import skew_safe_join
from kerbside.operators.spatial import POSITION_COLUMNS
from kerbside.operators.tiles import (
    map_tiles,
    compute_tile_count,
    get_rows_per_tile,
    with_z_order_index,
)
from kerbside.sources.scratch import checkpoint, materialise_with_size


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node ID in its connected component.

    Edges connect the string columns ``a`` and ``b`` and are range-partitioned into tiles by
    ``curve``, a spatial index that is similar for nearby edges. Each tile contracts its local
    components to single nodes, and components that share nodes form a much smaller graph that is
    solved recursively. The number of passes therefore does not depend on path length, and a giant
    component is never collected into a single task.
    """
    sized_edges = materialise_with_size(edges.select("a", "b", "curve"))
    num_tiles = compute_tile_count(sized_edges)
    tiled = sized_edges.frame.repartitionByRange(num_tiles, "curve", "a", "b")
    local_labels = map_tiles(
        tiled,
        lambda tile: [build_component_table(tile)],
        "node string, component string, curve bigint",
    )
    if num_tiles == 1:
        return local_labels.drop("curve")

    local_labels = checkpoint(local_labels)
    min_labels = checkpoint(
        local_labels.groupBy("node").agg(F.min("component").alias("piece"))
    )
    cross_tile_edges = (
        local_labels.join(min_labels, "node")
        .filter("component != piece")
        .groupBy(col("piece").alias("a"), col("component").alias("b"))
        .agg(F.min("curve").alias("curve"))
    )
    joined = skew_safe_join(
        min_labels,
        connected_components(cross_tile_edges).withColumnRenamed("node", "piece"),
        ["piece"],
    )
    return joined.select("node", coalesce("component", "piece").alias("component"))


def reduce_to_spanning_edges(edges: DataFrame) -> DataFrame:
    """Reduce the edges within each partition, preserving connectivity and avoiding a shuffle.

    Each tile-sized chunk of edges is reduced to at most one edge per node.
    """
    rows_per_tile = get_rows_per_tile(edges.sparkSession)

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            chunk = [first_batch]
            while (
                sum(map(len, chunk)) < rows_per_tile
                and (next_batch := next(batches, None)) is not None
            ):
                chunk.append(next_batch)
            star_edges = build_component_table(
                pa.Table.from_batches(chunk)
            ).rename_columns(["a", "b", "curve"])
            yield from star_edges.filter(
                pc.not_equal(star_edges["a"], star_edges["b"])
            ).to_batches()

    return edges.select("a", "b", "curve").mapInArrow(
        reduce_partition, "a string, b string, curve bigint"
    )


def label_spatial_components(
    points: DataFrame,
    radius_m: float,
    on: str | None = None,
    earth_radius_m: float = EARTH_RADIUS_M,
) -> DataFrame:
    """Add a ``component`` label shared by points connected through hops of at most ``radius_m``.

    If the string column ``on`` is given, only points with the same value are connected. Points in
    a voxel whose diagonal fits within the radius are always connected, so the graph uses voxels as
    nodes. Each voxel has only a few neighbours, regardless of how many points it contains.
    """
    join_keys = [on] if on else []
    voxels_per_earth_radius = earth_radius_m / (0.99 * radius_m / math.sqrt(3))
    axes = (
        "cos(radians(lat)) * cos(radians(lon))",
        "cos(radians(lat)) * sin(radians(lon))",
        "sin(radians(lat))",
    )
    voxel_coords = [
        expr(f"floor({axis} * {voxels_per_earth_radius}D)") for axis in axes
    ]
    voxelised = checkpoint(
        points.withColumn("node", concat_ws(" ", *voxel_coords, *join_keys))
    )

    def select_endpoints(name: str) -> DataFrame:
        return voxelised.select(*POSITION_COLUMNS, *join_keys, col("node").alias(name))

    targets = select_endpoints("b").withColumn("points", lit(1))
    pairs = pooled_radius_join(
        select_endpoints("a"), targets, radius_m, "points", join_keys, earth_radius_m
    ).filter("a < b")
    edges = pairs.groupBy("a", "b").agg(
        F.min("lat").alias("lat"), F.min("lon").alias("lon")
    )
    labelled = skew_safe_join(
        voxelised, connected_components(with_z_order_index(edges)), ["node"]
    )
    return labelled.withColumn("component", coalesce("component", "node")).drop("node")
