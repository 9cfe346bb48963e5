"""The first stage of HDBSCAN: order the sites so that every candidate cluster is a contiguous range.

HDBSCAN can link any two sites, so there is no radius to join on. Instead, each tile links its own
points and forwards only its boundary points, those that another tile could affect. These are linked
next, in a single task if they fit in one tile and otherwise by ``rims``. A top-down pass then gives
every point its path from the root of the resulting tree; sorting by path gives the cluster ordering.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, element_at, expr, monotonically_increasing_id

from kerbside.functions.geo import EARTH_RADIUS_M, MEAN_EARTH_RADIUS_M
from kerbside.kernels.linkage import LINKED_POINT_SCHEMA, MAX_COMPARED_POINTS, Linkage
from kerbside.operators.clustering.rims import link_boundary_points
from kerbside.operators.nearest import nearest
from kerbside.operators.spatial import (
    POSITION_COLUMNS,
    count_per_position,
    drop_null_positions,
)
from kerbside.operators.tiles import (
    partition_into_tiles,
    map_tiles,
    compute_tile_count,
    get_rows_per_tile,
    with_z_order_index,
)
from kerbside.session import run_concurrently
from kerbside.sources.scratch import (
    checkpoint,
    materialise_with_size,
    checkpoint_with_metrics,
)

# Lower bound on edge weights, so that sites at the same position have a finite density.
MIN_EDGE_WEIGHT_M = 1.0

_POINT_COLUMNS = ["sites", "lat", "lon", "curve", "core"]
_POINT_SCHEMA = "sites bigint, lat double, lon double, curve bigint, core double"

# Prefix a point's local path with the steps of its ancestor's path (``above``) that outweigh its first step.
_FULL_PATH_EXPR = "if(size(path) = 0, above, concat(filter(above, step -> step.weight > path[0].weight), path)) AS path"


def build_cluster_orderings(
    sites: DataFrame, min_samples: Iterable[int]
) -> dict[int, DataFrame]:
    """Build a cluster ordering for each value of ``min_samples``, sharing one nearest-neighbour search.

    An ordering has one row per position, sorted and checkpointed in partitions numbered by ``tile``.
    ``sites`` counts the sites at the position and ``core`` is the edge weight between them. ``gap``
    is the weight at which the position merges with the previous one. Weights are in radians.
    """
    ranks = sorted(set(min_samples))
    positions = materialise_with_size(
        count_per_position(drop_null_positions(sites), "sites")
    )
    points = checkpoint(
        with_z_order_index(
            _compute_core_distances(positions.frame, ranks).join(
                positions.join_side, POSITION_COLUMNS
            )
        )
    )
    jobs = [
        partial(
            _build_cluster_ordering,
            points.filter(f"rank = {rank}").drop("rank"),
            compute_tile_count(positions),
        )
        for rank in ranks
    ]
    return dict(zip(ranks, run_concurrently(sites.sparkSession, *jobs)))


def _build_cluster_ordering(points: DataFrame, tiles: int) -> DataFrame:
    tiled_points = partition_into_tiles(points, tiles, "curve")
    linked_points, metrics = checkpoint_with_metrics(
        _link_tiles(tiled_points), "count_if(size(path) = 0) AS rim"
    )

    boundary_paths = _resolve_boundary_paths(
        linked_points.filter("size(path) = 0"), metrics["rim"]
    ).toDF("on_rim", "above")
    point_paths = linked_points.withColumn(
        "on_rim", expr("if(size(path) = 0, spot, parent)")
    ).join(boundary_paths, "on_rim")
    point_paths = checkpoint(
        point_paths.selectExpr("sites", *POSITION_COLUMNS, "core", _FULL_PATH_EXPR)
    )
    gap = element_at("path", -1)["weight"].alias("gap")
    return checkpoint(
        partition_into_tiles(point_paths, tiles, "path").select(
            "tile", *POSITION_COLUMNS, "sites", "core", gap
        )
    )


def _compute_core_distances(positions: DataFrame, ranks: Sequence[int]) -> DataFrame:
    """For each ``rank``, compute each position's angular distance to its ``rank``-th nearest site, itself included."""
    explode_sites_expr = f"explode(sequence(1, least(sites, {max(ranks)}))) AS site"
    neighbours = nearest(
        positions,
        positions.selectExpr(*POSITION_COLUMNS, explode_sites_expr),
        max(ranks),
    )
    core_distance_expr = f"greatest(distance_m / {EARTH_RADIUS_M}D, {MIN_EDGE_WEIGHT_M / MEAN_EARTH_RADIUS_M}D)"
    return neighbours.filter(col("rank").isin(*ranks)).selectExpr(
        *POSITION_COLUMNS, "rank", f"{core_distance_expr} AS core"
    )


def _link_tiles(tiled_points: DataFrame) -> DataFrame:
    """Assign point ids (``spot``) in Z-order and link each tile's points. Boundary points get an empty path."""

    def link_tile(tile: pa.Table) -> Iterator[pa.Table]:
        linkage = Linkage.of(tile)
        linkage.link_in_parts(np.arange(len(tile)))
        yield pa.table(
            {name: tile[name] for name in _POINT_COLUMNS}
            | linkage.columns(tile["spot"].to_numpy())
        )

    return map_tiles(
        tiled_points.withColumn("spot", monotonically_increasing_id()),
        link_tile,
        f"{_POINT_SCHEMA}, {LINKED_POINT_SCHEMA}",
    )


def _resolve_boundary_paths(boundary_points: DataFrame, points: int) -> DataFrame:
    """Return each boundary point's id (``spot``) and its full ``path`` from the root."""

    def link_tile(tile: pa.Table) -> Iterator[pa.Table]:
        linkage = Linkage.of(tile)
        linkage.link(np.arange(len(tile)), alone=True)
        yield pa.table(linkage.columns(tile["spot"].to_numpy()))

    if points <= min(
        get_rows_per_tile(boundary_points.sparkSession), MAX_COMPARED_POINTS
    ):
        return map_tiles(
            boundary_points.repartition(1), link_tile, LINKED_POINT_SCHEMA
        ).select("spot", "path")

    passes = link_boundary_points(boundary_points, points)
    root_path_expr = "if(size(path) = 0, array(struct(weight, spot)), path) AS path"
    resolved_paths = (
        passes[-1].filter("parent < 0").selectExpr("spot", root_path_expr).distinct()
    )
    for pass_result in reversed(passes):
        children = pass_result.filter("size(path) > 0").join(
            resolved_paths.toDF("parent", "above"), "parent"
        )
        resolved_paths = checkpoint(
            resolved_paths.union(children.selectExpr("spot", _FULL_PATH_EXPR))
        )
    return resolved_paths
