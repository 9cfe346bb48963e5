"""Exact k-nearest-neighbour search with no distance limit or iterative radius expansion.

Sorting places and targets together along the Z-order curve gives each place a radius guaranteed
to contain ``k`` targets. A single circle join with those radii then finds the true ``k`` nearest.
The radius adapts to density, from metres in cities to kilometres in rural areas, so each place has
few candidates. Where many circles barely overlap a distant cluster of targets, ``pooling`` expands
only the cluster's near edge.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from kerbside.functions.geo import EARTH_RADIUS_M
from kerbside.kernels.sphere import enclosing_angle, unit_vectors
from kerbside.operators.pooling import AggregationSpec, find_pooled_pairs
from kerbside.operators.skew import top_per_group
from kerbside.operators.spatial import (
    POSITION_COLUMNS,
    prepare_circle_search,
    drop_null_positions,
)
from kerbside.operators.tiles import (
    reduce_tile_reports,
    partition_into_tiles,
    map_tiles,
    map_tiles_with_context,
    compute_tile_count,
    with_z_order_index,
)
from kerbside.sources.scratch import checkpoint, materialise_with_size


def nearest(
    places: DataFrame,
    targets: DataFrame,
    k: int = 1,
    ties: Sequence[str] = (),
    kind: str | None = None,
) -> DataFrame:
    """Find the ``k`` nearest targets for each distinct position in ``places``.

    Args:
        places: Query points with ``lat`` and ``lon``; other columns except ``kind`` are ignored.
        targets: Rows with ``lat``, ``lon`` and any other columns to include in the result.
        k: Number of neighbours to find. Fewer are returned only if fewer targets exist.
        ties: Target columns used to break ties between equidistant targets.
        kind: A low-cardinality string column present on both sides. If given, places are matched
            only to targets with the same value.

    Returns:
        The place's ``lat`` and ``lon``, the target's columns with its position as ``near_lat``
        and ``near_lon``, ``distance_m``, and a 1-based ``rank``.
    """
    join_keys = [kind] if kind else []
    place_key = [*POSITION_COLUMNS, *join_keys]
    # Only the first k targets at a given position can be among any place's k nearest.
    candidates = top_per_group(
        drop_null_positions(targets), place_key, ties or POSITION_COLUMNS, k, "_stacked"
    )
    places = drop_null_positions(places).select(*place_key).distinct()
    combined = materialise_with_size(
        candidates.unionByName(places, allowMissingColumns=True)
    )

    points = combined.frame.select(
        *POSITION_COLUMNS,
        (col(kind) if kind else lit("")).alias("kind"),
        isnotnull("_stacked").alias("is_target"),
    )
    tiled = checkpoint(
        partition_into_tiles(
            with_z_order_index(points), compute_tile_count(combined), "curve"
        )
    )
    circles = _compute_enclosing_circles(tiled, k).withColumnRenamed(
        "kind", kind or "kind"
    )
    search = prepare_circle_search(
        circles.select(*place_key, "radius_m"),
        combined.frame.filter("_stacked IS NOT NULL").drop("_stacked"),
        join_keys,
    )
    pairs = find_pooled_pairs(search, AggregationSpec(nearest=k))
    return top_per_group(pairs.drop("radius_m"), place_key, ["distance_m", *ties], k)


def _compute_enclosing_circles(tiled: DataFrame, k: int) -> DataFrame:
    """Compute a circle around each place that contains at least ``k`` targets of the same kind."""

    def group_by_kind(table: pa.Table) -> dict[str, pa.Table]:
        kinds = pc.unique(table["kind"]).to_pylist()
        return {kind: table.filter(pc.equal(table["kind"], kind)) for kind in kinds}

    def build_tile_report(tile: pa.Table) -> Iterator[pa.Table]:
        """For each kind, yield the tile's first and last ``k`` targets, plus one place if it has any."""
        for rows in group_by_kind(tile).values():
            targets = rows.filter(rows["is_target"])
            yield from (
                targets[:k],
                targets[max(k, len(targets) - k) :],
                rows.filter(pc.invert(rows["is_target"]))[:1],
            )

    def build_tile_context(reports: pa.Table) -> Iterator[pa.Table]:
        """Assign each tile with places the ``k`` targets before and after it, as it may have none itself."""
        for rows in group_by_kind(reports).values():
            boundary_targets = rows.filter(rows["is_target"]).sort_by("curve")
            tile_ids = rows.filter(pc.invert(rows["is_target"]))["tile"].to_numpy()
            starts, ends = np.searchsorted(
                boundary_targets["tile"].to_numpy(), [tile_ids, tile_ids + 1]
            )[..., None]
            indices = np.hstack([starts + np.arange(-k, 0), ends + np.arange(k)])
            in_bounds = (indices >= 0) & (indices < len(boundary_targets))
            context = boundary_targets.take(indices[in_bounds])
            yield context.drop_columns("tile").append_column(
                context.field("tile"), [tile_ids.repeat(in_bounds.sum(axis=1))]
            )

    def to_vectors_and_curve(*tables: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        lat, lon, curve = (
            np.concatenate([table[name].to_numpy() for table in tables])
            for name in ("lat", "lon", "curve")
        )
        return unit_vectors(lat, lon), curve

    def compute_tile_circles(tile: pa.Table, context: pa.Table) -> Iterator[pa.Table]:
        for kind, rows in group_by_kind(tile).items():
            places = rows.filter(pc.invert(rows["is_target"]))
            targets = rows.filter(rows["is_target"]), context.filter(
                pc.equal(context["kind"], kind)
            )
            if any(map(len, targets)):
                angle = enclosing_angle(
                    *to_vectors_and_curve(places), *to_vectors_and_curve(*targets), k
                )
                # Pad for floating-point error, as the join computes this distance with a different formula.
                radius_m = angle * EARTH_RADIUS_M * (1 + 1e-7) + 1e-6
                yield places.select(["lat", "lon", "kind"]).append_column(
                    "radius_m", [radius_m]
                )

    tile_context = reduce_tile_reports(
        map_tiles(tiled, build_tile_report, tiled.schema),
        build_tile_context,
        tiled.schema,
    )
    return map_tiles_with_context(
        tiled,
        tile_context,
        compute_tile_circles,
        "lat double, lon double, kind string, radius_m double",
    )
