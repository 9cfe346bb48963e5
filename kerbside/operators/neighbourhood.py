"""Spatial neighbourhood operations between the rows of a single table."""

from collections.abc import Sequence
from functools import reduce
from itertools import cycle

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    expr,
    greatest,
    inline,
    lit,
    size,
    sort_array,
    struct,
)

from kerbside.functions.geo import EARTH_RADIUS_M
from kerbside.functions.text import ColumnOrName
from kerbside.kernels.sphere import select_spaced_points, unit_vectors
from kerbside.operators.grid import CELL_COLUMN, fixed_grid
from kerbside.operators.nearest import nearest
from kerbside.operators.pooling import pooled_radius_join, radius_anti_join
from kerbside.operators.skew import skew_safe_join, first_per_group, top_per_group
from kerbside.operators.spatial import (
    POSITION_COLUMNS,
    explode_nearby_cells,
    drop_null_positions,
)
from kerbside.sources.scratch import as_table, checkpoint

# Passes cycle through these district (grid cell) widths, in multiples of the spacing. Narrow cells
# converge quickly in dense clusters, wide ones along roads. Candidates per cell are capped per pass.
_DISTRICT_SPACINGS = (100, 11, 900)
_CONTENDERS_PER_PASS = 1000


def with_neighbour_count(
    positions: DataFrame,
    weight: str,
    name: str,
    radius_m: float,
    earth_radius_m: float = EARTH_RADIUS_M,
) -> DataFrame:
    """Add the sum of ``weight`` within ``radius_m``, including the row's own. Positions must be distinct."""
    positions = checkpoint(positions)
    centres = positions.select(*POSITION_COLUMNS)
    points = positions.select(*POSITION_COLUMNS, weight)
    pairs = pooled_radius_join(
        centres, points, radius_m, weight, earth_radius_m=earth_radius_m
    )
    return positions.join(
        pairs.groupBy(*POSITION_COLUMNS).agg(F.sum(weight).alias(name)),
        POSITION_COLUMNS,
    )


def with_nearest_sites(sites: DataFrame, k: int) -> DataFrame:
    """Add ``neighbours``, a sorted array of ``distance_m`` and ``site_id`` for the ``k`` nearest other sites."""
    pairs = nearest(
        sites, sites.select("site_id", *POSITION_COLUMNS), k + 1, ["site_id"]
    )
    sorted_neighbours = sort_array(collect_list(struct("distance_m", "site_id")))
    site_neighbours = skew_safe_join(
        sites,
        pairs.groupBy(*POSITION_COLUMNS).agg(sorted_neighbours.alias("neighbours")),
        POSITION_COLUMNS,
    )
    other_sites = F.filter(
        "neighbours", lambda neighbour: neighbour["site_id"] != col("site_id")
    )
    return site_neighbours.withColumn("neighbours", F.slice(other_sites, 1, k))


def local_outlier_factor(
    sites: DataFrame, k: int, min_reach_m: float = 1.0
) -> DataFrame:
    """Compute ``mean_reach_m`` and ``outlier_score`` for each site, following Breunig et al. (2000).

    A score near 1 means the site's local density matches that of its neighbours; a high score means
    it is much more isolated. Both columns are null if there are fewer than ``k`` other sites.
    """
    site_neighbours = checkpoint(
        with_nearest_sites(sites, k).select("site_id", "neighbours")
    )
    pairs = site_neighbours.filter(size("neighbours") == k).select(
        "site_id", inline("neighbours").alias("distance_m", "other")
    )
    k_distances = site_neighbours.selectExpr(
        "site_id AS other", f"get(neighbours, {k - 1}).distance_m AS k_m"
    )
    reach_distance = greatest("distance_m", "k_m", lit(min_reach_m))
    reachability = skew_safe_join(pairs, k_distances, ["other"]).groupBy("site_id")
    reachability = checkpoint(
        reachability.agg(avg(reach_distance).alias("mean_reach_m"))
    )

    densities = reachability.selectExpr(
        "site_id AS other", "1 / mean_reach_m AS density"
    )
    neighbour_densities = (
        skew_safe_join(pairs, densities, ["other"])
        .groupBy("site_id")
        .agg(avg("density").alias("density"))
    )
    scored = site_neighbours.join(
        reachability.join(neighbour_densities, "site_id"), "site_id", "left"
    )
    return scored.selectExpr(
        "site_id", "mean_reach_m", "mean_reach_m * density AS outlier_score"
    )


def select_with_min_spacing(
    rows: DataFrame, order_by: Sequence[ColumnOrName], spacing_m: float
) -> DataFrame:
    """Greedily select rows in order, skipping any within ``spacing_m`` of an already selected row.

    ``order_by`` must define a unique ordering. The result matches a sequential scan, but grid cells
    are processed in parallel. In each pass, a cell takes its top pending rows and selects those
    that no pending row in a neighbouring cell could still displace. Rows within ``spacing_m`` of a
    selected row are then removed and the rest are deferred to the next pass, so a dense cell needs
    more passes rather than more memory.
    """
    width_factors = cycle(_DISTRICT_SPACINGS)
    columns = rows.columns
    spacing_rad = spacing_m / EARTH_RADIUS_M

    def select_in_cell(cell_rows: pa.Table) -> pa.Table:
        cell_rows = cell_rows.sort_by("_turn")
        points = unit_vectors(cell_rows["lat"].to_numpy(), cell_rows["lon"].to_numpy())
        is_selected = select_spaced_points(
            points, cell_rows["_is_home"].to_numpy(), spacing_rad
        )
        return cell_rows.filter(is_selected).select(columns)

    pending = as_table(
        first_per_group(drop_null_positions(rows), POSITION_COLUMNS, order_by)
    )
    selections = [pending.limit(0)]
    while not pending.isEmpty():
        grid = fixed_grid(next(width_factors) * spacing_m)
        is_own_cell = expr(f"{CELL_COLUMN} = {grid.cell_at('lat', 'lon')}")
        replicated = explode_nearby_cells(pending, grid, spacing_m).withColumn(
            "_is_home", is_own_cell
        )
        candidates = top_per_group(
            replicated, [CELL_COLUMN], order_by, _CONTENDERS_PER_PASS, "_turn"
        )
        selections.append(
            as_table(
                candidates.groupBy(CELL_COLUMN).applyInArrow(
                    select_in_cell, selections[0].schema
                )
            )
        )
        pending = as_table(radius_anti_join(pending, selections[-1], spacing_m))
    return reduce(DataFrame.union, selections)
