"""Spatial joins for sums and nearest neighbours that avoid generating every pair in dense grid cells.

Grouping by position handles rows with identical coordinates. This module handles grid cells in which
many centres match many points, for example when a geocoder scatters failed lookups around a default
location, or when the sites of a whole country are joined to the POIs of one city.

The points of a dense cell are sorted in Z-order and grouped into a tree of pools with a fan-out of eight.
Each pool has a bounding box and aggregates. A centre traverses the tree from the root and expands only
the pools that straddle its search radius or may contain one of its nearest neighbours.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    least,
    lit,
    min_by,
    shiftright,
    struct,
    when,
)

from kerbside.functions.chords import (
    angle_to_chord,
    enclosing_box,
    max_chord_distance,
    min_chord_distance,
    point_box,
)
from kerbside.functions.geo import EARTH_RADIUS_M
from kerbside.operators.ordered import SlicedWindow
from kerbside.operators.skew import skew_safe_join, salted_join
from kerbside.operators.spatial import (
    NEAR_POSITION_COLUMNS,
    POSITION_COLUMNS,
    SpatialSearch,
    distinct_positions,
    prepare_radius_search,
)
from kerbside.operators.tiles import with_z_order_index
from kerbside.operators.unions import union_all
from kerbside.sources.scratch import (
    SizedFrame,
    checkpoint,
    materialise_with_size,
    checkpoint_with_metrics,
)

# A cell is dense if both join sides exceed this row count in it. Other cells yield at most this many pairs per row.
CROWD_ROWS = 128

_BITS_PER_LEVEL = 3


@dataclass(frozen=True)
class AggregationSpec:
    """The aggregates and nearest neighbours to compute over the points within each centre's radius.

    Attributes:
        sums: Point columns whose sums must be exact.
        merged: Additional point columns, each mapped to the aggregate that merges its values.
        per: Point columns that form the grouping key. Only points in the same group are pooled.
        rings_m: Distance band radii, up to the search radius. ``ring_m`` is the smallest that contains all of a row's points.
        nearest: Number of nearest neighbours that must be returned as individual rows, plus ties.
        of_each_kind: Whether ``nearest`` applies per group rather than across all groups.
        unlike: A centre column and a point column. The single nearest neighbour is sought only where they differ.
        team: A centre column. Centres with the same value need only the union of their matches, so a pool
            fully covered by one of them is not expanded for any of them.
    """

    sums: Sequence[str] = ()
    merged: Mapping[str, Column] = field(default_factory=dict)
    per: Sequence[str] = ()
    rings_m: Sequence[float] = ()
    nearest: int = 0
    of_each_kind: bool = False
    unlike: tuple[str, str] | None = None
    team: str | None = None

    @property
    def totals(self) -> dict[str, Column]:
        """The aggregate expressions computed for each pool, keyed by column name."""
        return {**{name: F.sum(name) for name in self.sums}, **self.merged}

    @property
    def any_point_bounds(self) -> bool:
        """Whether the distance to any single point is an upper bound for the nearest-neighbour search."""
        return self.nearest == 1 and not self.unlike


class PooledSearchResult(NamedTuple):
    """The matched pairs, and pool membership: each point with the ``merged`` values of every pool that represented it."""

    pairs: DataFrame
    members: DataFrame | None = None


def find_pooled_pairs(search: SpatialSearch, spec: AggregationSpec) -> DataFrame:
    """Return the centre-point pairs of a search, pre-aggregated as far as ``spec`` allows.

    A row may represent a pool that lies entirely in range. It has the pool's grouping key and aggregates, and
    nulls for the distance and the other point columns. Centres should already be grouped by position.
    """
    return run_pooled_search(search, spec).pairs


def build_pooled_graph(
    search: SpatialSearch, sums: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the pooled pairs and graph edges for centres identified by ``a`` and points identified by ``b``.

    The edges (``a``, ``b`` and a position) give the same connected components as the full set of pairs. A centre
    links to a pool's minimum point ID, and the pool's other points link to that ID once rather than per centre.
    """
    pairs, members = run_pooled_search(
        search, AggregationSpec(sums, merged={"b": F.min("b")})
    )
    edges = pairs.select("a", "b", *POSITION_COLUMNS)
    return pairs, (
        edges
        if members is None
        else edges.union(members.select("_totals.b", "b", *NEAR_POSITION_COLUMNS))
    )


def pooled_radius_join(
    centres: DataFrame,
    points: DataFrame,
    radius_m: float,
    weight: str,
    on: Sequence[str] = (),
    earth_radius_m: float = EARTH_RADIUS_M,
) -> DataFrame:
    """Run a pre-aggregated version of ``radius_join`` that omits the point's position and distance.

    Points are pooled only if they match on every column except position and ``weight``, so sums of
    ``weight`` and distinct values are exact.
    """
    search = prepare_radius_search(
        centres, points, radius_m, on, earth_radius_m, is_wide=True
    )
    spec = AggregationSpec(
        sums=[weight], per=points.drop(*POSITION_COLUMNS, *on, weight).columns
    )
    return find_pooled_pairs(search, spec).drop(*NEAR_POSITION_COLUMNS, "distance_m")


def find_groups_within_radius(
    centres: DataFrame, points: DataFrame, radius_m: float
) -> DataFrame:
    """Return one row per distinct centre and point group in range. Points are grouped by all non-position columns."""
    return (
        pooled_radius_join(
            centres, _distinct_with_unit_weight(points), radius_m, "_weight"
        )
        .drop("_weight")
        .distinct()
    )


def radius_semi_join(rows: DataFrame, points: DataFrame, radius_m: float) -> DataFrame:
    """Return the rows that have a point within ``radius_m``."""
    return skew_safe_join(
        rows, _find_matched_positions(rows, points, radius_m), POSITION_COLUMNS, "semi"
    )


def radius_anti_join(rows: DataFrame, points: DataFrame, radius_m: float) -> DataFrame:
    """Return the rows that have no point within ``radius_m``."""
    return skew_safe_join(
        rows, _find_matched_positions(rows, points, radius_m), POSITION_COLUMNS, "anti"
    )


def _find_matched_positions(
    rows: DataFrame, points: DataFrame, radius_m: float
) -> DataFrame:
    search = prepare_radius_search(
        distinct_positions(rows),
        _distinct_with_unit_weight(points.select(*POSITION_COLUMNS)),
        radius_m,
    )
    return distinct_positions(
        find_pooled_pairs(search, AggregationSpec(sums=["_weight"]))
    )


def _distinct_with_unit_weight(points: DataFrame) -> DataFrame:
    return points.distinct().withColumn("_weight", lit(1))


def run_pooled_search(
    search: SpatialSearch, spec: AggregationSpec
) -> PooledSearchResult:
    """Return the pooled pairs of a search, plus pool membership if any cell is dense and ``spec.merged`` is set."""
    dense_cells = _find_dense_cells(search)
    if dense_cells is None:
        return PooledSearchResult(_with_distance_band(search.pairs(), spec))

    def filter_by_dense_cells(rows: DataFrame, how: str = "semi") -> DataFrame:
        return rows.join(dense_cells.join_side, search.keys, how)

    sparse_pairs = _with_distance_band(
        replace(search, visits=filter_by_dense_cells(search.visits, "anti")).pairs(),
        spec,
    )
    pooled = _traverse_pool_tree(
        search,
        filter_by_dense_cells(search.visits),
        filter_by_dense_cells(search.points.frame),
        spec,
    )
    return pooled._replace(
        pairs=union_all([sparse_pairs, pooled.pairs]).select(sparse_pairs.columns)
    )


def _find_dense_cells(search: SpatialSearch) -> SizedFrame | None:
    """Return the cells that are dense on both sides, or None. Centres are scanned only if the points have a dense cell."""

    def find_cells_over_threshold(rows: DataFrame) -> SizedFrame:
        return materialise_with_size(
            rows.groupBy(search.keys)
            .count()
            .filter(f"count > {CROWD_ROWS}")
            .drop("count")
        )

    if (
        search.points.rows <= CROWD_ROWS
        or not (
            dense_point_cells := find_cells_over_threshold(search.points.frame)
        ).rows
    ):
        return None
    dense_cells = find_cells_over_threshold(
        search.visits.join(dense_point_cells.join_side, search.keys, "semi")
    )
    return dense_cells if dense_cells.rows else None


def _with_distance_band(pairs: DataFrame, spec: AggregationSpec) -> DataFrame:
    bands = [
        when(col("distance_m") <= radius_m, radius_m)
        for radius_m in sorted(spec.rings_m)
    ]
    return pairs.withColumn("ring_m", coalesce(*bands)) if bands else pairs


def _traverse_pool_tree(
    search: SpatialSearch, visits: DataFrame, points: DataFrame, spec: AggregationSpec
) -> PooledSearchResult:
    """Traverse the tree top-down, collecting unexpanded pools at each level and individual points at the leaves."""
    group_columns = ["_kind"] if spec.per else []
    tree_keys = [*search.keys, *group_columns]
    points = with_z_order_index(
        points.withColumns({name: struct(*spec.per) for name in group_columns}),
        *NEAR_POSITION_COLUMNS,
    )
    numbered = SlicedWindow(tree_keys, ["curve"]).row_number(points, "_number")
    leaves = numbered.withColumn(
        "_pool", expr(f"shiftright(_number - 1, {_BITS_PER_LEVEL})")
    )
    leaves, metrics = checkpoint_with_metrics(
        leaves.drop("curve"), "max(_pool) AS last"
    )

    frontier = visits.selectExpr(
        "*",
        f"{point_box(*POSITION_COLUMNS)} AS _centre",
        f"{_chord_length_sql(search.radius, search)} AS _reach",
        "3D AS _bound",
        "0L AS _pool",
    )
    frontier_columns = [*frontier.columns, *group_columns]
    join_keys = search.keys
    covered_pools = []
    members = []
    result_columns = [*spec.totals, *(["ring_m"] if spec.rings_m else [])]
    for level, pools in reversed(
        list(enumerate(_build_pool_levels(leaves, tree_keys, metrics["last"], spec)))
    ):
        candidates = _prune_and_flag_pools(
            salted_join(
                frontier, pools, [*join_keys, "_pool"], is_wide=not covered_pools
            ),
            search,
            spec,
        )
        candidates = checkpoint(
            candidates.withColumn("_pool", col("_child")).select(
                *frontier_columns, *result_columns, "_opens"
            )
        )
        frontier = candidates.filter("_opens").select(frontier_columns)
        join_keys = tree_keys
        covered_pools.append(
            candidates.filter("NOT _opens").select(
                "*", *(f"{name}.*" for name in group_columns)
            )
        )
        if spec.team:
            coverage_keys = [*tree_keys, "_pool", spec.team]
            frontier = skew_safe_join(
                frontier,
                covered_pools[-1].select(coverage_keys).distinct(),
                coverage_keys,
                "anti",
            )
        if spec.merged:
            matched_pools = (
                covered_pools[-1]
                .select(*tree_keys, "_pool", struct(*spec.merged).alias("_totals"))
                .distinct()
            )
            leaves_by_ancestor = leaves.withColumn(
                "_pool", shiftright("_pool", level * _BITS_PER_LEVEL)
            )
            members.append(
                leaves_by_ancestor.join(matched_pools, [*tree_keys, "_pool"])
            )
    leaf_pairs = _with_distance_band(
        search.in_range(salted_join(frontier, leaves, [*tree_keys, "_pool"])), spec
    )
    return PooledSearchResult(
        union_all([leaf_pairs, *covered_pools]), union_all(members) if members else None
    )


def _build_pool_levels(
    leaves: DataFrame, tree_keys: Sequence[str], max_pool_id: int, spec: AggregationSpec
) -> list[SizedFrame]:
    """Build the tree levels bottom-up with a fan-out of eight. ``_child`` is a pool's own ID and ``_pool`` its parent's."""
    aggregates = {
        "_points": F.sum("_points"),
        "_box": expr(enclosing_box("_box")),
        **spec.totals,
    }
    children = leaves.selectExpr(
        "*", "1L AS _points", f"{point_box(*NEAR_POSITION_COLUMNS)} AS _box"
    )
    if spec.unlike:
        aggregates |= {"_min": F.min("_min"), "_max": F.max("_max")}
        children = children.withColumns(
            dict.fromkeys(("_min", "_max"), col(spec.unlike[1]))
        )
    if spec.any_point_bounds:
        aggregates |= {
            name: min_by(name, "_number")
            for name in ("_number", *NEAR_POSITION_COLUMNS)
        }
    levels = []
    while not levels or max_pool_id >> (_BITS_PER_LEVEL * (len(levels) - 1)):
        pools = children.groupBy(*tree_keys, col("_pool").alias("_child"))
        pools = pools.agg(
            *(aggregate.alias(name) for name, aggregate in aggregates.items())
        )
        levels.append(
            materialise_with_size(
                pools.withColumn("_pool", shiftright("_child", _BITS_PER_LEVEL))
            )
        )
        children = levels[-1].frame
    return levels


def _prune_and_flag_pools(
    candidates: DataFrame, search: SpatialSearch, spec: AggregationSpec
) -> DataFrame:
    """Prune pools that cannot affect their centre's result, and flag those that must be expanded in ``_opens``."""
    min_distance = min_chord_distance("_centre", "_box")
    max_distance = max_chord_distance("_centre", "_box")
    candidates = candidates.selectExpr(
        "*", f"{min_distance} AS _near", f"{max_distance} AS _far"
    )
    candidates = candidates.filter(
        "_near <= _reach" if spec.totals else "_near <= least(_reach, _bound)"
    )
    should_expand = expr("_far > _reach" if spec.totals else "false")
    if spec.rings_m:
        chords = {
            radius_m: expr(_chord_length_sql(f"{radius_m}D", search))
            for radius_m in sorted(spec.rings_m)
        }
        inner_band, outer_band = (
            coalesce(
                *(
                    when(col(distance_column) <= chord, radius_m)
                    for radius_m, chord in chords.items()
                )
            )
            for distance_column in ("_near", "_far")
        )
        candidates = candidates.withColumn("ring_m", outer_band)
        should_expand = should_expand | ~inner_band.eqNullSafe(outer_band)
    if spec.nearest:
        exclusion_keys = spec.unlike[:1] if spec.unlike else ()
        is_eligible = expr(
            f"_min != {exclusion_keys[0]} OR _max != {exclusion_keys[0]}"
            if exclusion_keys
            else "true"
        )
        bound_sql = (
            max_chord_distance("_centre", point_box(*NEAR_POSITION_COLUMNS))
            if spec.any_point_bounds
            else "_far"
        )
        knn_bound = when(
            is_eligible & (col("_points") >= spec.nearest), expr(bound_sql)
        )
        centre_window = Window.partitionBy(
            *POSITION_COLUMNS,
            *search.on,
            *exclusion_keys,
            *(["_kind"] if spec.of_each_kind else []),
        )
        candidates = candidates.withColumn(
            "_bound", least("_bound", F.min(knn_bound).over(centre_window))
        )
        should_expand |= is_eligible & expr("_near <= _bound")
    candidates = candidates.withColumn("_opens", should_expand)
    return candidates if spec.totals else candidates.filter("_opens")


def _chord_length_sql(metres: str, search: SpatialSearch) -> str:
    return angle_to_chord(f"{metres} / {search.earth_m}D")
