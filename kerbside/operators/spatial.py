"""Spatial joins implemented as equi-joins on grid cells, followed by an exact spatial filter.

One side is assigned to exactly one cell and the other is exploded to every cell it could match in,
so no pair is missed or duplicated. Positions are the columns ``lat`` and ``lon``; they must be
valid coordinates or null, and rows with a null coordinate never match.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least, struct

from kerbside.functions.geo import EARTH_RADIUS_M, haversine_m
from kerbside.operators import grid
from kerbside.operators.grid import (
    CELL_COLUMN,
    DEGREES_PER_METRE,
    LEVEL_COLUMN,
    MULTILEVEL_GRID,
)
from kerbside.operators.skew import (
    repartition_across_cores,
    skew_safe_join,
    salted_join,
)
from kerbside.sources.scratch import SizedFrame, checkpoint, materialise_with_size

POSITION_COLUMNS = ["lat", "lon"]
NEAR_POSITION_COLUMNS = ["near_lat", "near_lon"]
BOX_COLUMNS = ["min_lat", "min_lon", "max_lat", "max_lon"]
NEAR_POSITION_RENAMES = dict(zip(POSITION_COLUMNS, NEAR_POSITION_COLUMNS))

# Added to the radius when computing a circle's covering cells, to absorb floating-point error.
_TOLERANCE_M = 0.001

_MIN_BOX_CELL_M = 1024


def drop_null_positions(rows: DataFrame) -> DataFrame:
    """Drop rows with a null ``lat`` or ``lon``."""
    return rows.filter("lat IS NOT NULL AND lon IS NOT NULL")


def distinct_positions(rows: DataFrame) -> DataFrame:
    """Return the distinct positions. Processing each once avoids skew when many rows share a position."""
    return rows.select(*POSITION_COLUMNS).distinct()


def count_per_position(rows: DataFrame, name: str, *keys: str) -> DataFrame:
    """Count rows by position and ``keys``, returning the count in column ``name``."""
    return rows.groupBy(*POSITION_COLUMNS, *keys).agg(count("*").alias(name))


@dataclass(frozen=True)
class SpatialSearch:
    """Circles and points indexed by grid cell for a spatial join.

    ``visits`` has one row per circle and covering cell. ``radius`` is a SQL expression over those rows.
    """

    visits: DataFrame
    points: SizedFrame
    on: Sequence[str]
    radius: str
    earth_m: float = EARTH_RADIUS_M

    @property
    def keys(self) -> list[str]:
        """The join key columns."""
        return [CELL_COLUMN, *self.on]

    def pairs(self) -> DataFrame:
        """Join each circle to the points it contains."""
        return self.in_range(salted_join(self.visits, self.points, self.keys))

    def in_range(self, candidate_pairs: DataFrame) -> DataFrame:
        """Filter to pairs within the radius. A bounding-box prefilter skips the haversine for most non-matches."""
        return (
            candidate_pairs.filter("abs(near_lat - lat) <= _lat_reach")
            .filter("180 - abs(abs(near_lon - lon) - 180) <= _lon_reach")
            .withColumn(
                "distance_m",
                haversine_m(*POSITION_COLUMNS, *NEAR_POSITION_COLUMNS, self.earth_m),
            )
            .filter(f"distance_m <= {self.radius}")
            .drop(CELL_COLUMN, "_lat_reach", "_lon_reach")
        )


def prepare_radius_search(
    centres: DataFrame,
    points: DataFrame,
    radius_m: float,
    on: Sequence[str] = (),
    earth_radius_m: float = EARTH_RADIUS_M,
    is_wide: bool = False,
) -> SpatialSearch:
    """Build the ``SpatialSearch`` used by ``radius_join``."""
    if not radius_m >= 0:
        raise ValueError(f"radius_m must be 0 or more, not {radius_m!r}")
    cell_grid = grid.fixed_grid(2 * radius_m)
    radius = f"{radius_m}D"
    points = materialise_with_size(
        cell_grid.locate(drop_null_positions(points)).withColumnsRenamed(
            NEAR_POSITION_RENAMES
        )
    )
    centres = (
        _repartition_centres(drop_null_positions(centres), points)
        if is_wide
        else drop_null_positions(centres)
    )
    return SpatialSearch(
        _cover_circles(centres, cell_grid, radius, earth_radius_m),
        points,
        on,
        radius,
        earth_radius_m,
    )


def prepare_circle_search(
    circles: DataFrame, points: DataFrame, on: Sequence[str] = (), is_wide: bool = False
) -> SpatialSearch:
    """Build the ``SpatialSearch`` used by ``circle_join``."""
    circles, levels = grid.assign_levels(
        drop_null_positions(circles).filter("radius_m >= 0"), "radius_m"
    )
    points = MULTILEVEL_GRID.locate(
        grid.explode_levels(drop_null_positions(points), levels)
    ).drop(LEVEL_COLUMN)
    points = materialise_with_size(points.withColumnsRenamed(NEAR_POSITION_RENAMES))
    circles = _repartition_centres(circles, points) if is_wide else circles
    return SpatialSearch(
        _cover_circles(circles, MULTILEVEL_GRID, "radius_m", EARTH_RADIUS_M).drop(
            LEVEL_COLUMN
        ),
        points,
        on,
        "radius_m",
    )


def radius_join(
    centres: DataFrame,
    points: DataFrame,
    radius_m: float,
    on: Sequence[str] = (),
    earth_radius_m: float = EARTH_RADIUS_M,
    is_wide: bool = False,
) -> DataFrame:
    """Join each centre to the points within ``radius_m`` that also match on the ``on`` columns.

    Returns the columns of both sides, the point's position as ``near_lat`` and ``near_lon``,
    and ``distance_m``. Set ``is_wide`` when the centres are grouped by position and the join has high fan-out.
    """
    return prepare_radius_search(
        centres, points, radius_m, on, earth_radius_m, is_wide
    ).pairs()


def circle_join(
    circles: DataFrame, points: DataFrame, on: Sequence[str] = ()
) -> DataFrame:
    """Like ``radius_join``, but each circle has its own ``radius_m``, from zero to the whole globe."""
    return prepare_circle_search(circles, points, on).pairs()


def box_join(
    boxes: DataFrame,
    points: DataFrame,
    cell_m: float = _MIN_BOX_CELL_M,
    cells_per_side: int = 16,
) -> DataFrame:
    """Join each bounding box to the points it contains, including those on its boundary.

    Boxes must have finite, ordered ``BOX_COLUMNS`` and must not cross the antimeridian. ``cell_m`` is the
    minimum cell size, ideally about the size of a typical box. A larger box spans up to ``cells_per_side``
    cells per side, which distributes it across tasks; use a lower value if many boxes are large.
    """
    boxes, levels = _assign_box_levels(boxes, cells_per_side, cell_m)
    candidate_pairs = salted_join(
        _cover_boxes(boxes).drop(LEVEL_COLUMN),
        MULTILEVEL_GRID.locate(
            grid.explode_levels(drop_null_positions(points), levels)
        ).drop(LEVEL_COLUMN),
        [CELL_COLUMN],
        is_wide=True,
    )
    is_inside = "lat BETWEEN min_lat AND max_lat AND lon BETWEEN min_lon AND max_lon"
    return candidate_pairs.filter(is_inside).drop(CELL_COLUMN)


def count_in_boxes(boxes: DataFrame, points: DataFrame, name: str) -> DataFrame:
    """Add each box's point count as column ``name``. Duplicate boxes are searched only once."""
    boxes = checkpoint(boxes)
    matches = box_join(
        boxes.select(*BOX_COLUMNS).distinct(), count_per_position(points, name)
    )
    return skew_safe_join(
        boxes, matches.groupBy(*BOX_COLUMNS).agg(F.sum(name).alias(name)), BOX_COLUMNS
    ).fillna(0, name)


def find_overlapping_boxes(boxes: DataFrame, key: str) -> DataFrame:
    """Find each pair of overlapping or touching boxes exactly once.

    Returns the pair as structs ``box`` and ``other``, and their intersection in ``BOX_COLUMNS``.
    Each box is matched on its own grid level and all coarser ones. To avoid duplicates, a pair is
    kept only in the cell that contains the south-west corner of its intersection.
    """
    boxes, levels = _assign_box_levels(
        boxes.select(key, *BOX_COLUMNS), 4, _MIN_BOX_CELL_M
    )
    box_struct = struct(key, *BOX_COLUMNS)
    probe_boxes = grid.explode_levels(
        boxes.withColumnRenamed(LEVEL_COLUMN, "_own"), levels
    )
    probe_boxes = _cover_boxes(probe_boxes.filter(f"{LEVEL_COLUMN} >= _own"))
    candidate_pairs = salted_join(
        probe_boxes.select(CELL_COLUMN, LEVEL_COLUMN, "_own", box_struct.alias("box")),
        _cover_boxes(boxes).select(CELL_COLUMN, box_struct.alias("other")),
        [CELL_COLUMN],
    )
    corner_cell = MULTILEVEL_GRID.cell_at(
        _clamp_sql("min_lat", 90), _clamp_sql("min_lon", 180)
    )
    return (
        candidate_pairs.filter(f"{LEVEL_COLUMN} > _own OR box.{key} < other.{key}")
        .withColumns(
            {
                bound: greatest(f"box.{bound}", f"other.{bound}")
                for bound in BOX_COLUMNS[:2]
            }
        )
        .withColumns(
            {
                bound: least(f"box.{bound}", f"other.{bound}")
                for bound in BOX_COLUMNS[2:]
            }
        )
        .filter(
            f"min_lat <= max_lat AND min_lon <= max_lon AND {CELL_COLUMN} = {corner_cell}"
        )
        .select("box", "other", *BOX_COLUMNS)
    )


def prefilter_by_radius(
    rows: DataFrame, centres: DataFrame, radius_m: float
) -> DataFrame:
    """Return a superset of the rows within ``radius_m`` of a centre, using a cheap semi-join on grid cells.

    With few centres, as in an incremental update, ``rows`` is filtered without a shuffle.
    """
    cell_grid = grid.fixed_grid(radius_m)
    nearby_cells = (
        explode_nearby_cells(centres, cell_grid, radius_m)
        .select(CELL_COLUMN)
        .distinct()
    )
    return skew_safe_join(
        cell_grid.locate(drop_null_positions(rows)), nearby_cells, [CELL_COLUMN], "semi"
    ).drop(CELL_COLUMN)


def explode_nearby_cells(
    centres: DataFrame, cell_grid: grid.Grid, radius_m: float
) -> DataFrame:
    """Explode each centre into one row per cell that could contain a point within ``radius_m`` of it."""
    covering_cells = _cover_circles(
        drop_null_positions(centres), cell_grid, f"{radius_m}D", EARTH_RADIUS_M
    )
    return covering_cells.drop("_lat_reach", "_lon_reach")


def _repartition_centres(centres: DataFrame, points: SizedFrame) -> DataFrame:
    """Repartition centres across all cores before a broadcast join; a later groupBy on position needs no shuffle."""
    # Reverse the keys, otherwise Spark would reuse the previous stage's few partitions.
    return (
        repartition_across_cores(centres, *reversed(POSITION_COLUMNS))
        if points.fits_broadcast
        else centres
    )


def _cover_circles(
    circles: DataFrame, cell_grid: grid.Grid, radius: str, earth_radius_m: float
) -> DataFrame:
    """Explode each circle into its covering cells and add its half-extent in degrees along each axis."""
    max_lon_delta = (
        "degrees(asin(least(1, sin(radians(_lat_reach)) / cos(radians(lat)))))"
    )
    with_extents = circles.selectExpr(
        "*", f"degrees(({radius} + {_TOLERANCE_M}D) / {earth_radius_m}D) AS _lat_reach"
    ).selectExpr(
        "*", f"if(abs(lat) + _lat_reach < 90, {max_lon_delta}, 180) AS _lon_reach"
    )
    return cell_grid.cover(
        with_extents,
        "lat - _lat_reach",
        "lat + _lat_reach",
        "lon - _lon_reach",
        "lon + _lon_reach",
    )


def _clamp_sql(degrees: str, limit: int) -> str:
    return f"greatest(least({degrees}, {limit}), -{limit})"


def _assign_box_levels(
    boxes: DataFrame, cells_per_side: int, min_cell_m: float
) -> tuple[DataFrame, list[int]]:
    side_m = f"least(greatest(max_lat - min_lat, max_lon - min_lon), 360) / {DEGREES_PER_METRE}D"
    return grid.assign_levels(
        boxes, f"greatest({side_m} / {cells_per_side}, {min_cell_m})"
    )


def _cover_boxes(boxes: DataFrame) -> DataFrame:
    south = _clamp_sql("min_lat", 90)
    north = _clamp_sql("max_lat", 90)
    return MULTILEVEL_GRID.cover(
        boxes, south, north, _clamp_sql("min_lon", 180), _clamp_sql("max_lon", 180)
    )
