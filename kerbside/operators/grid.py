"""A global grid index that turns proximity joins into equi-joins on cell ID.

The globe is divided into latitude bands, and each band into enough columns to keep its cells
roughly square. Columns wrap at the antimeridian and reduce to one at the poles, so joins need no
special handling for either. Shapes of very different sizes use different *levels*: a cell
at level ``n`` is ``4 ** n`` metres high.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit

from kerbside.functions.geo import EARTH_RADIUS_M
from kerbside.sources.scratch import checkpoint_with_metrics

CELL_COLUMN = "_cell"
LEVEL_COLUMN = "_level"
DEGREES_PER_METRE = math.degrees(1 / EARTH_RADIUS_M)

_COARSEST_LEVEL = 13


@dataclass(frozen=True)
class Grid:
    """A grid with a given cell height in degrees. Both fields are SQL expressions and may vary by row."""

    height: str
    level: str = "0"

    def locate(self, points: DataFrame) -> DataFrame:
        """Add the ID of the cell containing each row's ``lat`` and ``lon``."""
        return points.selectExpr("*", f"{self.cell_at('lat', 'lon')} AS {CELL_COLUMN}")

    def cover(
        self, shapes: DataFrame, south: str, north: str, west: str, east: str
    ) -> DataFrame:
        """Explode each shape into one row per cell that its bounding box intersects."""
        band_range = f"{self._band(f'greatest({south}, -90)')}, {self._band(f'least({north}, 90)')}"
        first_column = self._column(west, "_columns")
        last_column = self._column(east, "_columns")
        column_range = (
            f"{first_column}, least({last_column}, {first_column} + _columns - 1)"
        )
        return (
            shapes.selectExpr("*", f"explode(sequence({band_range})) AS _band")
            .selectExpr("*", f"{self._columns('_band')} AS _columns")
            .selectExpr("*", f"explode(sequence({column_range})) AS _column")
            .selectExpr(
                "*", f"{self._cell('_band', '_column', '_columns')} AS {CELL_COLUMN}"
            )
            .drop("_band", "_columns", "_column")
        )

    def cell_at(self, lat: str, lon: str) -> str:
        """Return a SQL expression for the cell ID of a position."""
        band = self._band(lat)
        num_columns = self._columns(band)
        return self._cell(band, self._column(lon, num_columns), num_columns)

    def _band(self, lat: str) -> str:
        return f"floor(({lat} + 90) / {self.height})"

    def _columns(self, band: str) -> str:
        centre_lat_rad = f"radians(({band} + 0.5D) * {self.height} - 90)"
        return f"greatest(1, floor(360 * cos({centre_lat_rad}) / {self.height}))"

    def _column(self, lon: str, num_columns: str) -> str:
        return f"floor(({lon} + 180) / 360 * {num_columns})"

    def _cell(self, band: str, column: str, num_columns: str) -> str:
        return f"shiftleft({band}, 32) + shiftleft(pmod({column}, {num_columns}), 4) + {self.level}"


MULTILEVEL_GRID = Grid(
    f"({DEGREES_PER_METRE}D * shiftleft(1L, 2 * {LEVEL_COLUMN}))", LEVEL_COLUMN
)


def fixed_grid(cell_size_m: float) -> Grid:
    """Create a grid with the same cell size for all rows."""
    return Grid(f"{max(cell_size_m, 1) * DEGREES_PER_METRE}D")


def assign_levels(shapes: DataFrame, cell_size_m: str) -> tuple[DataFrame, list[int]]:
    """Assign each shape the finest level whose cell size is at least the SQL expression ``cell_size_m``.

    Returns the checkpointed shapes and the levels in use, out of the fourteen available.
    """
    level_expr = f"int(least(ceil(log(4, greatest({cell_size_m}, 1))), {_COARSEST_LEVEL})) AS {LEVEL_COLUMN}"
    shapes, metrics = checkpoint_with_metrics(
        shapes.selectExpr("*", level_expr),
        f"bit_or(shiftleft(1, {LEVEL_COLUMN})) AS mask",
    )
    return shapes, [
        level
        for level in range(_COARSEST_LEVEL + 1)
        if (metrics["mask"] or 0) >> level & 1
    ]


def explode_levels(df: DataFrame, levels: Sequence[int]) -> DataFrame:
    """Replicate each row once per level."""
    return df.withColumn(LEVEL_COLUMN, explode(lit(list(levels)).cast("array<int>")))
