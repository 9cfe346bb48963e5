"""Way geometries reconstructed from node references."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    expr,
    greatest,
    hypot,
    lead,
    least,
    lit,
    posexplode,
    radians,
    try_divide,
    when,
)

from kerbside.functions.geo import EARTH_RADIUS_M, within
from kerbside.operators.grid import DEGREES_PER_METRE
from kerbside.operators.spatial import POSITION_COLUMNS, box_join, distinct_positions
from kerbside.settings import WORLD_BOUNDS

# Long segments are subdivided so that they do not join to every point in their bounding box.
# The piece count grows with the square root of the length, trading row count against false positives.
_SINGLE_PIECE_DEGREES = 0.005


def resolve_way_vertices(ways: DataFrame, extract: DataFrame) -> DataFrame:
    """Return one row per ``way_id`` and ``nodes`` entry that has a valid position in the extract.

    ``from_lat`` and ``from_lon`` hold the vertex position. ``to_lat`` and ``to_lon`` hold that of the
    next entry, or null if there is no next entry or it has no position.
    """
    nodes = (
        extract.filter((col("type") == "node") & within(WORLD_BOUNDS))
        .select("id", *POSITION_COLUMNS)
        .distinct()
    )
    node_refs = ways.select("way_id", posexplode("nodes").alias("entry", "id"))
    # A way's node references come from one input row, which bounds the window partition size.
    way_window = Window.partitionBy("way_id").orderBy("entry")
    is_consecutive = lead("entry").over(way_window) == col("entry") + 1
    return node_refs.join(nodes, "id").select(
        "way_id",
        *(col(axis).alias(f"from_{axis}") for axis in POSITION_COLUMNS),
        *(
            when(is_consecutive, lead(axis).over(way_window)).alias(f"to_{axis}")
            for axis in POSITION_COLUMNS
        ),
    )


def find_outlines_within_radius(
    points: DataFrame, vertices: DataFrame, radius_m: float
) -> DataFrame:
    """Match each distinct position to every ``way_id`` whose outline distance ``outline_m`` is within ``radius_m``.

    Distances use a planar projection centred on the position. Consecutive vertices 180 degrees or
    more apart in longitude are treated as separate points rather than a segment.
    """
    is_segment = F.abs(col("to_lon") - col("from_lon")) < 180
    segments = vertices.withColumns(
        {
            f"to_{axis}": when(is_segment, col(f"to_{axis}")).otherwise(
                col(f"from_{axis}")
            )
            for axis in POSITION_COLUMNS
        }
    )
    return (
        box_join(
            _build_search_boxes(segments, radius_m),
            distinct_positions(points),
            cell_m=8 * radius_m,
            cells_per_side=3,
        )
        .withColumn("outline_m", _distance_to_segment())
        .filter(col("outline_m") <= radius_m)
        .groupBy(*POSITION_COLUMNS, "way_id")
        .agg(F.min("outline_m").alias("outline_m"))
    )


def _build_search_boxes(segments: DataFrame, radius_m: float) -> DataFrame:
    """Build bounding boxes that together cover a ``radius_m`` buffer around each segment."""
    span = "greatest(abs(to_lat - from_lat), abs(to_lon - from_lon))"
    pieces = segments.selectExpr(
        "*", f"1 + floor(sqrt({span} / {_SINGLE_PIECE_DEGREES}D)) AS pieces"
    )
    pieces = pieces.selectExpr("*", "explode(sequence(0, pieces - 1)) AS piece")

    lat_buffer = f"{1.001 * radius_m * DEGREES_PER_METRE}D"
    max_abs_lat = f"least(greatest(abs(from_lat), abs(to_lat)) + {lat_buffer}, 90)"
    bound_exprs = []
    for axis, buffer in (
        ("lat", lat_buffer),
        ("lon", f"{lat_buffer} / cos(radians({max_abs_lat}))"),
    ):
        step = f"(to_{axis} - from_{axis}) / pieces"
        midpoint = f"from_{axis} + {step} * (piece + 0.5D)"
        half_extent = f"(abs({step}) / 2 + {buffer})"
        bound_exprs += [
            f"{midpoint} - {half_extent} AS min_{axis}",
            f"{midpoint} + {half_extent} AS max_{axis}",
        ]
    return pieces.selectExpr(*segments.columns, *bound_exprs)


def _distance_to_segment() -> Column:
    lon_scale = cos(radians("lat"))
    x = expr("from_lon - lon") * lon_scale
    y = expr("from_lat - lat")
    dx = expr("to_lon - from_lon") * lon_scale
    dy = expr("to_lat - from_lat")
    projection_fraction = least(
        greatest(try_divide(-x * dx - y * dy, dx * dx + dy * dy), lit(0)), lit(1)
    )
    return (
        radians(hypot(x + projection_fraction * dx, y + projection_fraction * dy))
        * EARTH_RADIUS_M
    )
