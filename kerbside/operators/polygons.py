"""Point-in-polygon tests implemented as a join between points and polygon edges."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, floor

from kerbside.operators.skew import salted_join
from kerbside.operators.spatial import POSITION_COLUMNS, distinct_positions

_STRIPS_PER_DEGREE = 64


def find_containing_rings(points: DataFrame, rings: DataFrame, key: str) -> DataFrame:
    """Pair each distinct position with the ``key`` of every ring that contains it, boundary included.

    ``border`` is a ring's array of ``lat``, ``lon`` vertices, connected by straight lines in those
    coordinates. Uses ray casting: a point is inside if a ray due east crosses an odd number of
    edges. The ray can only intersect edges in the point's own latitude strip.
    """
    next_vertices = "concat(slice(border, 2, size(border)), slice(border, 1, 1))"
    # Order endpoints south to north so that rings sharing an edge agree on which side a point lies.
    endpoints_expr = "(a, b) -> struct(least(a, b) AS south, greatest(a, b) AS north)"
    strip_range = f"floor(south.lat * {_STRIPS_PER_DEGREE}), floor(north.lat * {_STRIPS_PER_DEGREE})"
    edges = rings.selectExpr(
        key,
        "array_min(border.lon) AS west",
        f"inline(zip_with(border, {next_vertices}, {endpoints_expr}))",
    ).selectExpr("*", f"explode(sequence({strip_range})) AS strip")

    points_with_strip = distinct_positions(points).withColumn(
        "strip", floor(col("lat") * _STRIPS_PER_DEGREE)
    )
    cross_product = "(north.lon - south.lon) * (lat - south.lat) - (north.lat - south.lat) * (lon - south.lon)"
    return (
        salted_join(points_with_strip, edges, ["strip"])
        .filter("lat BETWEEN south.lat AND north.lat")
        .filter("lon BETWEEN west AND greatest(south.lon, north.lon)")
        .withColumn("side", expr(cross_product))
        .groupBy(*POSITION_COLUMNS, key)
        .agg(
            expr("count_if(side > 0 AND lat < north.lat) AS crossings"),
            expr(
                "bool_or(side = 0 AND lon >= least(south.lon, north.lon)) AS is_on_edge"
            ),
        )
        .filter("is_on_edge OR crossings % 2 = 1")
        .select(*POSITION_COLUMNS, key)
    )
