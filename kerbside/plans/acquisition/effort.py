"""Request planning for a rate-limited map service: retries, redundant lookups and time estimates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    isnull,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from kerbside.operators.areas import scope, valid_boxes, valid_circles
from kerbside.operators.grid import DEGREES_PER_METRE
from kerbside.operators.responses import validate_responses
from kerbside.operators.spatial import BOX_COLUMNS, box_join
from kerbside.operators.unions import sum_counts_by_key
from kerbside.plans.inputs import Inputs


def retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the planned areas that have no valid response yet, with a recommended action for each.

    The ``advice`` is ``split`` for a box that has timed out, ``wait`` if the last attempt was
    throttled, and otherwise ``ask``.
    """
    inputs = Inputs(spark, data_dir)
    attempts = (
        validate_responses(inputs.table("area_responses"))
        .select("area_id", "response_id", "problem")
        .distinct()
        .groupBy("area_id")
        .agg(
            expr("count(*) AS attempts"),
            expr("bool_or(problem IS NULL) AS is_done"),
            expr("bool_or(problem = 'status_504') AS has_timed_out"),
            expr("max_by(problem, response_id) AS last_problem"),
        )
    )
    retry_action = (
        when(col("has_timed_out") & (scope() == "cluster"), "split")
        .when(col("last_problem") == "status_429", "wait")
        .otherwise("ask")
    )
    pending_areas = (
        inputs.table("fetch_areas")
        .join(attempts, "area_id", "left")
        .filter("is_done IS NOT TRUE")
    )
    return pending_areas.select(
        "area_id", "attempts", "last_problem", retry_action.alias("advice")
    ).fillna(0)


def redundant_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find areas that need no lookup because a box retained in the plan fully contains them.

    Circles are compared by their bounding box. Among identical boxes, the lowest ``area_id`` is retained.
    """
    areas = Inputs(spark, data_dir).table("fetch_areas")
    lat_delta = f"(radius_m * {DEGREES_PER_METRE}D)"
    lon_delta = f"{lat_delta} / cos(radians(least(abs(lat) + {lat_delta}, 90)))"
    bounding_boxes = valid_boxes(areas).union(
        valid_circles(areas).selectExpr(
            "area_id",
            f"lat - {lat_delta}",
            f"lon - {lon_delta}",
            f"lat + {lat_delta}",
            f"lon + {lon_delta}",
        )
    )
    # Join on each box's point nearest the origin: it is a valid coordinate, and any enclosing box contains it.
    anchor_points = bounding_boxes.select(
        struct("area_id", *BOX_COLUMNS).alias("own"),
        *(
            expr(f"least(greatest(0, min_{axis}), max_{axis}) AS {axis}")
            for axis in ("lat", "lon")
        ),
    ).filter("abs(lat) <= 90 AND abs(lon) <= 180")
    distinct_boxes = (
        valid_boxes(areas).groupBy(*BOX_COLUMNS).agg(F.min("area_id").alias("area_id"))
    )
    outermost_first = expr("struct(min_lat, min_lon, -max_lat, -max_lon, area_id)")
    return (
        box_join(distinct_boxes, anchor_points)
        .filter("min_lat <= own.min_lat AND min_lon <= own.min_lon")
        .filter("max_lat >= own.max_lat AND max_lon >= own.max_lon")
        .filter("area_id != own.area_id")
        .groupBy(col("own.area_id").alias("covered"))
        .agg(min_by("area_id", outermost_first).alias("covered_by"))
        .withColumnRenamed("covered", "area_id")
    )


def lookup_time_estimate(
    spark: SparkSession, data_dir: str, requests_per_second: float = 1.0
) -> DataFrame:
    """Return a single row comparing the estimated duration of the planned lookups with one lookup per site.

    The time per lookup is a scope's total request time divided by its number of valid responses, which
    accounts for retries. Each request takes at least the minimum interval imposed by the rate limit.
    """
    inputs = Inputs(spark, data_dir)
    requests = validate_responses(inputs.table("area_responses")).select(
        "response_id",
        scope(),
        greatest(col("duration_ms") / 1000, lit(1 / requests_per_second)).alias(
            "seconds"
        ),
        isnull("problem").cast("int").alias("answers"),
    )
    planned = inputs.table("fetch_areas").select(scope(), lit(1).alias("planned"))
    per_site = inputs.sites().selectExpr("'site' AS scope", "1 AS per_site")
    scope_totals = sum_counts_by_key(
        [requests.distinct(), planned, per_site],
        ["scope"],
        ["seconds", "answers", "planned", "per_site"],
    )

    def build_minutes_sql(count_column: str) -> str:
        has_estimate = f"bool_and({count_column} = 0 OR answers > 0)"
        return f"if({has_estimate}, sum({count_column} * try_divide(seconds, answers)) / 60, NULL) AS {count_column}_minutes"

    return scope_totals.selectExpr(
        "ifnull(sum(planned), 0) AS planned_lookups",
        build_minutes_sql("planned"),
        "ifnull(sum(per_site), 0) AS per_site_lookups",
        build_minutes_sql("per_site"),
    ).withColumn("speed_up", try_divide("per_site_minutes", "planned_minutes"))
