"""Plan search areas from clustered sites and query them against a map extract.

An area is a bounding box named ``cluster_<n>`` or a circle named ``site_<site id>``.
"""

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    cos,
    count,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    radians,
    regexp_extract_all,
    split,
    struct,
    substring_index,
    when,
)

from kerbside.functions import tags
from kerbside.functions.geo import within
from kerbside.operators.grid import DEGREES_PER_METRE
from kerbside.operators.pois import ELEMENT_COLUMNS, ELEMENT_KEY, classify_elements
from kerbside.operators.skew import skew_safe_join
from kerbside.operators.spatial import (
    BOX_COLUMNS,
    POSITION_COLUMNS,
    box_join,
    circle_join,
    count_per_position,
)
from kerbside.operators.unions import union_all
from kerbside.session import run_concurrently
from kerbside.settings import (
    BOX_MARGIN_DEGREES,
    WORLD_BOUNDS,
    NOISE_CLUSTER_ID,
    SEARCH_RADIUS_M,
)
from kerbside.sources.scratch import as_table, checkpoint, materialise_with_size

_LEVELS_PER_PASS = 4


def scope() -> Column:
    """Return the part of ``area_id`` before its first underscore."""
    return substring_index("area_id", "_", 1).alias("scope")


def scope_id() -> Column:
    """Return the part of ``area_id`` after its first underscore; site ids may contain more underscores."""
    return get(split("area_id", "_", 2), 1).alias("scope_id")


def valid_boxes(areas: DataFrame) -> DataFrame:
    """Return the boxes with finite bounds and min <= max on both axes."""
    is_finite = " AND ".join(
        f"abs({bound}) < double('Infinity')" for bound in BOX_COLUMNS
    )
    is_ordered = "min_lat <= max_lat AND min_lon <= max_lon"
    return areas.filter(
        f"startswith(area_id, 'cluster_') AND {is_finite} AND {is_ordered}"
    ).select("area_id", *BOX_COLUMNS)


def valid_circles(areas: DataFrame) -> DataFrame:
    """Return the circles with a centre within world bounds and a non-negative radius."""
    circles = areas.filter("startswith(area_id, 'site_') AND radius_m >= 0")
    return circles.filter(within(WORLD_BOUNDS)).select(
        "area_id", *POSITION_COLUMNS, "radius_m"
    )


def padded_bounding_box(
    margin: float = BOX_MARGIN_DEGREES, radius_m: float = SEARCH_RADIUS_M
) -> list[Column]:
    """Return aggregate expressions for the bounding box (``BOX_COLUMNS``) of a group of sites.

    The box is padded by ``margin`` degrees or ``radius_m`` metres, whichever is larger.
    """
    radius_deg = radius_m * DEGREES_PER_METRE
    lat_margin = max(margin, radius_deg)
    min_cos_lat = cos(radians(least(F.max(F.abs("lat")) + radius_deg, lit(90))))
    lon_margin = greatest(lit(margin), least(radius_deg / min_cos_lat, lit(360)))
    return [
        (F.min("lat") - lat_margin).alias("min_lat"),
        (F.min("lon") - lon_margin).alias("min_lon"),
        (F.max("lat") + lat_margin).alias("max_lat"),
        (F.max("lon") + lon_margin).alias("max_lon"),
    ]


def plan_areas(labelled_sites: DataFrame, radius_m: int = SEARCH_RADIUS_M) -> DataFrame:
    """Build one box per cluster and one circle per noise site from sites labelled with ``cluster_id``."""
    is_noise = col("cluster_id") == NOISE_CLUSTER_ID
    boxes = (
        labelled_sites.filter(~is_noise)
        .groupBy(concat(lit("cluster_"), "cluster_id").alias("area_id"))
        .agg(count("*").alias("sites"), *padded_bounding_box(radius_m=radius_m))
    )
    circles = labelled_sites.filter(is_noise).select(
        concat(lit("site_"), "site_id").alias("area_id"),
        lit(1).alias("sites"),
        *POSITION_COLUMNS,
        lit(radius_m).alias("radius_m"),
    )
    areas = boxes.unionByName(circles, allowMissingColumns=True)
    return areas.select(
        "area_id", scope(), "sites", *BOX_COLUMNS, *POSITION_COLUMNS, "radius_m"
    )


def split_areas_to_capacity(
    areas: DataFrame, points: DataFrame, capacity: int
) -> DataFrame:
    """Replace each box with its ``split_boxes`` cells and their ``candidates`` counts, dropping empty boxes.

    A cell is named ``<area_id>_<path>``, but an unsplit box keeps its name. Valid circles pass through.
    """
    cells = split_boxes(valid_boxes(areas), points, capacity)
    named_cells = cells.withColumn(
        "area_id", expr("if(path = 'q', area_id, area_id || '_' || path)")
    ).drop("path")
    split_areas = union_all([named_cells, valid_circles(areas)])
    return split_areas.select(
        "area_id", scope(), *BOX_COLUMNS, *POSITION_COLUMNS, "radius_m", "candidates"
    )


def searchable_elements(extract: DataFrame) -> DataFrame:
    """Return the extract's elements that match the POI search, deduplicated and checkpointed."""
    return checkpoint(
        extract.filter(tags.matches_poi_search())
        .select(*ELEMENT_COLUMNS)
        .dropDuplicates(["id", "type"])
    )


def query_areas(areas: DataFrame, elements: DataFrame) -> DataFrame:
    """Emulate a map service query: pair each ``area_id`` with the full ``searchable_elements`` rows inside it."""
    # Only keys and positions go through the spatial joins; tags and nodes are joined back afterwards.
    points = classify_elements(elements).select(*ELEMENT_KEY, *POSITION_COLUMNS)
    join_jobs = partial(box_join, valid_boxes(areas), points), partial(
        circle_join, valid_circles(areas), points
    )
    matches = union_all(run_concurrently(areas.sparkSession, *join_jobs)).selectExpr(
        "area_id", "type", "poi_id AS id"
    )
    return matches.join(elements, ["type", "id"]).select("area_id", *ELEMENT_COLUMNS)


def split_boxes(
    boxes: DataFrame, points: DataFrame, capacity: int, max_depth: int = 16
) -> DataFrame:
    """Split boxes into quadtree cells until each has at most ``capacity`` points or reaches ``max_depth``.

    Returns the non-empty cells, with their point counts in ``candidates``. ``path`` is ``q``
    followed by one digit per split: 0 south-west, 1 south-east, 2 north-west, 3 north-east.

    A point's quadtree path depends only on its box, so it is computed once and encoded as a few small
    integers. Each pass covers several levels, counting points at the deepest and rolling the counts up
    to the levels above. Only points in cells that are still over capacity enter the next pass.
    """
    indexed_boxes = checkpoint(
        boxes.groupBy("area_id", *BOX_COLUMNS)
        .count()
        .withColumn("box", monotonically_increasing_id())
    )
    box_points = box_join(
        indexed_boxes.drop("area_id"), count_per_position(points, "candidates")
    )
    passes = {
        f"cuts{start_level}": range(
            start_level, min(start_level + _LEVELS_PER_PASS, max_depth)
        )
        for start_level in range(0, max(max_depth, 1), _LEVELS_PER_PASS)
    }
    point_paths = as_table(
        _compute_quadtree_paths(
            box_points.selectExpr(
                "box",
                "candidates * count AS candidates",
                *POSITION_COLUMNS,
                *BOX_COLUMNS,
            ),
            passes,
        )
    )

    remaining_points = point_paths
    cell_keys = ["box"]
    path_expr = "'q'"
    leaf_cells = []
    for path_col, levels in passes.items():
        cell_keys = [*cell_keys, path_col]
        path_expr = f"{path_expr} || lpad(conv({path_col}, 10, 4), {len(levels)}, '0')"
        cell_counts = checkpoint(
            remaining_points.groupBy(cell_keys).agg(
                F.sum("candidates").alias("candidates")
            )
        )
        depths_expr = (
            f"sequence({levels.start + 1 if leaf_cells else 0}, {levels.stop})"
        )
        leaf_cells.append(
            cell_counts.selectExpr(
                "box",
                "candidates",
                f"{path_expr} AS path",
                f"explode({depths_expr}) AS depth",
            )
            .groupBy("box", "depth", expr("left(path, depth + 1) AS path"))
            .agg(F.sum("candidates").alias("candidates"))
            .selectExpr(
                "*",
                "sum(candidates) OVER (PARTITION BY left(path, depth), box) AS in_parent",
            )
            .filter(f"depth = 0 OR in_parent > {capacity}")
            .filter(f"depth = {max_depth} OR candidates <= {capacity}")
        )
        over_capacity = materialise_with_size(
            cell_counts.filter(f"candidates > {capacity}").select(cell_keys)
        )
        if not over_capacity.rows:
            break
        remaining_points = point_paths.join(over_capacity.join_side, cell_keys, "semi")
    cells = skew_safe_join(union_all(leaf_cells), indexed_boxes, ["box"], "inner")
    return cells.select(
        "area_id", "path", inline(array(_path_to_bounds())), "candidates"
    )


def _compute_quadtree_paths(
    box_points: DataFrame, passes: Mapping[str, range]
) -> DataFrame:
    """Compute each point's quadrant within its ``box`` at every level; points on a split line go north or east.

    The quadrants for the levels of each pass are encoded as the digits of one base-4 integer.
    """

    def encode_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coords, low, high = np.split(
                np.array(
                    [
                        batch[name].to_numpy()
                        for name in (*POSITION_COLUMNS, *BOX_COLUMNS)
                    ],
                    float,
                ),
                3,
            )
            paths = {path_col: np.zeros(len(batch), np.int64) for path_col in passes}
            for path_col, levels in passes.items():
                for _ in levels:
                    midpoint = (low + high) / 2
                    in_upper_half = coords >= midpoint
                    low = np.where(in_upper_half, midpoint, low)
                    high = np.where(in_upper_half, high, midpoint)
                    paths[path_col] = (
                        4 * paths[path_col] + 2 * in_upper_half[0] + in_upper_half[1]
                    )
            yield pa.RecordBatch.from_pydict(
                {"box": batch["box"], "candidates": batch["candidates"], **paths}
            )

    return box_points.mapInArrow(
        encode_paths,
        ", ".join(f"{name} bigint" for name in ("box", "candidates", *passes)),
    )


def _path_to_bounds() -> Column:
    """Return the bounds of the cell at ``path`` within the row's box, as a struct of ``BOX_COLUMNS``."""

    def select_quadrant(box: Column, digit: Column) -> Column:
        bounds = {}
        for axis, in_upper_half in zip(
            POSITION_COLUMNS, (digit.isin("2", "3"), digit.isin("1", "3"))
        ):
            low, high = box[f"min_{axis}"], box[f"max_{axis}"]
            bounds[f"min_{axis}"] = when(in_upper_half, (low + high) / 2).otherwise(low)
            bounds[f"max_{axis}"] = when(in_upper_half, high).otherwise(
                (low + high) / 2
            )
        return struct(*(bounds[bound].alias(bound) for bound in BOX_COLUMNS))

    root_box = struct(
        *(col(bound).cast("double").alias(bound) for bound in BOX_COLUMNS)
    )
    return aggregate(
        regexp_extract_all("path", lit("[0-3]"), 0), root_box, select_quadrant
    )
