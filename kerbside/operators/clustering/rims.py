"""Link tile boundary points when there are too many for a single task.

First, candidate edges are generated. The points are split into small blocks, and only neighbouring
blocks are compared. This gives a sparse graph with about as many edges as points.

The graph is then contracted in passes. Its edges are partitioned into tiles, and each tile resolves
the points whose edges are all local to it. It forwards a forest over the points that it shares with
other tiles, preserving the weight at which any two of them become connected.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, shiftright, struct

from kerbside.functions.chords import (
    enclosing_box,
    max_chord_distance,
    min_chord_distance,
    point_box,
)
from kerbside.kernels.linkage import LINKED_POINT_SCHEMA, Forest, Linkage
from kerbside.operators.ordered import SlicedWindow
from kerbside.operators.skew import repartition_across_cores, skew_safe_join
from kerbside.operators.spatial import POSITION_COLUMNS
from kerbside.operators.tiles import map_tiles, compute_tile_count, get_rows_per_tile
from kerbside.sources.scratch import as_table, checkpoint, materialise_with_size

_POINTS_PER_BLOCK = 512
_BITS_PER_LEVEL = 4


def link_boundary_points(
    boundary_points: DataFrame, num_points: int
) -> list[DataFrame]:
    """Link ``num_points`` boundary points and return each pass's ``LINKED_POINT_SCHEMA`` rows, in pass order.

    Each input point has its position, its ``core`` distance and the ``parent`` edge found within its own tile.
    """
    known_edges = boundary_points.filter("parent >= 0").selectExpr(
        "spot AS a", "parent AS b", "weight"
    )
    edges = materialise_with_size(
        _find_candidate_edges(boundary_points, num_points).union(known_edges)
    )
    passes = []
    while edges.rows:
        passes.append(_contract_edges(edges.frame, compute_tile_count(edges)))
        unresolved = passes[-1].filter("size(path) = 0 AND parent >= 0")
        edges = materialise_with_size(
            unresolved.selectExpr("spot AS a", "parent AS b", "weight")
        )
    return passes


def _find_candidate_edges(boundary_points: DataFrame, num_points: int) -> DataFrame:
    """Return each block's spanning tree edges, plus candidate spanning tree edges between neighbouring blocks."""

    def find_pair_edges(pair: pa.Table) -> pa.Table:
        point_ids = pair["spot"].to_numpy()
        block_ids = pair["block"].to_numpy()
        left_indices = np.flatnonzero(block_ids == block_ids.min())
        right_indices = np.flatnonzero(block_ids > block_ids.min())
        linkage = Linkage.of(pair)
        a, b, weights = (
            linkage.crossing_links(left_indices, right_indices)
            if len(right_indices)
            else linkage.spanning_links(left_indices)
        )
        return pa.table({"a": point_ids[a], "b": point_ids[b], "weight": weights})

    block_size = max(
        1, min(_POINTS_PER_BLOCK, get_rows_per_tile(boundary_points.sparkSession) // 2)
    )
    numbered = SlicedWindow([], ["spot"]).row_number(
        boundary_points.select("spot", *POSITION_COLUMNS, "curve", "core"), "number"
    )
    block_points = checkpoint(
        numbered.withColumn("block", expr(f"(number - 1) DIV {block_size}")).drop(
            "number"
        )
    )
    pairs = _find_neighbouring_blocks(
        block_points, last_block=(num_points - 1) // block_size
    ).filter("one <= other")
    pair_blocks = pairs.selectExpr(
        "*", "explode(array_distinct(array(one, other))) AS block"
    )
    pair_points = repartition_across_cores(
        skew_safe_join(block_points, pair_blocks, ["block"], "inner"), "one", "other"
    )
    return pair_points.groupBy("one", "other").applyInArrow(
        find_pair_edges, "a bigint, b bigint, weight double"
    )


def _find_neighbouring_blocks(block_points: DataFrame, last_block: int) -> DataFrame:
    """Return the block pairs (``one``, ``other``) that are not pruned by a known witness point.

    A witness is closer to all points of both blocks than the blocks are to each other, and its core distance
    adds no weight, so a path through it is never worse than a direct edge. Block groups are refined top-down,
    each compared only with the children of its parent's neighbours, which also supply the witnesses.
    """
    summary_aggs = [
        f"{enclosing_box('box')} AS box",
        "min_by(stone, core) AS stone",
        "min(core) AS core",
    ]
    points = block_points.selectExpr(
        "block",
        "core",
        *(f"{point_box(*POSITION_COLUMNS)} AS {name}" for name in ("box", "stone")),
    )
    blocks = checkpoint(points.groupBy("block").agg(*map(expr, summary_aggs)))
    is_witness = (
        f"a.id = seen_from AND core <= greatest(gap, a.core, b.core) "
        f"AND {max_chord_distance('a.box', 'stone')} < gap AND {max_chord_distance('b.box', 'stone')} < gap"
    )
    pairs = block_points.sparkSession.range(1).selectExpr("id AS one", "id AS other")
    for bits in reversed(range(0, last_block.bit_length(), _BITS_PER_LEVEL)):
        groups = blocks.groupBy(shiftright("block", bits).alias("id")).agg(
            *map(expr, summary_aggs)
        )
        children = groups.select(shiftright("id", _BITS_PER_LEVEL), struct("*"))
        candidate_pairs = pairs.join(children.toDF("one", "a"), "one").join(
            children.toDF("other", "b"), "other"
        )
        candidate_pairs = as_table(
            candidate_pairs.selectExpr(
                "a", "b", f"{min_chord_distance('a.box', 'b.box')} AS gap"
            )
        )
        witnesses = candidate_pairs.selectExpr("a.id AS seen_from", "b.stone", "b.core")
        pairs = candidate_pairs.join(witnesses, expr(is_witness), "anti").selectExpr(
            "a.id AS one", "b.id AS other"
        )
    return pairs


def _contract_edges(links: DataFrame, num_tiles: int) -> DataFrame:
    """Run one contraction pass. A point shared between tiles gets one row per tile, each with an empty path."""

    def contract_tile(tile: pa.Table) -> Iterator[pa.Table]:
        def concat_columns(*names: str) -> np.ndarray:
            return np.concatenate([tile[name].to_numpy() for name in names])

        point_ids, first_indices, endpoints, local_degrees = np.unique(
            concat_columns("a", "b"), True, True, True
        )
        forest = Forest(np.full(len(point_ids), -1), np.full(len(point_ids), np.inf))
        forest.exposed = (
            local_degrees < concat_columns("a_links", "b_links")[first_indices]
        )
        forest.join(
            np.arange(len(point_ids)),
            *np.split(endpoints, 2),
            tile["weight"].to_numpy(),
        )
        yield pa.table(forest.columns(point_ids))

    degrees = materialise_with_size(
        links.selectExpr("explode(array(a, b))").groupBy("col").count()
    ).join_side
    edges_with_degrees = links.join(degrees.toDF("a", "a_links"), "a").join(
        degrees.toDF("b", "b_links"), "b"
    )
    # Partition each edge by its earlier endpoint in Z-order, unless that endpoint has a much higher degree.
    # This spreads a hub's edges across tiles and ensures that some point has all of its edges in one tile.
    partition_key = expr(
        "least(array(floor(log(8, a_links)), a), array(floor(log(8, b_links)), b))[1]"
    )
    return as_table(
        map_tiles(
            edges_with_degrees.repartitionByRange(num_tiles, partition_key),
            contract_tile,
            LINKED_POINT_SCHEMA,
        )
    )
