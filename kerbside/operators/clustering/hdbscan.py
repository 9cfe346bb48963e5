"""Exact HDBSCAN on great-circle distance.

Follows Campello, Moulavi and Sander, "Density-Based Clustering Based on Hierarchical Density
Estimates" (2013), with the epsilon rule of Malzer and Baum, "A Hybrid Approach to Hierarchical
Density-based Cluster Selection" (2020). Edges of equal weight are cut together, so the result
is independent of row order and partitioning.

``lineup`` builds the hierarchy as a cluster ordering; this module selects clusters from it. Each tile
resolves its local clusters and reports a few dozen values describing those that cross its boundaries.
A single task resolves the cross-tile clusters, and the outcomes are joined back to their tiles.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbside.functions.geo import MEAN_EARTH_RADIUS_M
from kerbside.kernels import hierarchy
from kerbside.kernels.hierarchy import BLOCK_SCHEMA, Block, Cluster, Condensed
from kerbside.operators.clustering.lineup import build_cluster_orderings
from kerbside.operators.ordered import SlicedWindow
from kerbside.operators.skew import skew_safe_join
from kerbside.operators.spatial import POSITION_COLUMNS
from kerbside.operators.tiles import (
    reduce_tile_reports,
    map_tiles,
    map_tiles_with_context,
)
from kerbside.session import run_concurrently
from kerbside.settings import DEFAULT_CLUSTERING, NOISE_CLUSTER_ID, ClusterOptions
from kerbside.sources.scratch import SizedFrame, checkpoint

_TILE_SUMMARY_SCHEMA = (
    "tile int, sites bigint, gap double, places array<bigint>, weights array<double>"
)
_CLUSTER_FIELDS = "start: bigint, end: bigint, birth: double, death: double, mass: double, below: double, forks: boolean"

# The ``unfinished`` and ``outcomes`` arrays have one entry per setting.
_TILE_REPORT_SCHEMA = (
    f"{BLOCK_SCHEMA}, unfinished array<array<struct<{_CLUSTER_FIELDS}>>>"
)
_OUTCOME_SCHEMA = f"{BLOCK_SCHEMA}, outcomes array<struct<eps: double, crossing: array<array<bigint>>>>"
_MEMBERS_SCHEMA = (
    "lat double, lon double, setting bigint, cluster bigint, cluster_size bigint"
)


def label_clusters(
    sites: DataFrame,
    options: ClusterOptions = DEFAULT_CLUSTERING,
    orderings: Mapping[int, DataFrame] | None = None,
) -> DataFrame:
    """Add ``cluster_id`` and ``cluster_size`` to every site.

    Clusters are numbered from 0 by their smallest ``site_id``. Noise has id -1 and a null size.
    Pass ``orderings`` to reuse the result of ``build_cluster_orderings`` for these sites.
    """
    members, cluster_keys = _compute_members_and_keys(sites, options, orderings)
    numbered = SlicedWindow([], ["cluster_key"]).row_number(cluster_keys, "number")
    cluster_ids = numbered.selectExpr("cluster", "number - 1 AS cluster_id")
    labelled = skew_safe_join(members, cluster_ids, ["cluster"]).fillna(
        NOISE_CLUSTER_ID, "cluster_id"
    )
    return labelled.select(*sites.columns, "cluster_id", "cluster_size")


def assign_cluster_keys(
    sites: DataFrame, options: ClusterOptions = DEFAULT_CLUSTERING
) -> DataFrame:
    """Add ``cluster_key`` (the cluster's smallest ``site_id``) and ``cluster_size``; both are null for noise."""
    members, cluster_keys = _compute_members_and_keys(sites, options)
    return skew_safe_join(members, cluster_keys, ["cluster"]).select(
        *sites.columns, "cluster_key", "cluster_size"
    )


def cluster_positions(
    sites: DataFrame,
    settings: Sequence[ClusterOptions],
    orderings: Mapping[int, DataFrame] | None = None,
) -> DataFrame:
    """Cluster under several settings at once; those with equal ``min_samples`` share a hierarchy.

    Returns one row per ``setting`` (an index into ``settings``) and non-noise position,
    with ``cluster_size`` and a ``cluster`` label that is only meaningful within this result.
    See ``label_clusters`` for ``orderings``.
    """
    min_samples_values = {options.min_samples for options in settings}
    orderings = orderings or build_cluster_orderings(sites, min_samples_values)

    def cluster_for_min_samples(min_samples: int) -> DataFrame:
        matching_settings = {
            i: options
            for i, options in enumerate(settings)
            if options.min_samples == min_samples
        }
        return _select_clusters(orderings[min_samples], matching_settings)

    jobs = [partial(cluster_for_min_samples, value) for value in min_samples_values]
    return reduce(DataFrame.union, run_concurrently(sites.sparkSession, *jobs))


def _compute_members_and_keys(
    sites: DataFrame,
    options: ClusterOptions,
    orderings: Mapping[int, DataFrame] | None = None,
) -> tuple[DataFrame, DataFrame]:
    clustered = cluster_positions(sites, [options], orderings).drop("setting")
    members = checkpoint(skew_safe_join(sites, clustered, POSITION_COLUMNS))
    clusters = members.where("cluster IS NOT NULL").groupBy("cluster")
    return members, clusters.agg(F.min("site_id").alias("cluster_key"))


def _select_clusters(
    ordering: DataFrame, settings: dict[int, ClusterOptions]
) -> DataFrame:
    """Label the positions in a cluster ordering using excess-of-mass selection, once per setting."""
    selection_params = [
        (options.min_cluster_size, options.eps_km * 1000 / MEAN_EARTH_RADIUS_M)
        for options in settings.values()
    ]
    setting_ids = list(settings)
    reports_to_arrow = _make_arrow_converter(_TILE_REPORT_SCHEMA)
    outcomes_to_arrow = _make_arrow_converter(_OUTCOME_SCHEMA)

    def condense_tile(
        tile: pa.Table, block: Block
    ) -> Iterator[tuple[list[Cluster], list[Cluster]]]:
        gaps = hierarchy.site_gaps(tile, block.first)[1:] + [block.next_gap]
        condensed_by_size: dict[int, Condensed] = {}
        for min_size, eps in selection_params:
            if min_size not in condensed_by_size:
                groups = hierarchy.find_large_groups(block.earlier, gaps, min_size)
                condensed_by_size[min_size] = hierarchy.condense_per_epsilon(
                    groups, block.first, {epsilon for _, epsilon in selection_params}
                )
            finished, unfinished = condensed_by_size[min_size]
            yield finished, unfinished[eps]

    def build_tile_report(
        tile: pa.Table, context_table: pa.Table
    ) -> Iterator[pa.Table]:
        [context] = context_table.to_pylist()
        yield reports_to_arrow(
            [
                context
                | {
                    "unfinished": [
                        unfinished
                        for _, unfinished in condense_tile(tile, Block.of(context))
                    ]
                }
            ]
        )

    def resolve_cross_tile_clusters(reports: pa.Table) -> Iterator[pa.Table]:
        tiles = [row | {"outcomes": []} for row in reports.sort_by("tile").to_pylist()]
        for i, (_, eps) in enumerate(selection_params):
            unfinished = [
                Cluster(**cluster)
                for tile in tiles
                for cluster in tile["unfinished"][i]
            ]
            cross_tile_ranges, eps = hierarchy.resolve_cross_block_clusters(
                unfinished, eps
            )
            for tile, ranges in zip(
                tiles,
                hierarchy.overlapping_ranges_by_block(
                    cross_tile_ranges, list(map(Block.of, tiles))
                ),
            ):
                tile["outcomes"].append({"eps": eps, "crossing": ranges})
        yield outcomes_to_arrow(tiles)

    def label_tile(tile: pa.Table, context_table: pa.Table) -> Iterator[pa.Table]:
        [context], site_counts = context_table.to_pylist(), tile["sites"].to_numpy()
        offsets = context["first"] + site_counts.cumsum() - site_counts
        for setting_id, outcome, (finished, _) in zip(
            setting_ids, context["outcomes"], condense_tile(tile, Block.of(context))
        ):
            selected_ranges = outcome["crossing"] + hierarchy.find_eligible_ranges(
                finished, outcome["eps"]
            )
            starts, sizes = hierarchy.find_outermost_ranges(selected_ranges, offsets)
            labels = {
                "setting": np.full(len(tile), setting_id),
                "cluster": starts,
                "cluster_size": sizes,
            }
            yield pa.table({"lat": tile["lat"], "lon": tile["lon"], **labels}).filter(
                sizes > 0
            )

    reports = map_tiles_with_context(
        ordering,
        _compute_tile_context(ordering),
        build_tile_report,
        _TILE_REPORT_SCHEMA,
    )
    return map_tiles_with_context(
        ordering,
        reduce_tile_reports(reports, resolve_cross_tile_clusters, _OUTCOME_SCHEMA),
        label_tile,
        _MEMBERS_SCHEMA,
    )


def _compute_tile_context(ordering: DataFrame) -> SizedFrame:
    """Compute each tile's offsets in a cluster ordering and the gaps it needs from earlier and later tiles."""
    summaries_to_arrow = _make_arrow_converter(_TILE_SUMMARY_SCHEMA)
    blocks_to_arrow = _make_arrow_converter(BLOCK_SCHEMA)

    def summarise_tile(tile: pa.Table) -> Iterator[pa.Table]:
        gaps = hierarchy.site_gaps(tile, 0)
        offsets, weights = zip(*hierarchy.suffix_maxima(gaps))
        extent = {
            "tile": tile["tile"][0].as_py(),
            "sites": tile["sites"].to_numpy().sum(),
        }
        yield summaries_to_arrow(
            [extent | {"gap": gaps[0][1], "places": offsets, "weights": weights}]
        )

    def build_blocks(summaries: pa.Table) -> Iterator[pa.Table]:
        tiles, blocks, start, preceding_gaps = (
            summaries.sort_by("tile").to_pylist(),
            [],
            0,
            [],
        )
        for tile, next_weight in zip(
            tiles, [next_tile["gap"] for next_tile in tiles[1:]] + [math.inf]
        ):
            offsets, weights = zip(
                *hierarchy.suffix_maxima([*preceding_gaps, (start, tile["gap"])])
            )
            extent = {
                "tile": tile["tile"],
                "first": start,
                "end": start + tile["sites"],
            }
            blocks.append(
                extent
                | {"next_weight": next_weight, "places": offsets, "weights": weights}
            )
            tile_gaps = [
                (start + offset, weight)
                for offset, weight in zip(tile["places"], tile["weights"])
            ]
            start, preceding_gaps = extent["end"], hierarchy.suffix_maxima(
                preceding_gaps + tile_gaps
            )
        yield blocks_to_arrow(blocks)

    return reduce_tile_reports(
        map_tiles(ordering, summarise_tile, _TILE_SUMMARY_SCHEMA),
        build_blocks,
        BLOCK_SCHEMA,
    )


def _make_arrow_converter(schema: str) -> Callable[[list[dict]], pa.Table]:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda rows: pa.Table.from_pylist(rows, arrow_schema)
