"""Detect near-duplicate embeddings by counting collisions on one-dimensional random projections.

Vectors are sorted on each projection, and two collide if one lies in a window centred on the
other (Huang et al., "Query-Aware Locality-Sensitive Hashing", 2015). Cosine similarity is only
computed for pairs with enough collisions.

A window holds a fixed fraction of all vectors, so scanning every window of the whole table would be
quadratic. Candidate pairs are therefore generated in several partitioning rounds (``deals``). Each round
splits the data into cells with a few random hyperplanes through the centroid, sorts each cell on another
projection, and emits the pairs within each window. Candidate generation and collision counting are each
calibrated to half of the false negative rate that the target recall allows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    desc,
    exists,
    expr,
    forall,
    isnull,
    length,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from kerbside.llm.corpus import Columns, annotate, flat_map_chunks
from kerbside.llm.flat import to_list_array
from kerbside.llm.links import (
    Pairs,
    deduplicate_by_fingerprint,
    tally_links,
    with_components,
)
from kerbside.operators.skew import skew_safe_join
from kerbside.sources.scratch import as_table

# Window half-width, in standard deviations of the projected distance between two vectors at the threshold.
# Candidate generation picks its own half-width from the tuple below.
_HALF_WINDOW = 1.7
_LISTING_HALF_WINDOWS = (1.7, 2.5, 3.6, 6.0)
_QUERY_BATCH_SIZE = 64

# Shrink cells until about this many rounds give every task a cell. Below the minimum size, task overhead dominates.
_USUAL_DEALS, _FEWEST_CELL_ROWS = 8, 256

# Fixed-point scale for summing unit vectors, so that the centroid does not depend on row order.
_STEPS = 1 << 26

# Query indices, target indices, and a mask of the pairs that are still candidates.
Candidates = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class CosineOptions:
    """Settings for linking vectors whose cosine similarity is at least ``threshold``.

    A pair exactly at the threshold is found with probability ``recall``. Cells hold up to about
    ``cell_rows`` distinct vectors, and cells over twice that size are sharded.
    """

    threshold: float = 0.9
    recall: float = 0.999
    projections: int = 40
    cell_rows: int = 4096

    @property
    def gap(self) -> float:
        """Distance between two unit vectors at the threshold, which is also their RMS distance on a Gaussian projection."""
        return math.sqrt(2 - 2 * self.threshold) + 1e-9

    def collisions_needed(self) -> int:
        """Return the highest collision cutoff whose miss rate at the threshold is at most ``(1 - recall) / 2``."""
        hit_prob = math.erf(_HALF_WINDOW / math.sqrt(2))
        miss_rate = 0.0
        for count in range(self.projections + 1):
            miss_rate += (
                math.comb(self.projections, count)
                * hit_prob**count
                * (1 - hit_prob) ** (self.projections - count)
            )
            if miss_rate > (1 - self.recall) / 2:
                break
        return count


@dataclass(frozen=True)
class Dealing:
    """Partitioning plan for candidate generation.

    Each of the ``deals`` rounds uses ``cuts`` hyperplanes through the centroid (``middle``) and
    windows of half-width ``half_window``.
    """

    middle: np.ndarray
    deals: int
    cuts: int
    half_window: float

    @classmethod
    def calibrated(
        cls, unit_vectors: np.ndarray, num_vectors: int, options: CosineOptions
    ) -> "Dealing":
        """Calibrate a plan for ``num_vectors`` vectors from a representative in-memory sample, using ``around``."""
        centroid = unit_vectors.mean(axis=0)
        radii = np.linalg.norm(unit_vectors - centroid, axis=1)
        return cls.around(centroid, radii.min(), radii.mean(), num_vectors, options)

    @classmethod
    def around(
        cls,
        centroid: np.ndarray,
        min_radius: float,
        mean_radius: float,
        num_vectors: int,
        options: CosineOptions,
    ) -> "Dealing":
        """Return the cheapest plan that meets the target recall, given the unit vectors' distances from the centroid.

        A hyperplane separates two vectors with probability equal to their angle at the centroid divided
        by pi. The more tightly the vectors cluster around it, the fewer hyperplanes are worthwhile.
        """
        split_prob = (
            2
            * math.asin(min(options.gap / (2 * min(min_radius + 1e-9, 1)), 1))
            / math.pi
        )
        plans = []
        for num_planes in range(
            max(num_vectors // options.cell_rows, 1).bit_length() + 1
        ):
            for half_width in _LISTING_HALF_WINDOWS:
                round_recall = min(
                    max(
                        (1 - split_prob) ** num_planes
                        * math.erf(half_width / math.sqrt(2)),
                        1e-12,
                    ),
                    1 - 1e-12,
                )
                num_rounds = math.ceil(
                    math.log((1 - options.recall) / 2) / math.log1p(-round_recall)
                )
                comparisons = (
                    num_vectors
                    / 2**num_planes
                    * math.erf(half_width * options.gap / (2 * (mean_radius + 1e-9)))
                )
                shuffle_cost = (
                    math.ceil(num_vectors / 2**num_planes / (2 * options.cell_rows))
                    * options.cell_rows
                )
                plans.append(
                    (
                        num_rounds * (shuffle_cost + comparisons),
                        num_rounds,
                        num_planes,
                        half_width * options.gap,
                    )
                )
        return cls(centroid, *min(plans)[1:])

    def place(
        self, unit_vectors: np.ndarray, num_rounds: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit vector's cell and position on the sort projection for the first ``num_rounds`` rounds."""
        dim = unit_vectors.shape[1]
        num_axes = self.cuts + 1
        centred = (
            unit_vectors - self.middle if dim == len(self.middle) else unit_vectors
        )
        projected = (
            centred @ _random_directions(dim, num_rounds * num_axes, seed=1)
        ).reshape(len(unit_vectors), num_rounds, num_axes)
        return (projected[..., 1:] > 0) @ (1 << np.arange(self.cuts)), projected[..., 0]


def link_embeddings(
    embeddings: DataFrame, options: CosineOptions = CosineOptions()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row (``vec_id``, ``embedding``).

    ``n_links`` counts the other rows found to meet the cosine threshold, computed in double precision.
    ``component_id`` is the minimum ``vec_id`` in the connected component, and rows with that id are ``kept``.

    Null, empty and zero vectors, and those with null or non-finite values, are never linked. Vectors of
    different dimensions never link to each other. Duplicate rows link to each other, and null ids sort last.
    Other columns are ignored, and empty input gives an empty result.
    """
    vector = col("embedding").cast("array<double>")
    is_valid = forall(vector, lambda value: F.abs(value) < math.inf) & exists(
        vector, lambda value: value != 0
    )
    rows = embeddings.select(
        struct(isnull("vec_id").alias("unnamed"), "vec_id").alias("rank"),
        when(is_valid, array(xxhash64(vector), xxhash64(size(vector), vector))).alias(
            "fingerprint"
        ),
        vector.alias("vector"),
    )
    nodes = deduplicate_by_fingerprint(rows, "vector")
    num_nodes = nodes.count()
    num_partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    target_cell_rows = max(
        _USUAL_DEALS * num_nodes // num_partitions, _FEWEST_CELL_ROWS
    )
    options = replace(options, cell_rows=min(options.cell_rows, target_cell_rows))
    plan = _calibrate_partitioning(nodes, num_nodes, options)
    link_counts = tally_links(
        _visits(nodes, plan, options),
        lambda group: _find_similar_pairs(group, plan, options),
    )
    return with_components(rows.drop("vector"), nodes, link_counts).selectExpr(
        "rank.vec_id",
        "n_links",
        "leader.vec_id AS component_id",
        "rank = leader AS kept",
    )


def _calibrate_partitioning(
    nodes: DataFrame, num_nodes: int, options: CosineOptions
) -> Dealing:
    """Calibrate on all vectors of the most common dimension; the rest use hyperplanes through the origin.

    Sampling is unsafe because the vector nearest the centroid determines how many rounds the target recall needs.
    """
    most_common = (
        nodes.groupBy(size("vector").alias("length"))
        .count()
        .orderBy(desc("count"), "length")
        .first()
    )
    if most_common is None:
        return Dealing.calibrated(np.ones((1, 1)), num_nodes, options)
    dim, count = most_common
    vectors = nodes.filter(size("vector") == dim).select("vector")

    def to_unit_vectors(chunk: pa.RecordBatch) -> np.ndarray:
        return _normalise_rows(chunk["vector"].flatten().to_numpy().reshape(-1, dim))

    def compute_partial_sums(chunk: pa.RecordBatch) -> Columns:
        return {
            "axis": np.arange(dim),
            "total": np.rint(to_unit_vectors(chunk) * _STEPS)
            .astype(np.int64)
            .sum(axis=0),
        }

    axis_totals = (
        flat_map_chunks(vectors, compute_partial_sums, "axis bigint, total bigint")
        .groupBy("axis")
        .sum("total")
    )
    centroid = np.array([total for _, total in sorted(axis_totals.collect())]) / (
        count * _STEPS
    )

    def compute_radii(chunk: pa.RecordBatch) -> Columns:
        return {"radius": np.linalg.norm(to_unit_vectors(chunk) - centroid, axis=1)}

    min_radius, mean_radius = (
        flat_map_chunks(vectors, compute_radii, "radius double")
        .agg(F.min("radius"), avg("radius"))
        .first()
    )
    return Dealing.around(centroid, min_radius, mean_radius, num_nodes, options)


def _visits(nodes: DataFrame, dealing: Dealing, options: CosineOptions) -> DataFrame:
    """Return one row per node and round, with its cell, its shard and the cell's shard count."""

    def assign_cells(vectors: pa.Array) -> Columns:
        dims = vectors.value_lengths().to_numpy()
        codes = np.zeros((len(vectors), dealing.deals), np.int64)
        serialised = np.zeros(len(vectors), object)
        for dim in np.unique(dims):
            matrix = _rescale_rows(
                vectors.filter(dims == dim).flatten().to_numpy().reshape(-1, dim)
            )
            codes[dims == dim], _ = dealing.place(
                _normalise_rows(matrix), dealing.deals
            )
            serialised[dims == dim] = np.fromiter(
                (vector.tobytes() for vector in matrix), object
            )
        return {
            "codes": to_list_array(
                np.arange(len(vectors) + 1) * dealing.deals, codes.ravel()
            ),
            "vector": serialised,
        }

    # Store vectors as binary to avoid per-element serialisation in each shuffle.
    schema = "codes array<bigint>, vector binary"
    encoded = as_table(
        annotate(
            nodes.select("node", "copies", "vector"),
            col("vector"),
            assign_cells,
            schema,
        )
    )
    assignments = encoded.select(
        "node", "copies", "vector", posexplode("codes").alias("deal", "code")
    )
    assignments = assignments.withColumn(
        "cell", xxhash64(length("vector"), "deal", "code")
    ).drop("code")
    shard_counts = assignments.groupBy("cell").agg(
        ceil(F.count("*") / (2 * options.cell_rows)).alias("other_shards")
    )
    sharded = skew_safe_join(
        assignments, shard_counts.filter("other_shards > 1"), ["cell"]
    ).fillna(1, "other_shards")
    return sharded.withColumns(
        {"shard": expr("pmod(xxhash64(node), other_shards)"), "other_cell": col("cell")}
    )


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to avoid overflow when squaring. Cosine similarity is unaffected."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    scaled = _rescale_rows(matrix)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _random_directions(dim: int, count: int, seed: int) -> np.ndarray:
    """Return Gaussian random directions as columns. The leading columns do not depend on ``count``."""
    return np.random.default_rng(seed).standard_normal((count, dim)).T


def _find_similar_pairs(
    group: pa.Table, dealing: Dealing, options: CosineOptions
) -> Pairs:
    """Yield a group's colliding pairs that meet the threshold, skipping candidates from earlier rounds."""
    vectors = np.frombuffer(b"".join(group["vector"].to_numpy())).reshape(
        len(group), -1
    )
    unit_vectors = _normalise_rows(vectors)
    norms = np.linalg.norm(vectors, axis=1)
    cells, positions = dealing.place(unit_vectors, group["deal"][0].as_py() + 1)
    candidates = _windows(
        positions[:, -1], group["side"].to_numpy(), dealing.half_window
    )
    for queries, targets, is_colliding in _filter_colliding_pairs(
        unit_vectors, candidates, options
    ):
        similarities = (
            vectors[queries]
            @ vectors[targets].T
            / np.outer(norms[queries], norms[targets])
        )
        query_idx, target_idx = np.nonzero(
            is_colliding & (similarities >= options.threshold)
        )
        a, b = queries[query_idx], targets[target_idx]
        for cell, position in zip(cells.T[:-1], positions.T):
            is_new = (cell[a] != cell[b]) | (
                np.abs(position[a] - position[b]) > dealing.half_window
            )
            a, b = a[is_new], b[is_new]
        if len(a):
            yield a, b


def _windows(
    places: np.ndarray, side: np.ndarray, half_window: float
) -> Iterator[Candidates]:
    """Yield batches of queries in sorted order, the targets in any of their windows, and a mask of in-window pairs."""
    order = np.argsort(places)
    queries = order[side[order] <= 0]
    targets = order[side[order] >= 0]
    starts, ends = np.searchsorted(
        places[targets], [places[queries] - half_window, places[queries] + half_window]
    )
    if not side.any():
        starts = np.arange(1, len(order) + 1)
    for offset in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(offset, offset + _QUERY_BATCH_SIZE)
        target_idx = np.arange(starts[offset], ends[batch][-1])
        yield queries[batch], targets[target_idx], (
            starts[batch, None] <= target_idx
        ) & (target_idx < ends[batch, None])


def _filter_colliding_pairs(
    unit_vectors: np.ndarray, candidates: Iterator[Candidates], options: CosineOptions
) -> Iterator[Candidates]:
    """Filter candidate pairs to those that collide on enough projections.

    Sort ranks are quantised to one byte, which widens each window slightly.
    """
    projected = (
        _random_directions(unit_vectors.shape[1], options.projections, seed=2).T
        @ unit_vectors.T
    )
    ranks, starts, widths = np.zeros((3, *projected.shape), np.uint8)
    quantised = np.arange(len(unit_vectors)) * 256 // len(unit_vectors)
    half_window = _HALF_WINDOW * options.gap
    for projection, order in enumerate(np.argsort(projected, axis=1)):
        values = projected[projection, order]
        start, end = np.searchsorted(
            values, [values - half_window, values + half_window]
        )
        ranks[projection, order], starts[projection, order] = (
            quantised,
            quantised[start],
        )
        widths[projection, order] = quantised[end - 1] - quantised[start]

    min_collisions = options.collisions_needed()
    for queries, targets, is_candidate in candidates:
        counts = np.zeros(is_candidate.shape, np.min_scalar_type(options.projections))
        for rank, start, width in zip(
            ranks.take(targets, axis=1),
            starts[:, queries, None],
            widths[:, queries, None],
        ):
            # Unsigned, so a rank before the window wraps around to a large number.
            counts += (rank - start <= width).view(np.uint8)
        is_colliding = is_candidate & (counts >= min_collisions)
        if (target_mask := is_colliding.any(axis=0)).any():
            yield queries, targets[target_mask], is_colliding[:, target_mask]
