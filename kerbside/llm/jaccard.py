"""Self-join documents on the Jaccard similarity of their word n-grams, using MinHash LSH.

Documents whose signatures match in a band are candidates. Each is assigned to a cell keyed by its
smallest candidate node id, so near-duplicates mostly share one cell and their texts are shuffled
once rather than once per band. Oversized cells are split into blocks. Any two blocks that may
contain a candidate pair are compared, and those pairs are verified on their full n-gram sets.

In an oversized cell, each member's full set is first compared with the cell's consensus set. Members
close enough to it to guarantee pairwise similarity form the cell's *core*. Their links are counted
without pairwise comparison, so a large cluster of near-duplicates takes linear time.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from kerbside.llm.corpus import (
    Columns,
    annotate,
    flat_map_chunks,
    row_key,
    temp_column_name,
    sanitised_text,
)
from kerbside.llm.flat import (
    Chars,
    Words,
    sizes_to_bounds,
    find,
    to_list_array,
    group_indices,
    concat_ranges,
    mix64,
    sequence_hashes,
    window_hashes,
)
from kerbside.llm.links import (
    Pairs,
    deduplicate_by_fingerprint,
    tally_links,
    with_components,
)
from kerbside.operators.skew import skew_safe_join, first_per_group, top_per_group
from kerbside.sources.scratch import as_table, checkpoint, materialise_with_size

_COLUMN_BATCH_SIZE = 1 << 13
_CONSENSUS_SAMPLE_SIZE = 9


@dataclass(frozen=True)
class JaccardOptions:
    """Options for linking documents whose ``words``-gram sets have a similarity of at least ``threshold``.

    A pair exactly at the threshold is found with probability ``recall``; recall is higher above it.
    A block holds about ``block_docs`` documents or ``block_words`` words, whichever limit is hit first.
    """

    words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192
    block_docs: int = 128
    block_words: int = 250_000

    def banding(self) -> tuple[int, int]:
        """Return the LSH ``(bands, rows)`` that meet the target recall with the most rows ``max_hashes`` allows.

        More rows per band mean fewer collisions between dissimilar documents.
        """
        for rows in range(self.max_hashes, 0, -1):
            p_match = self.threshold**rows
            bands = (
                1
                if p_match >= self.recall
                else math.ceil(
                    math.log1p(-self.recall) / math.log1p(-max(p_match, 1e-9))
                )
            )
            if bands * rows <= self.max_hashes:
                return bands, rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall} at {self.threshold}"
        )


def jaccard_join(
    docs: DataFrame, options: JaccardOptions = JaccardOptions()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size``, ``n_links`` and ``kept`` for each input row.

    ``n_links`` counts the other rows similar to this one. A class is a connected component of the
    similarity graph, identified by its minimum ``doc_id``. Exactly one row per class is ``kept``: the
    one with that id, with ties broken by a hash of the text. Null ids sort last.

    Words are lowercased runs of letters and digits. A text too short for an n-gram only matches texts
    with the same words, so null and empty texts form one class. Repeated rows count as duplicates.
    """
    return _cluster_duplicates(docs, options).selectExpr(
        "rank.doc.doc_id",
        "leader.doc.doc_id AS class_id",
        "class_size",
        "n_links",
        "rank = leader AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, options: JaccardOptions = JaccardOptions()
) -> DataFrame:
    """Return the input rows that ``jaccard_join`` marks as ``kept``, unchanged, one per class."""
    key_col = temp_column_name()
    action_col = temp_column_name()
    actions = (
        _cluster_duplicates(docs, options)
        .filter("n_links > 0")
        .groupBy(col("rank.doc").alias(key_col))
        .agg(
            expr(
                "CASE WHEN NOT any(rank = leader) THEN 'drop' WHEN count(1) > 1 THEN 'keep one' END"
            ).alias(action_col)
        )
    )
    joined = skew_safe_join(
        docs.select(struct("*").alias("row"), row_key().alias(key_col)),
        actions.dropna(subset=action_col),
        [key_col],
    )
    deduplicated = first_per_group(
        joined.filter(col(action_col) == "keep one"),
        [key_col],
        [col("row").cast("string")],
    )
    return joined.filter(col(action_col).isNull()).union(deduplicated).select("row.*")


def _cluster_duplicates(docs: DataFrame, options: JaccardOptions) -> DataFrame:
    texts = docs.select(row_key().alias("doc"), sanitised_text())
    schema = "fingerprint binary, n_words bigint, bands array<bigint>"
    signatures = annotate(
        texts, col("text"), lambda chunk: _compute_signatures(chunk, options), schema
    )
    rank = struct(
        isnull("doc.doc_id").alias("unnamed"),
        "doc",
        monotonically_increasing_id().alias("row"),
    )
    rows = as_table(
        signatures.select(rank.alias("rank"), "fingerprint", "n_words", "bands")
    )
    nodes = deduplicate_by_fingerprint(rows, "n_words", "bands")

    candidates = _find_candidate_buckets(nodes)
    cells = candidates.groupBy("node").agg(F.min("least").alias("cell"))
    load = greatest(
        col("n_words") / options.block_words, lit(1 / options.block_docs)
    ).alias("load")
    candidate_nodes = skew_safe_join(
        nodes.select("node", "rank.doc", "copies", load), cells, ["node"], "inner"
    )
    members = as_table(
        skew_safe_join(texts, candidate_nodes, ["doc"], "inner")
        .drop("doc")
        .dropDuplicates(["node"])
    )

    cores = _find_core_members(members, options)
    flagged = skew_safe_join(
        members.select("node", "cell", "load"),
        cores.selectExpr("node", "true AS in_core"),
        ["node"],
    )
    comparisons = _visits(
        candidates,
        flagged.selectExpr("node", "if(in_core, ~cell, cell) AS cell", "load"),
    )
    comparison_texts = comparisons.join(
        members.select("node", "copies", "text"), "node"
    )
    verified_links = tally_links(
        comparison_texts, lambda block_pair: _find_similar_pairs(block_pair, options)
    )
    core_totals = cores.groupBy("cell").agg(
        F.sum("copies").alias("all_copies"), F.min("node").alias("parent")
    )
    core_links = skew_safe_join(cores, core_totals, ["cell"]).selectExpr(
        "node", "all_copies - copies AS links", "parent"
    )
    return with_components(
        rows.select("rank", "fingerprint"), nodes, verified_links.union(core_links)
    )


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` with every LSH ``bucket`` it shares, and the bucket's minimum node id (``least``)."""
    members = nodes.select("node", explode("bands").alias("bucket"))
    shared_buckets = (
        members.groupBy("bucket")
        .agg(F.min("node").alias("least"), count("*").alias("size"))
        .filter("size > 1")
    )
    return as_table(
        skew_safe_join(members, shared_buckets.drop("size"), ["bucket"], "inner")
    )


def _find_core_members(members: DataFrame, options: JaccardOptions) -> DataFrame:
    """Return ``node``, ``cell`` and ``copies`` for the core members of oversized cells.

    Two sets that together miss ``m`` of ``r`` consensus n-grams and add ``e`` others have a similarity
    of at least ``(r - m) / (r + e)``. A core member uses at most half the deviation the threshold allows.
    """

    def to_ngram_sets(texts: pa.Array) -> list[np.ndarray]:
        ngrams, bounds = _ngram_hashes(
            Words.of(Chars.of(texts.to_pylist())), options.words
        )
        return list(map(np.unique, np.split(ngrams, bounds[1:-1])))

    def compute_consensus(sample: pa.Table) -> pa.Table:
        ngrams, counts = np.unique(
            np.concatenate(to_ngram_sets(sample["text"])), return_counts=True
        )
        return pa.table(
            {
                "cell": sample["cell"][:1],
                "consensus": [ngrams[2 * counts > len(sample)].tobytes()],
            }
        )

    def filter_core_members(chunk: pa.RecordBatch) -> Columns:
        in_core = []
        for ngrams, consensus_bytes in zip(
            to_ngram_sets(chunk["text"]), chunk["consensus"].to_pylist()
        ):
            consensus = np.frombuffer(consensus_bytes, np.uint64)
            overlap = np.count_nonzero(find(consensus, ngrams) < len(consensus))
            deviation = (
                len(consensus) - overlap + options.threshold * (len(ngrams) - overlap)
            )
            in_core.append(
                2 * deviation + 1e-6 < (1 - options.threshold) * len(consensus)
            )
        return {
            name: chunk[name].filter(in_core) for name in ("node", "cell", "copies")
        }

    oversized_cells = materialise_with_size(
        members.groupBy("cell").agg(F.sum("load").alias("blocks")).filter("blocks > 1")
    )
    if not oversized_cells.rows:
        return members.select("node", "cell", "copies").limit(0)
    cell_members = members.join(oversized_cells.join_side, "cell", "semi").select(
        "node", "cell", "copies", "text"
    )
    samples = top_per_group(
        cell_members, ["cell"], [xxhash64("node")], _CONSENSUS_SAMPLE_SIZE
    ).groupBy("cell")
    joined = skew_safe_join(
        cell_members,
        samples.applyInArrow(compute_consensus, "cell bigint, consensus binary"),
        ["cell"],
    )
    joined = joined.select("node", "cell", "copies", "consensus", "text")
    return as_table(
        flat_map_chunks(
            joined, filter_core_members, "node bigint, cell bigint, copies bigint"
        )
    )


def _visits(candidates: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return each node with its own block and every cell it must be compared against.

    Cores have negative cell ids and are not compared with themselves.
    """
    shard_counts = assignments.groupBy("cell").agg(ceil(F.sum("load")).alias("shards"))
    blocks = skew_safe_join(
        assignments.drop("load"), shard_counts, ["cell"]
    ).withColumn("shard", expr("pmod(xxhash64(node), shards)"))

    candidate_blocks = candidates.join(materialise_with_size(blocks).join_side, "node")
    bucket_cells = candidate_blocks.selectExpr(
        "bucket", "cell AS other_cell", "shards AS other_shards"
    ).distinct()
    comparisons = skew_safe_join(candidate_blocks, bucket_cells, ["bucket"]).select(
        "node", "cell", "shard", "other_cell", "other_shards"
    )
    return checkpoint(comparisons.filter("cell >= 0 OR cell != other_cell").distinct())


def _ngram_hashes(words: Words, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hashes and per-text bounds. A text too short for an n-gram gets one hash of all its words."""
    sizes = np.diff(words.bounds)
    counts = np.maximum(sizes - ngram_size + 1, 1)
    ngrams = np.append(window_hashes(words.hashes, ngram_size), np.uint64(0))
    bounds = sizes_to_bounds(counts)
    ngrams = ngrams[concat_ranges(words.bounds[:-1], counts)]
    short_texts = np.flatnonzero(sizes < ngram_size)
    short_text_words = words.hashes[
        concat_ranges(words.bounds[short_texts], sizes[short_texts])
    ]
    ngrams[bounds[short_texts]] = sequence_hashes(
        short_text_words, sizes_to_bounds(sizes[short_texts])
    )
    return mix64(ngrams), bounds


def _band_hashes(
    ngrams: np.ndarray, bounds: np.ndarray, bands: int, rows: int
) -> np.ndarray:
    """Return one hash per text and band, combining the band's ``rows`` MinHash values."""
    multipliers = mix64(np.arange(bands * rows)).astype(np.uint32)[:, None] | 1
    values = ngrams.astype(np.uint32)
    batch_size = max(1, (1 << 18) // len(values))
    batches = (
        multipliers[start : start + batch_size] * values
        for start in range(0, len(multipliers), batch_size)
    )
    minhashes = np.concatenate(
        [np.minimum.reduceat(permuted, bounds[:-1], axis=1) for permuted in batches]
    )
    indexed_hashes = minhashes + (
        np.arange(bands * rows, dtype=np.uint64)[:, None] << np.uint64(32)
    )
    return mix64(indexed_hashes).reshape(bands, rows, -1).sum(axis=1).view(np.int64).T


def _compute_signatures(texts: pa.Array, options: JaccardOptions) -> Columns:
    words = Words.of(Chars.of(texts.to_pylist()))
    bands = _band_hashes(*_ngram_hashes(words, options.words), *options.banding())
    return {
        "fingerprint": [
            xxhash.xxh3_128_digest(hashes.tobytes())
            for hashes in np.split(words.hashes, words.bounds[1:-1])
        ],
        "n_words": np.diff(words.bounds),
        "bands": to_list_array(
            np.arange(len(texts) + 1) * bands.shape[1], bands.ravel()
        ),
    }


def _find_similar_pairs(block_pair: pa.Table, options: JaccardOptions) -> Pairs:
    """Yield the row indices of pairs that share a band and meet the Jaccard similarity threshold."""
    ngrams, bounds = _ngram_hashes(
        Words.of(Chars.of(block_pair["text"].to_pylist())), options.words
    )
    bands = _band_hashes(ngrams, bounds, *options.banding())
    side = block_pair["side"].to_numpy()
    a, b = np.nonzero(
        np.triu((bands[:, None] == bands).any(axis=2) & (side[:, None] == -side), 1)
    )
    if len(a):
        sizes, intersections = _count_intersections(ngrams, bounds)
        is_similar = (
            intersections[a, b] / (sizes[a] + sizes[b] - intersections[a, b])
            >= options.threshold
        )
        yield a[is_similar], b[is_similar]


def _count_intersections(
    ngrams: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the size of each text's n-gram set and the matrix of pairwise intersection sizes."""
    order = np.argsort(ngrams, kind="stable")
    ngrams = ngrams[order]
    text_ids = group_indices(bounds)[order]
    n_texts = len(bounds) - 1
    is_new_ngram = np.append(True, ngrams[1:] != ngrams[:-1])
    is_distinct = is_new_ngram | np.append(True, text_ids[1:] != text_ids[:-1])
    is_new_ngram = is_new_ngram[is_distinct]
    text_ids = text_ids[is_distinct]
    sizes = np.bincount(text_ids)
    intersections = np.zeros((n_texts, n_texts))

    is_shared = ~(is_new_ngram & np.append(is_new_ngram[1:], True))
    text_ids = text_ids[is_shared]
    columns = np.cumsum(is_new_ngram[is_shared]) - 1
    for start in range(0, columns.max(initial=-1) + 1, _COLUMN_BATCH_SIZE):
        batch = slice(*np.searchsorted(columns, [start, start + _COLUMN_BATCH_SIZE]))
        incidence = np.zeros((n_texts, columns[batch][-1] - start + 1), np.float32)
        incidence[text_ids[batch], columns[batch] - start] = 1
        intersections += incidence @ incidence.T
    return sizes, intersections
