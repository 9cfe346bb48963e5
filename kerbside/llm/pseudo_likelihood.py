"""Document scoring by pseudo-likelihood: each token is predicted from its left and right context.

Tokens are case-sensitive runs of alphanumeric characters, or of other non-whitespace characters. The most
frequent tokens get a dedicated class, and the rest are bucketed into classes by suffix. The network
predicts the class, and the corpus counts give the token's probability within it:

    P(token | context) = P(class | context) * count(token) / count(class)
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    log,
    monotonically_increasing_id,
    octet_length,
    pmod,
    spark_partition_id,
    xxhash64,
)

from kerbside.llm.corpus import Columns, flat_map_chunks, sanitised_text
from kerbside.llm.flat import (
    CharMap,
    Chars,
    Words,
    find,
    is_word_char,
    to_list_array,
    group_indices,
    mix64,
)
from kerbside.llm.window_network import Network, Workspace
from kerbside.sources.scratch import as_table, new_scratch_path

_CHAR_CLASSES = CharMap(
    lambda char: 0 if char.isspace() else 1 if is_word_char(char) else 2
)

# Class 0 is padding. The suffix buckets come next, and each remaining class holds a single token.
_SUFFIX_BUCKETS = 255
_ROUNDS_PER_EPOCH = 4
_BATCH_TOKENS = 1024
_BUNDLE_BYTES = 1 << 20
_COUNTING_BYTES = 1 << 24


@dataclass(frozen=True)
class _Bundle:
    """A chunk of dictionary-encoded documents.

    ``tokens`` holds the distinct token hashes, ``endings`` their suffix buckets, and ``uses`` the
    dictionary index of each token occurrence.
    """

    bounds: np.ndarray
    tokens: np.ndarray
    endings: np.ndarray
    uses: np.ndarray

    @classmethod
    def each_of(cls, rows: pa.RecordBatch) -> Iterator["_Bundle"]:
        for bounds, *packed in zip(
            *(rows[name] for name in ("bounds", "tokens", "endings", "uses"))
        ):
            tokens, suffix_buckets, indices = (value.as_buffer() for value in packed)
            arrays = map(
                np.frombuffer,
                (tokens, suffix_buckets, indices),
                (np.int64, np.uint8, np.min_scalar_type(len(suffix_buckets))),
            )
            yield cls(bounds.values.to_numpy(), *arrays)

    def classes(self, own_class_tokens: np.ndarray) -> np.ndarray:
        """Return the class id of each distinct token."""
        indices = find(own_class_tokens, self.tokens)
        return np.where(
            indices < len(own_class_tokens), indices + _SUFFIX_BUCKETS + 1, self.endings
        )

    def batches(
        self, classes: np.ndarray, window: int, mixed: bool
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield mini-batches as (slice of ``uses``, context classes, target classes).

        With ``mixed``, each batch is strided across all documents instead of contiguous.
        """
        positions = np.arange(len(self.uses)) + window * group_indices(self.bounds)
        padded = np.zeros(
            len(self.uses) + window * len(self.bounds),
            np.min_scalar_type(classes.max(initial=0)),
        )
        targets = padded[window:][positions] = classes.astype(padded.dtype).take(
            self.uses
        )
        contexts = np.column_stack(
            [
                padded[shift:].take(positions)
                for shift in range(2 * window + 1)
                if shift != window
            ]
        )
        n_batches = -(-len(self.uses) // _BATCH_TOKENS)
        for i in range(n_batches):
            batch = (
                slice(i, None, n_batches)
                if mixed
                else slice(i * _BATCH_TOKENS, (i + 1) * _BATCH_TOKENS)
            )
            yield batch, contexts[batch].astype(np.intp), targets[batch].astype(np.intp)


@dataclass(frozen=True)
class MaskedModel:
    """A trained network, the sorted hashes of tokens with a dedicated class, and the corpus counts.

    ``token_counts`` is a table with the ``count`` of every ``token``.
    """

    network: Network
    weights: np.ndarray
    own_class_tokens: np.ndarray
    class_counts: np.ndarray
    token_counts: DataFrame


def tokenize(docs: DataFrame, shard_bytes: int = 1 << 24) -> DataFrame:
    """Tokenize all texts once for reuse in training and scoring, and return a table of packed bundles.

    Documents are partitioned into shards of about ``shard_bytes``, and sorted within each, by a hash of id
    and text. This makes shard contents and training order independent of the input partitioning.
    The table is partitioned by the training ``round`` that reads each shard.
    """

    def encode_bundle(chunk: pa.RecordBatch) -> Columns:
        chars = Chars.of(chunk["text"].to_pylist())
        words = Words.runs(chars, _CHAR_CLASSES(chars.points))
        encoded = pa.array(words.hashes).dictionary_encode()
        indices = encoded.indices.to_numpy()
        representatives = np.zeros(len(encoded.dictionary), np.int64)
        representatives[indices] = np.arange(len(indices))
        starts = words.starts[representatives]
        ends = words.ends[representatives]
        suffixes = (
            chars.points[np.maximum(ends - 2, starts)].astype(np.int64) << 32
            | chars.points[ends - 1]
        )
        return {
            "doc_ids": [chunk["doc_id"].to_pylist()],
            "bounds": [words.bounds],
            "tokens": [encoded.dictionary.to_numpy().tobytes()],
            "endings": [
                (mix64(suffixes) % _SUFFIX_BUCKETS + 1).astype(np.uint8).tobytes()
            ],
            "uses": [
                indices.astype(np.min_scalar_type(len(representatives))).tobytes()
            ],
        }

    schema = "doc_ids array<bigint>, bounds array<bigint>, tokens binary, endings binary, uses binary"
    texts = docs.select("doc_id", sanitised_text())
    row_hash = xxhash64("doc_id", "text")
    [total_bytes] = texts.select(F.sum(octet_length("text") + 1)).first()
    n_shards = _ROUNDS_PER_EPOCH * math.ceil(
        (total_bytes or 1) / (_ROUNDS_PER_EPOCH * shard_bytes)
    )
    sharded = texts.repartitionById(
        n_shards, pmod(row_hash, lit(n_shards)).cast("int")
    ).sortWithinPartitions(row_hash)
    shard = spark_partition_id()
    path = new_scratch_path(docs.sparkSession, "bundles")
    bundles = flat_map_chunks(sharded, encode_bundle, schema, _BUNDLE_BYTES)
    bundles = bundles.select(
        (shard % _ROUNDS_PER_EPOCH).alias("round"), shard.alias("shard"), "*"
    )
    bundles.sortWithinPartitions(
        "round", monotonically_increasing_id()
    ).write.partitionBy("round").parquet(path)
    return (
        docs.sparkSession.read.schema(bundles.schema)
        .parquet(path)
        .select(bundles.columns)
    )


def train_model(
    corpus: DataFrame,
    network: Network = Network(),
    epochs: int = 1,
    learning_rate: float = 0.01,
) -> MaskedModel:
    """Count the tokens of a corpus from ``tokenize``, and train the network on all of them for ``epochs`` epochs.

    An epoch has four rounds, each over a quarter of the shards. All shards in a round start from the
    same weights, and Spark averages the results weighted by token count. Null and empty texts
    contribute nothing, and duplicate rows count each time.
    """
    if network.classes <= _SUFFIX_BUCKETS:
        raise ValueError(f"The network must have over {_SUFFIX_BUCKETS} classes")
    token_counts = _count_tokens(corpus)
    top_tokens = token_counts.orderBy(desc("count"), "token").take(
        network.classes - _SUFFIX_BUCKETS - 1
    )
    top_tokens.sort(key=lambda row: row.token)
    class_counts = np.zeros(network.classes)
    for suffix_bucket, count in token_counts.groupBy("ending").sum("count").collect():
        class_counts[suffix_bucket] = count
    for class_id, (_, suffix_bucket, count) in enumerate(
        top_tokens, _SUFFIX_BUCKETS + 1
    ):
        class_counts[[suffix_bucket, class_id]] += -count, count

    own_class_tokens = np.array([row.token for row in top_tokens], np.int64)
    weights = network.initial_weights(class_counts)
    n_steps = epochs * _ROUNDS_PER_EPOCH
    for step in range(n_steps):
        round_shards = corpus.filter(col("round") == step % _ROUNDS_PER_EPOCH)
        weights = _train_and_average(
            round_shards,
            network,
            weights,
            own_class_tokens,
            learning_rate * (1 - step / n_steps),
        )
    return MaskedModel(network, weights, own_class_tokens, class_counts, token_counts)


def score_documents(
    corpus: DataFrame, model: MaskedModel, max_broadcast_tokens: int = 1 << 22
) -> DataFrame:
    """Return ``n_tokens``, ``log_likelihood`` and ``pseudo_perplexity`` per ``doc_id`` of a corpus from ``tokenize``.

    Rows with the same id, including null, are aggregated as one document. A null or empty text has no
    tokens, a log-likelihood of 0 and a null perplexity. Out-of-vocabulary tokens get a count of 1.

    Counts of tokens with a relative frequency of at least 1 / ``max_broadcast_tokens`` are sent to every
    task, which caps the lookup at that many entries. Counts of rarer tokens are joined, with the same result.
    """
    network = model.network
    weights = model.weights
    own_class_tokens = model.own_class_tokens
    is_common = col("count") >= float(model.class_counts.sum() / max_broadcast_tokens)
    common_counts = (
        model.token_counts.filter(is_common)
        .select("token", "count")
        .toArrow()
        .sort_by("token")
    )
    common_tokens = common_counts["token"].to_numpy()
    log_counts = np.log(np.append(common_counts["count"].to_numpy(), 1))
    log_class_counts = np.log(
        np.where(
            model.class_counts > 0, model.class_counts, model.class_counts.sum() + 1
        )
    )
    workspace = Workspace()

    def score_bundle(row: pa.RecordBatch) -> Columns:
        [bundle] = _Bundle.each_of(row)
        classes = bundle.classes(own_class_tokens)
        indices = find(common_tokens, bundle.tokens)
        log_probs = (log_counts[indices] - log_class_counts[classes])[bundle.uses]
        for batch, contexts, targets in bundle.batches(
            classes, network.window, mixed=False
        ):
            log_probs[batch] += network.log_probs(weights, contexts, targets, workspace)
        rare_positions = np.flatnonzero((indices == len(common_tokens))[bundle.uses])
        return {
            "doc_id": row["doc_ids"].flatten(),
            "n_tokens": np.diff(bundle.bounds),
            "log_prob": np.bincount(
                group_indices(bundle.bounds), log_probs, len(bundle.bounds) - 1
            ),
            "rare": to_list_array(
                np.searchsorted(rare_positions, bundle.bounds),
                bundle.tokens[bundle.uses[rare_positions]],
            ),
        }

    scored = as_table(
        flat_map_chunks(
            corpus,
            score_bundle,
            "doc_id bigint, n_tokens bigint, log_prob double, rare array<bigint>",
            1,
        )
    )
    rare_counts = model.token_counts.filter(~is_common & (col("count") > 1)).select(
        "token", "count"
    )
    rare_tokens = scored.select("doc_id", explode("rare").alias("token")).join(
        rare_counts, "token"
    )
    return (
        scored.drop("rare")
        .union(rare_tokens.select("doc_id", lit(0), log("count")))
        .groupBy("doc_id")
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.sum("log_prob").alias("log_likelihood"),
        )
        .withColumn(
            "pseudo_perplexity", expr("exp(-try_divide(log_likelihood, n_tokens))")
        )
    )


def _count_tokens(corpus: DataFrame) -> DataFrame:
    def count_chunk(chunk: pa.RecordBatch) -> Columns:
        counts = pa.concat_tables(
            pa.table(
                {
                    "token": bundle.tokens,
                    "ending": bundle.endings,
                    "count": np.bincount(bundle.uses),
                }
            )
            for bundle in _Bundle.each_of(chunk)
        )
        totals = counts.group_by("token", use_threads=False).aggregate(
            [("ending", "min"), ("count", "sum")]
        )
        return {
            name.partition("_")[0]: totals[name].to_numpy()
            for name in totals.column_names
        }

    counts = flat_map_chunks(
        corpus, count_chunk, "token bigint, ending int, count bigint", _COUNTING_BYTES
    )
    return as_table(
        counts.groupBy("token").agg(
            F.min("ending").alias("ending"), F.sum("count").alias("count")
        )
    )


def _train_and_average(
    shards: DataFrame,
    network: Network,
    weights: np.ndarray,
    own_class_tokens: np.ndarray,
    learning_rate: float,
) -> np.ndarray:
    """Train on each shard and average the resulting weights. A shard is one row group, so scans never split it."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundles = (
            pair
            for batch in batches
            for pair in zip(batch["shard"].to_pylist(), _Bundle.each_of(batch))
        )
        for _, shard in groupby(bundles, itemgetter(0)):
            examples = (
                (contexts, targets)
                for _, bundle in shard
                for _, contexts, targets in bundle.batches(
                    bundle.classes(own_class_tokens), network.window, mixed=True
                )
            )
            trained, n_tokens = network.train(weights, examples, learning_rate)
            if n_tokens:
                indices = np.arange(len(trained))
                yield pa.record_batch(
                    {
                        "place": indices,
                        "weight": trained,
                        "tokens": np.full(len(indices), n_tokens),
                    }
                )

    shard_weights = shards.mapInArrow(
        train_partition, "place bigint, weight float, tokens bigint"
    )
    weighted_mean = expr("sum(double(weight) * tokens) / sum(tokens) AS weight")
    averaged = (
        shard_weights.groupBy("place").agg(weighted_mean).toArrow().sort_by("place")
    )
    return (
        averaged["weight"].to_numpy().astype(weights.dtype)
        if len(averaged)
        else weights
    )
