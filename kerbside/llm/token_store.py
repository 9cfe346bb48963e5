"""Binary storage for a tokenized corpus, with random access to individual documents.

Each document is compressed separately, so a reader fetches only its bytes. Short documents compress
poorly on their own, so all documents share a zstandard dictionary trained on token id arrays.

    shards/           shard files in the ``token_shards`` format, sorted by ``doc_id`` ascending
    catalog.parquet   each shard's ``file``, header fields and ``start`` (its global token offset)
    manifest.parquet  the dictionary, its hash and the tokenization metadata; written last

Shards are written with Spark's own file writer, which gives them a ``.txt`` extension. This supports
every file system that Spark does, and failed or retried tasks leave no orphaned files.
"""

import math
import os
import zlib
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    expr,
    from_json,
    inline,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    substring,
    substring_index,
    xxhash64,
)

from kerbside.llm.corpus import Columns, chunks, stream, sanitised_text
from kerbside.llm.flat import sizes_to_bounds, to_list_array
from kerbside.llm.id_encoder import WINDOW_BYTES, IdEncoder
from kerbside.llm.token_shards import (
    HEADER_BYTES,
    HEADER_FIELDS,
    INDEX_ENTRY,
    Codec,
    ShardDecoder,
    Entry,
    pack_shards,
)
from kerbside.operators.ordered import SLICE_COLUMN, SlicedWindow
from kerbside.session import get_parallelism
from kerbside.sources.scratch import checkpoint, materialise_with_size

# Size each task to nearly fill one encoder window, since larger tasks re-encode fewer words.
_TEXT_BYTES_PER_TASK = WINDOW_BYTES * 3 // 4
_CHUNK_BYTES = 1 << 20
_TOKEN_BATCH_SIZE = 1 << 20
_DOCUMENT_BATCH_SIZE = 1 << 13


@dataclass(frozen=True)
class StoreOptions:
    """Write options. ``end_id`` is appended to every document, and ``shard_bytes`` is the target shard size.

    The dictionary is trained on a hash-based sample of at most ``sample_docs`` documents, each no larger
    than ``sample_doc_bytes``. The sample only affects the compression ratio, never the decoded data.
    """

    end_id: int = 0
    level: int = 6
    dictionary_bytes: int = 112_640
    sample_docs: int = 2000
    sample_doc_bytes: int = 8192
    shard_bytes: int = 8 << 20


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str | None = None,
    options: StoreOptions = StoreOptions(),
) -> None:
    """Encode each text with the tokenizers library, append the end token, and write a store to a new directory.

    The tokenizer is a JSON file, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``. No other special
    tokens, truncation or padding are applied, so a null or empty text encodes to just the end token.
    Every row becomes a document: rows with the same ``doc_id`` are ordered by text hash, and null ids
    sort last. Other columns are ignored, and an empty input produces an empty store.
    """
    spark = docs.sparkSession
    encoder = IdEncoder(tokenizer_path, options.end_id)
    sample, text_bytes = _sample_and_size(docs, options)
    codec = Codec.trained_on(
        list(encoder.packed([sample])),
        encoder.id_bytes,
        options.dictionary_bytes,
        options.level,
    )

    def encode_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[Entry]:
        compressor = codec.compressor(options.level)
        doc_ids = deque()

        def extract_texts(chunk: pa.RecordBatch) -> list[str]:
            doc_ids.extend(chunk["doc_id"].to_pylist())
            return chunk["text"].to_pylist()

        for ids in encoder.packed(map(extract_texts, chunks(batches, _CHUNK_BYTES))):
            yield doc_ids.popleft(), len(ids) // codec.id_bytes, compressor.compress(
                ids
            )

    def to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for first_batch in batches:
            base_id = first_batch["stretch"][0].as_py() << 32
            for shard in pack_shards(
                encode_entries(chain([first_batch], batches)),
                codec,
                base_id,
                options.shard_bytes,
            ):
                yield {"shard": [shard]}

    sort_keys = asc_nulls_last("doc_id"), xxhash64("text")
    texts = docs.select(col("doc_id").cast("bigint"), sanitised_text())
    n_partitions = max(
        get_parallelism(spark), math.ceil(text_bytes / _TEXT_BYTES_PER_TASK)
    )
    sorted_df = texts.repartitionByRange(n_partitions, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    shards = stream(
        sorted_df.select(spark_partition_id().alias("stretch"), "*"),
        to_shards,
        "shard binary",
    )
    shards.select(col("shard").cast("string")).write.option(
        "maxRecordsPerFile", 1
    ).text(f"{path}/shards", "none")
    _read_catalog(spark, path).write.parquet(f"{path}/catalog.parquet")

    manifest = {
        "dictionary": codec.dictionary,
        "id_bytes": codec.id_bytes,
        "dictionary_sha256": codec.sha256,
        "tokenizer_sha256": encoder.sha256,
        "end_id": options.end_id,
    }
    manifest_df = spark.range(0, 1, 1, 1).select(
        *(lit(value).alias(name) for name, value in manifest.items())
    )
    manifest_df.write.parquet(f"{path}/manifest.parquet")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read all documents as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``."""

    def to_token_lists(documents: list[np.ndarray]) -> pa.Array:
        return to_list_array(
            sizes_to_bounds(list(map(len, documents))),
            np.concatenate(documents).astype(np.int32),
        )

    return _decode_shards(spark, path, "token_ids", "array<int>", to_token_lists)


def read_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_tokens``, but replace the ids with ``ids_crc32``, their CRC-32 as little-endian 32-bit integers.

    Every frame is decoded, so this also verifies the integrity of the store.
    """

    def compute_checksums(documents: list[np.ndarray]) -> list[int]:
        return [zlib.crc32(ids.astype("<u4")) for ids in documents]

    return _decode_shards(spark, path, "ids_crc32", "bigint", compute_checksums)


class TokenReader:
    """Reads individual documents from a store without Spark, e.g. in a training job or a viewer."""

    def __init__(self, path: str):
        self._files, self._root = pyarrow.fs.FileSystem.from_uri(
            path if ":" in path else os.path.abspath(path)
        )
        [manifest] = self._table("manifest").to_pylist()
        self._decoder = ShardDecoder(
            Codec(manifest["dictionary"], manifest["id_bytes"])
        )

    def ids(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first match for ``doc_id``, reading only the header, index and one frame."""
        shards = self._table(
            "catalog",
            (pc.field("first_doc_id") <= doc_id) & (pc.field("last_doc_id") >= doc_id),
        )
        if not len(shards):
            raise KeyError(doc_id)
        with self._files.open_input_file(
            f"{self._root}/shards/{shards.sort_by('shard')['file'][0]}"
        ) as shard:
            header = self._decoder.header(shard.read(HEADER_BYTES))
            index = np.frombuffer(
                shard.read(header["n_docs"] * INDEX_ENTRY.itemsize), INDEX_ENTRY
            )
            key, offset, n_bytes, n_tokens = index[
                index["doc_id"][: header["n_named"]].searchsorted(doc_id)
            ].item()
            if key != doc_id:
                raise KeyError(doc_id)
            return self._decoder.ids(
                shard.read_at(n_bytes, HEADER_BYTES + index.nbytes + offset), n_tokens
            )

    def _table(self, name: str, predicate: pc.Expression | None = None) -> pa.Table:
        return pq.read_table(
            f"{self._root}/{name}.parquet", filesystem=self._files, filters=predicate
        )


def _sample_and_size(docs: DataFrame, options: StoreOptions) -> tuple[list[str], int]:
    """Return the dictionary training texts, sampled before the shuffle, and the total size of all texts in bytes."""
    metrics = Observation()
    size = octet_length("text")
    hashed = docs.select(xxhash64("doc_id", "text").alias("lot"), sanitised_text())
    is_sampled = pmod("lot", lit(max(docs.count(), 1))) < 2 * options.sample_docs
    observed = hashed.observe(metrics, F.sum(size).alias("bytes"))
    sample = checkpoint(
        observed.filter(is_sampled & (size <= options.sample_doc_bytes))
    )
    return [
        row.text for row in sample.distinct().orderBy("lot").take(options.sample_docs)
    ], metrics.get["bytes"] or 0


def _read_shard_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.load(f"{path}/shards", "binaryFile")


def _read_catalog(spark: SparkSession, path: str) -> DataFrame:
    header = from_json(
        substring("content", 1, HEADER_BYTES).cast("string"),
        HEADER_FIELDS,
        {"mode": "FAILFAST"},
    )
    file_name = substring_index("path", "/", -1).alias("file")
    headers = _read_shard_files(spark, path).select(file_name, inline(array(header)))
    window = SlicedWindow([], ["shard"])
    running_totals = window.running_total(
        window.slice(checkpoint(headers)), col("n_tokens"), "start"
    )
    return running_totals.withColumn("start", expr("start - n_tokens")).drop(
        SLICE_COLUMN
    )


def _decode_shards(
    spark: SparkSession,
    path: str,
    name: str,
    data_type: str,
    build_column: Callable[[list[np.ndarray]], object],
) -> DataFrame:
    """Decode all shards and add column ``name`` by applying ``build_column`` to batches of token id arrays."""
    manifest = spark.read.parquet(f"{path}/manifest.parquet").first()
    codec = Codec(bytes(manifest.dictionary), manifest.id_bytes)

    def to_columns(documents: list[tuple]) -> Columns:
        shard_ids, doc_ids, offsets, ids = map(list, zip(*documents))
        sizes = list(map(len, ids))
        return {
            "shard": shard_ids,
            "doc_id": doc_ids,
            "before": offsets,
            "n_tokens": sizes,
            name: build_column(ids),
        }

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        decoder = ShardDecoder(codec)
        buffer = []
        buffered_tokens = 0
        for content in chain.from_iterable(batch["content"] for batch in batches):
            for document in decoder.documents(content.as_buffer()):
                buffer.append(document)
                buffered_tokens += len(document[-1])
                if (
                    buffered_tokens >= _TOKEN_BATCH_SIZE
                    or len(buffer) >= _DOCUMENT_BATCH_SIZE
                ):
                    yield to_columns(buffer)
                    buffer, buffered_tokens = [], 0
        if buffer:
            yield to_columns(buffer)

    schema = f"shard bigint, doc_id bigint, before bigint, n_tokens bigint, {name} {data_type}"
    files = _read_shard_files(spark, path).select("content")
    shard_offsets = materialise_with_size(
        spark.read.parquet(f"{path}/catalog.parquet").select("shard", "start")
    )
    if files.count() != shard_offsets.rows:
        raise ValueError(f"The store at {path} should have {shard_offsets.rows} shards")
    documents = stream(files, decode, schema).join(
        shard_offsets.join_side, "shard", "left"
    )
    return documents.selectExpr("doc_id", "start + before AS start", "n_tokens", name)
