"""Tests that token store scans and single-document lookups return the same IDs as the tokenizers library."""

import hashlib
import json
import os
import random
import struct
import zlib
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
import tokenizers
import zstandard
from pyspark.errors import PythonException

from kerbside.llm import id_encoder, queries
from kerbside.llm.token_store import (
    StoreOptions,
    TokenReader,
    read_checksums,
    read_tokens,
    write_tokens,
)
from tests.llm.samples import (
    documents,
    make_docs_with_ids,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

TEXT_FRAGMENTS = [
    "'s",
    "'",
    "'ll",
    " ",
    "  ",
    "\n",
    "\t",
    "a",
    "Word",
    "é",
    "12",
    "!",
    "😀",
    "\0",
    "\xa0",
]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|"]


def reference_token_ids(
    texts, tokenizer_file="byte_bpe_50k.json", end_id=0
) -> list[list[int]]:
    tokenizer = tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_file)
    )
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


def shard_files(store_dir) -> list:
    return sorted((store_dir / "shards").glob("part-*"))


@pytest.fixture(scope="module")
def corpus() -> dict[int, str]:
    rng = random.Random(0)
    phrases = [random_text(n, 6) for n in range(300)]
    texts = [
        " ".join(rng.choices(phrases, k=4)) + "".join(rng.choices(TEXT_FRAGMENTS, k=9))
        for _ in range(1500)
    ]
    return dict(zip(rng.sample(range(-(10**12), 10**12), len(texts)), texts))


@pytest.fixture(scope="module")
def store(spark, corpus, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("tokens") / "store"
    write_tokens(
        make_docs_with_ids(spark, list(corpus.items())),
        str(store_dir),
        options=StoreOptions(shard_bytes=5000),
    )
    return store_dir


def test_round_trip_returns_reference_token_ids_in_doc_id_order(spark, corpus, store):
    doc_ids = sorted(corpus)
    token_ids = reference_token_ids(map(corpus.get, doc_ids))
    token_counts = list(map(len, token_ids))
    assert len(shard_files(store)) > 10
    assert_same_rows(
        read_tokens(spark, str(store)),
        zip(doc_ids, accumulate(token_counts, initial=0), token_counts, token_ids),
    )


def test_reads_single_document_without_spark(corpus, store):
    reader = TokenReader(str(store))
    doc_ids = [min(corpus), max(corpus), *list(corpus)[:20]]
    assert [reader.ids(doc_id).tolist() for doc_id in doc_ids] == reference_token_ids(
        map(corpus.get, doc_ids)
    )
    for missing_id in (min(corpus) - 1, min(corpus) + 1):
        with pytest.raises(KeyError):
            reader.ids(missing_id)


def test_shard_matches_documented_format_and_dictionary_improves_compression(
    corpus, store
):
    [dictionary] = pq.read_table(store / "manifest.parquet")["dictionary"].to_pylist()
    content = shard_files(store)[0].read_bytes()
    header = json.loads(content[:512])
    assert header["dictionary_sha256"] == hashlib.sha256(dictionary).hexdigest()

    frames = content[512 + 20 * header["n_docs"] :]
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    size_without_dict = 0
    for doc_id, offset, n_bytes, n_tokens in struct.iter_unpack(
        "<qIII", content[512 : -len(frames)]
    ):
        packed = decompressor.decompress(frames[offset : offset + n_bytes])
        size_without_dict += len(zstandard.compress(packed))
        if offset < 500:
            assert [
                list(struct.unpack(f"<{n_tokens}H", packed))
            ] == reference_token_ids([corpus[doc_id]])
    assert len(frames) < size_without_dict / 2


def test_handles_edge_case_rows(spark, tmp_path, monkeypatch, as_if_large):
    monkeypatch.setattr(id_encoder, "WINDOW_BYTES", 1)
    rows = [
        (None, "no id"),
        (4, random_text(0, 350_000)),
        (2, ""),
        (1, None),
        (3, "twice"),
        (3, "twice"),
        (5, "twice"),
    ]
    write_tokens(
        with_conflicting_columns(make_docs_with_ids(spark, rows)), f"{tmp_path}/store"
    )
    actual = read_tokens(spark, f"{tmp_path}/store").toArrow().sort_by("start")
    sorted_rows = [rows[index] for index in (3, 2, 4, 5, 1, 6, 0)]
    assert actual["doc_id"].to_pylist() == [doc_id for doc_id, _ in sorted_rows]
    assert actual["token_ids"].to_pylist() == reference_token_ids(
        text for _, text in sorted_rows
    )


def test_supports_custom_tokenizer_and_ids_exceeding_uint16(spark, tmp_path):
    texts = ["Hello  World's end", "", "Grüße 123"]
    tokenizer_file = "word_bpe_49k.json"
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_file)
    write_tokens(
        documents(spark, texts),
        f"{tmp_path}/store",
        tokenizer_path,
        StoreOptions(end_id=70_000),
    )
    assert [
        TokenReader(f"{tmp_path}/store").ids(n).tolist() for n in range(3)
    ] == reference_token_ids(texts, tokenizer_file, 70_000)


def test_detects_missing_shard_and_shard_from_another_store(spark, store, tmp_path):
    write_tokens(
        documents(spark, ["other", "texts"]),
        f"{tmp_path}/store",
        options=StoreOptions(shard_bytes=1),
    )
    shard_files(tmp_path / "store")[0].unlink()
    with pytest.raises(ValueError, match="should have 2 shards"):
        read_checksums(spark, f"{tmp_path}/store")
    (tmp_path / "store/shards/part-foreign").write_bytes(
        shard_files(store)[0].read_bytes()
    )
    with pytest.raises(PythonException, match="another dictionary"):
        read_checksums(spark, f"{tmp_path}/store").collect()


def test_stored_tokens_query_matches_reference_checksums(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id")
    token_ids = reference_token_ids(table["text"].to_pylist())
    token_counts = list(map(len, token_ids))
    checksums = [zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)) for ids in token_ids]
    expected = zip(
        table["doc_id"].to_pylist(),
        accumulate(token_counts, initial=0),
        token_counts,
        checksums,
    )
    assert_same_rows(queries.stored_tokens(spark, sample_dir), expected)
