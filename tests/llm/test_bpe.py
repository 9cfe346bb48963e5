"""BPE encoding matches the tokenizers library and round-trips every text."""

import hashlib
import os
import random
import string
import sys

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbside.llm import bpe, queries
from tests.llm.samples import make_docs_with_ids, random_text, with_conflicting_columns
from tests.support import assert_same_rows

EDGE_CASE_FRAGMENTS = [
    "'s",
    "'",
    "'re",
    "'ll",
    "'S",
    "l",
    " ",
    "  ",
    "\n",
    "\t",
    "a",
    "aaa",
    "é",
    "1",
    "٣",
    "!",
    "😀",
    "\0",
    "\x1c",
]
EDGE_CASE_FRAGMENTS += ["\x85", "\xa0", "<|endoftext|>", "<|"]


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.Tokenizer.from_file()


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_TOKENIZER)
    )


def assert_matches_reference(tokenizer, library, texts):
    ids = tokenizer.encode(texts)
    assert ids.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert tokenizer.decode(ids) == texts


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_arbitrary_text_matches_reference_and_round_trips(tokenizer, library, texts):
    assert_matches_reference(tokenizer, library, texts)


def test_unicode_pretokenization_matches_reference(tokenizer, library):
    code_points = (
        code
        for code in range(0, sys.maxunicode // 5, 23)
        if not 0xD800 <= code < 0xE000
    )
    assert_matches_reference(
        tokenizer, library, [f"{chr(code)}'s 1{chr(code)}" for code in code_points]
    )


def test_very_long_words_are_merged_without_chunking(tokenizer, library):
    letters = "".join(random.Random(0).choices(string.ascii_lowercase, k=20_000))
    assert_matches_reference(
        tokenizer, library, [letters, "a" * 100_001, " " * 50_000 + "x"]
    )


def test_decoding_partial_utf8_sequences_matches_reference(tokenizer, library):
    rng = random.Random(1)
    sequences = [rng.choices(range(300), k=12) for _ in range(300)]
    assert tokenizer.decode(pa.array(sequences)) == [
        library.decode(ids, skip_special_tokens=False) for ids in sequences
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Tokenizer.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_edge_case_rows_round_trip(spark, tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, random_text(0, 400_000)),
    ]
    encoded = bpe.encode_texts(
        with_conflicting_columns(make_docs_with_ids(spark, rows)), tokenizer
    )
    result = (
        bpe.decode_ids(encoded, tokenizer)
        .select("doc_id", "decoded", "n_tokens", "score")
        .collect()
    )
    assert [(row.doc_id, row.decoded) for row in result] == [
        (doc_id, text or "") for doc_id, text in rows
    ]
    assert [row.n_tokens for row in result[:3]] == [0, 0, 2] and {
        row.score for row in result
    } == {"mine"}


def test_null_and_unknown_ids_are_skipped(spark, tokenizer):
    df = spark.createDataFrame(
        [(None,), ([],), ([64, None, 99_999, -4, 65],)], "token_ids array<int>"
    )
    assert [row.decoded for row in bpe.decode_ids(df, tokenizer).collect()] == [
        "",
        "",
        "ab",
    ]


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert bpe.encode_texts(make_docs_with_ids(spark, []), tokenizer).collect() == []


def test_round_trip_query_digests_match_reference(spark, library, sample_dir):
    def compute_digests(text: str | None) -> tuple:
        ids = library.encode(text or "", add_special_tokens=False).ids
        payloads = ",".join(map(str, ids)), library.decode(
            ids, skip_special_tokens=False
        )
        return len(ids), *(
            hashlib.sha256(payload.encode()).hexdigest() for payload in payloads
        )

    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    assert_same_rows(
        queries.bpe_round_trip(spark, sample_dir),
        [(doc.doc_id, *compute_digests(doc.text)) for doc in docs],
    )
