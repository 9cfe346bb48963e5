"""Tests that every corpus pipeline stage is applied and every query handles empty tables."""

import pytest

import corpus_pipeline
from kerbside.llm import bpe, queries
from kerbside.llm.corpus import TABLES, load
from tests.llm.samples import random_text, with_conflicting_columns
from tests.support import assert_same_rows

QUERIES = [
    queries.document_likelihoods,
    queries.bpe_round_trip,
    queries.similar_documents,
    queries.toxicity_scores,
    queries.personal_data_spans,
    queries.secret_spans,
    queries.similar_embeddings,
    queries.documents_without_repeats,
    queries.formatted_chats,
    queries.benchmark_leaks,
    queries.stored_tokens,
    queries.repaired_conversations,
    queries.spelling_variants,
    corpus_pipeline.run,
]


def write_tables(spark, data_dir, **rows_by_table) -> str:
    for name, schema in TABLES.items():
        spark.createDataFrame(rows_by_table.get(name, []), schema).coalesce(
            1
        ).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("empty-corpus"))


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_returns_no_rows_for_empty_tables(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # The toxic word and the email address are synthetic test data.
    item = random_text(1000, 30)
    clean = {n: random_text(n, 60) for n in range(40)}
    toxic = {n: f"{random_text(n, 60)} blorgh" for n in range(40, 60)}
    unlabelled = [
        (60, random_text(40, 60)),
        (61, f"{clean[0]} too"),
        (62, f"{random_text(62, 40)} {item}"),
        (63, "mail a@example.org"),
    ]
    edge_cases = [
        (1, clean[1]),
        (None, "no id"),
        (70, None),
        (71, ""),
        (72, random_text(72, 150_000)),
    ]
    data_dir = write_tables(
        spark,
        tmp_path,
        documents=[
            (n, text, None, None, len(text or ""))
            for n, text in [*(clean | toxic).items(), *unlabelled, *edge_cases]
        ],
        labels=[(n, None, int(n in toxic)) for n in range(60)],
        benchmark=[(1, item)],
    )
    docs = with_conflicting_columns(load(spark, data_dir, "documents"))
    counts = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        input_dtypes = docs.dtypes
        docs = spark.read.parquet(f"{data_dir}/{name}")
        counts.append(docs.count())
        assert docs.dtypes == input_dtypes or name == "bpe"
    assert counts == [49, 46, 45, 45, 45]
    assert_same_rows(docs.select("decoded").distinct(), [("mine",)])

    retained_rows = [
        *clean.items(),
        unlabelled[0],
        (63, "mail [EMAIL]"),
        (None, "no id"),
        (70, ""),
        edge_cases[-1],
    ]
    expected = [(n, text, len(text), True) for n, text in retained_rows]
    for result in (docs, corpus_pipeline.run(spark, data_dir)):
        decoded_df = bpe.decode_ids(result, bpe.Tokenizer.from_file())
        assert_same_rows(
            decoded_df.select("doc_id", "decoded", "n_chars", "lossless"), expected
        )
