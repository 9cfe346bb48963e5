"""Queries that run each operator on a full table with default options, given a directory of corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, concat_ws, expr, sha2, transform

from kerbside.llm import (
    bpe,
    chat_repair,
    chats,
    decontamination,
    embedding_dedup,
    jaccard,
    pii,
    pseudo_likelihood,
    repeats,
    secret_scan,
    spelling,
    token_store,
    toxicity,
)
from kerbside.llm.corpus import load
from kerbside.llm.spans import span_report
from kerbside.operators.unions import union_all
from kerbside.sources.scratch import new_scratch_path


def is_held_out() -> Column:
    """Return whether a document is in the 20% evaluation split. Documents with a null id are never held out."""
    return expr("crc32(string(doc_id)) % 5 <=> 0")


def learn_corpus_lexicon(spark: SparkSession, data_dir: str) -> toxicity.Lexicon:
    """Learn the toxicity lexicon from the labelled documents in the training split."""
    labels = load(spark, data_dir, "labels").filter(~is_held_out())
    return toxicity.learn_lexicon(load(spark, data_dir, "documents"), labels)


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a masked language model on all documents and return the pseudo-likelihood of each."""
    corpus = pseudo_likelihood.tokenize(load(spark, data_dir, "documents"))
    return pseudo_likelihood.score_documents(
        corpus, pseudo_likelihood.train_model(corpus)
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    tokenizer = bpe.Tokenizer.from_file(tokenizer_path)
    return bpe.encode_texts(
        load(spark, data_dir, "documents"), tokenizer, decode_again=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, flagging one document per cluster to keep."""
    return jaccard.jaccard_join(load(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those held out from training."""
    return toxicity.score_toxicity(
        load(spark, data_dir, "documents"), learn_corpus_lexicon(spark, data_dir)
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
        "n_matches",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document, detected by rules and by a classifier fitted on the corpus."""
    docs = load(spark, data_dir, "documents")
    return pii.find_pii(docs, pii.train_classifier(docs)).select(
        "doc_id", *span_report(col("pii"), pii.BASE_KINDS)
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credential spans in each document, detected by rules and by formats learnt from the corpus."""
    docs = load(spark, data_dir, "documents")
    formats = secret_scan.learn_formats(
        docs, secret_scan.extract_labelled_credentials(docs)
    )
    scanned = secret_scan.find_secrets(docs, formats)
    return scanned.select(
        "doc_id", *span_report(col("secrets"), secret_scan.BASE_RULES)
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's connected component of near duplicates and link count, flagging one per component."""
    return embedding_dedup.link_embeddings(load(spark, data_dir, "embeddings"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and passages across the corpus, and report what was removed from each document."""
    removed_chars, line_chars = (
        expr(
            f"aggregate({spans_col}, 0L, (total, span) -> total + span.end - span.start)"
        )
        for spans_col in ("removed", "removed_lines")
    )
    return repeats.remove_repeats(load(spark, data_dir, "documents")).select(
        "doc_id",
        removed_chars.alias("removed_chars"),
        line_chars.alias("line_chars"),
        (removed_chars - line_chars).alias("excerpt_chars"),
        _format_spans("removed"),
        "text",
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as ChatML, dropping duplicates and prefixes of longer conversations."""
    rendered = chats.format_chats(load(spark, data_dir, "conversations"))
    return rendered.select("conv_id", "n_turns", "text", _format_spans("trained_spans"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is contaminated with benchmark text, and which items it matches."""
    flagged = decontamination.flag_contaminated(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )
    return flagged.selectExpr(
        "doc_id",
        "contaminated",
        "bigint(size(leaks)) AS n_items",
        "array_join(leaks.item_id, ',') AS items",
        "array_min(leaks.edits) AS fewest_edits",
        "array_join(common_items, ',') AS common_items",
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write all documents to a token store in a new directory, and read back each one's location and checksum."""
    output_dir = output_dir or new_scratch_path(spark, "tokens")
    token_store.write_tokens(
        load(spark, data_dir, "documents"), output_dir, tokenizer_path
    )
    return token_store.read_checksums(spark, output_dir)


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the turns of all conversations, repaired so that user and assistant roles alternate."""
    return chat_repair.repair_conversations(
        load(spark, data_dir, "conversations")
    ).turns


def repair_summary(turns: DataFrame, expected: DataFrame) -> DataFrame:
    """Repair ``turns`` and return each conversation's report with its transcript digest, ``repaired_sha256``.

    A ``conv_id`` in ``expected`` that has no turns is reported as an empty conversation.
    """
    repairs = chat_repair.repair_conversations(turns)
    digests = chat_repair.transcript_digests(repairs.turns)
    combined = union_all(
        [expected.select("conv_id").distinct(), repairs.report, digests]
    )
    return combined.groupBy("conv_id").agg(
        *(
            expr(f"ifnull(max({name}), 0) AS {name}")
            for name in [*chat_repair.FAULTS, "cost"]
        ),
        expr("ifnull(max(audit), '') AS audit"),
        expr("ifnull(max(sha256), sha2('', 256)) AS repaired_sha256"),
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word in the documents to the more frequent spelling it is a variant of, if any."""
    return spelling.group_variants(
        spelling.extract_words(load(spark, data_dir, "documents"))
    )


def _format_spans(spans_col: str) -> Column:
    """Serialise spans as ``start:end,start:end`` so that any table format can store them."""
    return array_join(
        transform(spans_col, lambda span: concat_ws(":", span.start, span.end)), ","
    ).alias(spans_col)
