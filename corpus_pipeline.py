"""Prepare a corpus: filter out toxic, duplicate and contaminated documents, mask PII and tokenize.

Each stage takes the session, the previous stage's output and the corpus table directory. All stages but
the last preserve the input columns. Null and empty texts pass every filter, but count as duplicates of
each other, so only one remains. Rows with a null ``doc_id`` are filtered by their text like any other
row. Duplicate rows are removed, texts are never truncated, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbside.llm import bpe, decontamination, jaccard, pii, toxicity
from kerbside.llm.corpus import load, temp_column_name, sanitised_text
from kerbside.llm.queries import learn_corpus_lexicon
from kerbside.session import start_session
from kerbside.sources.scratch import as_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a lexicon learnt from the labelled corpus."""
    return toxicity.drop_toxic(docs, learn_corpus_lexicon(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return jaccard.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return decontamination.drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type and update ``n_chars``."""
    return pii.mask_pii(docs, pii.train_classifier(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``lossless`` (whether the ids decode back to the text).

    Input columns with these names are overwritten. All other columns are preserved.
    """
    backup_col = temp_column_name()
    encoded_df = bpe.encode_texts(
        docs.withColumnRenamed("decoded", backup_col),
        bpe.Tokenizer.from_file(),
        decode_again=True,
    )
    checked_df = encoded_df.withColumn("lossless", col("decoded") == sanitised_text())
    return checked_df.drop("decoded").withColumnRenamed(backup_col, "decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", mask_personal_data),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result as Parquet in the shared directory."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = as_table(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="a new folder for the tokenized documents")
    arguments = parser.parse_args()
    run(start_session("corpus-pipeline"), arguments.tables).write.parquet(
        arguments.output
    )
