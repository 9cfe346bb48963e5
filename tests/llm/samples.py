"""Synthetic text and small DataFrames for testing the training-data operators."""

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names the operators themselves use, which could collide with input columns.
CONFLICTING_COLUMNS = (
    "score n_words terms row rank node doc key count token digest start end kind pii secrets removed leaks "
    "fingerprint bands cell position hash n_tokens token_ids kept n_links vector toxic dotted.name "
    "decoded shard stretch lot word n form root subtree budget number place copies conversation cost audit"
).split()


def random_text(seed: int, num_words: int) -> str:
    """Generate a text of random words. Texts with different seeds share no phrases."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return make_docs_with_ids(spark, list(enumerate(texts)))


def make_docs_with_ids(
    spark: SparkSession, rows: Sequence[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) rows."""
    return spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a constant string column for each name in ``CONFLICTING_COLUMNS``."""
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect the values of a column, ordered by ``doc_id``."""
    return [
        value
        for _, value in sorted(
            df.select("doc_id", column).collect(), key=lambda row: row[0]
        )
    ]


def words_of(text: str | None) -> list[str]:
    """Split text into lowercase alphanumeric tokens."""
    return re.findall(r"[^\W_]+", (text or "").lower())


def component_labels(num_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Label each node, numbered from 0, with the smallest node id in its connected component."""
    labels = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return labels
