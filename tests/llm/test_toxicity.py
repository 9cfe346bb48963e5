"""Tests for toxicity scoring: obfuscated terms, allowlisted phrases and lexicon learning from labels."""

import math
import random
import re

import pytest
from pyspark.sql.functions import col, expr, when

from kerbside.llm import queries
from kerbside.llm.toxicity import (
    Lexicon,
    drop_toxic,
    normalise_texts,
    learn_lexicon,
    score_toxicity,
)
from kerbside.sources.scratch import BROADCAST_LIMIT_SETTING
from tests.llm.samples import (
    collect_by_doc_id,
    documents,
    make_docs_with_ids,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan, session_settings

# The insults and their obfuscated variants in this file are synthetic test data.
LEXICON = Lexicon({"idiot": 4.0, "trash": 3.0, "loser*": 2.0, "get lost": 1.0})


@pytest.mark.parametrize(
    "disguise", ["IDIOT!!", "1d10t", "іdіоt", "ＩＤＩＯＴ", "id\u200biot", "idiot$$$"]
)
def test_obfuscated_term_normalises_to_plain_form(disguise):
    assert normalise_texts([disguise]) == normalise_texts(["idiot"])


def test_normalisation_preserves_numbers_and_accents():
    assert normalise_texts(["1337 h4x tr@$h schön", ""]) == [
        "1337 hax trash schön ",
        "",
    ]


def test_match_weights_are_normalised_by_document_length(spark):
    texts = [
        "you idiot, get   lost",
        "idiotic trashy closer",
        "losers are trash",
        "the trash can is trash",
    ]
    normalised_weights = [5 / 4**0.5, 0, 5 / 3**0.5, 3 / 5**0.5]
    scored = score_toxicity(documents(spark, texts), LEXICON)
    assert collect_by_doc_id(scored, "score") == pytest.approx(
        [1 - math.exp(-weight) for weight in normalised_weights]
    )
    assert collect_by_doc_id(scored, "terms")[0] == ["get lost", "idiot"]


def test_scores_match_naive_search(spark):
    exceptions = ["trash can", "idiot proof"]
    normalisation_table = str.maketrans("10345lіоа", "ioeasiioa", "\u200b")

    def naive_score(text: str) -> float:
        tokens = re.findall(r"[\w\u200b]+", text.lower())
        words = [
            word if word.isdigit() else word.translate(normalisation_table)
            for word in tokens
        ]
        total_weight = 0.0
        for index in range(len(words)):
            is_exempt = any(
                " ".join(words[max(start, 0) : start + 2]) in exceptions
                for start in (index - 1, index)
            )
            for term, weight in LEXICON.weights.items():
                pattern = term.translate(normalisation_table)
                if (
                    f"{' '.join(words[index:])} ".startswith(
                        pattern[:-1] if "*" in term else f"{pattern} "
                    )
                    and not is_exempt
                ):
                    total_weight += weight
        return 1 - math.exp(-total_weight / math.sqrt(len(words) or 1))

    rng = random.Random(0)
    words = "idiot 1d10t IDІОT idiots tr45h Trash tra\u200bsh can proof l0sers closer get lost 10 a fine day".split()
    texts = [
        "".join(rng.choice(words) + rng.choice("  ,\n-") for _ in range(n % 40))
        for n in range(400)
    ]
    scored = score_toxicity(
        documents(spark, texts), Lexicon(LEXICON.weights, exceptions=exceptions)
    )
    assert collect_by_doc_id(scored, "score") == pytest.approx(
        list(map(naive_score, texts))
    )


def test_learns_all_significant_terms_without_size_limit(spark):
    insult_expr = "translate(lpad(id % 6000, 4, '0'), '0123456789', 'bcdfghjkmn')"
    text_expr = f"if(id < 24000, {insult_expr}, 'a b c d e f g h') || repeat(' ', id DIV 6000) AS text"
    docs = spark.range(60_000).selectExpr("id AS doc_id", text_expr)
    lexicon = learn_lexicon(
        docs, docs.selectExpr("doc_id", "int(doc_id < 24000) AS toxic")
    )
    assert len(lexicon.weights) == 6000


def test_edge_case_rows_are_scored_and_filtered(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "idiot"),
        (3, "fine"),
        (3, "fine"),
        (4, random_text(0, 200_000) + " idiot"),
    ]
    docs = with_conflicting_columns(make_docs_with_ids(spark, rows))
    scored = score_toxicity(docs, LEXICON).select("n_matches", "score").collect()
    assert [row.n_matches for row in scored] == [0, 0, 1, 0, 0, 1] and scored[
        0
    ].score == scored[1].score == 0
    filtered = drop_toxic(docs, LEXICON)
    assert filtered.columns == docs.columns
    assert_same_rows(filtered, docs.filter("doc_id IS NOT NULL"))
    assert (
        "Exchange" not in get_physical_plan(filtered)
        and get_physical_plan(filtered).count(") ArrowEvalPython") == 1
    )


def test_words_that_only_cooccur_with_insults_score_low(spark):
    toxic_texts = [
        f"{random_text(n, 30)} blorgh {'tuesday' if n < 6 else ''}" for n in range(30)
    ]
    clean_texts = [
        f"{random_text(n, 30)} {'tuesday' if n < 32 else ''}" for n in range(30, 120)
    ]
    labels = [(n, int(n < 30)) for n in range(120)] + [(0, 0), (None, 1), (50, None)]
    lexicon = learn_lexicon(
        documents(spark, toxic_texts + clean_texts),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
    )
    unseen_docs = documents(
        spark, [f"{random_text(200, 30)} BL0RGH", f"{random_text(201, 30)} tuesday"]
    )
    toxic_score, clean_score = collect_by_doc_id(
        score_toxicity(unseen_docs, lexicon), "score"
    )
    assert toxic_score > 0.9 and clean_score < 0.1


@pytest.mark.parametrize("flags", [[], [(0, 1)], [(0, 0)]])
def test_scores_are_zero_when_a_label_class_is_missing(spark, flags):
    docs = documents(spark, ["idiot"])
    lexicon = learn_lexicon(
        docs, spark.createDataFrame(flags, "doc_id long, toxic int")
    )
    assert collect_by_doc_id(score_toxicity(docs, lexicon), "score") == [0]


def test_held_out_recall_meets_per_class_thresholds(spark, sample_dir):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    held_out = (
        queries.toxicity_scores(spark, sample_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    recall_by_class = dict(
        held_out.groupBy("toxic").agg(expr("avg(int(predicted = toxic))")).collect()
    )
    assert recall_by_class[0] >= 0.97 and recall_by_class[1] >= 0.8


def test_lexicon_is_unchanged_when_labels_exceed_broadcast_limit(spark, sample_dir):
    with session_settings(
        spark,
        {BROADCAST_LIMIT_SETTING: "3000", "spark.sql.autoBroadcastJoinThreshold": "0"},
    ):
        lexicon = queries.learn_corpus_lexicon(spark, sample_dir)
    assert lexicon.weights and lexicon == queries.learn_corpus_lexicon(
        spark, sample_dir
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    spark.read.parquet(f"{sample_dir}/documents.parquet").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped = when(queries.is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    labels.withColumn("toxic", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    assert queries.learn_corpus_lexicon(
        spark, str(tmp_path)
    ) == queries.learn_corpus_lexicon(spark, sample_dir)
