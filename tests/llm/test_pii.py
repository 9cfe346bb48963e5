"""Tests for rule-based PII detection, additional spans from the classifier, and masking."""

import random
import re

import numpy as np
import pytest

from kerbside.llm.pii import find_pii, train_classifier, mask_pii
from kerbside.llm.weak_labels import estimate_reliabilities, fit_classifier
from tests.llm.samples import (
    collect_by_doc_id,
    documents,
    make_docs_with_ids,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

# All names, addresses and numbers in this file are synthetic test data.
TEXT_FRAGMENTS = [
    "a@b.c",
    "@",
    ".",
    "_",
    "-",
    " ",
    "+",
    "(",
    ")",
    "1",
    "255",
    "256",
    "007",
    "10.0.0",
    "4111 1111 1111 1111",
]
TEXT_FRAGMENTS += ["+49 30 ", "1234567", "😀", "é", "\n", "\ufeff"]


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def plain_spans(text: str) -> list[tuple[int, int, str]]:
    def extract_digits(value: str) -> str:
        return re.sub("[^0-9]", "", value)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 12 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[0])


@pytest.fixture(scope="module")
def plain_vote(spark):
    return train_classifier(documents(spark, []))


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    texts = [
        "a@b.c_d@e.f",
        *(
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 14)))
            for _ in range(3000)
        ),
    ]
    docs = documents(spark, texts)
    spans_by_doc = collect_by_doc_id(find_pii(docs, train_classifier(docs)), "pii")
    assert [
        [span[:3] for span in spans if span.base] for spans in spans_by_doc
    ] == list(map(plain_spans, texts))
    assert {span.kind for spans in spans_by_doc for span in spans} >= {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_classifier_finds_spans_missed_by_base_rules(spark):
    cases = {
        "Dear Anna Beispiel, call 030 1234567.": "Dear [NAME], call [LOCAL_PHONE].",
        "Mrs Quendra Zolt has SSN 123-45-6789": "Mrs [NAME] has SSN [SOCIAL_SECURITY]",
        "IBAN: DE89 3704 0044 0532 0130 00!": "IBAN: [IBAN]!",
        "😀 +1 (555) 555-0100 or x@example.org": "😀 [PHONE] or [EMAIL]",
        "the General Public License, order 030 1234567": None,
        "Marie Street in 2024, version 1.2.3.999, DE00 3704 0044 0532": None,
    }
    docs = documents(spark, cases)
    assert collect_by_doc_id(mask_pii(docs, train_classifier(docs)), "text") == [
        masked or original for original, masked in cases.items()
    ]


def test_masks_overlapping_spans_and_preserves_other_text(spark, plain_vote):
    rows = [(0, "\ufeffa 1.2.3.4@x.org\ufeff b", 0), (1, "+1 555 555 0100@x.org", 0)]
    rows += [(2, "nothing", 99), (3, None, None)]
    masked_df = mask_pii(
        spark.createDataFrame(rows, "doc_id long, text string, n_chars long"),
        plain_vote,
    )
    assert collect_by_doc_id(masked_df, "text") == [
        "\ufeffa [EMAIL]\ufeff b",
        "[PHONE][EMAIL]",
        "nothing",
        None,
    ]
    assert collect_by_doc_id(masked_df, "n_chars") == [13, 14, 99, None]
    assert not re.search(
        "Python|Arrow|Exchange", get_physical_plan(masked_df).replace("PythonRDD", "")
    )


def test_handles_edge_case_rows_and_long_repetitive_text(spark, plain_vote):
    long_texts = [
        "a" * 500_000,
        "1" * 500_000,
        "1 " * 200_000,
        "x@" + "a." * 200_000 + "b",
        "é 1.2.3.4, " * 20_000,
    ]
    rows = [
        (1, None),
        (2, ""),
        (None, "a@b.c"),
        (3, "a@b.c"),
        (3, "a@b.c"),
        *enumerate(long_texts, 4),
    ]
    docs = with_conflicting_columns(make_docs_with_ids(spark, rows))
    masked_df = mask_pii(docs, plain_vote)
    assert masked_df.columns == docs.columns
    expected = [
        None,
        "",
        *["[EMAIL]"] * 3,
        *long_texts[:3],
        "[EMAIL]",
        "é [IP], " * 20_000,
    ]
    assert [tuple(row) for row in masked_df.select("text", "pii").collect()] == [
        (text, "mine") for text in expected
    ]


def test_recovers_reliabilities_and_breaks_ties_with_features():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.8, 0.65])
    labels = rng.choice([-1, 1], (20_000, 1))
    votes = np.where(rng.random((20_000, 3)) < true_reliabilities, labels, -labels) * (
        rng.random((20_000, 3)) < 0.7
    )
    counts = np.ones(len(votes))
    reliabilities = estimate_reliabilities(votes, counts)
    assert reliabilities == pytest.approx(true_reliabilities, abs=0.03)
    features = np.where(rng.random(labels.shape) < 0.9, labels, -labels)
    scores = np.hstack([votes, features]) @ fit_classifier(
        votes, features, counts, reliabilities
    )
    assert (
        np.mean(np.sign(scores) == labels[:, 0])
        > np.mean(np.sign(votes.sum(axis=1)) == labels[:, 0]) + 0.1
    )
