"""Tests for secret detection using base rules and grammars inferred from known credentials."""

import hashlib
import random
import re
import string
import uuid

import numpy as np
import pytest
from pyspark.sql.functions import col

from kerbside.llm import automata
from kerbside.llm.secret_scan import (
    ALPHABET,
    BASE_RULES,
    find_secrets,
    extract_labelled_credentials,
    learn_formats,
)
from kerbside.llm.spans import span_report
from tests.llm.samples import (
    collect_by_doc_id,
    documents,
    make_docs_with_ids,
    random_text,
    with_conflicting_columns,
)


# All credentials in this file are synthetic test data.
def make_service_key(seed: int) -> str:
    return "zq_live_" + "".join(
        random.Random(seed).choices(string.ascii_letters + string.digits, k=24)
    )


def scan_for_secrets(docs):
    return find_secrets(docs, learn_formats(docs, extract_labelled_credentials(docs)))


def test_base_rules_report_full_matches_with_code_point_offsets(spark):
    cases = {
        '😀 API_KEY" = "abcdefghijkl"': "assign:2:26",
        "password=tooshort": "",
        "token:0123456789abcdef": "assign:0:22,hex:6:22",
        "xAKIA0123456789ABCD AKIA012345678": "access:1:19",
        "secret=secret=abcdefghijkl": "assign:0:26",
        "to\N{KELVIN SIGN}en=abcdefghijkl 0123456789abcde": "",
    }
    report = scan_for_secrets(documents(spark, cases)).select(
        "doc_id", *span_report(col("secrets"), BASE_RULES)
    )
    assert collect_by_doc_id(report, "base_sha256") == [
        hashlib.sha256(spans.encode()).hexdigest() for spans in cases.values()
    ]
    assert collect_by_doc_id(report, "n_assign") == [1, 0, 1, 0, 1, 0]


def test_learned_format_detects_unlabelled_keys_but_not_long_words(spark):
    labelled = [
        f"{random_text(n, 40)} api_key = {make_service_key(n)}" for n in range(150)
    ]
    unlabelled = [
        f"use {make_service_key(n)} {random_text(n, 5)}" for n in range(200, 250)
    ]
    non_secrets = [
        "Donaudampfschifffahrtsgesellschaft",
        "a_rather_long_variable_name",
        "usr/share/doc/readme-first",
    ]
    spans_by_doc = collect_by_doc_id(
        scan_for_secrets(documents(spark, labelled + unlabelled + non_secrets)),
        "secrets",
    )
    assert all(
        [span.kind for span in spans] == ["assign"] for spans in spans_by_doc[:150]
    )
    assert all(
        [span[:4] for span in spans] == [(4, 36, "assign_format", False)]
        for spans in spans_by_doc[150:200]
    )
    assert spans_by_doc[200:] == [[], [], []]


def test_learns_formats_from_credentials_table(spark):
    examples = [("service", make_service_key(n)) for n in range(100)] + [
        (None, "x"),
        ("service", None),
        ("empty", ""),
    ]
    docs = documents(spark, [random_text(0, 500), f"<{make_service_key(500)}>"])
    formats = learn_formats(
        docs, spark.createDataFrame(examples, "kind string, credential string")
    )
    assert collect_by_doc_id(find_secrets(docs, formats), "secrets.kind") == [
        [],
        ["service_format"],
    ]


def test_scores_short_dotted_credential_as_single_span(spark):
    def make_door_code(seed: int) -> str:
        return "Q7.{}.Z{}=".format(*random.Random(seed).choices(range(100, 1000), k=2))

    docs = documents(spark, [random_text(0, 50_000), f"It is {make_door_code(500)}."])
    examples = spark.createDataFrame(
        [("door", make_door_code(n)) for n in range(300)],
        "kind string, credential string",
    )
    _, [span] = collect_by_doc_id(
        find_secrets(docs, learn_formats(docs, examples)), "secrets"
    )
    assert span[:3] == (6, 18, "door_format")


def test_spans_match_regex_and_automaton_reference_implementation(spark):
    rng = random.Random(0)

    def make_fragment() -> str:
        key = make_service_key(rng.randrange(10**6))
        digest = f"{rng.getrandbits(128):032x}"
        fake_secrets = [
            f"token = {key}",
            key,
            f"x={key}.",
            f"{key}.{key}",
            digest,
            digest[:14],
            f"AKIA{digest.upper()}",
        ]
        return rng.choice(
            [
                *fake_secrets,
                f"id={uuid.UUID(digest)}",
                *(random_text(rng.randrange(10**6), 30) for _ in range(4)),
            ]
        )

    texts = [" ".join(make_fragment() for _ in range(n % 9)) for n in range(400)] + [
        str(uuid.UUID(int=rng.getrandbits(128)))
    ]
    docs = documents(spark, texts)
    formats = learn_formats(docs, extract_labelled_credentials(docs))

    def log_likelihood(automaton: automata.Automaton, candidate: str) -> float:
        state, total = 0, 0.0
        for symbol in [*(ALPHABET.index(char) + 1 for char in candidate), 0]:
            state, total = (
                automaton.follows[state, symbol],
                total + automaton.log_probs[state, symbol],
            )
        return total

    def find_expected_spans(text: str) -> set[tuple]:
        matches = [
            (kind, min_length, match)
            for kind, (pattern, min_length) in BASE_RULES.items()
            for match in re.finditer(pattern, text)
        ]
        spans = {
            (*match.span(), kind)
            for kind, min_length, match in matches
            if len(match.groups()[-1]) >= min_length
        }
        base_offsets = {pos for start, end, _ in spans for pos in range(start, end)}
        format_offsets = set()
        candidates = []
        without_uuids = re.sub(r"\w{8}-\w{4}-\w{4}-\w{4}-\w{12}", " " * 36, text)
        for match in [
            *re.finditer(r"[\w+/.=-]{11,}[\w+/=-]", without_uuids),
            *re.finditer(r"[\w+/-]{12,}", without_uuids),
        ]:
            log_prob, kind = max(
                (log_likelihood(automaton, match[0]), kind)
                for kind, automaton in formats.kinds.items()
            )
            candidates.append(
                (
                    log_likelihood(formats.ordinary, match[0]) - log_prob,
                    *match.span(),
                    f"{kind}_format",
                )
            )
        for neg_log_ratio, start, end, kind in sorted(candidates):
            if (
                neg_log_ratio <= -25
                and not base_offsets.issuperset(range(start, end))
                and format_offsets.isdisjoint(range(start, end))
            ):
                spans.add((start, end, kind))
                format_offsets.update(range(start, end))
        return spans

    spans_by_doc = [
        {span[:3] for span in spans}
        for spans in collect_by_doc_id(find_secrets(docs, formats), "secrets")
    ]
    assert (
        spans_by_doc == list(map(find_expected_spans, texts)) and not spans_by_doc[-1]
    )
    assert (
        sum(kind == "assign_format" for spans in spans_by_doc for *_, kind in spans)
        > 200
    )


def test_state_merging_recovers_a_small_grammar():
    rng = random.Random(0)

    def sample() -> list[int]:
        return [1, *[2, 3] * int(rng.expovariate(0.3)), 4]

    automaton = automata.infer_automaton([sample() for _ in range(2000)], symbols=5)
    assert len(automaton.follows) == 4
    valid_log_prob, invalid_log_prob = automaton.log_likelihoods(
        np.array([1, 2, 3, 4, automata.END, 1, 3, 2, 4, automata.END])
    )
    assert (
        np.exp(valid_log_prob)
        == pytest.approx(np.exp(-0.3) * (1 - np.exp(-0.3)), abs=0.02)
        and invalid_log_prob < -15
    )


def test_handles_edge_case_rows(spark):
    long_text = "word " * 300_000 + "f" * 2_000_000
    rows = [
        (1, None),
        (2, ""),
        (None, "a" * 16),
        (3, "none"),
        (3, "none"),
        (4, long_text),
    ]
    result = (
        scan_for_secrets(with_conflicting_columns(make_docs_with_ids(spark, rows)))
        .select("secrets.end", "kind")
        .collect()
    )
    assert [row.end for row in result] == [
        [],
        [],
        [16],
        [],
        [],
        [len(long_text)],
    ] and result[0].kind == "mine"
