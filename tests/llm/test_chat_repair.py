"""Conversation repair picks the minimum-cost edits, breaking ties by the lexicographically smallest audit."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import count, expr

from kerbside.llm.chat_repair import repair_conversations
from kerbside.llm.queries import repair_summary
from kerbside.llm.turn_edits import ANY_FINAL, EditCosts, TurnEditor, Grammar
from tests.llm.plain_versions import build_repair_reports, repair_conversation
from tests.llm.samples import with_conflicting_columns
from tests.support import assert_same_rows

# All chat turns in this file are synthetic test data and deliberately malformed.
ROLES = ["user", "assistant"] * 3 + ["system", "tool", "User", "", None]
TEXTS = ["Same.", "cut off", " \t\n", "", None, "Really? \n", "Dots.\xa0"]


def table(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def random_rows(seed: int, num_conversations: int, max_turns: int) -> list[tuple]:
    rng, rows = random.Random(seed), []
    for conv_id in [None, *range(num_conversations)]:
        for index in range(rng.randint(1, max_turns)):
            turn = rng.choice([2 * index] * 8 + [2 * index - 2, 2 * index - 1, None])
            text = (
                rng.choice(TEXTS)
                if rng.random() < 0.3
                else f"Turn {index}{rng.choice('.!?, ')}"
            )
            rows += [(conv_id, turn, rng.choice(ROLES), text)] * rng.choice(
                [1] * 8 + [2, 3]
            )
    return rng.sample(rows, len(rows))


def test_short_role_sequence_repairs_match_brute_force():
    def generate_edit_scripts(initials: str):
        insertions = [
            [
                ("", "", 0),
                ("I", "u", 2),
                ("I", "a", 2),
                ("II", "ua", 4),
                ("II", "au", 4),
            ]
        ] * (len(initials) + 1)
        edits = [
            [("K", initial, 0), ("R", "u", 2), ("R", "a", 2), ("D", "", 3)]
            for initial in initials
        ]
        for script in itertools.product(
            insertions[0], *itertools.chain(*zip(edits, insertions))
        ):
            ops, roles, costs = zip(*script)
            if re.fullmatch("(s?(ua)+)?", "".join(roles)):
                yield sum(costs), "".join(ops)

    sequences = [
        "".join(seq)
        for length in (1, 2, 3)
        for seq in itertools.product("sua", repeat=length)
    ] + ["x", "ux"]
    valid_turn = {"number": 1, "must_go": False, "truncated": 0, "copies": 1}
    chunks = pa.array(
        [[{"initial": initial, **valid_turn} for initial in seq] for seq in sequences]
    )
    actual = TurnEditor(Grammar(), EditCosts()).edit(
        chunks, np.zeros(len(sequences), int), np.full(len(sequences), ANY_FINAL)
    )
    assert list(zip(actual["cost"], actual["audit"])) == [
        min(generate_edit_scripts(seq)) for seq in sequences
    ]


def test_reports_match_reference_implementation(spark):
    rows = random_rows(0, 600, 12) + [
        (-1, 0, "user", "x" * 2_000_000),
        (-2, None, None, None),
    ]
    summary = repair_summary(
        with_conflicting_columns(table(spark, rows)),
        table(spark, [(-3, 0, "user", "Lost.")]),
    )
    assert_same_rows(
        summary, [*build_repair_reports(rows), (-3, *repair_conversation([]))]
    )


def test_repairs_are_independent_of_chunk_size(spark, as_if_large):
    rows = random_rows(1, 150, 40)
    unchunked, chunked = (
        repair_conversations(table(spark, rows), stretch_turns=size)
        for size in (1000, 3)
    )
    assert_same_rows(
        chunked.report, [report[:-1] for report in build_repair_reports(rows)]
    )
    assert_same_rows(chunked.turns, unchunked.turns)


def test_ambiguous_role_is_resolved_by_later_edits(spark):
    # A tool may answer the assistant in place of the user, and must be followed by the assistant or a tool.
    transitions = [*Grammar().moves, (3, "t", 4), (4, "t", 4), (4, "a", 3)]
    may_follow = {"": "su", "s": "u", "u": "a", "a": "ut", "t": "ta"}
    new_roles = ("user", "assistant", "tool")
    rows = [(*row[:2], row[2] or "tool", row[3]) for row in random_rows(2, 300, 25)]
    actual = repair_conversations(
        table(spark, rows), Grammar(transitions, new_roles=new_roles), stretch_turns=7
    ).report
    assert_same_rows(
        actual,
        [
            report[:-1]
            for report in build_repair_reports(
                rows, may_follow=may_follow, new_roles=new_roles
            )
        ],
    )


def test_repaired_turns_record_edit_and_source_turn(spark):
    messages = [
        ("system", "Be brief"),
        ("user", "Hi!"),
        ("user", "Hi!"),
        ("user", "Hello."),
        ("user", "Why?"),
    ]
    repairs = repair_conversations(
        table(
            spark, [(7, 10 * index, *message) for index, message in enumerate(messages)]
        )
    )
    assert_same_rows(repairs.report, [(7, 36, 0, 1, 1, 3, 8, "KKDIKR")])
    assert_same_rows(
        repairs.turns.drop("conv_id"),
        [
            (0, "system", "Be brief", "K", 0),
            (1, "user", "Hi!", "K", 10),
            (2, "assistant", "", "I", None),
            (3, "user", "Hello.", "K", 30),
            (4, "assistant", "Why?", "R", 40),
        ],
    )


def test_repairs_very_long_conversation(spark):
    # Every thousandth assistant turn is missing.
    turns = (
        spark.range(100_000)
        .filter("id % 2000 != 1001")
        .selectExpr(
            "1L AS conv_id",
            "id AS turn",
            "if(id % 2 = 0, 'user', 'assistant') AS role",
            "id || '.' AS text",
        )
    )
    repairs = repair_conversations(turns)
    assert_same_rows(
        repairs.report, [(1, 50, 0, 0, 0, 50, 100, ("K" * 1001 + "I" + "K" * 998) * 50)]
    )
    assert_same_rows(
        repairs.turns.agg(count("*"), expr("count_if(turn = source_turn)")),
        [(100_000, 99_950)],
    )


def test_rejects_config_that_cannot_guarantee_repair():
    for make_invalid_config in (
        lambda: Grammar(final=[3]),
        lambda: EditCosts(insert=0),
    ):
        with pytest.raises(ValueError):
            make_invalid_config()
