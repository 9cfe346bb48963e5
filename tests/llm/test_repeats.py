"""Tests that line and passage deduplication keeps first occurrences and all other text."""

import random

from kerbside.llm.repeats import find_repeats, remove_repeats
from tests.llm.samples import (
    collect_by_doc_id,
    documents,
    make_docs_with_ids,
    random_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows


def test_line_deduplication_matches_sequential_reference(spark, either_size):
    rng = random.Random(0)
    line_pool = [random_text(n, rng.randint(2, 7)) for n in range(120)]
    texts = [
        "\n".join(
            rng.choice([str, str.upper])(line) for line in rng.choices(line_pool, k=6)
        )
        for _ in range(60)
    ]
    seen, expected = set(), []
    for text in texts:
        expected.append("")
        for line in text.splitlines(keepends=True):
            if (words := tuple(words_of(line))) not in seen:
                expected[-1] += line
            seen.add(words)
    assert (
        collect_by_doc_id(remove_repeats(documents(spark, texts)), "text") == expected
    )


def test_deduplicates_short_and_symbol_only_lines_but_keeps_blank_lines(spark):
    texts = [f"Menu\n\nPage {n}\n \n* * *\nAll rights reserved" for n in range(30)] + [
        "---\n*  *\t*\n MENU\r\n---\n"
    ]
    expected = [texts[0], *(f"\nPage {n}\n \n" for n in range(1, 30)), "---\n"]
    assert (
        collect_by_doc_id(remove_repeats(documents(spark, texts)), "text") == expected
    )


def test_keeps_text_that_differs_only_in_symbols(spark):
    expressions = [" ".join(f"x{n} {sign}" for n in range(60)) for sign in "+-"]
    texts = [
        f"Balance: 5\nx = a + b;\n{expressions[0]}",
        f"Balance: -5\nx = a - b;\n{expressions[1]}",
    ]
    assert collect_by_doc_id(remove_repeats(documents(spark, texts)), "text") == texts


def test_reports_removed_lines_separately_from_removed_passages(spark):
    passage = random_text(0, 80)
    result = remove_repeats(
        documents(spark, [f"Menu\n{passage}", f"Menu\nquoting {passage}"])
    ).orderBy("doc_id")
    _, duplicate = result.collect()
    assert (
        duplicate.removed_lines == duplicate.removed[:1] == [(0, 5)]
        and len(duplicate.removed) == 2
    )


def test_removes_inline_and_rewrapped_duplicate_passages(spark):
    passages = [random_text(n, 50) for n in range(40)]
    sources = [
        f"{random_text(100 + n, 30)} {passage} {random_text(200 + n, 9)}"
        for n, passage in enumerate(passages)
    ]
    prefixes = [f"😀 {random_text(300 + n, n)} " for n in range(40)]
    duplicates = [
        f"{prefixes[n]}{passages[n].replace(' ', chr(10), n % 2 * 99)} {random_text(400 + n, 60)}"
        for n in range(40)
    ]
    result = (
        remove_repeats(documents(spark, sources + duplicates))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.text, row.removed) for row in result[:40]] == [
        (text, []) for text in sources
    ]
    for n, row in enumerate(result[40:]):
        [(start, end)] = row.removed
        assert (
            len(prefixes[n]) <= start
            and end <= len(prefixes[n] + passages[n])
            and len(duplicates[n][start:end].split()) >= 32
        )
        assert row.text == duplicates[n][:start] + duplicates[n][end:]


def test_duplicate_reports_source_doc_id(spark):
    line = random_text(1, 8)
    repeats_df = find_repeats(
        make_docs_with_ids(spark, [(7, f"x\n{line}"), (None, line), (3, line)])
    )
    assert_same_rows(
        repeats_df.select("doc.doc_id", "start", "source_id"), [(7, 2, 3), (None, 0, 3)]
    )


def test_handles_edge_case_rows(spark):
    line = random_text(2, 8)
    long_text = random_text(3, 150_000)
    rows = [
        (1, None),
        (2, ""),
        (3, line),
        (3, line),
        (None, line),
        (4, long_text),
        (5, long_text),
        (6, "ha " * 50_000),
    ]
    result = remove_repeats(with_conflicting_columns(make_docs_with_ids(spark, rows)))
    expected = [*rows[:4], (None, ""), (4, long_text), (5, "")]
    other_docs = result.filter("NOT doc_id <=> 6").select("doc_id", "text", "start")
    assert_same_rows(other_docs, [(*row, "mine") for row in expected])
    assert 0 < len(result.filter("doc_id = 6").first().text.split()) < 50
