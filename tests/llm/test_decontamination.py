"""Tests that q-gram filtering with banded alignment finds the same leaks as full alignment."""

import random

import numpy as np
import pytest

from kerbside.llm import decontamination
from kerbside.llm.decontamination import (
    LeakOptions,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tests.llm.samples import (
    collect_by_doc_id,
    documents,
    make_docs_with_ids,
    random_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows


def benchmark(spark, texts):
    return documents(spark, texts).withColumnRenamed("doc_id", "item_id")


def fewest_edits(passage: str, text: str) -> int:
    chars = np.array(list(text))
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for passage_char in passage:
        row = np.append(
            row[0] + 1, np.minimum(row[:-1] + (chars != passage_char), row[1:] + 1)
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row.min())


def corrupt_text(text: str, n_edits: int, rng: random.Random) -> str:
    # Generate synthetic noise with random insertions, deletions or substitutions.
    operations = rng.choice(["i", "d", "s", "ids"])
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        operation = rng.choice(operations)
        text = (
            text[:pos]
            + ("" if operation == "d" else "x")
            + text[pos + (operation != "i") :]
        )
    return text


@pytest.mark.parametrize("in_small_steps", [False, True])
def test_finds_exactly_the_passages_within_max_edit_distance(
    spark, monkeypatch, in_small_steps
):
    if in_small_steps:
        monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", 150)
        monkeypatch.setattr(decontamination, "_BANDS_AT_ONCE", 7)
    rng = random.Random(0)
    items = [random_text(n, 30)[: rng.randint(20, 100)].strip() for n in range(8)]
    texts = [
        f"{random_text(100 + n, rng.randint(0, 9))} {corrupt_text(rng.choice(items), n % 14, rng)} {random_text(500 + n, n % 3)}"
        for n in range(200)
    ]
    expected = [
        (doc_id, item_id, edits)
        for doc_id, text in enumerate(texts)
        for item_id, passage in enumerate(items)
        if (edits := fewest_edits(passage, " ".join(words_of(text))))
        <= min(len(passage) // 10, len(passage) // 8 - 1)
    ]
    leaks_df = find_leaks(
        documents(spark, texts),
        benchmark(spark, items),
        passages_per_block=3 if in_small_steps else 99,
    )
    assert 50 < len(expected) < 150
    assert_same_rows(leaks_df.select("doc.doc_id", "item_id", "edits"), expected)


def test_partial_match_of_long_item_reports_original_offsets(spark):
    item = random_text(1, 200)
    prefix = "Intro:  " + random_text(2, 20) + "\n\n"
    excerpt = item[300:600].upper().replace(" ", ", ")
    [[leak]] = collect_by_doc_id(
        flag_contaminated(
            documents(spark, [prefix + excerpt]), benchmark(spark, [item])
        ),
        "leaks",
    )
    assert leak.edits == 0 and (leak.start, leak.end) == pytest.approx(
        (len(prefix), len(prefix + excerpt)), abs=2
    )


@pytest.mark.parametrize("in_sections", [False, True])
def test_finds_excerpts_from_every_offset_of_long_item(spark, monkeypatch, in_sections):
    if in_sections:
        monkeypatch.setattr(decontamination, "_PASSAGES_PER_SECTION", 70)
    item = random_text(7, 60).replace(" ", "0")
    texts = [
        f"{random_text(i, i % 4)} {item[i : i + 100]} {random_text(999 + i, i % 3)}"
        for i in range(len(item) - 99)
    ]
    leaks_df = find_leaks(documents(spark, texts), benchmark(spark, [item]))
    assert_same_rows(
        leaks_df.select("doc.doc_id", "edits"), [(i, 0) for i in range(len(texts))]
    )


def test_edited_excerpts_of_long_items_match_brute_force_alignment(spark):
    rng = random.Random(1)
    items = [random_text(8, 40), f"{random_text(9, 2)} " * 8 + random_text(10, 16)]
    texts, expected = [], []
    for doc_id in range(120):
        item = items[doc_id % 2]
        start = rng.randrange(len(item) - 99)
        excerpt = corrupt_text(
            item[start : start + rng.randint(90, 130)], doc_id % 17, rng
        )
        texts.append(
            " ".join(
                words_of(
                    f"{random_text(100 + doc_id, doc_id % 5)} {excerpt} {random_text(500 + doc_id, doc_id % 3)}"
                )
            )
        )
        if (
            edits := min(
                fewest_edits(item[i : i + 100], texts[-1])
                for i in range(len(item) - 99)
            )
        ) <= 10:
            expected.append((doc_id, doc_id % 2, edits))
    leaks_df = find_leaks(documents(spark, texts), benchmark(spark, items))
    assert 40 < len(expected) < 110
    assert_same_rows(leaks_df.select("doc.doc_id", "item_id", "edits"), expected)


def test_passage_does_not_match_across_documents(spark):
    item = random_text(3, 30)[:90]
    assert find_leaks(
        documents(spark, [item[:45], item[45:]]).coalesce(1), benchmark(spark, [item])
    ).isEmpty()


def test_short_items_match_exactly_on_word_boundaries(spark):
    items = [
        "What is 1273 * 4419?",
        "一二三四五六七八九十加起来是多少？",
        "what is 1273 4419",
    ]
    texts = [
        "So: WHAT is 1273*4419",
        "what is 1273 * 44190",
        "somewhat is 1273 4419",
        "请问一二三四五六七八九十加起来是多少呢",
    ]
    leaks_df = find_leaks(documents(spark, texts), benchmark(spark, items))
    expected = [(0, 0, 4, 21), (0, 2, 4, 21), (3, 1, 2, 18)]
    assert_same_rows(leaks_df.select("doc.doc_id", "item_id", "start", "end"), expected)


def test_short_item_is_exempted_as_common_only_if_in_many_distinct_texts(spark):
    texts = [f"{random_text(n, 5)} yes" for n in range(150)] + ["a rare answer"] * 150
    flagged_df = flag_contaminated(
        documents(spark, texts), benchmark(spark, ["Yes.", "Rare answer"])
    )
    counts = flagged_df.groupBy("contaminated", "leaks.item_id", "common_items").count()
    assert_same_rows(counts, [(False, [], [0], 150), (True, [1], [], 150)])


def test_scans_documents_once_regardless_of_benchmark_block_count(spark):
    items = [random_text(n, 25) for n in range(60)]
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    docs = documents(spark, items).mapInArrow(count_rows, "doc_id bigint, text string")
    leaks_df = find_leaks(
        docs, benchmark(spark, [*items, items[7].split()[0]]), passages_per_block=3
    )
    assert_same_rows(
        leaks_df.select("doc.doc_id", "item_id"),
        [(7, 60), *((n, n) for n in range(60))],
    )
    assert rows_scanned.value == len(items)


def test_handles_edge_case_documents_and_items(spark, either_size):
    item = random_text(4, 25)
    rows = [
        (1, None),
        (2, ""),
        (None, item),
        (None, "eyes"),
        (6, "Yes!"),
        (3, item),
        (3, item),
        (3, "clean"),
    ]
    docs = with_conflicting_columns(
        make_docs_with_ids(
            spark, [*rows, (5, "a " * 3000), (4, f"{random_text(5, 200_000)} {item}")]
        )
    )
    items = make_docs_with_ids(
        spark,
        [(1, None), (2, ""), (3, "yes"), (None, item), (None, item), (4, "a " * 60)],
    )
    clean_df = drop_contaminated(docs, items.withColumnRenamed("doc_id", "item_id"))
    assert clean_df.columns == docs.columns
    assert_same_rows(
        clean_df.select("doc_id", "text"),
        [(1, None), (2, ""), (None, "eyes"), (3, "clean")],
    )


def test_empty_benchmark_flags_no_documents(spark):
    flagged_df = flag_contaminated(
        documents(spark, [random_text(6, 50)]), benchmark(spark, [])
    )
    assert [
        tuple(row) for row in flagged_df.select("contaminated", "leaks").collect()
    ] == [(False, [])]


def test_rejects_options_that_violate_qgram_lemma():
    with pytest.raises(ValueError):
        LeakOptions(error_rate=0.2, q=8)
