"""Test that sketch and sample estimates stay within their stated error bounds."""

import math
from collections import Counter

import pandas as pd
import pytest

from kerbside.jobs import JOBS
from tests.support import collect_reference_rows


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_frequent_tags_match_exact_counts(spark, data_dir):
    element_tags = [
        row.tags
        for row in collect_reference_rows(data_dir, "described_elements")
        if row.source == "map" and row.tags
    ]
    exact_counts = Counter(
        tag for tags in element_tags for tag in tags.items() if tag[1] is not None
    )
    actual = JOBS["approx_frequent_tags"](spark, data_dir).collect()
    estimates = {row[:2]: row.approx_elements for row in actual}

    assert len(estimates) == len(actual)
    assert {
        tag for tag, count in exact_counts.items() if count >= 0.01 * len(element_tags)
    } <= set(estimates)
    for tag, estimate in estimates.items():
        assert exact_counts[tag] >= 0.005 * len(element_tags)
        assert estimate == exact_counts[tag]


def test_frequent_tags_are_detected_in_high_cardinality_data(
    spark, tmp_path, as_if_large
):
    tags_expr = "map('ref', string(id), 'common', string(id % 80), 'rare', string(id % 250)) AS tags"
    extract = spark.range(200_000, numPartitions=3).selectExpr(
        "id", "'node' AS type", tags_expr
    )
    extract.write.parquet(f"{tmp_path}/map_elements.parquet")
    actual = JOBS["approx_frequent_tags"](spark, str(tmp_path)).collect()
    assert [(row.tag_key, row.approx_elements) for row in actual] == [
        ("common", 2500)
    ] * 80
