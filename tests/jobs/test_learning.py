"""Tests for the machine learning jobs, evaluated on held-out data."""

from collections import Counter

import numpy as np
import pytest

from kerbside.jobs import JOBS
from kerbside.operators.clustering.kmeans import weighted_kmeans
from kerbside.settings import CATEGORY_NAMES
from tests.odd_tables import BURGERS, FUEL, at, node, write_table
from tests.support import assert_same_rows, collect_reference_rows


def test_suggests_category_only_for_pois_without_category_tags(spark, odd_dir):
    (suggestion,) = (
        JOBS["predict_poi_category"](spark, odd_dir)
        .filter("subset = 'unlabelled'")
        .collect()
    )
    assert (
        suggestion[:4] == ("node", 120, "unlabelled", None)
        and suggestion.predicted_category in CATEGORY_NAMES
    )


def test_seating_estimates_rank_held_out_pois(spark, sample_dir):
    rows = JOBS["impute_seating"](spark, sample_dir).collect()

    def get_subset_and_label(poi):
        if (
            poi.tags.get("indoor_seating") is None
            and poi.tags.get("outdoor_seating") is None
        ):
            return "unlabelled", None
        return "train" if poi.poi_id % 5 else "holdout", poi.has_seating

    pois = collect_reference_rows(sample_dir, "kept_copies")
    assert_same_rows(
        [row[:5] for row in rows],
        [(p.category, p.type, p.poi_id, *get_subset_and_label(p)) for p in pois],
    )
    positive_scores = [
        row.seating_probability
        for row in rows
        if row.subset == "holdout" and row.has_seating
    ]
    negative_scores = [
        row.seating_probability
        for row in rows
        if row.subset == "holdout" and not row.has_seating
    ]
    assert 0.7 <= np.greater.outer(positive_scores, negative_scores).mean() < 1


@pytest.mark.parametrize("distinct", [0, 1, 3, 6, 7])
def test_segment_count_is_min_of_k_and_distinct_vectors(spark, distinct):
    profiles = spark.range(distinct).selectExpr(
        "array(double(id), 1D) AS features", "if(id = 0, 99999, 1L) AS weight"
    )
    assert {row.segment for row in weighted_kmeans(profiles, 6).collect()} == set(
        range(min(distinct, 6))
    )


def test_discovered_chains_match_curated_list(spark, sample_dir):
    listed_rows = (
        JOBS["discover_brand_aliases"](spark, sample_dir)
        .filter("listed_brand IS NOT NULL")
        .collect()
    )

    def count_pairs(*columns):
        return sum(
            n * (n - 1)
            for n in Counter(
                tuple(row[name] for name in columns) for row in listed_rows
            ).values()
        )

    assert count_pairs("chain", "listed_brand") >= 0.98 * count_pairs("chain")
    assert count_pairs("chain", "listed_brand") >= 0.95 * count_pairs("listed_brand")


def test_each_evidence_type_links_brand_aliases(spark, tmp_path):
    # Synthetic chains, as (brand, name, category tags, POI count).
    poi_specs = [
        ("Straßöl", "Straßöl", FUEL, 30),
        ("STRASSOL ", None, FUEL, 1),
        ("SO Station", "Straßöl", FUEL, 2),
        (None, "straßöl", FUEL, 1),
        ("Straßöl", "Müller's Corner", FUEL, 1),
        *(
            (f"{stem} Express", None, FUEL, 1)
            for stem in ("Straßöl", "Bun", "Cee", "Dee")
        ),
        ("Bun", "Anna's", BURGERS, 1),
    ]
    tags = [
        {**base_tags, "brand": brand, "name": name}
        for brand, name, base_tags, count in poi_specs
        for _ in range(count)
    ]
    write_table(
        tmp_path,
        "map_elements",
        [node(poi_id, at(0), poi_tags) for poi_id, poi_tags in enumerate(tags)] * 2,
    )
    write_table(tmp_path, "brand_names", [])

    actual = JOBS["discover_brand_aliases"](spark, str(tmp_path), big_share=0.5)
    aliases = "Straßöl", "STRASSOL ", "SO Station", "straßöl", "Straßöl Express"
    big_chain_rows = [(spelling, "Straßöl", 36, True) for spelling in aliases]
    small_chain_rows = [
        (spelling, spelling, 1, False)
        for spelling in ("Bun", "Bun Express", "Cee Express", "Dee Express")
    ]
    assert_same_rows(
        actual.select("spelling", "chain", "chain_places", "is_big"),
        big_chain_rows + small_chain_rows,
    )


def test_frequent_name_forms_chain_but_shared_first_word_does_not(spark, tmp_path):
    # Synthetic POIs. "King" and "House" are generic suffixes here, but no POI is named just "Burger".
    brands = [
        f"{stem} {suffix}"
        for stem in ("Burger", "Kebab", "Pizza", "Wok")
        for suffix in ("King", "House")
    ]
    names = ["Pommes Paul"] * 30 + ["pommes-paul"] * 20 + ["Corner Snack"] * 2
    tags = [
        *({"brand": brand} for brand in brands),
        *({"name": name} for name in names),
    ]
    write_table(
        tmp_path,
        "map_elements",
        [
            node(poi_id, at(0), BURGERS | poi_tags)
            for poi_id, poi_tags in enumerate(tags)
        ],
    )
    write_table(tmp_path, "brand_names", [])

    actual = JOBS["discover_brand_aliases"](spark, str(tmp_path)).select(
        "spelling", "chain", "chain_places"
    )
    unbranded = [("Pommes Paul", "Pommes Paul", 50), ("pommes-paul", "Pommes Paul", 50)]
    assert_same_rows(actual, [*unbranded, *((brand, brand, 1) for brand in brands)])
