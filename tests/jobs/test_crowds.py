"""Test that proximity aggregations stay exact in dense hotspots without generating or storing all pairs."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from kerbside.jobs import JOBS
from kerbside.operators import pooling
from tests.conftest import count_joined_rows
from tests.odd_tables import (
    BURGERS,
    FUEL,
    MONDAY,
    TABLES,
    at,
    change,
    make_bronze_rows,
    node,
    site,
    write_table,
)
from tests.support import assert_same_rows

POOLED_JOBS = """
    site_amenity_rollup sites_without_pois competitor_sites adaptive_radius_enrichment dbscan_sites
    radius_sensitivity site_open_hours site_poi_hubs weekly_coverage_history rule_category_counts poi_catchments
    brand_reach operator_brand_affinity regional_coverage editor_reliance postal_code_check
""".split()

HOTSPOT_SIZE = 20_000
HALF = HOTSPOT_SIZE // 2
ALL_PAIRS = HOTSPOT_SIZE**2

# All sites lie in a 10 m square. Half of the POIs are fuel stations in a square 30 m to the north, and
# the rest are fast-food outlets in a square 75 m to the north, so every POI is in range of every site.
HOTSPOT_CASES = {
    "radius_sensitivity": (
        "SELECT category, pairs, covered_sites, reached_pois FROM {rows} WHERE radius_m = 50 OR category = 'any'",
        [
            ("fuel", ALL_PAIRS // 2, HOTSPOT_SIZE, HALF),
            ("fast_food", 0, 0, 0),
            ("supermarket", 0, 0, 0),
        ]
        + [
            ("any", ALL_PAIRS // 2, HOTSPOT_SIZE, HALF),
            *[("any", ALL_PAIRS, HOTSPOT_SIZE, HOTSPOT_SIZE)] * 4,
        ],
    ),
    "site_open_hours": (
        "SELECT count(*), pois_with_hours, open_minutes, longest_gap_minutes FROM {rows} GROUP BY ALL",
        [(HOTSPOT_SIZE, HOTSPOT_SIZE, 1019, 7 * 1440 - 1019)],
    ),
    "site_poi_hubs": (
        "SELECT hub_key, sites, pois, pairs, categories, operators FROM {rows}",
        [("s0", HOTSPOT_SIZE, HOTSPOT_SIZE, ALL_PAIRS, 2, 2)],
    ),
    "weekly_coverage_history": (
        "SELECT day(as_of), sites, pois, pairs, covered_sites FROM {rows}",
        [
            (
                MONDAY.day + 7,
                HOTSPOT_SIZE - 1,
                HOTSPOT_SIZE,
                (HOTSPOT_SIZE - 1) * HOTSPOT_SIZE,
                HOTSPOT_SIZE - 1,
            ),
            (
                MONDAY.day + 14,
                HOTSPOT_SIZE - 1,
                HOTSPOT_SIZE - 1,
                (HOTSPOT_SIZE - 1) ** 2,
                HOTSPOT_SIZE - 1,
            ),
        ],
    ),
    "rule_category_counts": (
        "SELECT count(*), category, pois FROM {rows} GROUP BY ALL",
        [(HOTSPOT_SIZE, "restroom", HALF)],
    ),
    "poi_catchments": (
        "SELECT count(nearest_m), sites, operators FROM {rows} GROUP BY ALL",
        [(HOTSPOT_SIZE, HOTSPOT_SIZE, 2)],
    ),
    "brand_reach": (
        "SELECT brand, pois_near_sites, sites FROM {rows}",
        [("Zap!", HALF, HOTSPOT_SIZE), ("Bun", HALF, HOTSPOT_SIZE)],
    ),
    "operator_brand_affinity": (
        "SELECT count(*), sites, lift FROM {rows} GROUP BY ALL",
        [(4, HALF, 1.0)],
    ),
    "regional_coverage": (
        "SELECT DISTINCT sites, pairs, distinct_pois FROM {rows}",
        [(HOTSPOT_SIZE, ALL_PAIRS, HOTSPOT_SIZE)],
    ),
    "approx_operator_reach": (
        f"SELECT DISTINCT round(approx_pois / {HOTSPOT_SIZE}, 1) FROM {{rows}}",
        [(1.0,)],
    ),
    "editor_reliance": (
        "SELECT uid, pois, sites FROM {rows}",
        [(None, HALF, HOTSPOT_SIZE), (1, HALF, HOTSPOT_SIZE)],
    ),
    "postal_code_check": (
        "SELECT count(*), votes, verdict FROM {rows} GROUP BY ALL",
        [(HOTSPOT_SIZE, HOTSPOT_SIZE, "match")],
    ),
}


@pytest.fixture(scope="module")
def crowd_dir(spark, tmp_path_factory) -> str:
    data_dir, (site_offsets, poi_offsets) = tmp_path_factory.mktemp(
        "crowd"
    ), np.random.default_rng(0).random((2, HOTSPOT_SIZE, 2))

    def make_tags(n: int) -> dict:
        # Each POI has unique opening hours. Their union covers Monday from 00:00 to 16:59.
        opens, closes = (
            f"{minute // 60:02d}:{minute % 60:02d}"
            for minute in (n // 20, n // 20 + n % 20 + 1)
        )
        base_tags = BURGERS | {"brand": "Bun"} if n % 2 else FUEL | {"brand": "Zap"}
        return base_tags | {
            "opening_hours": f"Mo {opens}-{closes}",
            "addr:postcode": "01067",
        }

    sites = [
        site(f"s{n}", at(*10 * offset), operator_id="AB"[n % 2])
        for n, offset in enumerate(site_offsets)
    ]
    pois = [
        node(
            n,
            at(*10 * offset + (75 if n % 2 else 30, 0)),
            make_tags(n),
            uid=n % 2 or None,
        )
        for n, offset in enumerate(poi_offsets)
    ]
    tables = {
        "charging_sites": sites,
        "map_elements": pois,
        "fetched_pois": make_bronze_rows("cluster_0", *pois),
        "site_changes": [change(1, 1, "delete", {"id": "s5"})],
        "element_changes": [change(1, 170, "delete", node(7, {}, version=3))],
    }
    for name, rows in (TABLES | tables).items():
        write_table(data_dir, name, rows)
    return str(data_dir)


@pytest.mark.parametrize("name", HOTSPOT_CASES)
def test_hotspot_aggregates_are_exact_with_joins_under_one_percent_of_pairs(
    spark, crowd_dir, joined_rows, name
):
    query, expected = HOTSPOT_CASES[name]
    assert_same_rows(spark.sql(query, rows=JOBS[name](spark, crowd_dir)), expected)
    assert max(joined_rows) < ALL_PAIRS / 100 and sum(joined_rows) < 600 * HOTSPOT_SIZE


# In this hotspot, each site has a unique operator and locality, and each POI has a unique brand and editor.
# Half of the sites share the same coordinates.
HIGH_CARDINALITY_CASES = {
    "competitor_sites": (
        "SELECT count(*), own_sites, rival_sites, rival_operators, if(nearest_rival_m = 0, nearest_rival_id, NULL)",
        [
            (n, 0, HOTSPOT_SIZE - 1, HOTSPOT_SIZE - 1, nearest_id)
            for n, nearest_id in ((1, "s10"), (HALF - 1, "s0"), (HALF, None))
        ],
    ),
    "poi_catchments": (
        "SELECT count(nearest_m), sites, operators",
        [(HOTSPOT_SIZE, HOTSPOT_SIZE, HOTSPOT_SIZE)],
    ),
    "brand_reach": (
        "SELECT count(*), pois_near_sites, sites",
        [(HOTSPOT_SIZE, 1, HOTSPOT_SIZE)],
    ),
    "editor_reliance": (
        "SELECT count(*), pois, sites, sole_source_sites",
        [(HOTSPOT_SIZE, 1, HOTSPOT_SIZE, 0)],
    ),
    "regional_coverage": (
        "SELECT count(*), level, distinct_pois",
        [
            (HOTSPOT_SIZE, "locality", HOTSPOT_SIZE),
            (1, "state", HOTSPOT_SIZE),
            (1, "country", HOTSPOT_SIZE),
        ],
    ),
}


@pytest.fixture(scope="module")
def many_kinds_dir(spark, tmp_path_factory) -> str:
    data_dir, (site_offsets, poi_offsets) = tmp_path_factory.mktemp(
        "kinds"
    ), np.random.default_rng(1).random((2, HOTSPOT_SIZE, 2))
    site_offsets[::2] = 0.5
    sites = [
        site(f"s{n}", at(*10 * offset), operator_id=f"o{n}", locality=f"l{n}")
        for n, offset in enumerate(site_offsets)
    ]
    pois = [
        node(n, at(*10 * offset + (30, 0)), FUEL | {"brand": f"b{n}"}, uid=n)
        for n, offset in enumerate(poi_offsets)
    ]
    tables = {
        "charging_sites": sites,
        "map_elements": pois,
        "fetched_pois": make_bronze_rows("cluster_0", *pois),
    }
    for name, rows in (TABLES | tables).items():
        write_table(data_dir, name, rows)
    return str(data_dir)


@pytest.fixture(scope="module")
def among_many_kinds(spark, many_kinds_dir):
    """Run the high-cardinality jobs concurrently and return their summary futures and join row counts."""

    def collect_summary(name: str) -> list:
        select_clause, _ = HIGH_CARDINALITY_CASES[name]
        return spark.sql(
            select_clause + " FROM {rows} GROUP BY ALL",
            rows=JOBS[name](spark, many_kinds_dir),
        ).collect()

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        join_row_counts = count_joined_rows(patch)
        return {
            name: pool.submit(collect_summary, name) for name in HIGH_CARDINALITY_CASES
        }, join_row_counts


@pytest.mark.parametrize("name", HIGH_CARDINALITY_CASES)
def test_high_cardinality_distinct_counts_are_exact(among_many_kinds, name):
    summaries, _ = among_many_kinds
    assert_same_rows(summaries[name].result(), HIGH_CARDINALITY_CASES[name][1])


def test_high_cardinality_distinct_counts_avoid_join_explosion(among_many_kinds):
    _, join_row_counts = among_many_kinds
    assert max(join_row_counts) < ALL_PAIRS / 100


@pytest.fixture(scope="module")
def all_pooled(request, spark, sample_dir):
    """Run the selected jobs concurrently, treating nearly every cell as a hotspot."""
    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if "all_pooled" in test.fixturenames
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        patch.setattr(pooling, "CROWD_ROWS", 1)
        return {
            name: pool.submit(lambda job: job(spark, sample_dir).collect(), JOBS[name])
            for name in names
        }
