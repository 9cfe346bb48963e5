"""Merges are idempotent and give the same result when a change feed arrives in out-of-order batches."""

import pytest

from kerbside.jobs import JOBS
from kerbside.operators.enrich import add_nearby_poi_stats
from kerbside.operators.pois import filter_usable_candidates
from kerbside.sources import schemas
from kerbside.sources.versioned import VersionedTable
from tests.odd_tables import (
    FUEL,
    TABLES,
    change,
    node,
    write_edge_case_tables,
    write_table,
)
from tests.support import assert_same_rows, collect_reference_rows


@pytest.mark.parametrize(
    "job, feed",
    [("site_register_merge", "site_changes"), ("map_edit_merge", "element_changes")],
)
def test_merge_handles_late_and_replayed_batches(spark, odd_dir, tmp_path, job, feed):
    write_edge_case_tables(tmp_path / "in")
    for remainder in (1, 0, 1):
        write_table(
            tmp_path / "in",
            feed,
            [row for row in TABLES[feed] if row["change_id"] % 2 == remainder],
        )
        merged = JOBS[job](spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert_same_rows(merged, collect_reference_rows(odd_dir, job))


def test_latest_upsert_with_invalid_coordinates_is_quarantined(
    spark, odd_dir, tmp_path
):
    JOBS["site_register_merge"](spark, odd_dir, str(tmp_path))
    quarantine = spark.read.parquet(f"{tmp_path}/quarantine/site_changes.parquet")
    assert_same_rows(quarantine.select("id", "reason"), [("lonely", "swapped")])


def test_bronze_refresh_is_idempotent(spark, odd_dir, tmp_path):
    JOBS["bronze_refresh_merge"](spark, odd_dir, str(tmp_path))
    rerun_df = JOBS["bronze_refresh_merge"](spark, odd_dir, str(tmp_path))
    assert_same_rows(rerun_df, collect_reference_rows(odd_dir, "bronze_refresh_merge"))


def test_each_incremental_mart_refresh_matches_full_rebuild(spark, tmp_path):
    data_dir = tmp_path / "in"
    write_edge_case_tables(data_dir)
    mart = VersionedTable(
        spark, f"{tmp_path}/site_mart", schemas.SITE_MART_SCHEMA, ["site_id"]
    )
    # Between the two refreshes, one site is deleted and a temporary POI exists next to an isolated site.
    temp_poi_changes = [
        change(8, 1, "create", node(700, {"lat": 55.1, "lon": 15}, FUEL)),
        change(50, 2, "delete", node(700, {})),
    ]
    feeds = {
        "site_changes": TABLES["site_changes"],
        "element_changes": TABLES["element_changes"][:8] + temp_poi_changes,
    }
    for max_change_id in (10, 99):
        for name, rows in feeds.items():
            write_table(
                data_dir,
                name,
                [row for row in rows if row["change_id"] <= max_change_id],
            )
        report = JOBS["incremental_mart_refresh"](
            spark, str(data_dir), str(tmp_path)
        ).collect()
        sites, pois = (
            JOBS[name](spark, str(data_dir))
            for name in ("site_register_merge", "map_edit_merge")
        )
        assert_same_rows(
            mart.read(),
            add_nearby_poi_stats(sites, filter_usable_candidates(pois)).select(
                mart.read().columns
            ),
        )
    assert ("parens", "insert") in [row[:2] for row in report]
    assert (
        JOBS["incremental_mart_refresh"](spark, str(data_dir), str(tmp_path)).count()
        == 0
    )
