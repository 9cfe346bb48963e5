"""Streaming jobs converge to the batch result regardless of arrival order and after crash recovery."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from kerbside.functions import tags
from kerbside.jobs import JOBS
from kerbside.plans.inputs import Inputs
from kerbside.sources.versioned import VersionedTable
from kerbside.streaming.acquisition import FetchHealthStream, StagedPoiStream
from kerbside.streaming.alerts import (
    EditsNearSitesStream,
    PoiJumpStream,
    union_change_feeds,
)
from kerbside.streaming.enrichment import SiteEnrichmentStream, SitePoiCountStream
from kerbside.streaming.job import (
    REGION_PARTITION_EXPR,
    read_feed,
    read_nearby_partitions,
)
from tests.odd_tables import FUEL, TABLES, at, change, node, write_table
from tests.support import assert_same_rows, max_files_scanned, run_reference_sql

STREAMS = {
    "stream_bronze_to_silver": (
        StagedPoiStream,
        lambda inputs: [inputs.spark],
        ["fetched_pois"],
    ),
    "stream_fetch_health": (
        FetchHealthStream,
        lambda inputs: [inputs.spark],
        ["area_responses"],
    ),
    "stream_poi_jumps": (
        PoiJumpStream,
        lambda inputs: [inputs.spark],
        ["element_changes"],
    ),
    "stream_edits_near_changed_sites": (
        EditsNearSitesStream,
        lambda inputs: [inputs.spark],
        ["site_changes", "element_changes"],
    ),
    "stream_site_enrichment": (
        SiteEnrichmentStream,
        lambda inputs: [inputs.map_pois(*tags.amenity_flags())],
        ["site_changes"],
    ),
    "stream_site_poi_counts": (
        SitePoiCountStream,
        lambda inputs: [inputs.sites(), inputs.table("map_elements")],
        ["element_changes"],
    ),
}


def commit_then_crash(table, *given, commit=VersionedTable.commit, **named):
    commit(table, *given, **named)
    assert named.get("version", 0) < 2, "crash"


@pytest.mark.parametrize("name", STREAMS)
def test_backfill_resumes_from_output_dir_after_crash(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crash"
    ):
        patch.setattr(VersionedTable, "commit", commit_then_crash)
        JOBS[name](spark, odd_dir, str(tmp_path))
    committed_files = set(tmp_path.glob("*/_version=*/**/*.parquet"))
    assert_same_rows(
        JOBS[name](spark, odd_dir, str(tmp_path)),
        run_reference_sql(odd_dir, name).fetchall(),
    )
    assert committed_files and committed_files <= set(
        tmp_path.glob("*/_version=*/**/*.parquet")
    )


@pytest.mark.parametrize("name", STREAMS)
def test_recovers_from_crash_with_out_of_order_overlapping_batches(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    job_class, build_args, feed_names = STREAMS[name]
    for feed_name in feed_names:
        rows = random.Random(1).sample(TABLES[feed_name], len(TABLES[feed_name]))
        for part in range(2):
            write_table(
                tmp_path / feed_name, feed_name, rows[part::2] + rows[:9], f"part{part}"
            )

    def run_stream():
        feeds = [
            read_feed(spark, source, f"{tmp_path}/{source}", files_per_batch=1)
            for source in feed_names
        ]
        job = job_class(*build_args(Inputs(spark, odd_dir)), f"{tmp_path}/out")
        return job.catch_up(union_change_feeds(*feeds) if len(feeds) == 2 else feeds[0])

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crash"
    ):
        patch.setattr(VersionedTable, "commit", commit_then_crash)
        run_stream()
    expected = run_reference_sql(odd_dir, name)
    assert_same_rows(run_stream().select(expected.columns), expected.fetchall())


def test_late_arriving_version_retracts_alert(spark, tmp_path):
    def ingest_and_get_alerts(*versions):
        edits = [
            change(n, n, "modify", node(1, at(80 * n), FUEL, version=n))
            for n in versions
        ]
        write_table(tmp_path / "in", "element_changes", edits, f"part{versions[0]}")
        feed = read_feed(spark, "element_changes", f"{tmp_path}/in")
        return (
            PoiJumpStream(spark, f"{tmp_path}/out")
            .catch_up(feed)
            .select("version", "previous_version")
        )

    assert_same_rows(ingest_and_get_alerts(1, 3), [(3, 1)])
    assert_same_rows(ingest_and_get_alerts(2), [])


def test_replay_runs_multiple_micro_batches_and_quarantines_invalid_upserts(
    spark, odd_dir
):
    job = SiteEnrichmentStream(Inputs(spark, odd_dir).map_pois(*tags.amenity_flags()))
    job.catch_up(job.replay(odd_dir, "site_changes"))
    assert job.enriched.version() == 3
    assert_same_rows(
        job.quarantine.read().select("id", "reason"), [("lonely", "swapped")]
    )


def test_small_batch_scans_only_nearby_partitions(spark, tmp_path):
    table = VersionedTable(
        spark,
        str(tmp_path),
        "id bigint, lat double, lon double",
        part=REGION_PARTITION_EXPR,
    )
    table.start_with(
        spark.range(6400).selectExpr(
            "id", "47 + id % 80 / 10 AS lat", "6 + id DIV 80 / 10 AS lon"
        )
    )
    nearby_df = read_nearby_partitions(
        table, 0, spark.sql("SELECT 50D AS lat, 10D AS lon"), 100
    )
    assert_same_rows(nearby_df, [(3230, 50.0, 10.0)])
    assert max_files_scanned(nearby_df) == 1 and max_files_scanned(table.read()) >= 16
