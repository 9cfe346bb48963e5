"""Streaming alerts for map edits that need review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from kerbside.functions.geo import haversine_m
from kerbside.operators import changes
from kerbside.operators.changes import Precedence, get_new_records
from kerbside.operators.ordered import SlicedWindow
from kerbside.operators.pois import ELEMENT_KEY, POI_KEY, classify_elements
from kerbside.operators.sites import clean_sites
from kerbside.operators.spatial import (
    POSITION_COLUMNS,
    drop_null_positions,
    radius_join,
)
from kerbside.operators.unions import union_all
from kerbside.settings import SEARCH_RADIUS_M
from kerbside.sources.scratch import (
    checkpoint,
    materialise_with_size,
    checkpoint_with_metrics,
)
from kerbside.streaming.job import (
    ELEMENT_PARTITION_EXPR,
    REGION_PARTITION_EXPR,
    StreamJob,
    read_nearby_partitions,
)

_VERSION_SCHEMA = "type string, poi_id bigint, version int, change_id bigint, op string, uid bigint, lat double, lon double"
_JUMP_SCHEMA = "type string, poi_id bigint, version int, previous_version int, uid bigint, moved_m double"
_EVENT_SCHEMA = (
    "is_site boolean, change_id bigint, micros bigint, lat double, lon double, "
    "site_id string, category string, type string, poi_id bigint"
)
_MATCH_SCHEMA = (
    "site_change_id bigint, element_change_id bigint, site_id string, type string, poi_id bigint, "
    "category string, distance_m double, lag_seconds bigint"
)


class PoiJumpStream(StreamJob):
    """Flags element versions that are more than ``threshold_m`` from the previous version with a position.

    Alerts are recomputed for every element in a batch, so a late-arriving version is evaluated in
    version order and any alert it invalidates is retracted.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        threshold_m: float = SEARCH_RADIUS_M,
    ) -> None:
        super().__init__(spark, output_dir)
        self.jump_m = threshold_m
        self.resent = Precedence(["poi_id", "type", "version"], ["change_id"])
        self.versions = self.table(
            "versions", _VERSION_SCHEMA, part=ELEMENT_PARTITION_EXPR
        )
        self.alerts = self.table(
            "alerts", _JUMP_SCHEMA, ELEMENT_KEY, ELEMENT_PARTITION_EXPR
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        return classify_elements(feed, "version", "change_id", "op", "uid").drop(
            "category"
        )

    def update(self, batch: DataFrame, version: int) -> None:
        self.versions.commit(batch, version=version)
        affected_keys = materialise_with_size(batch.select(*ELEMENT_KEY).distinct())
        history = self.versions.read_for(affected_keys.frame, version)
        history = self.resent.winners(
            history.join(affected_keys.join_side, ELEMENT_KEY, "semi")
        )
        version_window = SlicedWindow(["poi_id", "type"], ["version"])
        positions = version_window.slice(
            drop_null_positions(history).filter("op IN ('create', 'modify')")
        )
        jumps = (
            version_window.previous(positions, ["version", *POSITION_COLUMNS], "before")
            .withColumn("previous_version", col("before.version"))
            .withColumn(
                "moved_m", haversine_m("before.lat", "before.lon", *POSITION_COLUMNS)
            )
            .filter(col("moved_m") > self.jump_m)
        )
        self.alerts.commit(jumps, removed=affected_keys.frame, version=version)

    def result(self) -> DataFrame:
        return self.alerts.read()


class EditsNearSitesStream(StreamJob):
    """Joins site changes to nearby map edits made up to ``hours`` later.

    The input comes from ``union_change_feeds``. A match is emitted in the batch where the second of
    its two rows arrives, so it is appended exactly once regardless of which feed lags.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str | None = None, hours: int = 168
    ) -> None:
        super().__init__(spark, output_dir)
        self.lag_micros = hours * 3600 * 10**6
        self.events = self.table("events", _EVENT_SCHEMA, part=REGION_PARTITION_EXPR)
        self.matches = self.table("matches", _MATCH_SCHEMA)

    def update(self, batch: DataFrame, version: int) -> None:
        batch, time_range = checkpoint_with_metrics(
            batch,
            f"min(micros) - {self.lag_micros} AS earliest",
            f"max(micros) + {self.lag_micros} AS latest",
        )
        # Read only stored events near this batch in space and time. These include any duplicates of its rows.
        nearby = read_nearby_partitions(
            self.events, version - 1, batch, SEARCH_RADIUS_M
        )
        stored_events = checkpoint(
            nearby.filter(
                col("micros").between(time_range["earliest"], time_range["latest"])
            )
        )
        new_events = checkpoint(
            get_new_records(batch, stored_events, ["change_id", "is_site"])
        )
        self.events.commit(new_events, version=version)

        events = union_all(
            [
                new_events.withColumn("is_new", lit(True)),
                stored_events.withColumn("is_new", lit(False)),
            ]
        )
        self.matches.commit(self._new_matches(events), version=version)

    def result(self) -> DataFrame:
        return self.matches.read()

    def _new_matches(self, events: DataFrame) -> DataFrame:
        """Join on location and time bucket. A matching edit falls in the site change's bucket or the next one."""
        time_bucket_expr = f"floor(micros / {self.lag_micros})"
        sites = events.filter("is_site").selectExpr(
            *POSITION_COLUMNS,
            "struct(change_id, site_id, micros, is_new) AS site",
            f"explode(array({time_bucket_expr}, {time_bucket_expr} + 1)) AS period",
        )
        edits = events.filter("NOT is_site").withColumn(
            "period", expr(time_bucket_expr)
        )
        return (
            radius_join(sites, edits, SEARCH_RADIUS_M, ["period"])
            .filter(
                f"(is_new OR site.is_new) AND micros - site.micros BETWEEN 0 AND {self.lag_micros}"
            )
            .selectExpr(
                "site.change_id AS site_change_id",
                "change_id AS element_change_id",
                "site.site_id",
                *POI_KEY,
                "distance_m",
                "(micros - site.micros) DIV 1000000 AS lag_seconds",
            )
        )


def union_change_feeds(
    site_changes: DataFrame, element_changes: DataFrame
) -> DataFrame:
    """Union valid site upserts and map edits that yield an active POI into one event stream."""
    sites = clean_sites(
        site_changes.filter("op = 'upsert'"), "change_id", "changed_at"
    ).selectExpr(
        "true AS is_site",
        "change_id",
        "unix_micros(changed_at) AS micros",
        *POSITION_COLUMNS,
        "site_id",
    )
    edits = changes.get_active_pois(
        changes.to_edit_records(element_changes, "edited_at")
    ).selectExpr(
        "false AS is_site",
        "last_change_id AS change_id",
        "unix_micros(edited_at) AS micros",
        *POSITION_COLUMNS,
        *POI_KEY,
    )
    return sites.unionByName(edits, allowMissingColumns=True)


def stream_poi_jumps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream map edits and flag those that move an element more than 100 m as likely errors."""
    job = PoiJumpStream(spark, output_dir)
    return job.catch_up(job.replay(data_dir, "element_changes"))


def stream_edits_near_changed_sites(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream both change feeds and return map edits that make a site's enrichment stale within a week of its change."""
    job = EditsNearSitesStream(spark, output_dir)
    return job.catch_up(
        union_change_feeds(
            job.replay(data_dir, "site_changes"),
            job.replay(data_dir, "element_changes"),
        )
    )
