"""Streaming jobs that incrementally update site enrichment from site and map changes."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.functions import tags
from kerbside.operators import changes
from kerbside.operators.changes import ELEMENT_PRECEDENCE, get_new_records
from kerbside.operators.enrich import any_nearby, add_nearby_poi_stats
from kerbside.operators.pois import ELEMENT_KEY
from kerbside.operators.sites import clean_sites, get_rejected_sites
from kerbside.operators.skew import skew_safe_join
from kerbside.operators.spatial import POSITION_COLUMNS
from kerbside.plans.inputs import Inputs
from kerbside.settings import SEARCH_RADIUS_M
from kerbside.sources import schemas
from kerbside.sources.scratch import checkpoint, materialise_with_size
from kerbside.streaming.job import (
    CHANGE_PARTITION_EXPR,
    ELEMENT_PARTITION_EXPR,
    REGION_PARTITION_EXPR,
    StreamJob,
    read_nearby_partitions,
)

_REJECTED_CHANGE_SCHEMA = f"{schemas.INPUT_SCHEMAS['site_changes']}, reason string"
_SITE_COUNTS_SCHEMA = (
    f"site_id string, lat double, lon double, {schemas.POI_COUNTS_SCHEMA}"
)
_ENRICHED_CHANGE_SCHEMA = (
    f"change_id bigint, site_id string, lon double, lat double, {schemas.POI_COUNTS_SCHEMA}, "
    "any_toilet boolean, any_wifi boolean, any_seating boolean, any_open_24hr boolean"
)


class SiteEnrichmentStream(StreamJob):
    """Enriches each site upsert exactly once. ``pois`` must include the amenity flag columns.

    Upserts with invalid coordinates are written to the ``quarantine`` table.
    """

    def __init__(self, pois: DataFrame, output_dir: str | None = None) -> None:
        super().__init__(pois.sparkSession, output_dir)
        self.pois = self.table(
            "pois", pois.schema.toNullable().toDDL(), part=REGION_PARTITION_EXPR
        )
        self.enriched = self.table(
            "enriched", _ENRICHED_CHANGE_SCHEMA, part=CHANGE_PARTITION_EXPR
        )
        self.quarantine = self.table(
            "quarantine", _REJECTED_CHANGE_SCHEMA, ["change_id"], CHANGE_PARTITION_EXPR
        )
        self.pois.start_with(pois)

    def prepare(self, feed: DataFrame) -> DataFrame:
        return feed.filter("op = 'upsert'")

    def update(self, batch: DataFrame, version: int) -> None:
        self.quarantine.commit(get_rejected_sites(batch).distinct(), version=version)
        valid_sites = clean_sites(batch, "change_id").select(
            "change_id", "site_id", *POSITION_COLUMNS
        )
        sites = checkpoint(
            get_new_records(
                valid_sites, self.enriched.read_for(batch, version - 1), ["change_id"]
            )
        )
        summary = add_nearby_poi_stats(
            sites,
            read_nearby_partitions(self.pois, 0, sites, SEARCH_RADIUS_M),
            tags.AMENITY_FLAGS,
        )
        self.enriched.commit(
            summary.select("*", *map(any_nearby, tags.AMENITY_FLAGS)), version=version
        )

    def result(self) -> DataFrame:
        return self.enriched.read()


class SitePoiCountStream(StreamJob):
    """Incrementally updates each site's POI counts as map edits arrive.

    Each batch recounts only the sites near positions where its applied edits added or removed a POI. Elements
    are partitioned by id to resolve edit precedence. Active POIs are also stored partitioned by region for counting.
    """

    def __init__(
        self, sites: DataFrame, extract: DataFrame, output_dir: str | None = None
    ) -> None:
        super().__init__(sites.sparkSession, output_dir)
        self.elements = self.table(
            "elements",
            schemas.ELEMENT_RECORD_SCHEMA,
            ELEMENT_PRECEDENCE.keys,
            ELEMENT_PARTITION_EXPR,
        )
        self.pois = self.table(
            "pois",
            schemas.ELEMENT_RECORD_SCHEMA,
            [*ELEMENT_KEY, *POSITION_COLUMNS],
            REGION_PARTITION_EXPR,
        )
        self.counts = self.table(
            "counts",
            _SITE_COUNTS_SCHEMA,
            ["site_id", *POSITION_COLUMNS],
            REGION_PARTITION_EXPR,
        )
        self.elements.start_with(changes.to_element_records(extract).distinct())
        self.pois.start_with(changes.get_active_pois(self.elements.read(0)))
        if self.counts.version() < 0:
            self.counts.commit(add_nearby_poi_stats(sites, self.pois.read(0)))

    def prepare(self, feed: DataFrame) -> DataFrame:
        return changes.to_edit_records(feed)

    def update(self, batch: DataFrame, version: int) -> None:
        batch = checkpoint(ELEMENT_PRECEDENCE.winners(batch))
        existing = self.elements.read_for(batch, version - 1)
        existing = checkpoint(
            skew_safe_join(existing, batch.select(ELEMENT_KEY), ELEMENT_KEY, "semi")
        )
        updates = materialise_with_size(ELEMENT_PRECEDENCE.superseding(batch, existing))
        self.elements.commit(updates.frame, version=version)
        superseded_pois = changes.get_active_pois(existing).join(
            updates.join_side, ELEMENT_KEY, "semi"
        )
        self.pois.commit(
            changes.get_active_pois(updates.frame),
            removed=superseded_pois,
            version=version,
        )

        changed_positions = changes.get_changed_positions(existing, updates)
        sites = checkpoint(
            read_nearby_partitions(
                self.counts, version - 1, changed_positions, SEARCH_RADIUS_M
            ).select("site_id", *POSITION_COLUMNS)
        )
        pois = read_nearby_partitions(self.pois, version, sites, SEARCH_RADIUS_M)
        self.counts.commit(add_nearby_poi_stats(sites, pois), version=version)

    def result(self) -> DataFrame:
        return self.counts.read().drop(*POSITION_COLUMNS)


def stream_site_enrichment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream site changes and enrich each new or updated site as its record arrives."""
    job = SiteEnrichmentStream(
        Inputs(spark, data_dir).map_pois(*tags.amenity_flags()), output_dir
    )
    return job.catch_up(job.replay(data_dir, "site_changes"))


def stream_site_poi_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream map edits and return each site's final POI counts and closest category."""
    inputs = Inputs(spark, data_dir)
    job = SitePoiCountStream(inputs.sites(), inputs.table("map_elements"), output_dir)
    return job.catch_up(job.replay(data_dir, "element_changes"))
