"""Historical views of sites and their nearby POIs."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, isnotnull, lag, lead, lit

from kerbside.functions import tags
from kerbside.operators import changes
from kerbside.operators.changes import ELEMENT_PRECEDENCE, SITE_PRECEDENCE, Precedence
from kerbside.operators.enrich import add_nearby_poi_stats
from kerbside.operators.ordered import SlicedWindow
from kerbside.operators.pooling import pooled_radius_join
from kerbside.operators.sites import SITE_ATTRIBUTES
from kerbside.operators.skew import first_per_group
from kerbside.operators.spatial import (
    POSITION_COLUMNS,
    prefilter_by_radius,
    distinct_positions,
)
from kerbside.operators.unions import sum_counts_by_key
from kerbside.plans.inputs import Inputs
from kerbside.settings import SEARCH_RADIUS_M
from kerbside.sources.files import save_and_load
from kerbside.sources.scratch import (
    as_table,
    checkpoint,
    materialise_with_size,
    new_scratch_path,
)

# Weeks are indexed from Monday 1969-12-29, three days before the epoch. _FIRST_WEEK and
# _LAST_WEEK are sentinels for validity intervals with an open start or end.
_DAYS_BEFORE_EPOCH = 3
_FIRST_WEEK, _LAST_WEEK = -(10**9), 10**9


def site_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every version of each site's raw record with its validity interval (SCD Type 2).

    No-op changes do not create a version. The feed can be heavily skewed towards one site,
    so changes are compared using a sliced window.
    """
    inputs = Inputs(spark, data_dir)
    record_expr = f"struct({', '.join(SITE_ATTRIBUTES)}, geo_coordinates)"
    feed = inputs.table("site_changes").filter(col("op").isin(*changes.SITE_OPS))
    versions = first_per_group(
        feed, ["id", "changed_at"], [desc("change_id")]
    ).selectExpr(
        "id AS site_id",
        "changed_at AS valid_from",
        f"if(op = 'upsert', {record_expr}, NULL) AS record",
    )
    versions = checkpoint(
        versions.union(
            inputs.table("charging_sites").selectExpr("id", "NULL", record_expr)
        )
    )

    site_window = SlicedWindow(["site_id"], ["valid_from"])
    with_previous = site_window.previous(
        site_window.slice(versions), ["record"], "before"
    )
    changed_versions = checkpoint(
        with_previous.filter("record IS DISTINCT FROM before.record").drop("before")
    )
    numbered_versions = site_window.running_total(
        changed_versions, isnotnull("record").cast("int"), "version_no"
    )
    history = (
        site_window.following(numbered_versions, ["valid_from"], "after")
        .filter("record IS NOT NULL")
        .selectExpr(
            "site_id",
            "int(version_no)",
            "valid_from",
            "after.valid_from AS valid_to",
            "record.*",
        )
    )
    return save_and_load(
        history,
        f"{output_dir or new_scratch_path(spark, 'history')}/site_history.parquet",
    )


def weekly_coverage_history(
    spark: SparkSession, data_dir: str, radius_m: float = SEARCH_RADIUS_M
) -> DataFrame:
    """Count sites, POIs, site-POI pairs and covered sites at the end of each week with changes.

    Site and POI counts are expressed as weekly deltas per position. One spatial join sums the POI
    deltas around each site position for all weeks, without materialising pairs. The final counts
    are running totals of the deltas, first per position and then across all positions.
    """
    inputs = Inputs(spark, data_dir)
    measures = ["sites", "pois", "pairs", "covered_sites"]
    site_deltas = _compute_weekly_deltas(_build_site_versions(inputs), "sites")
    poi_deltas = _compute_weekly_deltas(_build_poi_versions(inputs), "pois")
    nearby_poi_deltas = pooled_radius_join(
        distinct_positions(site_deltas), poi_deltas, radius_m, "pois"
    )

    # A position has at most one row per week, which bounds the window partition size.
    position_window = Window.partitionBy(*POSITION_COLUMNS).orderBy("week")
    position_totals = sum_counts_by_key(
        [site_deltas, nearby_poi_deltas], [*POSITION_COLUMNS, "week"], ["sites", "pois"]
    )
    position_totals = position_totals.withColumns(
        {name: F.sum(name).over(position_window) for name in ("sites", "pois")}
    )
    coverage_metrics = {
        "pairs": expr("sites * pois"),
        "covered_sites": expr("if(pois > 0, sites, 0)"),
    }
    coverage_deltas = (
        (metric - lag(metric, default=0).over(position_window)).alias(name)
        for name, metric in coverage_metrics.items()
    )
    deltas = [site_deltas, poi_deltas, position_totals.select("week", *coverage_deltas)]
    change_events = [
        inputs.table(feed).select(
            _week_index(timestamp_col).alias("week"), lit(1).alias("changes")
        )
        for feed, timestamp_col in (
            ("site_changes", "changed_at"),
            ("element_changes", "edited_at"),
        )
    ]
    weekly_deltas = sum_counts_by_key(
        deltas + change_events, ["week"], [*measures, "changes"]
    )
    # There is only one row per week, so an unpartitioned window is safe.
    totals = weekly_deltas.withColumns(
        {name: F.sum(name).over(Window.orderBy("week")) for name in measures}
    )
    as_of = f"date_from_unix_date(7 * (week + 1) - {_DAYS_BEFORE_EPOCH}) AS as_of"
    return totals.filter("changes > 0").selectExpr(as_of, *measures)


def site_amenity_changes(
    spark: SparkSession, data_dir: str, radius_m: float = SEARCH_RADIUS_M
) -> DataFrame:
    """List the sites that gained their first or lost their last nearby toilet, wifi, seating or 24-hour POI.

    Compares the map extract before and after applying all edits, only for sites near an edit.
    """
    inputs = Inputs(spark, data_dir)
    elements = as_table(
        changes.to_element_records(inputs.table("map_elements"), *tags.amenity_flags())
    )
    edits = changes.to_edit_records(
        inputs.table("element_changes"), *tags.amenity_flags()
    )
    latest_edits = materialise_with_size(
        ELEMENT_PRECEDENCE.superseding(ELEMENT_PRECEDENCE.winners(edits), elements)
    )
    sites = inputs.sites().select("site_id", *POSITION_COLUMNS)
    sites = checkpoint(
        prefilter_by_radius(
            sites, changes.get_changed_positions(elements, latest_edits), radius_m
        )
    )

    def count_amenities(records: DataFrame, count_col: str) -> DataFrame:
        summary = add_nearby_poi_stats(
            sites,
            changes.get_active_pois(records).distinct(),
            tags.AMENITY_FLAGS,
            radius_m,
        )
        counts = [
            col(f"num_{flag}").alias(flag.removeprefix("has_"))
            for flag in tags.AMENITY_FLAGS
        ]
        return summary.unpivot("site_id", counts, "amenity", count_col)

    return (
        count_amenities(elements, "pois_before")
        .join(
            count_amenities(
                ELEMENT_PRECEDENCE.replace(elements, latest_edits), "pois_after"
            ),
            ["site_id", "amenity"],
        )
        .filter("(pois_before = 0) != (pois_after = 0)")
        .withColumn("change", expr("if(pois_before = 0, 'gained', 'lost')"))
    )


def _compute_weekly_deltas(versions: DataFrame, delta_col: str) -> DataFrame:
    """Return the net change in the number of active versions per position and ``week``, omitting zeros."""
    deltas = versions.selectExpr(
        *POSITION_COLUMNS, f"stack(2, start, 1L, end, -1L) AS (week, {delta_col})"
    )
    return checkpoint(
        sum_counts_by_key(
            [deltas.filter(f"week < {_LAST_WEEK}")],
            [*POSITION_COLUMNS, "week"],
            [delta_col],
        ).filter(f"{delta_col} != 0")
    )


def _build_site_versions(inputs: Inputs) -> DataFrame:
    site_changes = changes.to_site_change_records(
        inputs.table("site_changes")
    ).withColumn("start", _week_index("changed_at"))
    weekly_changes = SITE_PRECEDENCE.winners(site_changes, "start")
    return _with_validity_weeks(
        changes.to_site_records(inputs.sites()), weekly_changes, SITE_PRECEDENCE
    ).filter("is_live")


def _build_poi_versions(inputs: Inputs) -> DataFrame:
    """Build weekly POI versions.

    Edits superseded by the extract are dropped first, so its many non-POI elements can be excluded.
    """
    elements = changes.to_element_records(inputs.table("map_elements"))
    edits = changes.to_edit_records(
        inputs.table("element_changes").withColumn("start", _week_index("edited_at")),
        "start",
    )
    weekly_changes = ELEMENT_PRECEDENCE.superseding(
        ELEMENT_PRECEDENCE.winners(edits, "start"), elements
    )
    return changes.get_active_pois(
        _with_validity_weeks(
            changes.get_active_pois(elements).distinct(),
            weekly_changes,
            ELEMENT_PRECEDENCE,
        )
    )


def _week_index(timestamp_col: str) -> Column:
    """Return a timestamp's week index in UTC, regardless of the session time zone."""
    return expr(
        f"int(floor((unix_seconds({timestamp_col}) + {_DAYS_BEFORE_EPOCH} * 86400) / (7 * 86400)))"
    )


def _with_validity_weeks(
    snapshot: DataFrame, weekly_changes: DataFrame, precedence: Precedence
) -> DataFrame:
    """Return the records that were current at the end of any week, with their validity interval ``[start, end)``.

    ``weekly_changes`` has at most one record per key and week, which bounds the window partition size.
    """
    key_window = Window.partitionBy(*precedence.keys).orderBy("start")
    return (
        snapshot.withColumn("start", lit(_FIRST_WEEK))
        .unionByName(weekly_changes)
        .withColumn("holds", precedence.rank == F.max(precedence.rank).over(key_window))
        .filter("holds")
        .withColumn("end", lead("start", default=_LAST_WEEK).over(key_window))
    )
