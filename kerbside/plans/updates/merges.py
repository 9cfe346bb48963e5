"""Jobs that merge change feeds into versioned tables.

When rerun with the same ``output_dir``, a job resumes from the existing table. Merges are
idempotent: repeating one, or restarting it after an interruption, produces the same table content.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, expr

from kerbside.operators import changes
from kerbside.operators.changes import ELEMENT_PRECEDENCE, SITE_PRECEDENCE
from kerbside.operators.enrich import add_nearby_poi_stats
from kerbside.operators.pois import ELEMENT_KEY, select_candidates
from kerbside.operators.refresh import compute_mart_diff
from kerbside.operators.responses import (
    validate_responses,
    get_latest_valid_responses,
    select_valid_elements,
    parse_entries,
)
from kerbside.operators.sites import get_rejected_sites
from kerbside.operators.skew import skew_safe_join
from kerbside.operators.spatial import POSITION_COLUMNS
from kerbside.plans.inputs import Inputs
from kerbside.sources import schemas
from kerbside.sources.files import save_table
from kerbside.sources.scratch import as_table, checkpoint, new_scratch_path
from kerbside.sources.versioned import VersionedTable


def site_register_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the register's upserts and deletes into the sites table and return the active sites.

    An upsert with invalid coordinates deactivates its site and is quarantined.
    """
    inputs = Inputs(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark, "register")
    table = VersionedTable(
        spark, f"{output_dir}/sites", schemas.SITE_RECORD_SCHEMA, ["site_id"]
    )
    table.start_with(changes.to_site_records(inputs.sites()))

    change_feed = inputs.table("site_changes")
    latest_changes = checkpoint(
        SITE_PRECEDENCE.winners(changes.to_site_change_records(change_feed))
    )
    deactivations = latest_changes.filter("NOT is_live").selectExpr(
        "last_change_id AS change_id"
    )
    rejected_upserts = skew_safe_join(
        get_rejected_sites(change_feed.filter("op = 'upsert'")),
        deactivations,
        ["change_id"],
        "semi",
    )
    save_table(
        rejected_upserts.distinct(), f"{output_dir}/quarantine/site_changes.parquet"
    )

    table.commit(SITE_PRECEDENCE.superseding(latest_changes, table.read()))
    return changes.get_active_sites(table.read())


def map_edit_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge map edits into the stored extract by version and return the POI candidates.

    Only the latest edit of each element is written. Deleted elements are retained as tombstones, so
    a late-arriving older edit cannot restore them in a subsequent merge.
    """
    inputs = Inputs(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark, "map")
    precedence = replace(ELEMENT_PRECEDENCE, keys=["id", "type"])
    table = VersionedTable(
        spark,
        f"{output_dir}/map_elements",
        schemas.MERGED_ELEMENT_SCHEMA,
        precedence.keys,
    )
    table.start_with(
        inputs.table("map_elements").selectExpr(
            "*", "bigint(NULL) AS last_change_id", "true AS is_live"
        )
    )

    current_elements = table.read()
    edits = inputs.table("element_changes").filter(col("op").isin(*changes.EDIT_OPS))
    edits = edits.selectExpr(
        "*", "change_id AS last_change_id", "op != 'delete' AS is_live"
    ).select(*current_elements.columns)
    table.commit(precedence.superseding(precedence.winners(edits), current_elements))
    candidates = select_candidates(
        table.read().filter("is_live"), "version", "last_change_id"
    )
    return candidates.select(
        *ELEMENT_KEY, "category", *POSITION_COLUMNS, "version", "last_change_id"
    )


def bronze_refresh_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge a partial refresh into bronze and return the added and dropped element counts per area.

    An area with a valid response is replaced, even if the response is empty. Areas whose request
    failed are left unchanged, and areas that are no longer planned are removed.
    """
    inputs = Inputs(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark, "refresh")
    fetched_pois = inputs.table("fetched_pois")
    table = VersionedTable(
        spark,
        f"{output_dir}/bronze",
        schemas.INPUT_SCHEMAS["fetched_pois"],
        ["area_id"],
    )
    table.start_with(fetched_pois)

    planned_areas = inputs.table("fetch_areas").select("area_id")
    responses = validate_responses(inputs.table("area_responses"))
    latest_responses = get_latest_valid_responses(
        responses, col("requested_at").alias("fetched_at")
    )
    latest_responses = checkpoint(
        planned_areas.join(latest_responses, "area_id", "left")
    )
    actions = checkpoint(
        latest_responses.selectExpr(
            "area_id", "if(elements IS NULL, 'kept', 'replaced') AS action"
        )
        .join(fetched_pois.select("area_id").distinct(), "area_id", "full")
        .fillna("removed", "action")
    )
    table.commit(
        select_valid_elements(parse_entries(latest_responses, "fetched_at")),
        removed=actions.filter("action != 'kept'"),
    )

    key_columns = ["area_id", "type", "id"]
    counts = (
        fetched_pois.selectExpr(*key_columns, "true AS before", "false AS after")
        .union(table.read().selectExpr(*key_columns, "false", "true"))
        .groupBy(*key_columns)
        .agg(bool_or("before").alias("before"), bool_or("after").alias("after"))
        .groupBy("area_id")
        .agg(
            expr("count_if(before) AS elements_before"),
            expr("count_if(after) AS elements_after"),
            expr("count_if(NOT before) AS added"),
            expr("count_if(NOT after) AS dropped"),
        )
    )
    return actions.join(counts, "area_id", "left").fillna(0)


def incremental_mart_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the site mart from both change feeds and return the changed sites.

    Only sites that changed, or are near an edited POI's old or new position, are re-enriched,
    and only rows that differ are written. The feeds must contain every change since the
    initial snapshots.
    """
    inputs = Inputs(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark, "mart")
    mart = VersionedTable(
        spark, f"{output_dir}/site_mart", schemas.SITE_MART_SCHEMA, ["site_id"]
    )
    elements = as_table(changes.to_element_records(inputs.table("map_elements")))
    if mart.version() < 0:
        mart.commit(
            add_nearby_poi_stats(
                inputs.sites(), changes.get_active_pois(elements).distinct()
            )
        )

    change_feeds = inputs.table("site_changes"), inputs.table("element_changes")
    mart_diff = checkpoint(compute_mart_diff(mart.read(), elements, *change_feeds))
    mart.commit(
        mart_diff.filter("new IS NOT NULL").select("new.*"),
        removed=mart_diff.filter("new IS NULL"),
    )
    return mart_diff.selectExpr(
        "site_id",
        "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS action",
        "old.total_num_pois AS old_total",
        "new.total_num_pois AS new_total",
        "old.closest_category AS old_closest",
        "new.closest_category AS new_closest",
    )
