"""Incremental refresh of the per-site mart from the change feeds."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from kerbside.operators import changes
from kerbside.operators.changes import ELEMENT_PRECEDENCE, SITE_PRECEDENCE
from kerbside.operators.enrich import add_nearby_poi_stats
from kerbside.operators.spatial import POSITION_COLUMNS, prefilter_by_radius
from kerbside.settings import SEARCH_RADIUS_M
from kerbside.sources.scratch import checkpoint, materialise_with_size


def compute_mart_diff(
    mart: DataFrame,
    elements: DataFrame,
    site_changes: DataFrame,
    element_changes: DataFrame,
) -> DataFrame:
    """Return each ``site_id`` whose mart row must change, with the ``old`` and ``new`` rows as structs.

    ``elements`` holds the records of the base extract that the edits apply to. ``old`` is null for
    inserts and ``new`` is null for deletes.
    """
    pois, changed_positions = _apply_edits(elements, element_changes)
    latest_site_changes = materialise_with_size(
        SITE_PRECEDENCE.winners(changes.to_site_change_records(site_changes))
    )
    sites_near_edits = prefilter_by_radius(
        changes.to_site_records(mart), changed_positions, SEARCH_RADIUS_M
    )
    affected_sites = materialise_with_size(
        SITE_PRECEDENCE.replace(sites_near_edits, latest_site_changes)
    )

    sites = changes.get_active_sites(affected_sites.frame)
    enriched = add_nearby_poi_stats(
        sites, prefilter_by_radius(pois, sites, SEARCH_RADIUS_M).distinct()
    )

    row_struct = struct(*mart.columns)
    old = mart.join(affected_sites.join_side, "site_id", "semi").select(
        "site_id", row_struct.alias("old")
    )
    new = enriched.select("site_id", row_struct.alias("new"))
    return old.join(new, "site_id", "full").filter("old IS DISTINCT FROM new")


def _apply_edits(
    elements: DataFrame, element_changes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the POIs after all edits, including duplicates, and every past or current position of an edited POI."""
    edits = checkpoint(changes.to_edit_records(element_changes))
    effective_edits = materialise_with_size(
        ELEMENT_PRECEDENCE.superseding(ELEMENT_PRECEDENCE.winners(edits), elements)
    )
    # Include superseded edits, as they may have been in effect when the mart was last refreshed.
    changed_positions = changes.get_changed_positions(elements, effective_edits).union(
        changes.get_active_pois(edits).select(*POSITION_COLUMNS)
    )
    return (
        changes.get_active_pois(ELEMENT_PRECEDENCE.replace(elements, effective_edits)),
        changed_positions,
    )
