"""Apply the site register and map change feeds.

Snapshot rows and changes are both converted to *records*, and the highest-precedence record for
each site or element wins. Deletes are kept as tombstone records, so a late-arriving older change
cannot undo them, and applying changes is idempotent and independent of arrival order.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, struct

from kerbside.functions import tags
from kerbside.functions.text import ColumnOrName, null_to_false
from kerbside.operators.pois import (
    ELEMENT_KEY,
    classify_elements,
    filter_usable_candidates,
)
from kerbside.operators.sites import SITE_COLUMNS, flag_outliers, select_staging_columns
from kerbside.operators.skew import first_per_group
from kerbside.operators.spatial import POSITION_COLUMNS
from kerbside.sources.scratch import SizedFrame, materialise_with_size

SITE_OPS = ("upsert", "delete")
EDIT_OPS = ("create", "modify", "delete")


@dataclass(frozen=True)
class Precedence:
    """Conflict resolution for records with equal ``keys``: the highest by the SQL expressions in ``order`` wins."""

    keys: Sequence[str]
    order: Sequence[str]

    @property
    def rank(self) -> Column:
        """A struct that sorts records by precedence. Null fields sort lowest."""
        return struct(
            *(expr(term).alias(f"term{i}") for i, term in enumerate(self.order))
        )

    def winners(self, records: DataFrame, *extra_keys: str) -> DataFrame:
        """Return the highest-precedence record per key, also grouping by any ``extra_keys``."""
        return first_per_group(
            records,
            [*self.keys, *extra_keys],
            [expr(term).desc() for term in self.order],
        )

    def superseding(self, records: DataFrame, existing: DataFrame) -> DataFrame:
        """Return the ``records`` that have a new key or outrank the ``existing`` records for their key.

        ``existing`` is filtered to the incoming keys first, so a small batch never causes a large shuffle.
        """
        incoming = materialise_with_size(records)
        matched = existing.join(incoming.join_side, list(self.keys), "semi")
        max_ranks = matched.groupBy(*self.keys).agg(F.max(self.rank).alias("_held"))
        joined = incoming.frame.join(max_ranks, list(self.keys), "left")
        return joined.filter(isnull("_held") | (self.rank > col("_held"))).select(
            *records.columns
        )

    def replace(self, existing: DataFrame, updates: SizedFrame) -> DataFrame:
        """Upsert ``updates`` into ``existing`` by key."""
        return existing.join(updates.join_side, list(self.keys), "anti").unionByName(
            updates.frame
        )


# Any change outranks a snapshot row, which has no timestamp or change id.
SITE_PRECEDENCE = Precedence(["site_id"], ["changed_at", "last_change_id"])

# On a version tie, the extract's row, which has no change id, wins.
ELEMENT_PRECEDENCE = Precedence(
    ["poi_id", "type"], ["version", "last_change_id IS NULL", "last_change_id"]
)


def to_site_records(sites: DataFrame) -> DataFrame:
    """Convert cleaned sites to records."""
    return sites.selectExpr(
        *SITE_COLUMNS,
        "timestamp(NULL) AS changed_at",
        "bigint(NULL) AS last_change_id",
        "true AS is_live",
    )


def to_site_change_records(changes: DataFrame) -> DataFrame:
    """Convert register changes to records. ``is_live`` is false for deletes and sites without a valid position."""
    flagged = flag_outliers(changes.filter(col("op").isin(*SITE_OPS))).withColumns(
        {
            "last_change_id": col("change_id"),
            "is_live": expr("op = 'upsert' AND NOT is_outlier"),
        }
    )
    return select_staging_columns(flagged, "changed_at", "last_change_id", "is_live")


def get_active_sites(records: DataFrame) -> DataFrame:
    """Return the live site records as cleaned sites, with ``last_change_id``."""
    return records.filter("is_live").select(*SITE_COLUMNS, "last_change_id")


def apply_site_changes(sites: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the active cleaned sites after applying all ``changes``."""
    latest_changes = materialise_with_size(
        SITE_PRECEDENCE.winners(to_site_change_records(changes))
    )
    return get_active_sites(
        SITE_PRECEDENCE.replace(to_site_records(sites), latest_changes)
    )


def to_element_records(extract: DataFrame, *extra_columns: ColumnOrName) -> DataFrame:
    """Convert all extract elements to records, since even an untagged element outranks older edits."""
    is_candidate = null_to_false(tags.matches_poi_search()).alias("is_candidate")
    return classify_elements(
        extract,
        "version",
        expr("bigint(NULL) AS last_change_id"),
        is_candidate,
        *extra_columns,
    )


def to_edit_records(edits: DataFrame, *extra_columns: ColumnOrName) -> DataFrame:
    """Convert map edits to records. ``is_candidate`` is false for deleted elements."""
    is_candidate = null_to_false(
        (col("op") != "delete") & tags.matches_poi_search()
    ).alias("is_candidate")
    valid_edits = edits.filter(col("op").isin(*EDIT_OPS))
    return classify_elements(
        valid_edits,
        "version",
        col("change_id").alias("last_change_id"),
        is_candidate,
        *extra_columns,
    )


def get_active_pois(records: DataFrame) -> DataFrame:
    """Return the element records that are usable for site enrichment."""
    return filter_usable_candidates(records.filter("is_candidate"))


def get_changed_positions(existing: DataFrame, updates: SizedFrame) -> DataFrame:
    """Return the old and new positions of POIs changed by ``updates``; only nearby sites can be affected."""
    replaced = get_active_pois(existing).join(updates.join_side, ELEMENT_KEY, "semi")
    return replaced.select(*POSITION_COLUMNS).union(
        get_active_pois(updates.frame).select(*POSITION_COLUMNS)
    )


def get_new_records(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct ``incoming`` rows whose key is not in ``existing``, without shuffling all of ``existing``."""
    deduplicated = materialise_with_size(incoming.distinct())
    matched_keys = existing.select(*keys).join(
        deduplicated.join_side, list(keys), "semi"
    )
    return deduplicated.frame.join(matched_keys, list(keys), "anti")
