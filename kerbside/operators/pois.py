"""Classify and deduplicate raw map elements into one row per POI.

The operators accept ``extra_columns`` to include for each POI, as column names or aliased
expressions over the element. These are evaluated before deduplication, so a job that needs
one tag does not shuffle all of them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, min_by, struct

from kerbside.functions import tags
from kerbside.functions.geo import element_position
from kerbside.functions.text import ColumnOrName
from kerbside.operators.skew import skew_safe_join, first_per_group
from kerbside.operators.spatial import drop_null_positions
from kerbside.settings import CATEGORIES, Category

ELEMENT_COLUMNS = ["type", "id", "lat", "lon", "center", "nodes", "tags"]

# A node and a way may share an id, and duplicates of an element may differ in category.
ELEMENT_KEY = ["type", "poi_id"]
POI_KEY = ["category", "type", "poi_id"]


def classify_elements(
    elements: DataFrame,
    *extra_columns: ColumnOrName,
    categories: Sequence[Category] = CATEGORIES,
) -> DataFrame:
    """Return each element's ``POI_KEY``, validated position and ``extra_columns``; the category may be null."""
    key_columns = [tags.category(categories), "type", col("id").alias("poi_id")]
    return elements.select(*key_columns, *element_position(), *extra_columns)


def classify_bronze_pois(
    bronze: DataFrame,
    *extra_columns: ColumnOrName,
    categories: Sequence[Category] = CATEGORIES,
) -> DataFrame:
    """Classify bronze rows and keep those with a category, along with their ``area_id`` and ``file_pos``."""
    classified = classify_elements(
        bronze, "area_id", "file_pos", *extra_columns, categories=categories
    )
    return classified.filter("category IS NOT NULL")


def deduplicate_pois(copies: DataFrame, /, **aggregates: Column) -> DataFrame:
    """Keep the first record for each POI, ordered by ``area_id`` and ``file_pos``.

    ``aggregates`` are computed over all of a POI's records and add or replace columns.
    """
    payload = struct(
        *(name for name in copies.columns if name not in {*POI_KEY, *aggregates})
    )
    first_record = min_by(payload, struct("area_id", "file_pos")).alias("first")
    # This uses sort-based aggregation, which is fastest with the most selective key first.
    grouped = copies.groupBy(*reversed(POI_KEY))
    deduplicated = grouped.agg(
        first_record, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return deduplicated.select(*POI_KEY, "first.*", *aggregates)


def stage_pois(
    bronze: DataFrame,
    *extra_columns: ColumnOrName,
    categories: Sequence[Category] = CATEGORIES,
) -> DataFrame:
    """Return one row per bronze POI. POIs with an invalid position are kept with null coordinates."""
    return deduplicate_pois(
        classify_bronze_pois(bronze, *extra_columns, categories=categories)
    )


def select_candidates(extract: DataFrame, *extra_columns: ColumnOrName) -> DataFrame:
    """Return one row per element of a map extract that matches the POI search."""
    return classify_elements(
        extract.filter(tags.matches_poi_search()), *extra_columns
    ).distinct()


def filter_usable_candidates(candidates: DataFrame) -> DataFrame:
    """Keep candidates with both a category and a position, as required for site enrichment."""
    return drop_null_positions(candidates).filter("category IS NOT NULL")


def classify_by_rules(extract: DataFrame, rules: DataFrame) -> DataFrame:
    """Categorise each node and way that has a position by its matching rule with the lowest ``rule_rank``.

    Rules are a DataFrame joined on tag key, so any number of rules is supported.
    """
    elements = extract.filter(col("type").isin(*tags.SEARCHED_TYPES))
    element_tags = drop_null_positions(classify_elements(elements, "tags")).select(
        *ELEMENT_KEY, "lat", "lon", explode("tags").alias("tag_key", "value")
    )
    matches = skew_safe_join(element_tags, rules, ["tag_key"], "inner").filter(
        "(match_kind = 'equals' AND value = tag_value)"
        " OR (match_kind = 'contains' AND contains(value, tag_value))"
    )
    matches = matches.select(*POI_KEY, "lat", "lon", "rule_rank")
    return first_per_group(matches, ELEMENT_KEY[::-1], ["rule_rank"]).drop("rule_rank")
