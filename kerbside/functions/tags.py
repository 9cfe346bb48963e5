"""Column expressions that derive POI attributes from a map element's ``tags`` column."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    lit,
    lower,
    map_filter,
    try_element_at,
    when,
)

from kerbside.functions.text import empty_to_null, null_to_false, size_or_zero
from kerbside.settings import CATEGORIES, Category

# POI search filters: shop tags match by substring, amenity tags by exact value.
SEARCHED_SHOPS = "supermarket|convenience"
SEARCHED_AMENITIES = ("fast_food", "fuel")
SEARCHED_TYPES = ("node", "way")

AMENITY_FLAGS = ("has_toilet", "has_wifi", "has_seating", "open_24hr")

# The three patterns in lowercased opening hours that are treated as "always open".
_WORD_START = r"(?<![\p{L}\p{N}_])"
_WORD_END = r"(?![\p{L}\p{N}_])"
_ALWAYS_OPEN_PATTERNS = (
    "24/7",
    rf"{_WORD_START}mo-su{_WORD_END}[^\n]*24:00",
    rf"{_WORD_START}00:00[-–]24:00{_WORD_END}",
)

# Tag keys used to derive the amenity flags and the brand.
FEATURE_KEYS = (
    "toilets",
    "internet_access",
    "wifi",
    "indoor_seating",
    "outdoor_seating",
    "opening_hours",
    "brand",
)


def tag(key: str) -> Column:
    """Return the value of a tag, or null if it is missing."""
    return try_element_at("tags", lit(key))


def non_empty_tags(without: Sequence[str] = ()) -> Column:
    """Return the tags with non-null values, excluding the keys in ``without``."""
    return map_filter(
        "tags", lambda key, value: value.isNotNull() & ~key.isin(*without)
    )


def matches_poi_search() -> Column:
    """Check whether the element matches the POI search filter, which is broader than the categories."""
    has_matching_tag = tag("shop").rlike(SEARCHED_SHOPS) | tag("amenity").isin(
        *SEARCHED_AMENITIES
    )
    return col("type").isin(*SEARCHED_TYPES) & has_matching_tag


def category(categories: Sequence[Category] = CATEGORIES) -> Column:
    """Return the name of the first category whose tag matches exactly, or null if none does."""
    matches = [
        when(tag(candidate.tag_key) == candidate.tag_value, candidate.name)
        for candidate in categories
    ]
    return coalesce(*matches).alias("category")


def has_toilet() -> Column:
    """Check whether the POI has a public toilet."""
    return _is_tag_yes("toilets").alias("has_toilet")


def has_wifi() -> Column:
    """Check whether the POI offers Wi-Fi, according to its ``internet_access`` or ``wifi`` tag."""
    has_internet = null_to_false(lower(tag("internet_access")).rlike("yes|wlan"))
    return (has_internet | _is_tag_yes("wifi")).alias("has_wifi")


def has_seating() -> Column:
    """Check whether the POI has indoor or outdoor seating."""
    return (_is_tag_yes("indoor_seating") | _is_tag_yes("outdoor_seating")).alias(
        "has_seating"
    )


def open_24hr() -> Column:
    """Check whether the POI is always open, using a fast heuristic.

    This also matches ``Mo-Su 09:00-24:00``; use ``functions.opening_hours`` for accurate parsing.
    """
    hours = tag("opening_hours")
    # Every pattern contains "24", so a substring check skips the regex for most rows.
    return null_to_false(
        hours.contains("24") & lower(hours).rlike("|".join(_ALWAYS_OPEN_PATTERNS))
    ).alias("open_24hr")


def brand() -> Column:
    """Return the raw brand tag, or null if it is missing or empty."""
    return empty_to_null(tag("brand")).alias("brand")


def amenity_flags() -> list[Column]:
    """Return the columns named in ``AMENITY_FLAGS``. Their values are never null."""
    return [has_toilet(), has_wifi(), has_seating(), open_24hr()]


def summary_columns() -> list[Column]:
    """Return an element's ``name``, ``tag_count`` and ``node_count`` columns."""
    counts = size_or_zero("tags").alias("tag_count"), size_or_zero("nodes").alias(
        "node_count"
    )
    return [tag("name").alias("name"), *counts]


def _is_tag_yes(key: str) -> Column:
    return equal_null(lower(tag(key)), lit("yes"))
