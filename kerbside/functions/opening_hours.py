"""Helpers for parsing ``opening_hours`` tags, such as ``Mo-Fr 08:00-12:00,14:00-18:00; Sa off``."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    exists,
    get,
    lit,
    lower,
    nullif,
    pmod,
    split,
    substring_index,
    translate,
    when,
)

from kerbside.functions.text import ColumnOrName, as_column

MINUTES_PER_DAY = 24 * 60
MINUTES_PER_WEEK = 7 * MINUTES_PER_DAY

WEEKDAYS = ("mo", "tu", "we", "th", "fr", "sa", "su")
MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)


def range_pattern(names: Sequence[str]) -> str:
    """Build a regular expression that matches one of the names or a range of them."""
    name_pattern = f"(?:{'|'.join(names)})"
    return f"{name_pattern}(?:-{name_pattern})?"


def normalise_text(text: ColumnOrName) -> Column:
    """Lowercase the text and replace en dashes with hyphens."""
    return translate(lower(text), "–", "-")


def selector_includes(
    selector: ColumnOrName, names: Sequence[str], index: ColumnOrName
) -> Column:
    """Check whether a selector such as ``mo,we-fr`` includes ``names[index]``. Ranges may wrap around."""

    def index_of(name: Column) -> Column:
        return nullif(array_position(lit(list(names)), name), lit(0)) - 1

    def range_includes(item: Column) -> Column:
        first, last = (index_of(substring_index(item, "-", side)) for side in (1, -1))
        return pmod(as_column(index) - first, len(names)) <= pmod(
            last - first, len(names)
        )

    return coalesce(exists(split(selector, " *, *"), range_includes), lit(False))


def parse_clock_minutes(time: ColumnOrName) -> Column:
    """Parse ``HH:MM`` or a bare hour into minutes since midnight, or null if it is malformed."""
    parts = split(time, ":").try_cast("array<int>")
    return get(parts, 0) * 60 + coalesce(get(parts, 1), lit(0))


def closing_minute(open_minute: Column, close_minute: Column) -> Column:
    """Return the closing minute relative to the opening day, rolling over to the next day unless after opening."""
    return when(close_minute > open_minute, close_minute).otherwise(
        close_minute + MINUTES_PER_DAY
    )
