"""Great-circle distances, coordinate parsing and coordinate validation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    btrim,
    coalesce,
    cos,
    least,
    lit,
    nanvl,
    radians,
    sin,
    split,
    sqrt,
    when,
)

from kerbside.functions.text import (
    ColumnOrName,
    as_column,
    is_full_match,
    null_to_false,
)
from kerbside.settings import WORLD_BOUNDS, Bounds

# Proximity uses the conventional Earth radius; clustering uses the mean radius.
EARTH_RADIUS_M = 6_371_000.0
MEAN_EARTH_RADIUS_M = 6_371_008.8

_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_NUMBER_LIST = rf"\s*+{_JSON_NUMBER}\s*+(?:,\s*+{_JSON_NUMBER}\s*+)++"
_COORDINATE_TEXT = rf"\s*+(?:\[{_NUMBER_LIST}\]|\({_NUMBER_LIST}\))\s*+"


def haversine_m(
    lat: ColumnOrName,
    lon: ColumnOrName,
    other_lat: ColumnOrName,
    other_lon: ColumnOrName,
    earth_radius_m: float = EARTH_RADIUS_M,
) -> Column:
    """Return the great-circle distance in metres between two points in degrees, or null if either is null."""
    lat, lon, other_lat, other_lon = map(as_column, (lat, lon, other_lat, other_lon))
    delta_lat = radians(other_lat - lat)
    delta_lon = radians(other_lon - lon)
    cos_lat_product = cos(radians(lat)) * cos(radians(other_lat))
    half_chord = sqrt(
        F.pow(sin(delta_lat / 2), 2) + cos_lat_product * F.pow(sin(delta_lon / 2), 2)
    )
    # Rounding can push antipodal points just above 1. least() skips nulls, so the bound must propagate them.
    upper_bound = (delta_lat + delta_lon) * 0 + 1
    return asin(least(half_chord, upper_bound)) * (2 * earth_radius_m)


def within(
    bounds: Bounds, lat: ColumnOrName = "lat", lon: ColumnOrName = "lon"
) -> Column:
    """Check whether a point is within the bounds; false for null and NaN."""
    return null_to_false(
        as_column(lat).between(bounds.min_lat, bounds.max_lat)
        & as_column(lon).between(bounds.min_lon, bounds.max_lon)
    )


def is_coordinate_text(text: ColumnOrName) -> Column:
    """Check whether the text is two or more JSON numbers in square brackets or parentheses."""
    return is_full_match(text, _COORDINATE_TEXT)


def parse_coordinates(text: ColumnOrName) -> Column:
    """Parse ``[lon, lat, ...]`` text into an array of doubles, or null if it is malformed."""
    numbers = split(btrim(text, lit("[]() \t\n\v\f\r")), ",")
    return when(is_coordinate_text(text), numbers.try_cast("array<double>"))


def valid_latitude(value: ColumnOrName) -> Column:
    """Return the value as a double if it is a valid latitude, otherwise null."""
    return _number_between(value, WORLD_BOUNDS.min_lat, WORLD_BOUNDS.max_lat)


def valid_longitude(value: ColumnOrName) -> Column:
    """Return the value as a double if it is a valid longitude, otherwise null."""
    return _number_between(value, WORLD_BOUNDS.min_lon, WORLD_BOUNDS.max_lon)


def coordinate_or_center(axis: str) -> Column:
    """Return a map element's ``lat`` or ``lon``, falling back to its centre if null or NaN."""
    return coalesce(nanvl(axis, f"center.{axis}"), f"center.{axis}")


def element_position() -> list[Column]:
    """Return a map element's ``lat`` and ``lon``, each validated independently and null if invalid."""
    return [
        valid_latitude(coordinate_or_center("lat")).alias("lat"),
        valid_longitude(coordinate_or_center("lon")).alias("lon"),
    ]


def _number_between(value: ColumnOrName, min_value: float, max_value: float) -> Column:
    number = as_column(value).try_cast("double")
    return when(number.between(min_value, max_value), number)
