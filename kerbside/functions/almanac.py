"""Sunrise and sunset calculations."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    acos,
    col,
    convert_timezone,
    cos,
    dayofyear,
    degrees,
    expr,
    greatest,
    least,
    lit,
    radians,
    rint,
    sin,
    timestamp_diff,
)

from kerbside.functions.text import ColumnOrName, as_column

TIME_ZONE = "Europe/Berlin"

# Elevation of the sun's centre when its upper edge appears on the horizon.
_HORIZON_DEGREES = -0.833


def sunrise_sunset_minutes(
    date: ColumnOrName, lat: str = "lat", lon: str = "lon", time_zone: str = TIME_ZONE
) -> tuple[Column, Column]:
    """Return sunrise and sunset in minutes after local midnight, accurate to a few minutes.

    Declination and the equation of time use the leading terms of Spencer's Fourier series (1971).
    """
    day_angle = (dayofyear(date) - 1) * (2 * math.pi / 365)

    def fourier_series(constant: float, *coefficients: tuple[float, float]) -> Column:
        harmonics = (
            a * cos(n * day_angle) + b * sin(n * day_angle)
            for n, (a, b) in enumerate(coefficients, 1)
        )
        return sum(harmonics, lit(constant))

    declination = fourier_series(
        0.006918, (-0.399912, 0.070257), (-0.006758, 0.000907), (-0.002697, 0.00148)
    )
    equation_of_time = 229.18 * fourier_series(
        0.000075, (0.001868, -0.032077), (-0.014615, -0.040849)
    )
    noon_utc = as_column(date).cast("timestamp_ntz") + expr("INTERVAL 12 HOURS")
    utc_offset = timestamp_diff(
        "MINUTE", noon_utc, convert_timezone(lit("UTC"), lit(time_zone), noon_utc)
    )
    solar_noon = 720 - 4 * col(lon) - equation_of_time + utc_offset

    numerator = math.sin(math.radians(_HORIZON_DEGREES)) - sin(radians(lat)) * sin(
        declination
    )
    cos_hour_angle = numerator / (cos(radians(lat)) * cos(declination))
    half_daylight = 4 * degrees(acos(greatest(least(cos_hour_angle, lit(1)), lit(-1))))
    return rint(solar_noon - half_daylight).cast("int"), rint(
        solar_noon + half_daylight
    ).cast("int")
