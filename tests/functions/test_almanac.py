from datetime import date

import pytest

from kerbside.functions.almanac import sunrise_sunset_minutes
from tests.support import session_settings


def test_sunrise_sunset_uses_local_time_regardless_of_session_timezone(spark):
    solstices = [
        (date(2025, 6, 21), 52.52, 13.405),
        (date(2025, 12, 21), 52.52, 13.405),
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        days = spark.createDataFrame(solstices, "day date, lat double, lon double")
        summer, winter = days.select(*sunrise_sunset_minutes("day")).collect()
    assert tuple(summer) == pytest.approx((4 * 60 + 43, 21 * 60 + 33), abs=3)
    assert tuple(winter) == pytest.approx((8 * 60 + 15, 15 * 60 + 54), abs=3)
