from datetime import date, timedelta
from itertools import groupby

import pytest

from kerbside.operators.schedules import compute_daily_hours, parse_weekly_intervals

MINUTES_PER_DAY = 1440
MARCH_MONDAY = date(2025, 3, 31)
GOOD_FRIDAY = date(2025, 4, 18)
TUESDAY = date(2025, 4, 1)
SATURDAY = date(2025, 4, 5)
SUNDAY = date(2025, 4, 6)
CLOSED = ("closed", None, None, 0, None)

CALENDAR_CASES = {
    ("Apr-Oct Mo-Su 10:00-18:00", MARCH_MONDAY): CLOSED,
    ("Apr-Oct Mo-Su 10:00-18:00", TUESDAY): ("open", 600, 1080, 480, None),
    ("24/7; Nov-Mar off", MARCH_MONDAY): CLOSED,
    ("24/7; Nov-Mar off", TUESDAY): ("open", 0, MINUTES_PER_DAY, MINUTES_PER_DAY, None),
    ("Mo-Sa 08:00-20:00; PH off", GOOD_FRIDAY): CLOSED,
    ("Mo-Sa 08:00-20:00", GOOD_FRIDAY): ("open", 480, 1200, 720, None),
    ("Su,PH 09:00-12:00, 14:00–16:00", GOOD_FRIDAY): ("open", 540, 960, 300, None),
    ("Su,PH 09:00-12:00, 14:00–16:00", TUESDAY): CLOSED,
    ("Su 22:00-03:00", MARCH_MONDAY): ("open", 0, 180, 180, None),
    ("Su 22:00-03:00", SUNDAY): ("open", 1320, MINUTES_PER_DAY, 120, None),
    ("Mo-Su 08:00-20:00\nSa 8 - 14", SATURDAY): ("open", 480, 840, 360, None),
    ('Mo-Fr 09:00-17:00 "Ring; wait"', TUESDAY): (
        "see_remark",
        540,
        1020,
        480,
        "Ring; wait",
    ),
    ('Mo-Fr 09:00-17:00 "Ring; wait"', SUNDAY): CLOSED,
    ('"by appointment"', TUESDAY): ("see_remark", None, None, None, "by appointment"),
    ('closed "rebuilding"', TUESDAY): ("closed", None, None, 0, "rebuilding"),
    ("Mo-Sa 10:00-21:00, Su 11:00-21:00", TUESDAY): ("open", 600, 1260, 660, None),
    ("Mo-Sa 10:00-21:00, Su 11:00-21:00", SUNDAY): ("open", 660, 1260, 600, None),
    ("Mo-Fr 08:00-12:00, Tu, Th 14:00-16:00,PH off", TUESDAY): (
        "open",
        480,
        960,
        360,
        None,
    ),
    ("Mo-Fr 08:00-12:00, Tu, Th 14:00-16:00,PH off", GOOD_FRIDAY): CLOSED,
    ('Tu 08:00-12:00 "until 1, Sa too"', TUESDAY): (
        "see_remark",
        480,
        720,
        240,
        "until 1, Sa too",
    ),
    ("24/7; PH off", SATURDAY): CLOSED,
    ("24/7; PH off", SUNDAY): ("open", 0, MINUTES_PER_DAY, MINUTES_PER_DAY, None),
    ("when it rains", TUESDAY): ("unknown", None, None, None, "when it rains"),
    (None, TUESDAY): ("unknown", None, None, None, None),
}


@pytest.fixture(scope="module")
def calendar(spark):
    schedules = ["sunrise-sunset", *{schedule for schedule, _ in CALENDAR_CASES}]
    rows = [
        (place_id, schedule, "North", 52.52, 13.405)
        for place_id, schedule in enumerate(schedules)
    ]
    places = spark.createDataFrame(
        rows, "place int, opening_hours string, state string, lat double, lon double"
    )
    holiday_rows = [
        (GOOD_FRIDAY, None),
        (GOOD_FRIDAY, "North"),
        (SATURDAY, " NORTH"),
        (SUNDAY, "South"),
    ]
    holidays = spark.createDataFrame(holiday_rows, "holiday_date date, state string")
    daily_hours = compute_daily_hours(
        places, ["place"], holidays, MARCH_MONDAY, date(2025, 4, 20), lenient=True
    ).collect()
    assert len(daily_hours) == 21 * len(schedules)
    return {(schedules[row.place], row.date): row[3:] for row in daily_hours}


@pytest.mark.parametrize("case", CALENDAR_CASES, ids=str)
def test_daily_opening_hours(calendar, case):
    assert calendar[case] == CALENDAR_CASES[case]


def test_sunrise_to_sunset_hours_increase_in_spring(calendar):
    _, opens, closes, early_april_minutes, _ = calendar["sunrise-sunset", TUESDAY]
    assert (opens, closes) == pytest.approx((6 * 60 + 41, 19 * 60 + 41), abs=5)
    assert calendar["sunrise-sunset", GOOD_FRIDAY][3] > early_april_minutes + 60


def test_dates_are_exploded_after_join_and_stay_grouped_by_place(spark, either_size):
    start_date = date(2024, 1, 1)
    end_date = date(2026, 1, 2)
    hours_expr = "'Su 22:00-01:00' AS opening_hours"
    places = spark.range(20).selectExpr(
        "id AS place", hours_expr, "'North' AS state", "52D AS lat", "13D AS lon"
    )
    holidays = spark.createDataFrame([], "holiday_date date, state string")
    daily_hours = (
        compute_daily_hours(places, ["place"], holidays, start_date, end_date)
        .select("place", "date", "open_minutes")
        .collect()
    )

    dates = [start_date + timedelta(n) for n in range((end_date - start_date).days + 1)]
    assert sorted(daily_hours) == [
        (place_id, day, {6: 120, 0: 60}.get(day.weekday(), 0))
        for place_id in range(20)
        for day in dates
    ]
    assert len(list(groupby(row.place for row in daily_hours))) <= 20 * 3


def test_weekly_intervals(spark):
    expected = {
        "24/7; PH off": [(0, 7 * MINUTES_PER_DAY)],
        "24/7; We off": [
            (0, 2 * MINUTES_PER_DAY),
            (3 * MINUTES_PER_DAY, 7 * MINUTES_PER_DAY),
        ],
        "Mo 08:00-12:00,12:00–13:00": [(480, 780)],
        "Su-Mo 22:00-02:00; Mo off": [
            (0, 120),
            (6 * MINUTES_PER_DAY + 1320, 7 * MINUTES_PER_DAY),
        ],
        "Mo 08:00-12:00; Apr-Oct Tu 08:00-12:00": [],
        "Mo  08:00-12:00": [],
    }
    actual = parse_weekly_intervals(
        spark.createDataFrame(
            [(schedule,) for schedule in expected], "opening_hours string"
        )
    ).collect()
    assert {
        schedule: sorted(row[1:] for row in actual if row[0] == schedule)
        for schedule in expected
    } == expected
