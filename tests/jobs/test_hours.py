"""The opening hours calendar matches the weekly intervals and manually calculated values."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from kerbside.jobs import JOBS
from tests.odd_tables import FUEL, at, make_bronze_rows, node, site, write_table
from tests.support import assert_same_rows, collect_reference_rows

# A Wednesday (national holiday), the following Thursday, a Monday (holiday in the site's state) and a Sunday.
DATES = [date(2025, 1, 1), date(2025, 1, 2), date(2025, 6, 9), date(2025, 6, 15)]
UNKNOWN = [None] * 4

# Synthetic opening hours mapped to the open minutes on each of DATES, or (minutes, remark) if there is a remark.
EXPECTED_OPEN_MINUTES = {
    "24/7; PH off": [0, 1440, 0, 1440],
    "PH off; 24/7": [1440] * 4,
    "Su,PH 09:00–12:00,11:00-13:00": [240, 0, 240, 240],
    "Tu 22:00-02:00; We 01:00-03:00,23:30-00:10": [210, 10, 0, 0],
    "Dec 10:00-10:00": [600, 0, 0, 0],
    "PH 20:00-01:00": [300, 60, 240, 0],
    "Nov-Feb 24/7 ;; Jun Su 08:00-09:00;": [1440, 1440, 0, 60],
    "closed": [0] * 4,
    'Mo-We 09:00-10:00 "Ring; WAIT – ok"; Th closed ""': [
        (60, "Ring; WAIT – ok"),
        (0, ""),
        (60, "Ring; WAIT – ok"),
        0,
    ],
    ' "By appointment" ': [(None, "By appointment")] * 4,
    'Mo 09:00-10:00; "or ring"': UNKNOWN,
    'Mo 09:00-10:00"ring"': UNKNOWN,
    "Mo-Sa 10:00-21:00, Su 11:00-21:00": UNKNOWN,
    "Sa-PH 09:00-10:00": UNKNOWN,
    "Jan,Jun 09:00-10:00": UNKNOWN,
    "Mo 24/7": UNKNOWN,
    "Mo  09:00-10:00": UNKNOWN,
    "9-17": UNKNOWN,
    " ; ": UNKNOWN,
    None: UNKNOWN,
}


@pytest.fixture(scope="module")
def calendar(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("hours")
    berlin = {"lat": 52.52, "lon": 13.405}
    pois = [
        node(n, at(n), FUEL | {"opening_hours": text})
        for n, text in enumerate(EXPECTED_OPEN_MINUTES)
    ]
    pois.append(
        node(99, berlin, FUEL | {"opening_hours": "sunrise-sunset; Su sunset-sunrise"})
    )
    holidays = [
        (DATES[0], None),
        (DATES[0], "Elsewhere"),
        (DATES[2], " GROSSE AU"),
        (date(2024, 12, 31), "große au"),
    ]
    write_table(
        data_dir,
        "charging_sites",
        [site("near", at(0), state="Große Au "), site("sunny", berlin, state=None)],
    )
    write_table(data_dir, "fetched_pois", make_bronze_rows("cluster_0", *pois))
    write_table(
        data_dir,
        "public_holidays",
        [{"holiday_date": day, "state": state} for day, state in holidays],
    )
    rows = JOBS["opening_hours_calendar"](spark, str(data_dir)).collect()
    assert len(rows) == 365 * len(pois)
    return {(row.poi_id, row.calendar_date): row for row in rows}


@pytest.mark.parametrize("poi_id, text", list(enumerate(EXPECTED_OPEN_MINUTES)))
def test_calendar_matches_expected_open_minutes(calendar, poi_id, text):
    for day, expected in zip(DATES, EXPECTED_OPEN_MINUTES[text]):
        minutes, remark = expected if isinstance(expected, tuple) else (expected, None)
        is_open = None if minutes is None else minutes > 0
        key = "near", day, "fuel", "node", poi_id
        assert calendar[poi_id, day] == (
            *key,
            day in DATES[::2],
            is_open,
            minutes,
            remark,
        )


def test_site_without_state_uses_national_holidays_and_local_sun_times(calendar):
    assert [calendar[99, day].is_holiday for day in DATES] == [
        True,
        False,
        False,
        False,
    ]
    # Open 4:43 to 21:33 on Saturday, from sunset on Sunday, and from midnight until sunset on Monday.
    minutes = [calendar[99, date(2025, 6, day)].open_minutes for day in (21, 22, 23)]
    assert minutes == pytest.approx([1010, 147, 1293], abs=5)


def test_calendar_matches_weekly_intervals_in_regular_week(spark, sample_dir):
    weekly_minutes = Counter()
    for row in collect_reference_rows(sample_dir, "weekly_opening_intervals"):
        weekly_minutes[row[:3]] += row.close_minute - row.open_minute
    calendar = JOBS["opening_hours_calendar"](
        spark, sample_dir, date(2031, 3, 10), date(2031, 3, 16)
    )
    totals = (
        calendar.groupBy("site_id", "category", "type", "poi_id")
        .agg(F.sum("open_minutes"))
        .collect()
    )

    assert_same_rows(
        [row[:4] for row in totals],
        [row[:4] for row in collect_reference_rows(sample_dir, "silver_build")],
    )
    comparable = [row for row in totals if row[1:4] in weekly_minutes]
    assert len(comparable) > len(totals) / 2
    assert [row[4] for row in comparable] == [
        weekly_minutes[row[1:4]] for row in comparable
    ]


def test_site_observes_state_holidays(spark, odd_dir, as_if_large):
    calendar = JOBS["opening_hours_calendar"](
        spark, odd_dir, date(2025, 2, 1), date(2025, 2, 28)
    )
    holiday_rows = (
        calendar.filter("is_holiday")
        .select("site_id", F.day("calendar_date"))
        .distinct()
        .collect()
    )
    for site_id, expected_days in {
        "-first_": [24],
        "nobody": [24],
        "stack0": [24, 25],
    }.items():
        assert (
            sorted(day for row_site_id, day in holiday_rows if row_site_id == site_id)
            == expected_days
        )
