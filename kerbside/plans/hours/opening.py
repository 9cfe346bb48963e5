"""POI opening hours and opening-hours coverage for nearby sites."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, collect_set, expr, flatten, struct

from kerbside.functions import tags
from kerbside.functions.opening_hours import MINUTES_PER_WEEK
from kerbside.operators.intervals import coverage, merge_interval_array
from kerbside.operators.pois import POI_KEY
from kerbside.operators.pooling import AggregationSpec, find_pooled_pairs
from kerbside.operators.schedules import (
    OPENING_HOURS_COLUMN,
    compute_daily_hours,
    parse_weekly_intervals,
)
from kerbside.operators.skew import skew_safe_join
from kerbside.operators.spatial import (
    POSITION_COLUMNS,
    count_per_position,
    distinct_positions,
    radius_join,
    prepare_radius_search,
)
from kerbside.plans.inputs import Inputs
from kerbside.settings import SEARCH_RADIUS_M
from kerbside.sources.scratch import checkpoint


def weekly_opening_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each POI's opening hours into weekly intervals, in minutes from Monday 00:00."""
    pois = checkpoint(
        Inputs(spark, data_dir)
        .staged_pois(tags.tag(OPENING_HOURS_COLUMN).alias(OPENING_HOURS_COLUMN))
        .select(*POI_KEY, OPENING_HOURS_COLUMN)
    )
    intervals = skew_safe_join(
        pois, parse_weekly_intervals(pois), [OPENING_HOURS_COLUMN], "inner"
    )
    return intervals.selectExpr(*POI_KEY, "start AS open_minute", "end AS close_minute")


def site_open_hours(
    spark: SparkSession, data_dir: str, radius_m: float = SEARCH_RADIUS_M
) -> DataFrame:
    """Compute each site's weekly minutes with at least one nearby POI open, and the longest gap.

    ``false_24hr_pois`` counts false positives of the ``open_24hr`` heuristic. Site-POI pairs are never
    materialised; in dense areas, POIs are pooled and each pool contributes the union of its intervals.
    """
    inputs = Inputs(spark, data_dir)
    sites = inputs.site_positions()
    pois = inputs.staged_pois(
        tags.tag(OPENING_HOURS_COLUMN).alias(OPENING_HOURS_COLUMN), tags.open_24hr()
    )
    poi_counts = checkpoint(
        count_per_position(pois, "pois", OPENING_HOURS_COLUMN, "open_24hr")
    )
    # Intervals parsed from one string are disjoint, so each collected list has at most a few thousand entries.
    weekly_schedules = (
        parse_weekly_intervals(poi_counts)
        .groupBy(OPENING_HOURS_COLUMN)
        .agg(
            collect_list(struct("start", "end")).alias("intervals"),
            expr(f"sum(end - start) = {MINUTES_PER_WEEK} AS never_closes"),
        )
    )
    count_exprs = {
        "pois_with_hours": col("pois"),
        "always_open_pois": expr("if(never_closes, pois, 0)"),
        "false_24hr_pois": expr("if(open_24hr AND NOT never_closes, pois, 0)"),
    }
    pois_with_hours = (
        skew_safe_join(poi_counts, weekly_schedules, [OPENING_HOURS_COLUMN], "inner")
        .withColumns(count_exprs)
        .select(*POSITION_COLUMNS, *count_exprs, "intervals")
    )
    merged_intervals = merge_interval_array(flatten(collect_set("intervals")))
    search = prepare_radius_search(
        distinct_positions(sites), pois_with_hours, radius_m, is_wide=True
    )
    pooled_pairs = find_pooled_pairs(
        search,
        AggregationSpec(sums=list(count_exprs), merged={"intervals": merged_intervals}),
    )
    return (
        skew_safe_join(
            sites,
            coverage(
                pooled_pairs, POSITION_COLUMNS, list(count_exprs), MINUTES_PER_WEEK
            ),
            POSITION_COLUMNS,
        )
        .fillna(
            {
                "longest_gap": MINUTES_PER_WEEK,
                "covered": 0,
                **dict.fromkeys(count_exprs, 0),
            }
        )
        .selectExpr(
            "site_id",
            "pois_with_hours",
            "int(covered) AS open_minutes",
            "longest_gap AS longest_gap_minutes",
            "always_open_pois",
            "false_24hr_pois",
        )
    )


def opening_hours_calendar(
    spark: SparkSession,
    data_dir: str,
    first_date: datetime.date = datetime.date(2025, 1, 1),
    last_date: datetime.date = datetime.date(2025, 12, 31),
    lenient: bool = False,
) -> DataFrame:
    """Return the open status and open minutes for each site, date and nearby POI.

    Accounts for seasonal rules, sunrise and sunset at the site, quoted remarks, and the ``public_holidays``
    of the site's state; see ``operators.schedules.compute_daily_hours``. ``is_open`` and ``open_minutes``
    are null when the opening hours are missing, cannot be parsed or contain only a remark.
    """
    if last_date < first_date:
        raise ValueError(
            f"The calendar would end on {last_date}, before it begins on {first_date}"
        )
    inputs = Inputs(spark, data_dir)
    pois = inputs.staged_pois(
        tags.tag(OPENING_HOURS_COLUMN).alias(OPENING_HOURS_COLUMN)
    ).select(*POI_KEY, *POSITION_COLUMNS, OPENING_HOURS_COLUMN)
    pairs = radius_join(
        inputs.sites().select("site_id", "state", *POSITION_COLUMNS),
        pois,
        SEARCH_RADIUS_M,
    )
    daily_hours = compute_daily_hours(
        pairs,
        ["site_id", *POI_KEY],
        inputs.table("public_holidays"),
        first_date,
        last_date,
        lenient,
    )
    return daily_hours.selectExpr(
        "site_id",
        "date AS calendar_date",
        *POI_KEY,
        "is_holiday",
        "open_minutes > 0 AS is_open",
        "open_minutes",
        "if(status = 'unknown', NULL, remark) AS remark",
    )
