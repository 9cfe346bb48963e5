"""Parsing of ``opening_hours`` strings into the intervals during which places are open.

There are far fewer distinct strings than places, so each distinct string is parsed once.
"""

import datetime
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_min,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    date_add,
    date_sub,
    desc,
    explode,
    expr,
    forall,
    get,
    getbit,
    greatest,
    inline_outer,
    isnull,
    least,
    lit,
    lower,
    month,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    substring_index,
    transform,
    trim,
    upper,
    weekday,
    when,
)

from kerbside.functions.almanac import sunrise_sunset_minutes
from kerbside.functions.opening_hours import (
    MINUTES_PER_DAY,
    MINUTES_PER_WEEK,
    MONTHS,
    WEEKDAYS,
    parse_clock_minutes,
    closing_minute,
    normalise_text,
    range_pattern,
    selector_includes,
)
from kerbside.functions.text import is_full_match
from kerbside.operators.intervals import merge_intervals, merge_interval_array
from kerbside.operators.skew import (
    repartition_across_cores,
    skew_safe_join,
    first_per_group,
    salted_join,
)
from kerbside.operators.spatial import POSITION_COLUMNS
from kerbside.session import get_parallelism
from kerbside.sources.scratch import as_table, checkpoint, materialise_with_size

OPENING_HOURS_COLUMN = "opening_hours"

_FULL_DAY_SPAN = "00:00-24:00"

# Strict weekly grammar: optional weekdays, followed by "off" or time spans.
_TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_SPAN_PATTERN = f"{_TIME_PATTERN}-(?:{_TIME_PATTERN}|24:00)"
_WEEKDAYS_PATTERN = f"{range_pattern(WEEKDAYS)}(?:,{range_pattern(WEEKDAYS)})*+"
_WEEKLY_RULE_PATTERN = (
    f"(?:{_WEEKDAYS_PATTERN} )?(?:off|{_SPAN_PATTERN}(?:,{_SPAN_PATTERN})*+)"
)

# The dated grammar adds a leading month range, "ph" for public holidays, sunrise/sunset and a trailing remark.
_MONTH_RANGE_PATTERN = range_pattern(MONTHS)
_DAY_PATTERN = f"(?:ph|{range_pattern(WEEKDAYS)})"
_SOLAR_SPAN_PATTERN = (
    f"(?:{_TIME_PATTERN}|sunrise|sunset)-(?:{_TIME_PATTERN}|24:00|sunrise|sunset)"
)
_DATED_RULE_PATTERN = (
    rf"\A(?:({_MONTH_RANGE_PATTERN}) )?(?:({_DAY_PATTERN}(?:,{_DAY_PATTERN})*+) (?!24/7))?"
    rf"(24/7|off|closed|{_SOLAR_SPAN_PATTERN}(?:,{_SOLAR_SPAN_PATTERN})*+)\z"
)
_COMMENT_PATTERN = '"([^"]*)"'

# The lenient grammar also accepts common variations by mappers: extra spaces, hours without minutes,
# month lists, days without times, and rules separated by a line break or a comma.
_LENIENT_TIME_PATTERN = (
    "(?:sunrise|sunset|24(?::00)?|(?:2[0-3]|[01]?[0-9])(?::[0-5][0-9])?)"
)
_LENIENT_SPAN_PATTERN = f"{_LENIENT_TIME_PATTERN}-{_LENIENT_TIME_PATTERN}"
_LENIENT_RULE_PATTERN = (
    rf"\A(?:({_MONTH_RANGE_PATTERN}(?:, ?{_MONTH_RANGE_PATTERN})*+):?(?: |\z))?(?:({_DAY_PATTERN}(?:, ?{_DAY_PATTERN})*+)(?: |\z))?"
    rf"(24/7|off|closed|open|{_LENIENT_SPAN_PATTERN}(?:, ?{_LENIENT_SPAN_PATTERN})*+|)\z"
)

# A comma starts an additional rule if it is outside a remark, after times and before a day or month.
_RULE_SEPARATOR_COMMA_PATTERN = (
    r'(?i)(?<=[0-9"]|off|closed|open|sunrise|sunset) ?,'
    rf'(?= *(?:ph|{"|".join(WEEKDAYS + MONTHS)})\b)(?=(?:[^"]*+"[^"]*+")*+[^"]*+\z)'
)
_CLOSED_KEYWORDS = ("off", "closed")

# Sentinels for sunrise and sunset in a parsed span, and the public holiday bit in a rule's day bitmask.
_SUNRISE, _SUNSET = -1, -2
_HOLIDAY_BIT = len(WEEKDAYS)

# Longer date ranges are split into multiple rows per schedule.
_DATES_PER_ROW = 366

# Date arrays exploded per task. At this size the place keys also fit in a Parquet file's dictionary.
_LISTS_PER_TASK = 10_000


def parse_weekly_intervals(places: DataFrame) -> DataFrame:
    """Return the merged ``[start, end)`` intervals of each parseable string, in minutes from Monday 00:00.

    Each day uses the last rule that matches it. A string with any rule outside the strict weekly grammar
    produces no rows, rather than misleading ones.
    """
    split_rules = transform(
        split(normalise_text(OPENING_HOURS_COLUMN), ";"),
        lambda rule: _expand_24_7(trim(rule)),
    )
    rules = (
        places.select(OPENING_HOURS_COLUMN)
        .distinct()
        .withColumn(
            "rules",
            explode(
                array(F.filter(split_rules, lambda rule: ~rule.isin("", "ph off")))
            ),
        )
        .filter(forall("rules", lambda rule: is_full_match(rule, _WEEKLY_RULE_PATTERN)))
        .select(OPENING_HOURS_COLUMN, posexplode("rules").alias("place", "rule"))
        .withColumn("days", regexp_extract("rule", "^([a-z,-]+) ", 1))
        .withColumn("day", explode(lit(list(range(len(WEEKDAYS))))))
        .filter((col("days") == "") | selector_includes("days", WEEKDAYS, "day"))
    )
    effective_rules = first_per_group(
        rules, [OPENING_HOURS_COLUMN, "day"], [desc("place")]
    )
    spans = effective_rules.withColumn(
        "span", explode(regexp_extract_all("rule", lit(_SPAN_PATTERN), 0))
    )
    opens, closes = (
        parse_clock_minutes(substring_index("span", "-", side)) for side in (1, -1)
    )
    day_offset = col("day") * MINUTES_PER_DAY
    intervals = spans.withColumns(
        {
            "opens": day_offset + opens,
            "closes": day_offset + closing_minute(opens, closes),
        }
    )
    wraparound_sql = f"stack(2, opens, least(closes, {MINUTES_PER_WEEK}), 0, closes - {MINUTES_PER_WEEK}) AS (start, end)"
    return merge_intervals(
        intervals.selectExpr(OPENING_HOURS_COLUMN, wraparound_sql),
        [OPENING_HOURS_COLUMN],
    )


def compute_daily_hours(
    places: DataFrame,
    keys: list[str],
    holidays: DataFrame,
    first_date: datetime.date,
    last_date: datetime.date,
    lenient: bool = False,
) -> DataFrame:
    """Return one row per place and date, accounting for months, public holidays, sunrise/sunset and remarks.

    A ``holiday_date`` applies to the places in its ``state``, ignoring case and surrounding spaces, or to
    all places if the state is null. Each date uses the last rule that matches it. If ``lenient``, more
    formats are accepted, and a rule after a comma extends the previous one.

    ``status`` is ``open``, ``closed``, ``see_remark`` if a remark qualifies or replaces the hours,
    or ``unknown`` if the string is missing or unparseable; an unparseable string is passed through as the
    ``remark``. ``opens_minute``, ``closes_minute`` and ``open_minutes`` are in local time and include
    overnight hours from the previous day.

    Places with the same string and state share a schedule, unless it depends on sunrise or sunset. Each
    schedule's dates are evaluated once and joined to its places as an array. The array is exploded only after
    the last shuffle, which keeps each place's rows adjacent, the order that also compresses best on disk.
    """
    uses_solar_times = col(OPENING_HOURS_COLUMN).rlike("(?i)sunrise|sunset")
    # Cast to string, which is lossless: doubles in the join key would cause an extra shuffle into few tasks.
    position = (
        when(uses_solar_times, col(axis).cast("double").cast("string")).alias(axis)
        for axis in POSITION_COLUMNS
    )
    places = as_table(
        places.select(
            *keys,
            struct(OPENING_HOURS_COLUMN, _casefold("state"), *position).alias(
                "schedule"
            ),
        )
    )
    schedules = places.select("schedule").distinct().select("schedule", "schedule.*")
    schedules = schedules.withColumns(
        {axis: col(axis).cast("double") for axis in POSITION_COLUMNS}
    )
    parsed = skew_safe_join(
        schedules,
        places.select(f"schedule.{OPENING_HOURS_COLUMN}")
        .distinct()
        .select(OPENING_HOURS_COLUMN, _parse_rules(lenient)),
        [OPENING_HOURS_COLUMN],
    )
    schedules_with_holidays = _with_holidays(
        parsed, holidays, first_date - datetime.timedelta(1), last_date
    )

    chunk_starts = sequence(
        lit(first_date), lit(last_date), expr(f"INTERVAL {_DATES_PER_ROW} DAYS")
    )
    dates = sequence(
        "start", least(date_add("start", _DATES_PER_ROW - 1), lit(last_date))
    )
    chunks = repartition_across_cores(
        schedules_with_holidays.withColumn("start", explode(chunk_starts))
    )
    hours = chunks.select("schedule", transform(dates, _hours_for_date).alias("_days"))
    sized_places = materialise_with_size(places)
    num_arrays = sized_places.rows * (
        (last_date - first_date).days // _DATES_PER_ROW + 1
    )
    num_tasks = max(get_parallelism(places.sparkSession), num_arrays // _LISTS_PER_TASK)
    # The arrays are never empty, but with a plain inline Spark would evaluate each one again to check.
    return salted_join(hours, sized_places, ["schedule"], tasks=num_tasks).select(
        *keys, inline_outer("_days")
    )


def _hours_for_date(date: Column) -> Column:
    """Build a struct of the ``compute_daily_hours`` output fields for one date of a schedule."""
    previous_date = date_sub(date, 1)

    def summarise_day(rule: Column, spans: Column) -> Column:
        status = (
            when(isnull("rules"), "unknown")
            .when(rule["remark"].isNotNull() & ~rule["is_shut"], "see_remark")
            .when(size(spans) == 0, "closed")
            .otherwise("open")
        )
        open_minutes = aggregate(
            spans, lit(0), lambda total, span: total + span["end"] - span["start"]
        )
        raw_text = when(trim(OPENING_HOURS_COLUMN) != "", trim(OPENING_HOURS_COLUMN))
        return struct(
            date.alias("date"),
            array_contains("holidays", date).alias("is_holiday"),
            status.alias("status"),
            array_min(spans["start"]).alias("opens_minute"),
            array_max(spans["end"]).alias("closes_minute"),
            when((size(spans) > 0) | (status == "closed"), open_minutes).alias(
                "open_minutes"
            ),
            when(isnull("rules"), raw_text).otherwise(rule["remark"]).alias("remark"),
        )

    def apply_rule(rule: Column) -> Column:
        spans = concat(
            _open_spans(rule, date, 0),
            _open_spans(
                _resolve_effective_rule(previous_date), previous_date, -MINUTES_PER_DAY
            ),
        )
        return _bind_once(
            merge_interval_array(spans),
            lambda merged_spans: summarise_day(rule, merged_spans),
        )

    return _bind_once(_resolve_effective_rule(date), apply_rule)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return transform(array(value), func)[0]


def _casefold(name: str) -> Column:
    """Normalise case by lowercasing and then uppercasing, which also expands both forms of the sharp s to "SS"."""
    return upper(lower(trim(name))).alias(name)


def _with_holidays(
    schedules: DataFrame,
    holidays: DataFrame,
    first_date: datetime.date,
    last_date: datetime.date,
) -> DataFrame:
    """Add a ``holidays`` array of the dates in the range that are holidays in each row's ``state``."""
    holidays_in_range = holidays.filter(
        col("holiday_date").between(first_date, last_date)
    )
    by_state = checkpoint(
        holidays_in_range.groupBy(_casefold("state")).agg(
            collect_set("holiday_date").alias("holidays")
        )
    )
    nationwide = by_state.filter("state IS NULL").select("holidays").scalar()
    holiday_arrays = (
        coalesce(dates, array()) for dates in (nationwide, col("holidays"))
    )
    return skew_safe_join(schedules, by_state, ["state"]).withColumn(
        "holidays", concat(*holiday_arrays)
    )


def _resolve_effective_rule(date: Column) -> Column:
    """Return the last of the ``rules`` to match a date, with the spans of any rules it extends, or null if none matches."""

    def matches_date(rule: Column) -> Column:
        matches_holiday = array_contains("holidays", date) & (
            getbit(rule["days"], lit(_HOLIDAY_BIT)) == 1
        )
        matches_weekday = getbit(rule["days"], weekday(date)) == 1
        return (getbit(rule["months"], month(date) - 1) == 1) & (
            matches_weekday | matches_holiday
        )

    def merge_rules(previous: Column, rule: Column) -> Column:
        merged = rule.withField("spans", concat(previous["spans"], rule["spans"]))
        return when(
            rule["adds"] & ~rule["is_shut"] & previous.isNotNull(), merged
        ).otherwise(rule)

    return aggregate(F.filter("rules", matches_date), get("rules", -1), merge_rules)


def _open_spans(rule: Column, date: Column, offset_minutes: int) -> Column:
    """Return a rule's spans for ``date``, shifted by ``offset_minutes`` and clipped to the bounds of one day."""
    sunrise, sunset = sunrise_sunset_minutes(date)

    def clip_to_day(span: Column) -> Column:
        opens, closes = (
            when(span[endpoint] == _SUNRISE, sunrise)
            .when(span[endpoint] == _SUNSET, sunset)
            .otherwise(span[endpoint])
            for endpoint in ("opens", "closes")
        )
        start = offset_minutes + opens
        end = offset_minutes + closing_minute(opens, closes)
        return struct(
            greatest(start, lit(0)).alias("start"),
            least(end, lit(MINUTES_PER_DAY)).alias("end"),
        )

    return coalesce(transform(rule["spans"], clip_to_day), array())


def _parse_rules(lenient: bool) -> Column:
    """Parse ``opening_hours`` into a ``rules`` array, which is null if there are no rules or any is unparseable."""
    if lenient:
        separated = regexp_replace(
            OPENING_HOURS_COLUMN, _RULE_SEPARATOR_COMMA_PATTERN, ";,"
        )
        raw_rules = regexp_extract_all(
            separated, lit(r'(?!\s)(?:"[^"]*+"|[^;\n])++'), 0
        )
    else:
        raw_rules = regexp_extract_all(
            OPENING_HOURS_COLUMN, lit('(?! )(?:"[^"]*+"|[^;])++'), 0
        )

    def null_if_invalid(rules: Column) -> Column:
        all_parseable = forall(rules, lambda rule: rule["is_readable"])
        return when(
            (size(rules) > 0)
            & (all_parseable | forall(rules, lambda rule: rule["is_remark"])),
            rules,
        )

    rules = transform(raw_rules, lambda rule: _parse_dated_rule(trim(rule), lenient))
    return _bind_once(rules, null_if_invalid).alias("rules")


def _parse_dated_rule(raw_rule: Column, lenient: bool) -> Column:
    """Parse one rule into a struct with month and day bitmasks. Days with no times or remark are open all day."""
    if lenient:
        normalised = regexp_replace(
            normalise_text(regexp_replace(raw_rule, f"^,|{_COMMENT_PATTERN}", " ")),
            r"\s*-\s*",
            "-",
        )
        normalised, pattern = (
            trim(regexp_replace(normalised, r"\s+", " ")),
            _LENIENT_RULE_PATTERN,
        )
    else:
        normalised, pattern = (
            normalise_text(regexp_replace(raw_rule, rf" {_COMMENT_PATTERN}\z", "")),
            _DATED_RULE_PATTERN,
        )
    months, days, times = (
        regexp_extract(normalised, pattern, group) for group in (1, 2, 3)
    )
    remark = when(
        raw_rule.rlike(_COMMENT_PATTERN), regexp_extract(raw_rule, _COMMENT_PATTERN, 1)
    )
    is_all_day = times.isin("24/7", "open") | ((times == "") & remark.isNull())
    spans = regexp_extract_all(
        when(is_all_day, _FULL_DAY_SPAN).otherwise(times), lit(_LENIENT_SPAN_PATTERN), 0
    )

    def to_bitmask(selector: Column, names: tuple[str, ...]) -> Column:
        indices = F.filter(
            lit(list(range(len(names)))),
            lambda index: (selector == "") | selector_includes(selector, names, index),
        )
        return aggregate(
            indices,
            lit(0),
            lambda mask, index: mask + call_function("shiftleft", lit(1), index),
        )

    def parse_endpoint(span: Column, side: int) -> Column:
        time = substring_index(span, "-", side)
        return (
            when(time == "sunrise", _SUNRISE)
            .when(time == "sunset", _SUNSET)
            .otherwise(parse_clock_minutes(time))
        )

    def parse_span(span: Column) -> Column:
        return struct(
            parse_endpoint(span, 1).alias("opens"),
            parse_endpoint(span, -1).alias("closes"),
        )

    return struct(
        normalised.rlike(pattern).alias("is_readable"),
        is_full_match(raw_rule, _COMMENT_PATTERN).alias("is_remark"),
        raw_rule.startswith(",").alias("adds"),
        times.isin(*_CLOSED_KEYWORDS).alias("is_shut"),
        to_bitmask(months, MONTHS).alias("months"),
        (
            to_bitmask(days, WEEKDAYS)
            + days.contains("ph").cast("int") * (1 << _HOLIDAY_BIT)
        ).alias("days"),
        transform(spans, parse_span).alias("spans"),
        remark.alias("remark"),
    )


def _expand_24_7(rule: Column) -> Column:
    return when(rule == "24/7", _FULL_DAY_SPAN).otherwise(rule)
