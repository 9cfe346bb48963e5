"""Unions of half-open integer intervals ``[start, end)``.

Intervals with the same start are aggregated before any window function runs, so the size of a
window partition is bounded by the number of possible starts, such as the minutes in a week.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    count_if,
    expr,
    greatest,
    lit,
    posexplode,
    size,
    sort_array,
    try_element_at,
    when,
)


def trim_overlaps(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Trim each group's intervals so that none overlap.

    ``gap`` is the uncovered length before each interval, or null for the first in its group.
    """
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.filter("start < end")
        .groupBy(*keys, "start")
        .agg(F.max("end").alias("end"))
        .withColumn("_covered", F.max("end").over(preceding_window))
        .withColumn("start", greatest("start", "_covered"))
        .filter("start < end")
        .selectExpr(*keys, "start", "end", "start - _covered AS gap")
    )


def merge_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent intervals within each group."""
    running_gap_count = count_if(col("gap") > 0).over(
        Window.partitionBy(*keys).orderBy("start")
    )
    runs = (
        trim_overlaps(intervals, keys)
        .withColumn("_run", running_gap_count)
        .groupBy(*keys, "_run")
    )
    return runs.agg(F.min("start").alias("start"), F.max("end").alias("end")).drop(
        "_run"
    )


def coverage(
    df: DataFrame, keys: Sequence[str], count_columns: Sequence[str], period: int
) -> DataFrame:
    """Compute each group's coverage and sum its ``count_columns``, over rows with non-empty ``intervals``.

    ``covered`` is the length of the union of the intervals, and ``longest_gap`` is the length of the
    longest uncovered range in a repeating ``period``. The input is scanned only once.
    """
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.select(
            *keys, *count_columns, posexplode("intervals").alias("_place", "_interval")
        )
        .groupBy(*keys, "_interval.start")
        .agg(
            F.max("_interval.end").alias("end"),
            *(
                expr(f"sum(if(_place = 0, {name}, 0)) AS {name}")
                for name in count_columns
            ),
        )
        .withColumn("_covered", F.max("end").over(preceding_window))
        .groupBy(*keys)
        .agg(
            expr("sum(greatest(end - greatest(start, _covered), 0)) AS covered"),
            expr(
                f"greatest(max(start - _covered), {period} - max(end) + min(start)) AS longest_gap"
            ),
            *(F.sum(name).alias(name) for name in count_columns),
        )
    )


def merge_interval_array(intervals: Column) -> Column:
    """Sort a small array of intervals and merge overlapping or adjacent ones, dropping empty intervals."""

    def merge_or_append(acc: Column, interval: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        merged = last.withField("end", greatest(last["end"], interval["end"]))
        with_last_merged = array_append(F.slice(acc, 1, size(acc) - 1), merged)
        return when(interval["start"] <= last["end"], with_last_merged).otherwise(
            array_append(acc, interval)
        )

    sorted_intervals = sort_array(
        F.filter(intervals, lambda interval: interval["start"] < interval["end"])
    )
    return aggregate(
        sorted_intervals,
        array().cast("array<struct<start: int, end: int>>"),
        merge_or_append,
    )
