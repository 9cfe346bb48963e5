"""Helpers for comparing results and building inputs."""

import datetime
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from itertools import zip_longest

import duckdb
import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession

from kerbside.plain_sql import render_sql
from kerbside.sources.schemas import INPUT_SCHEMAS

DEGREES_PER_METRE = 1 / 111_194.92664455873


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates, with a float tolerance of 1e-6."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for actual_row, expected_row in zip_longest(actual, expected, fillvalue=()):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"{len(actual)} rows for {len(expected)}; got {actual_row}, wanted {expected_row}"


def run_reference_sql(data_dir: str, name: str) -> duckdb.DuckDBPyRelation:
    """Run the reference SQL for ``name`` in DuckDB against the Parquet tables in ``data_dir``."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for table in INPUT_SCHEMAS:
        connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection.sql(render_sql(name))


def collect_reference_rows(data_dir: str, name: str) -> list[Row]:
    """Collect the result of ``run_reference_sql`` as Spark rows with named fields."""
    result = run_reference_sql(data_dir, name)
    row_factory = Row(*result.columns)
    return [row_factory(*row) for row in result.fetchall()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def max_files_scanned(df: DataFrame) -> int:
    """Execute ``df`` and return the maximum number of files read by any scan after partition pruning."""
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        replanned_df = df.select("*")
        replanned_df.toArrow()
    scans = replanned_df._jdf.queryExecution().executedPlan().collectLeaves()
    scan_metrics = (scans.apply(index).metrics() for index in range(scans.size()))
    return max(
        metrics.apply("numFiles").value()
        for metrics in scan_metrics
        if metrics.contains("numFiles")
    )


def to_csv_text(rows: Iterable[Iterable], line_terminator: str) -> str:
    """Serialise rows as CSV, writing nulls as empty fields and quoting values only when needed."""

    def format_field(value: object) -> str:
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"'
            if value == "" or set(text) & set('",\r\n')
            else text
        )

    return "".join(",".join(map(format_field, row)) + line_terminator for row in rows)


def make_site_rows(points: np.ndarray) -> list[tuple[str, float, float]]:
    """Build site rows at the given coordinates, shuffling IDs so their order is independent of location."""
    shuffled_ids = np.random.default_rng(0).permutation(len(points))
    return [
        (f"s{site_id:05d}", lat, lon)
        for site_id, (lat, lon) in zip(shuffled_ids, points.tolist())
    ]


def make_site_df(spark: SparkSession, points: np.ndarray) -> DataFrame:
    """Build a DataFrame from ``make_site_rows``."""
    return spark.createDataFrame(
        make_site_rows(points), "site_id string, lat double, lon double"
    )


def towns(seed: int, count: int = 20, stacked: int = 30) -> np.ndarray:
    """Generate point clusters of varying size and density, plus isolated points and duplicate coordinates."""
    rng = np.random.default_rng(seed)
    centres = rng.uniform((50, 9), (50.3, 9.4), (count, 2))
    clusters = [
        centre
        + rng.normal(
            0, rng.uniform(15, 500) * DEGREES_PER_METRE, (rng.integers(2, 40), 2)
        )
        for centre in centres
    ]
    points = np.concatenate(
        [*clusters, rng.uniform((48, 7), (54, 14), (count, 2))]
    ).round(6)
    duplicates = points[rng.integers(0, len(points), count)]
    return np.concatenate([points, duplicates, np.repeat(points[:1], stacked, axis=0)])


def make_edge_case_points(seed: int, each: int = 40) -> np.ndarray:
    """Generate points around both poles, across the antimeridian, at the origin and in a typical city."""
    rng = np.random.default_rng(seed)
    offset_deg = 0.002
    antimeridian_points = rng.uniform(
        (-offset_deg, 180 - offset_deg), (offset_deg, 180 + offset_deg), (each, 2)
    )
    antimeridian_points[:, 1] = (antimeridian_points[:, 1] + 180) % 360 - 180
    return np.concatenate(
        [
            rng.uniform((90 - offset_deg, -180), (90, 180), (each, 2)),
            rng.uniform((-90, -180), (offset_deg - 90, 180), (each, 2)),
            antimeridian_points,
            rng.uniform(-offset_deg, offset_deg, (each, 2)),
            rng.uniform(
                (53.55, 10), (53.55 + 2 * offset_deg, 10 + 2 * offset_deg), (each, 2)
            ),
            [(90, 0), (-90, 77), (0, 180), (0, -180), (0, 0)],
        ]
    )


def _sorted_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    normalised_rows = [
        tuple(
            value.timestamp() if isinstance(value, datetime.datetime) else value
            for value in row
        )
        for row in rows
    ]
    return sorted(normalised_rows, key=lambda row: [_sort_key(value) for value in row])


def _sort_key(value: object) -> tuple:
    if value is None or value != value:
        return (0, value is None)
    return (1, round(value, 6) if isinstance(value, float) else value)


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-13, abs_tol=1e-6)
    return got == wanted
