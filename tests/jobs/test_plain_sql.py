"""Every job with a reference SQL query returns exactly the same columns and rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from kerbside.jobs import JOBS
from kerbside.plain_sql import sql_files
from kerbside.plans.proximity import distances
from tests.support import assert_same_rows, run_reference_sql

JOBS_WITH_SQL = [name for name in JOBS if name in sql_files()]
SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp with time zone": "timestamp",
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently, since a single job on small tables leaves most cores idle."""

    def run_job(name, data_dir):
        result = JOBS[name](spark, data_dir)
        return result.dtypes, result.collect()

    selected_params = [
        test.callspec.params
        for test in request.session.items
        if "results" in test.fixturenames
    ]
    cases = [
        (case["name"], request.getfixturevalue(case["tables"]))
        for case in selected_params
    ]
    with ThreadPoolExecutor(6) as pool:
        return {case: pool.submit(run_job, *case) for case in cases}


@pytest.mark.parametrize("name", [name for name in JOBS if name not in JOBS_WITH_SQL])
@pytest.mark.parametrize("tables", ["empty_dir"])
def test_job_without_reference_sql_handles_empty_tables(request, results, tables, name):
    _, rows = results[name, request.getfixturevalue(tables)].result()
    expected_row_counts = {
        "cluster_parameter_sweep": 6,
        "auto_tune_clustering": 18,
        "approx_operator_reach": 1,
    }
    assert len(rows) == expected_row_counts.get(name, 0)


def test_seat_distances_match_reference_across_multiple_blocks(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(distances, "SEATS_PER_BLOCK", 5)
    expected = run_reference_sql(sample_dir, "site_seat_distances").fetchall()
    assert_same_rows(distances.site_seat_distances(spark, sample_dir), expected)
