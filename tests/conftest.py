"""Shared pytest fixtures."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from kerbside.operators import pooling, skew, spatial
from kerbside.operators.tiles import ROWS_PER_TILE_SETTING
from kerbside.session import start_session
from kerbside.sources.schemas import INPUT_SCHEMAS
from kerbside.sources.scratch import CHECKPOINT_DIR_SETTING
from tests.odd_tables import write_edge_case_tables, write_table
from tests.support import session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = start_session(
        "kerbside-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            CHECKPOINT_DIR_SETTING: str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the 1,500-site sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def as_if_large(spark, monkeypatch) -> Iterator[None]:
    """Force the large-data code paths on small inputs: disable broadcasts and use many tiles, slices and shards."""
    monkeypatch.setattr(skew, "ROWS_PER_SHARD", 8)
    large_data_conf = {
        ROWS_PER_TILE_SETTING: "60",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, large_data_conf):
        yield


def count_joined_rows(monkeypatch: pytest.MonkeyPatch) -> list[int]:
    """Patch spatial joins to record their row counts, before distance filtering, in the returned list."""
    counts = []

    def counting_join(*args, **kwargs):
        joined = skew.salted_join(*args, **kwargs)
        counts.append(joined.count())
        return joined

    for module in (spatial, pooling):
        monkeypatch.setattr(module, "salted_join", counting_join)
    return counts


@pytest.fixture
def joined_rows(monkeypatch) -> list[int]:
    """Record the row count of each spatial join in a test."""
    return count_joined_rows(monkeypatch)


@pytest.fixture(params=["small", "large"])
def either_size(request) -> None:
    """Run a test on both the small-data and large-data code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Return a directory containing the edge-case tables from ``odd_tables``."""
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Return a directory in which every input table is empty."""
    data_dir = tmp_path_factory.mktemp("empty")
    for name in INPUT_SCHEMAS:
        write_table(data_dir, name, [])
    return str(data_dir)
