from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, rand

from kerbside.operators.enrich import build_proximity_pairs
from kerbside.sources.scratch import (
    CHECKPOINT_DIR_SETTING,
    as_table,
    checkpoint,
    materialise_with_size,
    new_scratch_path,
    get_scratch_dir,
)
from tests.support import session_settings


def mock_session_without_shared_folder(master):
    context = Mock(master=master, **{"getCheckpointDir.return_value": None})
    return Mock(sparkContext=context, **{"conf.get.return_value": None})


def test_scratch_paths_are_unique_and_under_configured_directory(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_SETTING)
    assert checkpoint_dir in new_scratch_path(spark, "test")
    assert new_scratch_path(spark, "test") != new_scratch_path(spark, "test")


def test_uses_checkpoint_directory_set_at_runtime(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {CHECKPOINT_DIR_SETTING: str(tmp_path)}):
            checkpoint(spark.range(3))
    assert list(tmp_path.rglob("part-*"))


@pytest.mark.parametrize(
    "master", ["yarn", "spark://master:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_does_not_fall_back_to_local_directory(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        get_scratch_dir(mock_session_without_shared_folder(master))


def test_local_mode_falls_back_to_local_directory():
    spark = mock_session_without_shared_folder("local[4]")
    get_scratch_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once()


def test_materialise_reports_row_count_and_string_bytes(spark):
    materialised = materialise_with_size(
        spark.range(100).selectExpr("id", "repeat('é', 500) AS text")
    )
    assert materialised.rows == 100 and 100_000 < materialised.size_bytes < 110_000
    assert materialise_with_size(spark.range(100).filter("id < 0")).size_bytes == 0


def test_size_estimate_includes_binary_length(spark):
    assert (
        materialise_with_size(
            spark.range(10).selectExpr("unhex(repeat('ff', 1000)) AS blob")
        ).size_bytes
        > 10_000
    )


def list_scratch_paths(spark) -> set[Path]:
    return set(Path(urlparse(get_scratch_dir(spark)).path).iterdir())


@pytest.mark.parametrize("store", [as_table, checkpoint])
def test_materialised_input_is_measured_without_rewriting(spark, store):
    stored_df = store(spark.range(100).selectExpr("id", "repeat('x', 50) AS text"))
    paths_before = list_scratch_paths(spark)
    transformed_df = stored_df.filter("id < 40").withColumn(
        "copy", explode(lit([1, 2]))
    )
    materialised = materialise_with_size(transformed_df.union(transformed_df))
    assert (materialised.rows, materialised.size_bytes, materialised.frame.count()) == (
        160,
        160 * (32 + 50),
        160,
    )
    assert list_scratch_paths(spark) <= paths_before


def test_proximity_join_on_materialised_tables_writes_no_scratch_files(spark):
    sites = as_table(spark.sql("SELECT 'a' AS site_id, 50D AS lat, 10D AS lon"))
    pois = as_table(
        spark.sql(
            "SELECT 'fuel' AS category, 'node' AS type, 1L AS poi_id, 50D AS lat, 10D AS lon"
        )
    )
    paths_before = list_scratch_paths(spark)
    assert (
        build_proximity_pairs(sites, pois).count() == 1
        and list_scratch_paths(spark) <= paths_before
    )


@pytest.mark.parametrize(
    "step",
    [
        lambda df: df.distinct(),
        lambda df: df.withColumn("lot", rand()),
        lambda df: df.withColumn("most", df.agg(F.max("id")).scalar()),
        lambda df: df.mapInArrow(lambda batches: batches, "id bigint"),
    ],
    ids=["shuffle", "chance", "subquery", "python"],
)
def test_expensive_or_nondeterministic_plans_are_checkpointed(spark, step):
    stored_df = as_table(spark.range(10))
    paths_before = list_scratch_paths(spark)
    materialised = materialise_with_size(step(stored_df))
    assert (
        materialised.rows == 10 and len(list_scratch_paths(spark) - paths_before) == 1
    )
