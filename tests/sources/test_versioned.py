import pytest

from kerbside.sources import versioned
from kerbside.sources.versioned import VersionedTable
from kerbside.streaming.job import ELEMENT_PARTITION_EXPR
from tests.support import assert_same_rows, max_files_scanned

SCHEMA = "key string, value int"


@pytest.fixture
def rows(spark):
    return lambda *records: spark.createDataFrame(list(records), SCHEMA)


@pytest.fixture(
    params=["0", "nullif(ascii(key), 98)"], ids=["in one piece", "in parts"]
)
def table(request, spark, tmp_path, rows):
    versioned_table = VersionedTable(
        spark, str(tmp_path), SCHEMA, ["key"], request.param
    )
    versioned_table.start_with(rows(("a", 1), ("a", 2), ("b", 3)))
    return versioned_table


def test_upsert_replaces_all_existing_rows_for_key(table, rows):
    table.commit(rows(("a", 4), ("c", 5), ("c", 6)))
    table.commit(rows(("d", 7)), removed=rows(("a", 0), ("b", 0), ("d", 0)))
    assert_same_rows(table.read(), [("c", 5), ("c", 6), ("d", 7)])
    assert_same_rows(table.read(version=1), [("a", 4), ("b", 3), ("c", 5), ("c", 6)])


def test_initialisation_and_versioned_commits_are_idempotent(table, rows):
    table.commit(rows(("a", 4)), version=1)
    table.commit(rows(("a", 5)), version=1)
    table.start_with(rows(("z", 0)))
    assert_same_rows(table.read(), [("a", 4), ("b", 3)])


def test_rejects_stale_version(table, rows):
    table.commit(rows(("a", 4)), version=2)
    with pytest.raises(ValueError, match="at version 2"):
        table.commit(rows(("a", 5)), version=1)


def test_incomplete_commit_is_ignored_and_can_be_retried(table, rows, tmp_path):
    table.commit(rows(("a", 4), ("x", 0)))
    (tmp_path / "_version=1/_SUCCESS").unlink()
    assert_same_rows(table.read(), [("a", 1), ("a", 2), ("b", 3)])
    table.commit(rows(("a", 5)))
    assert_same_rows(table.read(), [("a", 5), ("b", 3)])


def test_incomplete_commit_is_ignored_after_later_commits(table, rows, tmp_path):
    table.commit(rows(("x", 0)))
    (tmp_path / "_version=1/_SUCCESS").unlink()
    table.commit(rows(("a", 5)), version=2)
    assert_same_rows(table.read(), [("a", 5), ("b", 3)])


def test_copy_preserves_data_and_version_without_history(table, rows, tmp_path_factory):
    for value in range(3):
        table.commit(rows(("a", value)))
    table.commit(rows(), removed=rows(("b", 0)))
    copy = table.copy_to(str(tmp_path_factory.mktemp("copy")))
    assert copy.version() == 4 and len(copy.read().inputFiles()) == 1
    copy.commit(rows(("c", 9)))
    assert_same_rows(copy.read(), [("a", 2), ("c", 9)])


def test_read_for_narrow_id_range_prunes_partitions(spark, tmp_path):
    table = VersionedTable(
        spark,
        str(tmp_path),
        "poi_id bigint, value int",
        ["poi_id"],
        ELEMENT_PARTITION_EXPR,
    )
    elements = spark.range(10**10, 10**10 + 10**8, 1000).toDF("poi_id")
    table.start_with(elements.selectExpr("*", "0 AS value"))
    table.commit(elements.filter("poi_id % 2000 = 0").selectExpr("*", "1 AS value"))

    batch = elements.filter(f"poi_id < {10**10 + 10**6}")
    assert_same_rows(
        table.read_for(batch, 1).join(batch, "poi_id").groupBy("value").count(),
        [(0, 500), (1, 500)],
    )
    assert (
        max_files_scanned(table.read_for(batch, 1)),
        max_files_scanned(table.read()),
    ) == (2, 50)
    assert table.read_for(batch.limit(0), 1).isEmpty()


def test_partition_count_is_bounded_as_id_range_grows(spark, tmp_path):
    def count_partitions(num_ids: int) -> int:
        table = VersionedTable(
            spark,
            f"{tmp_path}/{num_ids}",
            "poi_id bigint",
            ["poi_id"],
            ELEMENT_PARTITION_EXPR,
        )
        elements = spark.range(-3, num_ids).selectExpr("id * 4000000 AS poi_id")
        table.start_with(elements)
        batch = elements.filter("poi_id IN (-8000000, 140000000)")
        assert_same_rows(table.read_for(batch, 0).join(batch, "poi_id"), batch)
        return len(list(tmp_path.glob(f"{num_ids}/*/_part=*")))

    assert count_partitions(400) == count_partitions(40)


def test_table_created_without_partition_limit_remains_fully_readable(
    spark, tmp_path, monkeypatch, rows
):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, ["key"], "ascii(key)")
    with monkeypatch.context() as patch:
        patch.setattr(versioned, "MOST_FOLDERS", 2**62)
        table.start_with(rows(("a", 1), ("b", 2)))
    table.commit(rows(("a", 3)))
    assert_same_rows(table.read_for(rows(("a", 0), ("b", 0)), 1), [("a", 3), ("b", 2)])


def test_table_without_keys_is_append_only(spark, tmp_path, rows):
    log = VersionedTable(spark, str(tmp_path), SCHEMA)
    assert log.read().count() == 0
    log.commit(rows())
    assert log.read().count() == 0
    log.commit(rows(("a", 1)))
    log.commit(rows(("a", 1)))
    assert_same_rows(log.read(), [("a", 1), ("a", 1)])
