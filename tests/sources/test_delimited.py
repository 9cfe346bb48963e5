"""Test that CSV files parse identically with any line terminator and are split across tasks where possible."""

import random

import pytest

from kerbside.sources.delimited import read_csv
from kerbside.sources.files import load_table
from tests.support import (
    assert_same_rows,
    to_csv_text,
    get_physical_plan,
    session_settings,
)

LINE_TERMINATORS = {"LF": "\n", "CRLF": "\r\n", "CR": "\r"}

# Synthetic edge-case values that CSV readers often corrupt.
SINGLE_LINE_VALUES = [
    "yes",
    "01067",
    " pad ",
    "",
    None,
    'a "b", c',
    "back\\",
    '\\"',
    "#x",
    "null",
    "ü☕",
]
MULTILINE_VALUES = ["a\r\nb", "a\rb", "a\nb", "\n", "\r", "x\r", '"\r\n"']


def random_rows(values: list, count: int = 400) -> list[tuple]:
    rng = random.Random(0)
    return [(str(index), *rng.choices(values, k=2)) for index in range(count)]


@pytest.mark.parametrize("end", LINE_TERMINATORS.values(), ids=LINE_TERMINATORS)
@pytest.mark.parametrize(
    "values",
    [SINGLE_LINE_VALUES, SINGLE_LINE_VALUES + MULTILINE_VALUES],
    ids=["plain", "line breaks"],
)
def test_all_line_terminators_produce_same_rows(spark, tmp_path, end, values):
    rows = random_rows(values)
    text = to_csv_text([("n", "first", "tags.last"), *rows], end)
    for name, content in {
        "closed": text,
        "open": text.removesuffix(end),
        "marked": f"\ufeff{text}{end}",
    }.items():
        (tmp_path / f"{name}.csv").write_bytes(content.encode())
        df = load_table(spark, f"{tmp_path}/{name}.csv")
        assert df.columns == ["n", "first", "tags.last"]
        assert_same_rows(df, rows)


def test_file_without_multiline_values_is_splittable_with_mixed_terminators(
    spark, tmp_path
):
    rows = random_rows(SINGLE_LINE_VALUES)
    rng = random.Random(1)
    text = "".join(
        to_csv_text([row], rng.choice(list(LINE_TERMINATORS.values())))
        for row in [("n", "a", "b"), *rows]
    )
    (tmp_path / "table.csv").write_bytes(text.encode())
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        df = read_csv(spark, f"{tmp_path}/table.csv")
        assert (
            "Exchange" not in get_physical_plan(df)
            and df.selectExpr("spark_partition_id()").distinct().count() > 9
        )
        assert_same_rows(df, rows)


def test_unsplittable_file_is_rebalanced_after_read(spark, tmp_path):
    (tmp_path / "table.csv").write_bytes(
        to_csv_text([("n", "a", "b"), *random_rows(MULTILINE_VALUES)], "\r\n").encode()
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        df = read_csv(spark, f"{tmp_path}/table.csv")
        assert "REBALANCE" in get_physical_plan(df)
        assert_same_rows(df, random_rows(MULTILINE_VALUES))


def test_reads_directory_with_mixed_line_terminators_and_schemas(spark, tmp_path):
    files = {
        "unix.csv": 'id,note\n1,"a\r\nb"\n',
        "windows [1] ü%20.csv": 'id,note\r\n2,"a\nb"\r\n3,yes\r\n',
        "turned.csv": "remark,extra,id\r\nno,x,4\r\n",
        "stray quote.csv": 'id,note\r\n5,7" wide\r\n',
        "header only.csv": "id,note\r\n",
        "empty.csv": "",
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    assert_same_rows(
        read_csv(spark, str(tmp_path), {"remark": "note"}).select(
            "id", "note", "extra"
        ),
        [
            ("1", "a\r\nb", None),
            ("2", "a\nb", None),
            ("3", "yes", None),
            ("4", "no", "x"),
            ("5", '7" wide', None),
        ],
    )


@pytest.mark.parametrize("end", LINE_TERMINATORS.values(), ids=LINE_TERMINATORS)
def test_supports_empty_and_multiline_column_names(spark, tmp_path, end):
    header = [None, "two\nlines", "many" + "\r\n" * 40, 'a,"b"']
    (tmp_path / "table.csv").write_bytes(to_csv_text([header, "1234"], end).encode())
    df = read_csv(spark, f"{tmp_path}/table.csv")
    assert df.columns == ["_c0", *header[1:]]
    assert_same_rows(df, [tuple("1234")])


def test_schema_is_applied_by_column_name(spark, tmp_path):
    path = tmp_path / "table.csv"
    path.write_bytes(b'flag,code,other,count\r\nTrue,01067,x,7.0\r\n"",,y,12\r\n')
    typed_df = load_table(spark, str(path), "count bigint, code string, flag boolean")
    assert_same_rows(typed_df, [(7, "01067", True), (12, None, None)])
    with pytest.raises(ValueError, match="absent"):
        load_table(spark, str(path), "code string, absent int")
