"""CSV reader that handles any line ending and column order, reading in parallel where possible.

Spark has two CSV modes. Single-line mode splits a file across tasks and accepts any line ending.
Multiline mode preserves line breaks inside values, but needs one task per file and an explicit
record separator. One plain-text scan of the files determines which mode each file needs.
"""

import csv
import io
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    collect_set,
    concat,
    get,
    least,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    struct,
)

from kerbside.functions.text import is_full_match
from kerbside.operators.unions import union_all
from kerbside.session import get_parallelism

# RFC 4180 quoting, with no whitespace trimming or backslash escaping.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Spark reads unquoted empty fields as null, and quoted empty strings too unless nullValue is
# overridden. Use a sentinel that never appears in the data.
KEEP_EMPTY_STRING_OPTIONS = {"nullValue": "\0null\0"}

_SINGLE_LINE_FIELD_PATTERN = r'(?:"(?:[^"\r]++|"")*+"|[^",\r]*+)'
_COMPLETE_RECORDS_PATTERN = (
    rf"{_SINGLE_LINE_FIELD_PATTERN}(?:[,\r]{_SINGLE_LINE_FIELD_PATTERN})*+"
)
_FIRST_RECORD_PATTERN = r'\A(?:"[^"]*+"?|[^"\r]++)*+'
_HEADER_PATTERN = re.compile(r'[\r\n]*((?:"[^"]*"|[^"\r\n])*)(\r\n|\r|\n)')


@dataclass(frozen=True)
class _CsvLayout:
    """Files that share a header and read options. If ``record_end`` is None, each line is a record."""

    files: list[str]
    names: list[str]
    record_end: str | None


def read_csv(
    spark: SparkSession, path: str, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Read a CSV file or directory as string columns named by the headers.

    Records may end in LF, CRLF or CR, and line breaks inside quoted values are preserved. Only files
    with multiline values must use the header's line ending for every record. Files in a directory
    may differ in line ending and in columns, which are matched by name after resolving ``aliases``.
    Unquoted empty fields are null. If no file has a header, the result has no columns.
    """
    dfs = [
        _read_with_layout(spark, path, layout).toDF(
            *((aliases or {}).get(name, name) for name in layout.names)
        )
        for layout in _detect_layouts(spark, path)
    ]
    return union_all(dfs) if dfs else spark.range(0).drop("id")


def _read_with_layout(spark: SparkSession, path: str, layout: _CsvLayout) -> DataFrame:
    multiline_options = (
        {"multiLine": "true", "lineSep": layout.record_end} if layout.record_end else {}
    )
    schema = ", ".join(f"_c{index} string" for index in range(len(layout.names)))
    df = spark.read.options(
        **CSV_OPTIONS, **KEEP_EMPTY_STRING_OPTIONS, **multiline_options
    ).csv(path, schema)
    df = df.filter(col("_metadata.file_path").isin(layout.files))
    needs_rebalance = layout.record_end and len(layout.files) < get_parallelism(spark)
    return df.hint("rebalance") if needs_rebalance else df


def _detect_layouts(spark: SparkSession, path: str) -> Iterator[_CsvLayout]:
    raw_lines = spark.read.text(path, lineSep="\n")
    lines = raw_lines.filter("value NOT IN ('', '\r')").select(
        col("_metadata.file_path").alias("file"),
        struct("_metadata.file_block_start", monotonically_increasing_id()).alias(
            "place"
        ),
        (
            ~col("value").contains('"')
            | is_full_match("value", _COMPLETE_RECORDS_PATTERN)
        ).alias("is_whole"),
        "value",
    )
    # Including collect_set makes Spark find the first lines by hash aggregation, which avoids a sort.
    file_summaries = lines.groupBy("file").agg(
        min_by("value", "place").alias("first"),
        array_min(collect_set("is_whole")).alias("by_line"),
    )
    header = regexp_extract("first", _FIRST_RECORD_PATTERN, 0)
    line_ending = get(
        lit(["\n", "\r\n", "\r"]), least(length("first") - length(header), lit(2))
    )
    files_by_layout = file_summaries.groupBy(
        concat(header, line_ending), "by_line"
    ).agg(collect_list("file"))

    for first_line, is_single_line, files in sorted(files_by_layout.collect()):
        if match := _HEADER_PATTERN.match(first_line):
            yield _CsvLayout(
                files,
                _parse_column_names(match[1]),
                None if is_single_line else match[2],
            )
        else:
            yield from (
                _detect_multiline_header_layout(raw_lines, file_path)
                for file_path in files
            )


def _detect_multiline_header_layout(raw_lines: DataFrame, file_path: str) -> _CsvLayout:
    """Detect the layout of a file with a line break inside a column name."""
    first_block = raw_lines.filter(
        (col("_metadata.file_path") == file_path)
        & (col("_metadata.file_block_start") == 0)
    )
    line_limit = 16
    while True:
        lines = first_block.take(line_limit)
        if match := _HEADER_PATTERN.match("".join(f"{line.value}\n" for line in lines)):
            return _CsvLayout([file_path], _parse_column_names(match[1]), match[2])
        if len(lines) < line_limit:
            raise ValueError(f"A quote in the header of {file_path} is never closed")
        line_limit *= 4


def _parse_column_names(header: str) -> list[str]:
    names = next(csv.reader(io.StringIO(header, newline="")), [""])
    return [name or f"_c{index}" for index, name in enumerate(names)]
