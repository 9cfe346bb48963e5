"""Reader for map service responses stored as ``<area_id>.json`` files, each holding one JSON array.

A single response can cover a whole city, so large files are never read as one string. They are
read in parallel as fragments, which are then reassembled into smaller JSON arrays.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    octet_length,
    regexp_count,
    regexp_replace,
    replace,
    substring_index,
    unix_micros,
    url_decode,
)

from kerbside.operators.ordered import SlicedWindow
from kerbside.sources.scratch import checkpoint

LARGEST_WHOLE_FILE_BYTES = 4 * 1024 * 1024
OBJECTS_PER_PART = 2000

_BYTE_ORDER_MARK = "\ufeff"
_FILE_READ_OPTIONS = {"pathGlobFilter": "*.json", "recursiveFileLookup": "true"}
_FILE_METADATA_EXPR = "struct(_metadata.file_modification_time AS time, _metadata.file_path AS path, _metadata.file_size AS size)"


def read_response_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read a folder's files as successful responses, in chunks numbered by ``part``.

    Every chunk's ``body`` is a valid JSON array if and only if the whole ``file`` is. Each chunk except
    the one flagged ``is_last`` ends in an extra placeholder entry. A byte order mark is skipped.
    """
    is_large = col("_metadata.file_size") > LARGEST_WHOLE_FILE_BYTES
    small_files = (
        spark.read.options(**_FILE_READ_OPTIONS)
        .text(folder, wholetext=True)
        .filter(~is_large)
    )
    body_expr = f"if(startswith(value, '{_BYTE_ORDER_MARK}'), string(substr(binary(value), 4)), value) AS body"
    chunks = small_files.selectExpr(
        f"{_FILE_METADATA_EXPR} AS file", "0L AS part", "true AS is_last", body_expr
    )
    fragments = (
        spark.read.options(**_FILE_READ_OPTIONS)
        .text(folder, lineSep="{")
        .filter(is_large)
    )
    if not fragments.isEmpty():
        chunks = chunks.unionByName(_assemble_json_chunks(fragments))
    # Spark percent-encodes file names but leaves plus signs unescaped.
    file_name = url_decode(
        replace(substring_index("file.path", "/", -1), lit("+"), lit("%2B"))
    )
    return chunks.select(
        unix_micros("file.time").alias("response_id"),
        regexp_replace(file_name, r"\.json\z", "").alias("area_id"),
        lit(200).alias("status"),
        col("file.path").alias("file"),
        "part",
        "is_last",
        "body",
    )


def _assemble_json_chunks(fragments: DataFrame) -> DataFrame:
    """Reassemble fragments delimited by opening braces into chunks, splitting only before top-level objects.

    Running totals determine each brace's nesting depth and whether it is inside a string literal.
    """
    window = SlicedWindow(["file"], ["block", "piece"])
    indexed_fragments = fragments.selectExpr(
        f"{_FILE_METADATA_EXPR} AS file",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS piece",
        "value",
    )
    df = window.slice(checkpoint(indexed_fragments))

    without_escapes = regexp_replace("value", r"(?s)\\.", "")
    quote_count = regexp_count(without_escapes, lit('"'))
    byte_length = octet_length("value") + 1
    df = window.running_total(
        window.running_total(df, quote_count, "quotes"), byte_length, "bytes"
    )
    flags = {
        "in_string": (col("quotes") - quote_count) % 2 == 1,
        "is_first": col("bytes") == byte_length,
    }
    df = checkpoint(df.withColumns(flags))

    prefix = expr("""CASE WHEN is_first THEN '' WHEN in_string THEN '"' ELSE '{' END""")
    without_strings = regexp_replace(concat(prefix, without_escapes), '"[^"]*+"?', "")
    depth_delta = regexp_count(without_strings, lit(r"[\[{]")) - regexp_count(
        without_strings, lit(r"[\]}]")
    )
    df = window.running_total(df, depth_delta, "depth")
    is_top_level = (
        ~col("is_first") & ~col("in_string") & (col("depth") - depth_delta == 1)
    )
    df = checkpoint(df.withColumn("is_outer", is_top_level))
    df = window.following(
        window.running_total(df, col("is_outer").cast("int"), "objects"),
        ["piece"],
        "next",
    )

    # An opening brace at the end of a file produces no fragment, so detect it from the byte count.
    # That count excludes a three-byte byte order mark, which the text reader skips automatically.
    ends_in_brace = "next IS NULL AND file.size - bytes IN (0, 3)"
    text_expr = (
        f"if(is_first, '', '{{') || value || if({ends_in_brace}, '{{', '') AS text"
    )
    # The space stops the placeholder from merging with a number right before the chunk boundary.
    body_expr = "if(part > 0, '[', '') || array_join(sort_array(pieces).text, '') || if(is_last, '', ' 0]')"
    return (
        df.groupBy("file", expr(f"objects DIV {OBJECTS_PER_PART} AS part"))
        .agg(
            expr("any(next IS NULL) AS is_last"),
            expr(f"collect_list(struct(bytes, {text_expr})) AS pieces"),
        )
        .withColumn("body", expr(body_expr))
        .drop("pieces")
    )
