"""Render logged conversations as training text, using only built-in Spark functions.

Chat services often log the whole conversation again after every turn. These snapshots and exact
duplicates are detected with rolling hashes of their turns, and only the longest version is rendered.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    format_string,
    isnull,
    length,
    lit,
    lower,
    max_by,
    md5,
    regexp_replace,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    trim,
    unhex,
    when,
    zip_with,
)

from kerbside.llm.spans import prefix_scan
from kerbside.operators.ordered import SLICE_COLUMN, SlicedWindow
from kerbside.operators.skew import skew_safe_join
from kerbside.sources.scratch import as_table

_SALT_BUCKETS = 32


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``header`` (``%s`` is the role), text and ``footer``. Defaults to ChatML.

    The literal parts of the header and footer and the ``reserved`` tokens are treated as control markers.
    """

    header: str = "<|im_start|>%s\n"
    footer: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    reserved: Sequence[str] = ("<|endoftext|>",)

    def escaped(self, text: Column) -> Column:
        """Replace the first character of each control marker with its Unicode escape to prevent turn injection."""
        for marker in filter(
            None,
            map(str.strip, [*self.header.split("%s"), self.footer, *self.reserved]),
        ):
            first, *rest = (f"\\x{{{ord(char):x}}}" for char in marker)
            text = regexp_replace(
                text, f"{first}(?={''.join(rest)})", rf"\\u{ord(marker[0]):04x}"
            )
        return text


def drop_prefix_conversations(turns: DataFrame) -> DataFrame:
    """Drop conversations that are a prefix of a longer one, and return the other turns with a 1-based ``position``.

    ``turns`` must have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Conversations
    are compared by their sequence of roles and texts, regardless of turn numbers. Among identical
    conversations, the one with the smallest ``conv_id`` is kept.

    Roles are trimmed and lower-cased, a null role becomes "unknown", and null text is treated as empty.
    Rows are deduplicated. Null turn numbers sort last, and ties are broken by content hash. Rows with a
    null ``conv_id`` form one conversation, which sorts last. Texts are compared in full regardless of
    length, and empty input produces no rows.
    """
    role = coalesce(lower(trim("role")), lit("unknown"))
    text = coalesce("text", lit(""))
    keyed_turns = turns.select(
        _nulls_last("conv_id").alias("conversation"),
        _nulls_last("turn").alias("place"),
        unhex(md5(concat_ws(":", length(role), role, text))).alias("digest"),
        role.alias("role"),
        text.alias("text"),
    )
    turn_keys = ["conversation", "place", "digest"]
    prefixes = _with_prefix_hashes(
        keyed_turns.groupBy(turn_keys).agg((count("*") > 1).alias("is_repeated"))
    )

    full_hashes = prefixes.groupBy("conversation").agg(
        max_by("through", "position").alias("hash")
    )
    proper_prefixes = prefixes.filter("position > 1").select(
        col("before").alias("hash"), "conversation"
    )
    prefix_hashes = _min_conversation_per_hash(proper_prefixes).toDF(
        "beginning", "longer"
    )
    retained_ids = (
        _min_conversation_per_hash(full_hashes)
        .join(as_table(prefix_hashes), expr("hash = beginning"), "left_anti")
        .drop("hash")
    )

    retained_turns = skew_safe_join(
        prefixes.select(*turn_keys, "position", "is_repeated"),
        retained_ids,
        ["conversation"],
        "left_semi",
    )
    joined = skew_safe_join(keyed_turns, retained_turns, turn_keys, "inner")
    deduped = joined.filter("NOT is_repeated").union(
        joined.filter("is_repeated").distinct()
    )
    return deduped.select("conversation.conv_id", "position", "role", "text")


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Deduplicate conversations with ``drop_prefix_conversations`` and render them with the chat template.

    The output columns are ``conv_id``, ``part``, ``n_turns``, ``text`` and ``trained_spans``. The spans cover
    the text and footer of each turn of the trained role, for loss masking. Control markers in a text or
    role are escaped, and whitespace in a role is replaced with ``_``. Text is never truncated.

    By default each conversation is one row, with ``part`` 0. Set ``turns_per_part`` if a conversation may be
    too large for one task; concatenating its parts in order gives the full text. Empty input produces no rows.
    """
    role = template.escaped(regexp_replace("role", r"(?U)\s+", "_"))
    rendered = drop_prefix_conversations(turns).select(
        "conv_id",
        expr(f"(position - 1) div {turns_per_part}" if turns_per_part else "0L").alias(
            "part"
        ),
        struct(
            "position",
            format_string(template.header, role).alias("header"),
            concat(template.escaped(col("text")), lit(template.footer)).alias("body"),
            (col("role") == template.trained_role).alias("trained"),
        ).alias("turn"),
    )
    parts = rendered.groupBy("conv_id", "part").agg(
        sort_array(collect_list("turn")).alias("turns")
    )

    def build_trained_span(turn: Column, end: Column) -> Column:
        return when(
            turn.trained,
            struct((end - length(turn.body)).alias("start"), end.alias("end")),
        )

    turn_texts = transform("turns", lambda turn: concat(turn.header, turn.body))
    end_offsets = prefix_scan(transform(turn_texts, lambda text: length(text)), add)
    return parts.select(
        "conv_id",
        "part",
        size("turns").cast("bigint").alias("n_turns"),
        array_join(turn_texts, "").alias("text"),
        array_compact(zip_with("turns", end_offsets, build_trained_span)).alias(
            "trained_spans"
        ),
    )


def _min_conversation_per_hash(df: DataFrame) -> DataFrame:
    """Return the minimum ``conversation`` for each ``hash``.

    Uses a salted two-stage aggregation because a hot hash receives rows from every task.
    """
    min_conversation = F.min("conversation").alias("conversation")
    salt = spark_partition_id() % _SALT_BUCKETS
    return (
        df.withColumn("group", salt)
        .groupBy("hash", "group")
        .agg(min_conversation)
        .groupBy("hash")
        .agg(min_conversation)
    )


def _nulls_last(col_name: str) -> Column:
    """Wrap a column in a non-null struct key that sorts nulls last."""
    return struct(isnull(col_name).alias("missing"), col_name)


def _with_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Add each turn's ``position`` and the prefix hashes that exclude (``before``) and include (``through``) it.

    The rolling hash is a running sum of 96-bit hashes of position and content. Partial sums carry over
    between slices, so a very long conversation can be hashed in parallel across tasks.
    """
    window = SlicedWindow(["conversation"], ["place", "digest"])
    numbered = window.running_total(window.slice(turns), lit(1), "position")
    turn_hash = expr(
        "cast(xxhash64(position, digest) AS decimal(19)) * 4294967296BD + hash(position, digest)"
    )
    hashed = window.running_total(numbered, turn_hash, "through")
    return as_table(
        hashed.withColumn("before", col("through") - turn_hash).drop(SLICE_COLUMN)
    )
