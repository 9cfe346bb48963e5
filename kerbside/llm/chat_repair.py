"""Detect faults in logged conversations and repair their structure with minimum-cost edits.

To avoid shuffling text, turns are ordered and edited as digests and flags. Each conversation is split
into segments of bounded length (the ``stretch`` column). If there are several, the edit cost between
every pair of grammar states is first computed per segment, and these small cost matrices determine
the states at the segment boundaries.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    length,
    lit,
    make_valid_utf8,
    md5,
    posexplode,
    right,
    rtrim,
    size,
    struct,
    substring,
    unhex,
    when,
)

from kerbside.llm.corpus import Columns, flat_map_chunks, stream, sanitised_text
from kerbside.llm.turn_edits import ANY_FINAL, EditCosts, TurnEditor, Grammar
from kerbside.operators.ordered import SlicedWindow
from kerbside.operators.skew import skew_safe_join
from kerbside.operators.unions import union_all
from kerbside.sources.scratch import as_table, materialise_with_size

FAULTS = ["gaps", "blank", "duplicate", "truncated", "illegal"]

_WHITE_SPACE = " \t\n\v\f\r"
_SENTENCE_ENDS = [".", "!", "?"]
_TURN_KEYS = ["conversation", "place", "digest"]
_SEGMENT_KEYS = ["conversation", "stretch"]
_SEGMENT_SCHEMA = "conversation struct<conv_id: bigint>, stretch bigint"
_TURN_BATCH_SIZE = 1 << 13
_DIGEST_BATCH_SIZE = 1 << 12


@dataclass(frozen=True)
class RepairResult:
    """The output of ``repair_conversations``.

    Attributes:
        report: One row per ``conv_id`` with its ``FAULTS`` counts, total edit ``cost`` and edit codes (``audit``).
        turns: The repaired conversations: ``conv_id``, 0-based ``turn``, ``role``, ``text``, the ``edit``
            (K, R or I) that produced the row, and its original turn number as ``source_turn``.
    """

    report: DataFrame
    turns: DataFrame


def repair_conversations(
    turns: DataFrame,
    grammar: Grammar = Grammar(),
    costs: EditCosts = EditCosts(),
    stretch_turns: int = 1024,
) -> RepairResult:
    """Repair conversations to match the grammar using keep (K), change role (R), delete (D) and insert (I) edits.

    ``turns`` must have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Only a row's
    first matching fault is counted: ``blank`` if its text is only whitespace, ``duplicate`` if its role and
    text occurred earlier in the conversation, or ``truncated`` if it does not end in ``.``, ``!`` or ``?``.
    Blank and duplicate turns are always deleted, and inserted turns have empty text. ``gaps`` counts missing
    turn numbers, and ``illegal`` counts adjacent role pairs that the grammar never allows. Ties between
    minimum-cost repairs are broken by the smallest audit string in ASCII order.

    Rows are ordered by ``turn`` (nulls first), then by role and text; repeated rows count as duplicates. A null
    role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Texts and
    conversations may be of any length, and the segment size ``stretch_turns`` does not affect the result.
    Empty input produces empty results.
    """
    keyed_turns = _with_null_safe_keys(turns)
    ordered_turns = _deduplicate_and_order(keyed_turns)
    segments = as_table(
        _with_faults(ordered_turns, grammar)
        .groupBy("conversation", expr(f"(number - 1) DIV {stretch_turns} AS stretch"))
        .agg(
            *(F.sum(fault).alias(fault) for fault in FAULTS),
            expr("any(after IS NULL) AS is_last"),
            expr(
                "sort_array(collect_list(struct(number, initial, must_go, truncated, copies))) AS turns"
            ),
        )
    )
    edits = as_table(_compute_segment_edits(segments, TurnEditor(grammar, costs)))
    report = (
        union_all([segments.select("conversation", *FAULTS), edits.drop("remain")])
        .groupBy("conversation.conv_id")
        .agg(
            *(F.sum(name).try_cast("bigint").alias(name) for name in [*FAULTS, "cost"]),
            expr(
                "array_join(sort_array(collect_list(struct(stretch, audit))).audit, '') AS audit"
            ),
        )
    )
    return RepairResult(
        report, _build_repaired_turns(keyed_turns, ordered_turns, edits)
    )


def transcript_digests(turns: DataFrame) -> DataFrame:
    """Compute the ``sha256`` of each conversation's ``role:text`` lines, ordered by ``turn`` and joined by newlines.

    Hashing is sequential, so the lines are sorted in Spark and streamed through the hash one batch at a time.
    """

    def iter_digests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, str]]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist())
        )
        for conv_id, lines in groupby(rows, itemgetter(0)):
            hasher = hashlib.sha256(next(lines)[1])
            for _, line in lines:
                hasher.update(b"\n" + line)
            yield conv_id, hasher.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        digests = iter_digests(batches)
        while digest_batch := list(islice(digests, _DIGEST_BATCH_SIZE)):
            yield dict(zip(("conv_id", "sha256"), zip(*digest_batch)))

    lines = turns.select(
        "conv_id", "turn", concat_ws(":", "role", "text").cast("binary").alias("line")
    )
    sorted_lines = lines.repartition("conv_id").sortWithinPartitions("conv_id", "turn")
    return stream(sorted_lines, hash_partition, "conv_id bigint, sha256 string")


def _with_null_safe_keys(turns: DataFrame) -> DataFrame:
    """Sanitise the turns and add non-null join keys, so that plain equi-joins match every row."""
    role = make_valid_utf8(coalesce("role", lit("")))
    text = sanitised_text()
    return turns.select(
        struct(col("conv_id").cast("bigint").alias("conv_id")).alias("conversation"),
        struct("turn").alias("place"),
        unhex(md5(concat_ws(":", length(role), role, text))).alias("digest"),
        role.alias("role"),
        text,
    )


def _deduplicate_and_order(keyed_turns: DataFrame) -> DataFrame:
    """Deduplicate turns and drop their text, adding a ``copies`` count, 1-based ``number`` and next row (``after``)."""
    last_char = right(rtrim("text", lit(_WHITE_SPACE)), lit(1)).alias("ending")
    deduped = as_table(
        keyed_turns.groupBy(*_TURN_KEYS, "role", last_char).agg(
            count("*").alias("copies")
        )
    )

    counts = deduped.groupBy("conversation", "digest").agg(
        F.min("place").alias("first_place"), count("*").alias("uses")
    )
    flagged = skew_safe_join(
        deduped, counts.filter("uses > 1").drop("uses"), ["conversation", "digest"]
    ).withColumns(
        {
            "initial": substring("role", 1, 1),
            "must_go": expr("ending = '' OR (place > first_place) <=> true"),
        }
    )
    # Text is only needed as a tie-breaker, so join it back only for rows with the same turn and role.
    order_by = ["place", "role"]
    ties = materialise_with_size(
        deduped.groupBy("conversation", "place", "role").count().filter("count > 1")
    )
    if ties.rows:
        tied_texts = (
            keyed_turns.join(ties.join_side, ["conversation", *order_by], "semi")
            .drop("role")
            .distinct()
        )
        flagged = skew_safe_join(flagged, tied_texts, _TURN_KEYS)
        order_by = [*order_by, "text"]

    window = SlicedWindow(["conversation"], order_by)
    numbered = window.running_total(
        window.slice(flagged.drop("first_place")), lit(1), "number"
    )
    output_cols = [
        *_TURN_KEYS,
        "number",
        "initial",
        "ending",
        "must_go",
        "copies",
        "after",
    ]
    return as_table(
        window.following(numbered, ["initial", "place"], "after").select(output_cols)
    )


def _with_faults(ordered_turns: DataFrame, grammar: Grammar) -> DataFrame:
    """Add a count column for each of the ``FAULTS``, covering each row and its exact duplicates."""
    is_blank = col("ending") == ""
    copies = col("copies")
    illegal_repeat, illegal_next = (
        (~concat("initial", other).isin(grammar.neighbours)).cast("int")
        for other in ("initial", "after.initial")
    )
    return ordered_turns.withColumns(
        {
            "gaps": expr(
                "greatest(cast(after.place.turn AS decimal(20)) - place.turn - 1, 0)"
            ),
            "blank": when(is_blank, copies).otherwise(0),
            "duplicate": when(is_blank, 0)
            .when(col("must_go"), copies)
            .otherwise(copies - 1),
            "truncated": (~col("must_go") & ~col("ending").isin(_SENTENCE_ENDS)).cast(
                "int"
            ),
            "illegal": (copies - 1) * illegal_repeat + coalesce(illegal_next, lit(0)),
        }
    )


def _compute_segment_edits(segments: DataFrame, editor: TurnEditor) -> DataFrame:
    """Compute each segment's edit ``cost``, ``audit`` string and output turns (``remain``)."""

    def compute_transition_costs(chunk: pa.RecordBatch) -> Columns:
        is_last = chunk["is_last"].to_numpy(zero_copy_only=False)
        return {name: chunk[name] for name in _SEGMENT_KEYS} | editor.crossings(
            chunk["turns"], is_last
        )

    def find_best_path(costs: pa.Table) -> pa.Table:
        costs = costs.sort_by("stretch")
        entry_states, exit_states = editor.route(costs["costs"], costs["ranks"])
        return (
            costs.select(_SEGMENT_KEYS)
            .append_column("entry", [entry_states])
            .append_column("exit", [exit_states])
        )

    def compute_edits(chunk: pa.RecordBatch) -> Columns:
        edits = editor.edit(
            chunk["turns"], chunk["entry"].to_numpy(), chunk["exit"].to_numpy()
        )
        return {name: chunk[name] for name in _SEGMENT_KEYS} | edits

    multi_segment = segments.filter("stretch > 0 OR NOT is_last").select(
        *_SEGMENT_KEYS, "is_last", "turns"
    )
    costs = flat_map_chunks(
        multi_segment,
        compute_transition_costs,
        f"{_SEGMENT_SCHEMA}, costs array<bigint>, ranks array<bigint>",
        _TURN_BATCH_SIZE,
    )
    paths = costs.groupBy("conversation").applyInArrow(
        find_best_path, f"{_SEGMENT_SCHEMA}, entry bigint, exit bigint"
    )
    with_states = skew_safe_join(segments, paths, _SEGMENT_KEYS).fillna(
        {"entry": 0, "exit": ANY_FINAL}
    )
    schema = f"{_SEGMENT_SCHEMA}, cost bigint, audit string, remain array<struct<number: bigint, new_role: string>>"
    return flat_map_chunks(
        with_states.select(*_SEGMENT_KEYS, "entry", "exit", "turns"),
        compute_edits,
        schema,
        _TURN_BATCH_SIZE,
    )


def _build_repaired_turns(
    keyed_turns: DataFrame, ordered_turns: DataFrame, edits: DataFrame
) -> DataFrame:
    """Renumber the repaired turns and join their text back in."""
    preceding = (
        Window.partitionBy("conversation")
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sizes = edits.select(*_SEGMENT_KEYS, size("remain").alias("size"))
    offsets = sizes.select(
        *_SEGMENT_KEYS, F.sum("size").over(preceding).alias("offset")
    ).filter("offset > 0")
    repaired = skew_safe_join(edits, offsets, _SEGMENT_KEYS).select(
        "conversation", "offset", posexplode("remain")
    )
    repaired = repaired.selectExpr(
        "conversation", "coalesce(offset, 0) + pos AS turn", "col.*"
    )

    source_keys = repaired.join(
        ordered_turns.select(*_TURN_KEYS, "number", "copies"),
        ["conversation", "number"],
    )
    joined = skew_safe_join(keyed_turns, source_keys, _TURN_KEYS, "inner")
    output_dfs = [
        joined.filter("copies = 1"),
        joined.filter("copies > 1").distinct(),
        repaired.filter("number IS NULL"),
    ]
    return union_all(output_dfs).selectExpr(
        "conversation.conv_id",
        "turn",
        "coalesce(new_role, role) AS role",
        "coalesce(text, '') AS text",
        "CASE WHEN number IS NULL THEN 'I' WHEN new_role IS NULL THEN 'K' ELSE 'R' END AS edit",
        "place.turn AS source_turn",
    )
