"""Repair the structure of chat conversations with minimum-cost edits, keeping an audit trail of every edit.

Texts stay in the JVM; the search in `repair_tables` receives only one small integer per turn. Conversations longer
than `CHUNK_TURNS` turns are split into chunks that are solved in separate tasks and linked through compact summaries.
Chunking does not change the result.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema

from rinkline.functions.sql import aggregate, with_columns, literal, lookup
from rinkline.llm.batches import quoted_col
from rinkline.llm.repair_tables import (
    EDIT_COSTS,
    ROLE_INITIALS,
    LAST,
    MUST_GO,
    START,
    TRUNCATION_COST,
    RepairTables,
)
from rinkline.operators.ordering import with_group_position
from rinkline.operators.skew import look_up
from rinkline.runtime import checkpoint

CHUNK_TURNS = 4096
REPORTS_PER_BATCH = 1024
WHITESPACE = " \t\n\x0b\x0c\r"

REPORT_AGGREGATIONS = {
    "gaps": "sum(gap)",
    "blank": "count_if(fault = 'blank')",
    "duplicate": "count_if(fault = 'duplicate')",
    "truncated": "count_if(fault = 'truncated')",
    "illegal": "count_if(illegal)",
    "cost": "sum(cost)",
}

_TURN_SORT_COLUMNS = ("turn", "role", "text")


def plan_repairs(
    turns_df: DataFrame,
    conv_id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    piece_turns: int = CHUNK_TURNS,
) -> DataFrame:
    """Compute the minimum-cost edits that make each conversation an optional system turn plus user/assistant pairs.

    Returns one row per turn and per insertion: `conv_id`, an ascending `step`, the `edit` (see `EDIT_COSTS`) and its
    `cost`, the `turn` number, and the resulting `role` and `text`. Roles are matched on their first character. Ties go
    to the edit script that sorts first in ASCII order. `fault` is the first that applies of 'blank', 'duplicate' (same
    role and text as an earlier turn) and 'truncated' (no trailing . ! or ?); the first two force a deletion. `gap`
    counts the turn numbers missing just before the turn, and `illegal` flags an invalid role transition.

    Turns are ordered by number, role and text, nulls first, so a repeated row counts as a duplicate. A null text is
    blank, a null role is never valid, and null ids form a single conversation. Texts are never modified or truncated.
    Other columns are ignored, and empty input returns no rows.
    """
    df = turns_df.select(
        quoted_col(conv_id_col),
        quoted_col(turn_col).cast("long"),
        quoted_col(role_col),
        quoted_col(text_col),
    ).toDF("conv_id", *_TURN_SORT_COLUMNS)
    sizes_df = aggregate(df, ["conv_id"], size="count(*)").where(
        f"size > {piece_turns}"
    )
    long_sizes_df = checkpoint(sizes_df.selectExpr("struct(conv_id) as owner", "size"))
    tables = RepairTables.build()
    if long_sizes_df.isEmpty():
        chunks_df = _group_short_conversations(df, piece_turns)
    else:
        sized_df = look_up(
            with_columns(df, owner="struct(conv_id)"),
            long_sizes_df,
            "owner",
            _TURN_SORT_COLUMNS,
        )
        short_df, long_df = (
            sized_df.where(predicate).select(*df.columns)
            for predicate in ("size is null", "size is not null")
        )
        chunks_df = _group_short_conversations(short_df, piece_turns).unionByName(
            _chunk_long_conversations(long_df, tables, piece_turns)
        )

    @arrow_udf("array<array<struct<edit: string, role: string>>>")
    def trace_edits(symbols: pa.Array, vectors: pa.Array, states: pa.Array) -> pa.Array:
        return tables.trace(symbols, vectors.to_numpy(), states.to_numpy())

    step_expr = (
        "struct(made.edit, made.role, if(made.edit = 'I', null, turns[place]) as was)"
    )
    edit_script = f"flatten(transform(moves, (move, place) -> transform(move, made -> {step_expr})))"
    traced_df = chunks_df.withColumn("moves", trace_edits("symbols", "vector", "state"))
    # Edit scripts are never empty. An inner explode would evaluate each one a second time to check for that.
    steps_df = traced_df.selectExpr(
        "conv_id", "piece", f"posexplode_outer({edit_script})"
    )
    truncation_penalty = (
        f"if(col.edit != 'D' and col.was.fault <=> 'truncated', {TRUNCATION_COST}, 0)"
    )
    return steps_df.selectExpr(
        "conv_id",
        f"piece * {4 * piece_turns} + pos as step",
        "col.edit",
        f"{lookup('col.edit', EDIT_COSTS)} + {truncation_penalty} as cost",
        "col.was.turn",
        "coalesce(col.role, col.was.role) as role",
        "if(col.edit = 'I', '', col.was.text) as text",
        "col.was.fault",
        "coalesce(col.was.gap, 0) as gap",
        "col.was.illegal is true as illegal",
    )


def apply_repairs(edits_df: DataFrame) -> DataFrame:
    """Return the repaired conversations from the output of `plan_repairs`. `step` gives the turn order."""
    return edits_df.where("edit != 'D'").select("conv_id", "step", "role", "text")


def build_repair_report(edits_df: DataFrame) -> DataFrame:
    """Return the `REPORT_AGGREGATIONS`, the concatenated edit codes as `audit`, and `repaired_sha256` per conversation.

    The digest covers the repaired turns as role:text lines. Hashing is sequential, so a long conversation is
    streamed through it in chunks and never held in memory in full.
    """
    line_expr = "if(edit = 'D', null, concat(role, ':', text))"
    chunks_df = aggregate(
        with_columns(edits_df.repartition("conv_id"), part=f"step div {CHUNK_TURNS}"),
        ["conv_id", "part"],
        **REPORT_AGGREGATIONS,
        steps=f"sort_array(collect_list(struct(step, edit, {line_expr} as line)))",
    )
    serialized_df = with_columns(
        chunks_df,
        audit="array_join(steps.edit, '')",
        lines="binary(array_join(steps.line, '\\n'))",
    )
    schema = serialized_df.selectExpr(
        "conv_id", *REPORT_AGGREGATIONS, "audit", "audit as repaired_sha256"
    ).schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def merge_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        reports = (
            _build_report_row(conv_id, chunks)
            for conv_id, chunks in groupby(rows, itemgetter("conv_id"))
        )
        while report_batch := list(islice(reports, REPORTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(report_batch, arrow_schema)

    return (
        serialized_df.drop("steps")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(merge_chunks, schema)
    )


def _group_short_conversations(df: DataFrame, piece_turns: int) -> DataFrame:
    """Group each short conversation into one chunk. Both windows and the aggregation share a single shuffle."""
    turn_window = f"(partition by conv_id order by {', '.join(_TURN_SORT_COLUMNS)})"
    indexed_df = with_columns(
        df.repartition("conv_id"),
        position=f"row_number() over {turn_window} - 1L",
        previous=f"lag(struct(turn, role)) over {turn_window}",
        is_last=f"lead(false, 1, true) over {turn_window}",
        is_repeat="row_number() over (partition by conv_id, role, text order by turn) > 1",
    )
    return with_columns(
        _build_chunks(indexed_df, piece_turns), vector="0", state=str(START)
    )


def _chunk_long_conversations(
    df: DataFrame, tables: RepairTables, piece_turns: int
) -> DataFrame:
    """Split long conversations into chunks, each with the cost `vector` at its end and the `state` at its start."""
    indexed_df = with_columns(
        with_group_position(df, ["conv_id"], _TURN_SORT_COLUMNS),
        owner="struct(conv_id)",
        digest="sha2(text, 256)",
    )
    first_seen_df = aggregate(
        indexed_df, ["owner", "role", "digest"], position="min(position)"
    )
    previous_df = indexed_df.selectExpr(
        "owner", "position + 1 as position", "struct(turn, role) as previous"
    )
    for lookup_df in (
        first_seen_df.selectExpr("owner", "position", "true as is_first"),
        previous_df,
    ):
        indexed_df = indexed_df.join(lookup_df, ["owner", "position"], "left")
    flagged_df = with_columns(
        indexed_df, is_last="position = group_size - 1", is_repeat="is_first is null"
    )
    chunks_df = checkpoint(
        with_columns(_build_chunks(flagged_df, piece_turns), owner="struct(conv_id)")
    )

    @arrow_udf("binary")
    def summarise_chunks(symbols: pa.Array) -> pa.Array:
        return pa.array(tables.summarise(symbols), pa.binary())

    def link_chunks(group: pa.Table) -> pa.Table:
        group = group.sort_by("piece")
        vectors, states = (
            pa.array(values, pa.int32())
            for values in tables.link(group["summary"].to_pylist())
        )
        return pa.table(
            {
                "conv_id": group["conv_id"],
                "piece": group["piece"],
                "vector": vectors,
                "state": states,
            }
        )

    schema = chunks_df.selectExpr(
        "conv_id", "piece", "0 as vector", "0 as state"
    ).schema.toNullable()
    summaries_df = chunks_df.select(
        "conv_id", "piece", summarise_chunks("symbols").alias("summary")
    )
    boundaries_df = with_columns(
        summaries_df.groupBy("conv_id").applyInArrow(link_chunks, schema),
        owner="struct(conv_id)",
    ).drop("conv_id")
    return chunks_df.join(boundaries_df, ["owner", "piece"]).drop("owner")


def _build_chunks(indexed_df: DataFrame, piece_turns: int) -> DataFrame:
    """Return one row per conversation and chunk (`piece`), with its ordered, validated `turns` and their `symbols`."""
    last_char = (
        f"right(trim(trailing {literal(WHITESPACE)} from coalesce(text, '')), 1)"
    )
    validated_df = with_columns(
        with_columns(
            indexed_df,
            closing=last_char,
            initials="concat(left(previous.role, 1), left(role, 1))",
        ),
        piece=f"position div {piece_turns}",
        gap="greatest(turn - previous.turn - 1, 0)",
        illegal="position > 0 and (initials in ('su', 'ua', 'au')) is not true",
        fault="""case when closing = '' then 'blank' when is_repeat then 'duplicate'
            when closing not in ('.', '!', '?') then 'truncated' end""",
    )
    role_code = lookup(
        "left(role, 1)",
        {initial: 2 * index for index, initial in enumerate(ROLE_INITIALS, 1)},
        0,
    )
    symbol_expr = f"if(fault in ('blank', 'duplicate'), {MUST_GO}, {role_code} + int(fault is not null))"
    turns_expr = f"sort_array(collect_list(struct(position, turn, role, text, fault, gap, illegal, {symbol_expr} as symbol)))"
    chunks_df = aggregate(
        validated_df, ["conv_id", "piece"], turns=turns_expr, is_last="max(is_last)"
    )
    return with_columns(
        chunks_df,
        symbols=f"if(is_last, array_append(turns.symbol, {LAST}), turns.symbol)",
    ).drop("is_last")


def _build_report_row(conv_id: object, chunks: Iterator[dict]) -> dict:
    counts, audit, digest, separator = (
        dict.fromkeys(REPORT_AGGREGATIONS, 0),
        [],
        hashlib.sha256(),
        b"",
    )
    for chunk in chunks:
        counts = {name: total + chunk[name] for name, total in counts.items()}
        audit.append(chunk["audit"])
        if chunk["lines"]:
            digest.update(separator + chunk["lines"])
            separator = b"\n"
    return {
        "conv_id": conv_id,
        **counts,
        "audit": "".join(audit),
        "repaired_sha256": digest.hexdigest(),
    }
