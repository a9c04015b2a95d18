"""Tests for conversation repair. All chat turns are synthetic."""

import hashlib
import re

import pytest

from rinkline.llm import jobs
from rinkline.llm.conversation_repair import (
    CHUNK_TURNS,
    plan_repairs,
    build_repair_report,
    apply_repairs,
)
from rinkline.llm.tables import TABLE_SCHEMAS, read_table
from tests.comparing import assert_same_rows, values
from tests.llm.conversations import build_expected_report, make_random_turns
from tests.llm.corpus import make_dataframe


def table(spark, conversations):
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    return make_dataframe(spark, rows, TABLE_SCHEMAS["conversations"])


def test_plans_and_applies_repairs_for_example_conversation(spark):
    """The edit script KKDRKDI has the same cost but loses the lexicographic tie-break."""
    turns = [
        (0, "system", "Be brief."),
        (1, "user", "Hello?"),
        (1, "user", "Hello?"),
        (2, "user", "Hi!"),
        (3, "user", "Tell me mo"),
        (6, "assistant", " "),
    ]
    edits_df = plan_repairs(table(spark, {7: turns}))
    assert [
        row[1:]
        for row in values(
            edits_df, "step", "edit", "cost", "turn", "fault", "gap", "illegal"
        )
    ] == [
        ("K", 0, 0, None, 0, False),
        ("K", 0, 1, None, 0, False),
        ("D", 3, 1, "duplicate", 0, True),
        ("I", 2, None, None, 0, False),
        ("K", 0, 2, None, 0, True),
        ("R", 3, 3, "truncated", 0, True),
        ("D", 3, 6, "blank", 2, False),
    ]
    assert [row[2:] for row in values(apply_repairs(edits_df))] == [
        ("system", "Be brief."),
        ("user", "Hello?"),
        ("assistant", ""),
        ("user", "Hi!"),
        ("assistant", "Tell me mo"),
    ]


@pytest.mark.parametrize("piece_turns", [CHUNK_TURNS, 5, 1])
def test_report_matches_exhaustive_search_for_any_chunk_size(spark, piece_turns):
    conversations = {
        seed: make_random_turns(seed, 1 + seed % 13) for seed in range(400)
    }
    conversations |= {
        None: make_random_turns(1, 9),
        -1: [(0, "user", "Long " * 300_000), (1, "assistant", "Yes.")] * 3,
    }
    conflicting_df = table(spark, conversations).selectExpr(
        "*", "1 as edit", "2 as position", "3 as piece", "4 as cost"
    )
    report_df = build_repair_report(
        plan_repairs(conflicting_df, piece_turns=piece_turns)
    )
    assert_same_rows(
        report_df.collect(),
        [
            (conv_id, *build_expected_report(turns))
            for conv_id, turns in conversations.items()
        ],
    )


def test_large_conversation_is_repaired_in_chunks(spark):
    num_turns, missing_turn = 30_000, 2 * CHUNK_TURNS
    ids_df = spark.range(num_turns).where(f"id != {missing_turn}")
    turns_df = ids_df.selectExpr(
        "1 conv_id",
        "id turn",
        "if(id % 2 = 0, 'user', 'assistant') role",
        "id || '.' text",
    )
    lines = (
        (
            "user:"
            if turn == missing_turn
            else f"{'assistant' if turn % 2 else 'user'}:{turn}."
        )
        for turn in range(num_turns)
    )
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    audit = "K" * missing_turn + "I" + "K" * (num_turns - missing_turn - 1)
    assert values(build_repair_report(plan_repairs(turns_df))) == [
        (1, 1, 0, 0, 0, 1, 2, audit, digest)
    ]


def test_empty_table_returns_no_rows(spark):
    assert build_repair_report(plan_repairs(table(spark, {}))).collect() == []


def test_typical_conversations_need_one_shuffle_and_alternate_roles_after_repair(
    spark, sample_dir, capsys
):
    edits_df = jobs.conversation_edits(spark, sample_dir)
    for df, expected_shuffles in [(edits_df, 1), (build_repair_report(edits_df), 2)]:
        df.explain()
        assert capsys.readouterr().out.count("Exchange") == expected_shuffles
    assert (
        edits_df.where("edit != 'I'").count()
        == read_table(spark, sample_dir, "conversations").count()
    )
    for _, roles in (
        apply_repairs(edits_df).toPandas().sort_values("step").groupby("conv_id").role
    ):
        assert re.fullmatch("s?(ua)+", "".join(roles.str[0]))
