"""Test conversation repair against an exhaustive search. All chat turns are synthetic."""

import random
import re
from itertools import groupby, product
from operator import itemgetter

import pytest
from pyspark.sql import functions as F

from tests.llm.plain_repair import (
    find_min_cost_repair,
    detect_faults,
    in_order,
    reference_report,
)
from tests.llm.support import generate_text, table
from tests.support import get_physical_plan, collect_sorted_tuples
from trendmill.llm.conversations import repair_report, apply_repairs, with_repairs
from trendmill.llm.role_parser import RoleGrammar, RoleParser, Turn

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = ["user", "assistant"] * 4 + ["system", "tool", "User", "admin", "", None]
TEXTS = ["Yes.", "No!", "Why? \n", "Fine.", "So é𝒳", "cut. ", " \t\x0b", "", None]


def to_parser_turns(turns):
    penalties = {None: 0, "truncated": 3}
    return [
        Turn(turn[0][0], penalties.get(fault))
        for turn, fault in zip(turns, detect_faults(turns))
    ]


def assert_repairs_match_reference(parser, roles, max_turns, *patterns):
    turn_types = [(role, ending) for role in roles for ending in (".", "")] + [
        ("user", None)
    ]
    for num_turns in range(max_turns + 1):
        for sequence in product(turn_types, repeat=num_turns):
            turns = [
                (r, "" if end is None else f"{n}{end}")
                for n, (r, end) in enumerate(sequence)
            ]
            edits = parser.repair(to_parser_turns(turns))
            actual = sum(edit.cost for edit in edits), "".join(
                edit.action for edit in edits
            )
            assert actual == find_min_cost_repair(turns, *patterns)[:2]


def test_repair_minimizes_cost_and_breaks_ties_by_audit_string():
    parser = RoleParser(RoleGrammar())
    assert parser.neighbours == ["au", "su", "ua"]
    assert_repairs_match_reference(parser, ["system", "user", "assistant"], 4)


def test_ambiguous_grammar_with_tool_calls_matches_reference():
    rules = {
        "Chat": ["", "Chat Exchange"],
        "Exchange": ["Asked a", "Called a"],
        "Asked": ["u", "Asked a t"],
        "Called": ["u", "u a t"],
    }
    parser = RoleParser(RoleGrammar(rules))
    assert parser.neighbours == ["at", "au", "ta", "ua"]
    patterns = "(u(at)*a)*", "(u(at)*a)*(u(at)*)?"
    assert_repairs_match_reference(parser, ["tool", "user", "assistant"], 4, *patterns)


@pytest.mark.parametrize("rules", [{"Chat": ["", "u Chat a"]}, {"Chat": ["s u a"]}])
def test_rejects_nested_or_unsatisfiable_grammar(rules):
    with pytest.raises(ValueError, match="grammar"):
        RoleParser(RoleGrammar(rules))


@pytest.fixture(scope="module")
def odd_rows():
    """Return rows with nulls in every column, tied and missing turn numbers, and duplicates."""
    rng = random.Random(12)
    rows = [
        (
            conv_id,
            rng.choice([None, *range(-1, 9)]),
            rng.choice(ROLES),
            rng.choice(TEXTS),
        )
        for conv_id in [None, *range(150)]
        for _ in range(rng.randint(1, 8))
    ]
    long_text = generate_text("very long", 200_000)
    return [
        *rows,
        *rows[::7],
        *((150, n, "user", long_text + "?!"[n // 2]) for n in range(3)),
    ]


def group_by_conversation(rows):
    conv_ids = sorted(
        {row[0] for row in rows}, key=lambda conv_id: (conv_id is None, conv_id)
    )
    return {
        conv_id: [row[1:] for row in rows if row[0] == conv_id] for conv_id in conv_ids
    }


@pytest.mark.parametrize("segment_turns", [1, 3, 2048])
def test_report_matches_reference_for_any_segment_size(spark, odd_rows, segment_turns):
    report_df = repair_report(
        table(spark, odd_rows, TURNS_SCHEMA), segment_turns=segment_turns
    )
    expected = [
        (key, *reference_report(rows))
        for key, rows in group_by_conversation(odd_rows).items()
    ]
    assert collect_sorted_tuples(report_df) == expected


@pytest.mark.parametrize("segment_turns", [3, 2048])
def test_repairs_match_reference_and_preserve_extra_columns(
    spark, odd_rows, segment_turns
):
    colliding_cols = "row place count segment turns steps conversation a.b".split()
    turns_df = table(spark, odd_rows, TURNS_SCHEMA).withColumns(
        dict.fromkeys(colliding_cols, F.lit("own"))
    )
    turns_df = turns_df.withColumns(
        {"edit": F.lit(7), "tags": F.create_map(F.lit(1), F.lit(2))}
    )
    repairs_df = with_repairs(turns_df, segment_turns=segment_turns).cache()
    input_cols = (
        "conv_id",
        "turn",
        "role",
        "text",
        *(f"`{name}`" for name in colliding_cols),
    )
    assert collect_sorted_tuples(
        repairs_df.filter("edit != 'I'"), *input_cols
    ) == collect_sorted_tuples(turns_df, *input_cols)

    result_df = (
        apply_repairs(repairs_df)
        .orderBy("conv_id", "position")
        .select("conv_id", "role", "text")
    )
    actual = {
        k: tuple(row[1:] for row in rows)
        for k, rows in groupby(result_df.collect(), itemgetter(0))
    }
    for conv_id, rows in group_by_conversation(odd_rows).items():
        assert actual.get(conv_id, ()) == find_min_cost_repair(in_order(rows))[2]


def test_skewed_conversation_is_repaired_in_bounded_segments(spark):
    turns_df = spark.range(30_000).selectExpr(
        "if(id < 20000, 0, id DIV 2) AS conv_id",
        "if(id BETWEEN 10000 AND 19999, 9999, id) AS turn",
        "if(turn % 2 = 0 AND turn != 5000, 'user', 'assistant') AS role",
        "turn || '.' AS text",
    )
    sizes_df = (
        with_repairs(turns_df, segment_turns=500)
        .groupBy("conv_id", "position.segment")
        .count()
    )
    assert sizes_df.agg(F.max("count")).first()[0] == 500
    skewed_row, *other_rows = collect_sorted_tuples(
        repair_report(turns_df, segment_turns=500), "conv_id", "cost", "audit"
    )
    assert skewed_row == (0, 40_003, "K" * 5000 + "R" + "K" * 4999 + "D" * 10_000)
    assert other_rows == [(conv_id, 0, "KK") for conv_id in range(10_000, 15_000)]


def test_short_conversations_use_one_shuffle_and_empty_input_returns_no_rows(
    spark, odd_rows
):
    turns_df = table(spark, odd_rows, TURNS_SCHEMA)
    assert re.findall(r"Exchange \w+", get_physical_plan(repair_report(turns_df))) == [
        "Exchange hashpartitioning"
    ]
    for transform in (repair_report, with_repairs):
        assert transform(turns_df.filter("turn > 99")).isEmpty()
