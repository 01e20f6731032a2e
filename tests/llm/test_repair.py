"""Tests for conversation repair. All chat turns, including the malformed ones, are synthetic."""

import re
from collections import Counter
from hashlib import sha256
from itertools import product
from random import Random

import pytest

from daybrief.llm.blocks import ConversationBlocks
from daybrief.llm.repair import repair_conversations, report_repairs
from daybrief.llm.role_grammar import EditCosts, repairs
from daybrief.llm.routes import cheapest_route
from daybrief.storage.scratch import ScratchDir
from tests.llm import plain_repair as plain
from tests.llm.corpora import make_conversations_df, make_edge_case_rows
from tests.support import collect_tuples

COST_CONFIGS = [
    EditCosts(),
    EditCosts(rerole=9, delete=5, insert=1, truncated=0),
    EditCosts(0, 0, 2, 1),
]


def make_malformed_rows() -> list[tuple]:
    """Build short conversations with many errors and ties, plus one with over a third of the rows."""
    rng, rows = Random(1), []
    roles = ["user", "assistant"] * 4 + ["system", "agent", "tool", "User", "", None]
    for conv_id, length in [
        *((n, rng.randint(1, 9)) for n in range(150)),
        (-1, 700),
        (None, 5),
    ]:
        for i in range(length):
            turn = rng.choice([i] * 8 + [i + 3, None])
            base_text = f"line {rng.randrange(2 * length)}"
            text = rng.choice(
                [base_text + suffix for suffix in (".", ".", "?", "! \n", "")]
                + ["\v", None]
            )
            rows.append((conv_id, turn, rng.choice(roles), text))
    return [
        *rows,
        *rows[:5],
        *((200, n, "user", text) for n, (_, text) in enumerate(make_edge_case_rows())),
    ]


def enumerate_repairs(tokens: str, edit_costs: EditCosts):
    """Yield the cost and edit script of every valid repair with at most two inserts per position."""
    new_turns = ("", "u", "a", "ua", "au")
    inserts = [
        (edit_costs.insert * len(turns), "I" * len(turns), turns) for turns in new_turns
    ]
    choices = [inserts]
    for token in tokens:
        penalty = edit_costs.truncated * token.isupper()
        keep_edits = [
            (penalty, "K", token.lower()),
            *((edit_costs.rerole + penalty, "R", role) for role in "ua"),
        ]
        choices += [
            [(edit_costs.delete, "D", ""), *(keep_edits if token != "-" else [])],
            inserts,
        ]
    for edits in product(*choices):
        costs, edit_codes, role_codes = zip(*edits, strict=True)
        if re.fullmatch("(s?(ua)+)?", "".join(role_codes)):
            yield sum(costs), "".join(edit_codes)


@pytest.mark.parametrize("prices", COST_CONFIGS)
def test_parser_finds_minimum_cost_repair(prices):
    short_inputs = [
        "".join(tokens)
        for length in range(3)
        for tokens in product("suaoUA-", repeat=length)
    ]
    for tokens in [*short_inputs, "uua", "aus", "suA", "ssu", "u-u", "AUo"]:
        (repair,) = repairs(tokens, True, prices)
        assert (repair.cost, repair.path[::2]) == min(
            enumerate_repairs(tokens, prices)
        ), tokens


@pytest.mark.parametrize("prices", COST_CONFIGS)
def test_chained_block_repairs_match_full_repair(prices):
    rng = Random(2)
    for _ in range(300):
        blocks = [
            "".join(rng.choices("suuaaoUA-", k=rng.randint(1, 4))) for _ in range(4)
        ]
        candidates = [repairs(block, False, prices) for block in blocks]
        route = cheapest_route(
            [move._asdict() for move in moves] for moves in candidates
        )
        path = "".join(
            moves[index].path
            for moves, (index, _) in zip(candidates, route, strict=True)
        )
        assert path == repairs("".join(blocks), True, prices)[0].path


def test_report_matches_hand_computed_example(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hi?"),
        (1, 1, "user", "Hi?"),
        (1, 4, "user", "Hello"),
        (1, 5, "user", "And now?"),
        (2, None, None, None),
    ]
    expected_convs_df = make_conversations_df(
        spark, [(n, 0, "user", "Lost.") for n in (1, 3, 3)]
    )
    transcript = b"system:Be brief.\nuser:Hi?\nassistant:And now?"
    assert sorted(
        collect_tuples(
            report_repairs(make_conversations_df(spark, rows), expected_convs_df)
        )
    ) == [
        (1, 2, 0, 1, 1, 3, 11, "KKDDR", sha256(transcript).hexdigest()),
        (2, 0, 1, 0, 0, 0, 4, "D", sha256().hexdigest()),
        (3, 0, 0, 0, 0, 0, 0, "", sha256().hexdigest()),
    ]


def test_high_rerole_cost_prevents_role_reassignment(spark):
    turns_df = make_conversations_df(
        spark, [(1, 0, "user", "Hi?"), (1, 1, "user", "Anyone?")]
    )
    edits = (
        repair_conversations(turns_df, costs=EditCosts(rerole=100))
        .orderBy("position")
        .collect()
    )
    assert (
        "".join(row.edit for row in edits) == "KIKI"
        and repairs("uu", True)[0].path == "KuRa"
    )
    with pytest.raises(ValueError, match="cannot be free"):
        EditCosts(insert=0)


@pytest.mark.parametrize("block_rows", [3, 512])
def test_report_matches_brute_force_at_any_block_size(spark, as_if_large, block_rows):
    rows = make_malformed_rows()
    expected = (
        (i, *plain.build_repair_report(turns))
        for i, turns in plain.group_by_conversation(rows).items()
    )
    report_df = report_repairs(
        make_conversations_df(spark, rows), block_rows=block_rows
    )
    assert Counter(collect_tuples(report_df)) == Counter(expected)


def test_repaired_turns_match_brute_force_and_account_for_every_row(spark):
    rows = make_malformed_rows()
    edits = repair_conversations(
        make_conversations_df(spark, rows), block_rows=7
    ).collect()
    assert Counter(row[:4] for row in edits if row.edit != "D") == Counter(
        (conv_id, position, *turn)
        for conv_id, turns in plain.group_by_conversation(rows).items()
        for position, turn in enumerate(plain.repair_turns(turns))
    )
    source_key_counts = Counter(
        (row.conv_id, row.turn) for row in edits if row.edit != "I"
    )
    assert source_key_counts == Counter(row[:2] for row in rows)


def test_long_conversation_is_split_into_bounded_blocks_across_partitions(
    spark, as_if_large
):
    turns_df = spark.range(4000).selectExpr("7L AS conv_id", "id AS turn")
    with ScratchDir(spark, "blocks") as scratch:
        blocks = sorted(
            ConversationBlocks.of(turns_df, ["turn"], 100, scratch).all().collect()
        )
    assert [row.turn for block in blocks for row in block.rows] == list(range(4000))
    assert max(len(block.rows) for block in blocks) == 100
    assert len({block.block >> 33 for block in blocks}) == 8


def test_empty_input(spark):
    empty_df = make_conversations_df(spark, [])
    assert (
        repair_conversations(empty_df).isEmpty()
        and report_repairs(empty_df, empty_df).isEmpty()
    )
