"""Test conversation repair against a brute-force reference. All conversations are synthetic."""

import random
from hashlib import sha256
from itertools import product

import numpy as np
import pytest

from offerlake.llm import repair_tables
from offerlake.llm.arrays import lengths_to_offsets
from offerlake.llm.chat_repair import ROW_BYTES, PartitionConfig, repair_conversations
from offerlake.llm.repair_report import report_repairs
from offerlake.llm.repair_tables import BlockTables, EditCosts
from offerlake.llm.repaired_turns import unnest_repaired_turns
from offerlake.sources.tables import create_small_table
from tests.llm.plain_repair import find_min_cost_repair, reference_report
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import assert_same_rows, collect_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def random_chats() -> dict[int | None, list[tuple]]:
    rng = random.Random(4)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "admin", "User", "", None]
    texts = [
        *EDGE_CASE_TEXTS,
        "Same.",
        "Same.",
        "Why? \n",
        "Done!\N{NO-BREAK SPACE}",
        *(f"Line {n}." for n in range(25)),
    ]

    def random_turns(n_turns: int) -> list[tuple]:
        return [
            (
                rng.choice([None, *range(2 * n_turns)]),
                rng.choice(roles),
                rng.choice(texts),
            )
            for _ in range(n_turns)
        ]

    chats = {conv_id: random_turns(rng.randint(1, 9)) for conv_id in range(150)}
    oversized_chat = [(0, "user", "word " * 100_000 + "?"), (1, "assistant", "Yes.")]
    return chats | {
        None: random_turns(40),
        -1: random_turns(70),
        -2: [(3, "user", "Again.")] * 30,
        -3: oversized_chat,
    }


@pytest.mark.parametrize(
    ("costs", "block_length"),
    [(EditCosts(), 3), (EditCosts(1, 1, 1, 0), 4), (EditCosts(5, 2, 3, 1), 2)],
)
def test_block_tables_match_brute_force(costs, block_length):
    rng = random.Random(5)
    symbols = range(repair_tables.END)
    sequences = [
        sequence for length in range(4) for sequence in product(symbols, repeat=length)
    ]
    sequences += [rng.choices(symbols, k=rng.randint(4, 14)) for _ in range(200)]
    terminated = [[*sequence, repair_tables.END] for sequence in sequences]
    offsets = lengths_to_offsets(list(map(len, terminated)))
    boundary_states = np.zeros(len(terminated), int)
    tables = BlockTables(costs, block_length)
    trace = tables.trace(
        np.concatenate(terminated), offsets, boundary_states, boundary_states
    )
    for sequence, cost, moves in zip(
        sequences, trace.costs, np.split(tables.moves[trace.moves], offsets[1:])
    ):
        fault_role_pairs = [
            divmod(symbol, repair_tables.TRUNCATED) for symbol in sequence
        ]
        rows = [
            (i, "tsua"[role], [f"{i}.", f"{i}", ""][fault])
            for i, (fault, role) in enumerate(fault_role_pairs)
        ]
        assert (cost, "".join(moves)) == find_min_cost_repair(rows, costs)[:2]


@pytest.mark.parametrize(
    "layout",
    [
        PartitionConfig(),
        PartitionConfig(block_length=2, segment_bytes=5 * ROW_BYTES, fan_in=3),
    ],
    ids=["whole", "in segments"],
)
def test_reports_match_brute_force(spark, as_if_large, layout):
    chats = random_chats()
    turns_df = create_small_table(
        spark,
        [(conv_id, *row) for conv_id, rows in chats.items() for row in rows],
        TURNS_SCHEMA,
    )
    turns_df = turns_df.selectExpr(
        "*", "0 AS chat", "1 AS weight", "2 AS segment", "3 AS rows"
    )
    filled_chats = {
        key: [(turn, role or "", text or "") for turn, role, text in rows]
        for key, rows in chats.items()
    }
    expected = [reference_report(*chat) for chat in filled_chats.items()]
    assert_same_rows(
        collect_rows(report_repairs(repair_conversations(turns_df, layout=layout))),
        expected,
    )


def test_repaired_turns_record_source_turn_and_edit(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Hi!"),
        ("user", "Hi!"),
        ("tool", "Hello."),
        ("user", " "),
    ]
    turns_df = create_small_table(
        spark,
        [(1, 2 * i, *row) for i, row in enumerate([*messages, ("user", "Bye.")])],
        TURNS_SCHEMA,
    )
    repaired = repair_conversations(turns_df).first()
    assert (repaired.audit, repaired.cost, repaired.gaps, repaired.illegal) == (
        "KKDRDKI",
        14,
        5,
        4,
    )
    assert list(map(tuple, repaired.turns)) == [
        (0, "system", "Be brief.", "K"),
        (2, "user", "Hi!", "K"),
        (6, "assistant", "Hello.", "R"),
        (10, "user", "Bye.", "K"),
        (None, "assistant", "", "I"),
    ]


def test_turns_are_renumbered_across_segments(spark, as_if_large):
    chats = random_chats()
    turns_df = create_small_table(
        spark,
        [(conv_id, *row) for conv_id, rows in chats.items() for row in rows],
        TURNS_SCHEMA,
    )
    repaired_df = repair_conversations(
        turns_df, layout=PartitionConfig(segment_bytes=5 * ROW_BYTES)
    )
    actual = sorted(
        unnest_repaired_turns(repaired_df).collect(), key=lambda row: row.turn
    )
    for conv_id, rows in chats.items():
        expected = reference_report(
            conv_id, [(turn, role or "", text or "") for turn, role, text in rows]
        )
        conv_turns = [row for row in actual if row.conv_id == conv_id]
        assert [(row.turn, row.edit) for row in conv_turns] == list(
            enumerate(expected["audit"].replace("D", ""))
        )
        transcript = "\n".join(f"{row.role}:{row.text}" for row in conv_turns)
        assert sha256(transcript.encode()).hexdigest() == expected["repaired_sha256"]


def test_fully_deleted_conversation_produces_no_turns(spark):
    turns_df = create_small_table(
        spark, [(1, 0, "user", None), (2, 7, "user", "Hi!")], TURNS_SCHEMA
    )
    actual = sorted(
        map(tuple, unnest_repaired_turns(repair_conversations(turns_df)).collect())
    )
    assert actual == [(2, 0, "user", "Hi!", "K", 7), (2, 1, "assistant", "", "I", None)]
    assert unnest_repaired_turns(repair_conversations(turns_df.limit(0))).count() == 0


def test_duplicate_rows_are_split_into_bounded_segments(spark, as_if_large):
    turns_df = create_small_table(spark, [(1, 0, "user", "Again.")] * 100, TURNS_SCHEMA)
    segments = repair_conversations(
        turns_df, layout=PartitionConfig(segment_bytes=10 * ROW_BYTES)
    ).collect()
    assert max(row.duplicate for row in segments) <= 10
    assert sum(row.duplicate for row in segments) == 99


def test_gaps_are_null_on_int64_overflow_and_empty_input_produces_no_rows(spark):
    turns_df = create_small_table(
        spark,
        [(1, -(2**63), "user", "First."), (1, 2**63 - 1, "assistant", "Last.")],
        TURNS_SCHEMA,
    )
    assert report_repairs(repair_conversations(turns_df)).select(
        "gaps", "audit"
    ).collect() == [(None, "KK")]
    assert report_repairs(repair_conversations(turns_df.limit(0))).count() == 0


def test_rejects_zero_cost_edits():
    with pytest.raises(ValueError, match="cost"):
        EditCosts(insert=0)
