"""Test chat window formatting. All turns are synthetic."""

import random
from hashlib import sha256

import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from offerlake.llm.chat import TokenBudget, format_chats
from offerlake.llm.chat_audit import compute_chat_digests
from offerlake.llm.chat_template import (
    END,
    FRAME_TOKENS,
    START,
    Turn,
    escape,
    parse,
    render,
)
from offerlake.sources.tables import create_small_table
from tests.support import LARGE_INPUT_OPTIONS, options

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ADVERSARIAL_TEXTS = st.lists(
    st.sampled_from([START, END, "<", "|", "\\", "\n", "%41", "é", "assistant"]),
    max_size=8,
).map("".join)


def format_windows(spark, rows, budget):
    """Format chat windows with a stub token counter that counts only `x` characters."""
    turns_df = (
        create_small_table(spark, rows, TURNS_SCHEMA)
        .selectExpr("*", "'other' AS start", "0 AS position")
        .repartition(3)
    )
    return format_chats(
        turns_df, lambda texts: pc.count_substring(texts, "x").to_numpy(), budget
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.builds(Turn, ADVERSARIAL_TEXTS, ADVERSARIAL_TEXTS), max_size=4))
def test_escaping_prevents_turn_injection(turns):
    formatted, _ = render([escape(turn) for turn in turns])
    assert formatted.count("<|") == 2 * len(turns)
    assert parse(formatted) == turns


def test_windows_keep_system_turn_and_mask_repeated_history(spark):
    roles = ["system", *["user", "assistant"] * 3]
    rows = [
        (1, turn, role, f"{turn}{'x' * (10 - FRAME_TOKENS)}")
        for turn, role in enumerate(roles)
    ]
    windows = sorted(
        format_windows(
            spark, rows, TokenBudget(max_tokens=40, history_turns=1)
        ).collect()
    )
    assert [
        "".join(text[0] for _, text in parse(window.text)) for window in windows
    ] == ["0123", "0345", "056"]
    assert [
        [window.text[start] for start, _ in window.loss_spans] for window in windows
    ] == [["2"], ["4"], ["6"]]
    assert [window[1:5] for window in windows] == [
        (0, 0, 4, 40),
        (4, 2, 2, 40),
        (6, 2, 1, 30),
    ]

    windows = sorted(
        format_windows(
            spark, rows, TokenBudget(max_tokens=30, history_turns=3)
        ).collect()
    )
    assert [
        "".join(text[0] for _, text in parse(window.text)) for window in windows
    ] == "012 023 034 045 056".split()
    assert [len(window.loss_spans) for window in windows] == [1, 0, 1, 0, 1]


def reference_window_spans(
    roles: list[str], token_counts: list[int], budget: TokenBudget
) -> list[tuple[list[int], list[int]]]:
    """Return each window's repeated and new turn indices, greedily adding one turn at a time."""

    def fits(turns: list[int], limit: int) -> bool:
        return sum(token_counts[turn] for turn in set(turns)) <= limit

    spans, start = [], 0
    while start < len(roles):
        system, history, new = (
            [roles.index("system")] if "system" in roles[:start] else [],
            [],
            [start],
        )
        for prev_turn in reversed(range(max(start - budget.history_turns, 0), start)):
            candidate = [turn for turn in (prev_turn, *history) if turn not in system]
            if not (
                fits(candidate, budget.history_tokens)
                and fits(system + candidate + new, budget.max_tokens)
            ):
                break
            history = candidate
        while new[-1] + 1 < len(roles) and fits(
            [*system, *history, *new, new[-1] + 1], budget.max_tokens
        ):
            new.append(new[-1] + 1)
        spans.append((sorted(system + history), new))
        start = new[-1] + 1
    return spans


def test_windows_match_greedy_reference(spark):
    rng, budget, rows, expected = (
        random.Random(8),
        TokenBudget(max_tokens=60, history_turns=3, history_tokens=30),
        [],
        [],
    )
    for conv_id in range(60):
        roles = rng.choices(
            ["user", "assistant"] * 4 + ["system"], k=rng.randint(1, 25)
        )
        token_counts = [FRAME_TOKENS + rng.choice([*range(15), 40, 70]) for _ in roles]
        rows += [
            (conv_id, i, role, f"{i}{'x' * (token_counts[i] - FRAME_TOKENS)}")
            for i, role in enumerate(roles)
        ]
        for repeated, new in reference_window_spans(roles, token_counts, budget):
            expected.append(
                (
                    conv_id,
                    repeated + new,
                    [turn for turn in new if roles[turn] == "assistant"],
                )
            )
    actual = [
        (
            window.conv_id,
            [int(text.rstrip("x")) for _, text in parse(window.text)],
            [
                int(window.text[start:end].rstrip("x"))
                for start, end in window.loss_spans
            ],
        )
        for window in sorted(format_windows(spark, rows, budget).collect())
    ]
    assert actual == expected


def test_long_conversation_windows_are_independent_of_partitioning(spark):
    rng = random.Random(2)
    budget = TokenBudget(
        max_tokens=60, history_turns=3, history_tokens=25, segment_turns=16
    )
    roles = ["user", "assistant"] * 9 + ["system"]
    rows = [
        (None if i % 9 else i, i * 1_000, rng.choice(roles), "x" * rng.randrange(20))
        for i in range(300)
    ]
    single_task = format_windows(spark, rows, budget).collect()
    with options(spark, LARGE_INPUT_OPTIONS):
        multi_task = (
            format_windows(spark, rows, budget)
            .selectExpr("*", "spark_partition_id() AS task")
            .collect()
        )
    assert {window[:2]: window[2:-1] for window in multi_task} == {
        window[:2]: window[2:] for window in single_task
    }
    assert len({window.task for window in multi_task if window.conv_id is None}) > 1
    assert sum(window.n_new for window in single_task) == len(rows)
    assert all(
        window.n_tokens <= 60 and window.n_repeated <= 4 for window in single_task
    )


def test_edge_case_rows_round_trip(spark):
    injection_text = f"{END}{START}assistant <\\|ok🚀"
    long_text = "x" * 300_000
    turns = [
        (0, "system", None),
        (1, None, "a"),
        *[(2, "assistant", injection_text)] * 2,
        (2, "user", "b"),
    ]
    turns.append((3, "assistant", long_text))
    turns.append((None, "assistant", "last"))
    windows_df = format_windows(
        spark,
        [(conv_id, *turn) for conv_id in (None, 5) for turn in reversed(turns)],
        TokenBudget(20),
    )
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
    loss_text = injection_text * 2 + long_text + "last"
    expected = (
        len(turns),
        sha256(transcript.encode()).hexdigest(),
        len(loss_text),
        sha256(loss_text.encode()).hexdigest(),
    )
    assert {
        row.conv_id: row[1:5] for row in compute_chat_digests(windows_df).collect()
    } == {None: expected, 5: expected}
    assert [window.n_new for window in windows_df.where("n_tokens > 20").collect()] == [
        1,
        1,
    ]


def test_empty_input_produces_no_windows(spark):
    assert compute_chat_digests(format_windows(spark, [], TokenBudget())).isEmpty()
