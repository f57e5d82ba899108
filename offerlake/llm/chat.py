"""Format conversations as training windows within a token budget.

Windows are split at turn boundaries using prefix sums of token counts. Each window contains the conversation's system
turn, a few earlier turns as history, and then new turns. The loss mask covers only new assistant turns, so each is
trained on exactly once, however often it is repeated.

A window boundary is forced every `segment_turns` turns. This makes segments independent: a task holds one in memory at
a time, and a very long conversation can be split across tasks without changing the result.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.llm.arrays import lengths_to_offsets
from offerlake.llm.chat_template import FRAME_TOKENS, Turn, escape, render
from offerlake.llm.tasks import (
    BroadcastModel,
    parse_arrow_schema,
    to_record_batches,
    split_text_batches,
    sanitize_text,
)
from offerlake.operators.ordered import OrderedGroups, total
from offerlake.operators.skew import find_hot_keys

SYSTEM, ASSISTANT = "system", "assistant"

WINDOWS_SCHEMA = (
    "conv_id bigint, first_turn bigint, n_repeated int, n_new int, n_tokens bigint, text string,"
    " loss_spans array<struct<start: int, end: int>>, is_whole boolean"
)


@dataclass(frozen=True)
class TokenBudget:
    """Per-window limits: `max_tokens` in total, with history capped at `history_turns` and `history_tokens`."""

    max_tokens: int = 2_048
    history_turns: int = 4
    history_tokens: int = 768
    segment_turns: int = 1_024

    def __post_init__(self):
        if (
            self.max_tokens < 1
            or self.history_tokens < 0
            or not 0 <= self.history_turns < self.segment_turns
        ):
            raise ValueError(
                "A budget needs some tokens, and a history that is shorter than a segment."
            )


class _TurnRow(NamedTuple):
    """An escaped turn. `stretch` is its chunk key: the conversation id and the chunk's start position."""

    stretch: tuple[int | None, int]
    is_context: bool
    turn: Turn
    n_tokens: int


def format_chats(
    turns: DataFrame,
    count_tokens: Callable[[pa.Array], np.ndarray],
    budget: TokenBudget = TokenBudget(),
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` as training windows with `WINDOWS_SCHEMA`.

    A window's `text` contains `n_repeated` context turns, then `n_new` turns starting at position `first_turn`.
    `loss_spans` are the code point ranges of its new assistant texts, and `is_whole` marks a conversation's only
    window. The conversation's first system turn is the one retained. Turns are never truncated: a turn that does not
    fit alongside the system turn gets a window whose `n_tokens` exceeds the budget.

    Null roles and texts are treated as empty. Turns are ordered by `turn` (nulls last), then by role and text, and
    duplicates are preserved. Rows with a null `conv_id` form one conversation, and empty input returns no windows.
    Other columns are ignored.
    """
    counter = BroadcastModel(turns.sparkSession, count_tokens)
    schema = parse_arrow_schema(WINDOWS_SCHEMA)

    def format_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = groupby(
            _iter_rows_with_token_counts(batches, counter.value), attrgetter("stretch")
        )
        windows = (
            window
            for chunk_key, rows in chunks
            for window in _iter_chunk_windows(*chunk_key, rows, budget)
        )
        return to_record_batches(windows, schema)

    order = ["unnumbered", "turn", "role", "text"]
    cleaned = turns.select(
        F.col("conv_id").cast("bigint"),
        F.col("turn").isNull(),
        "turn",
        sanitize_text("role"),
        sanitize_text("text"),
    ).toDF("conv_id", *order)
    chunks = _assign_chunks(cleaned, order, budget).repartition("conv_id", "start")
    return chunks.sortWithinPartitions(
        "conv_id", "start", F.desc("is_context"), *order
    ).mapInArrow(format_chunks, WINDOWS_SCHEMA)


def _assign_chunks(
    turns: DataFrame, order: list[str], budget: TokenBudget
) -> DataFrame:
    """Add the start position of each turn's chunk. Very long conversations (hot keys) get one chunk per segment.

    Those chunks also get copies of the system turn and the preceding history, flagged `is_context`.
    """
    unsplit = turns.withColumns(
        {"start": F.lit(0).cast("bigint"), "is_context": F.lit(False)}
    )
    is_hot_key = find_hot_keys(turns, ["conv_id"])
    if is_hot_key is None:
        return unsplit
    is_system = F.col("role") == SYSTEM
    preceding_aggs = {
        "position": total(F.lit(1)),
        "earlier_systems": total(is_system.cast("int")),
    }
    hot_turns = turns.where(is_hot_key).withColumn("name", F.concat_ws("", "conv_id"))
    indexed = (
        OrderedGroups.of(hot_turns, ["name"], order)
        .fold(preceding_aggs, {"later": total(F.lit(1))})
        .rows
    )

    position = F.col("position")
    n_following = F.col("later")
    is_first_system = is_system & (F.col("earlier_systems") == 0)
    lookahead = F.when(is_first_system, n_following).otherwise(
        F.least(n_following, F.lit(budget.history_turns))
    )
    starts = F.sequence(
        position - position % budget.segment_turns,
        position + lookahead,
        F.lit(budget.segment_turns),
    )
    exploded = indexed.withColumn("start", F.explode(starts)).withColumn(
        "is_context", position < F.col("start")
    )
    return unsplit.where(~is_hot_key).unionByName(exploded.select(unsplit.columns))


def _iter_rows_with_token_counts(
    batches: Iterable[pa.RecordBatch], count_tokens: Callable
) -> Iterator[_TurnRow]:
    for batch in split_text_batches(batches):
        columns = batch.to_pydict()
        turns = [
            escape(Turn(*fields)) for fields in zip(columns["role"], columns["text"])
        ]
        roles, texts = zip(*turns)
        n_tokens = (
            count_tokens(pa.array(roles + texts)).reshape(2, -1).sum(axis=0)
            + FRAME_TOKENS
        )
        yield from map(
            _TurnRow,
            zip(columns["conv_id"], columns["start"]),
            columns["is_context"],
            turns,
            n_tokens.tolist(),
        )


def _iter_chunk_windows(
    conv_id: int | None, position: int, rows: Iterator[_TurnRow], budget: TokenBudget
) -> Iterator[dict]:
    """Yield the windows of a chunk, buffering at most one segment and its context."""
    context: list[_TurnRow] = []
    for is_context, group in groupby(rows, attrgetter("is_context")):
        if is_context:
            context = list(group)
        while segment := list(islice(group, budget.segment_turns)):
            buffer = context + segment
            system_idx = next(
                (i for i, row in enumerate(buffer) if row.turn.role == SYSTEM),
                len(buffer),
            )
            for repeated, new in _spans(
                [row.n_tokens for row in buffer], len(context), system_idx, budget
            ):
                is_whole = (
                    position == 0 and len(new) == len(segment) < budget.segment_turns
                )
                yield {
                    "conv_id": conv_id,
                    "first_turn": position,
                    "is_whole": is_whole,
                } | _build_window(buffer, repeated, new)
                position += len(new)
            history_start = len(buffer) - budget.history_turns
            context = [
                row
                for i, row in enumerate(buffer)
                if i == system_idx or i >= history_start
            ]


def _spans(
    n_tokens: list[int], start: int, system_idx: int, budget: TokenBudget
) -> Iterator[tuple[list[int], range]]:
    """Yield the indices of each window's repeated and new turns, beginning at turn `start`."""
    offsets = lengths_to_offsets(n_tokens)
    # The retained system turn is budgeted separately, so it does not count towards the history.
    history_offsets = lengths_to_offsets(
        [0 if i == system_idx else size for i, size in enumerate(n_tokens)]
    )
    while start < len(n_tokens):
        retained = [system_idx] if system_idx < start else []
        remaining_tokens = budget.max_tokens - sum(n_tokens[i] for i in retained)
        history_budget = max(
            0, min(budget.history_tokens, remaining_tokens - n_tokens[start])
        )
        history_start = np.searchsorted(
            history_offsets, history_offsets[start] - history_budget
        )
        history_start = max(history_start, start - budget.history_turns)
        remaining_tokens -= history_offsets[start] - history_offsets[history_start]
        end = max(
            start + 1,
            np.searchsorted(offsets, offsets[start] + remaining_tokens, "right") - 1,
        )
        yield sorted({*retained, *range(history_start, start)}), range(start, end)
        start = end


def _build_window(buffer: list[_TurnRow], repeated: list[int], new: range) -> dict:
    rows = [buffer[i] for i in (*repeated, *new)]
    text, spans = render([row.turn for row in rows])
    loss_spans = [
        span
        for row, span in islice(zip(rows, spans), len(repeated), None)
        if row.turn.role == ASSISTANT
    ]
    counts = {
        "n_repeated": len(repeated),
        "n_new": len(new),
        "n_tokens": sum(row.n_tokens for row in rows),
    }
    return counts | {"text": text, "loss_spans": loss_spans}
