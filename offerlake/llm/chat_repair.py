"""Repair structural problems in conversations: blank, duplicate and truncated turns, and invalid role sequences.

Fault detection and edit application run in the JVM. Python receives only one symbol per row, from which `repair_tables`
chooses the edits.

A conversation that is too large for one task is split into segments. Each segment is summarized as its transitions over
all cost vectors and states. A tree aggregation of the summaries gives each segment its boundary states, so segments can
be repaired independently with the same result as repairing the whole conversation.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.llm import repair_tables as edits
from offerlake.llm.arrays import flatten_lists, build_list_array, parent_indices
from offerlake.llm.repair_tables import BlockTables, EditCosts, Transitions
from offerlake.llm.tasks import BroadcastModel, sanitize_text
from offerlake.operators.ordered import OrderedGroups, max_aggregate, total
from offerlake.operators.skew import lookup_join
from offerlake.workspace import materialize

BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")

# Role name for each state. A row's role is matched by its first letter.
ROLES = {edits.SYSTEM: "system", edits.USER: "user", edits.ASSISTANT: "assistant"}

# Allowed pairs of consecutive roles, by first letter.
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")

# Fixed overhead added to each row's size, so that a segment is bounded in rows as well as in bytes.
ROW_BYTES = 1_024

_SUMMARIES_SCHEMA = "chat string, segment bigint, summary binary"
_BOUNDARY_STATES_SCHEMA = "chat string, segment bigint, last_vector int, entry int"


@dataclass(frozen=True)
class PartitionConfig:
    """Rows per block, bytes per segment, and summaries per merge. These settings do not affect the result."""

    block_length: int = 3
    segment_bytes: int = 2 * 1024 * 1024
    fan_in: int = 4_096

    def __post_init__(self):
        if self.block_length < 1 or self.segment_bytes < 1 or self.fan_in < 2:
            raise ValueError(
                "Blocks and segments need a size, and at least two summaries must be merged at a time."
            )


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    layout: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Repair rows of `conv_id`, `turn`, `role` and `text` with minimum-cost edits, and report the faults found.

    Returns one row per `conv_id` and `segment`, with `is_whole` set if the conversation has only one segment:

    - `turns`: the repaired turns, each with its original `turn`, its `role`, its `text` and the `edit` applied.
    - `audit` and `cost`: the initials of the edits (Delete, Insert, Keep, Rerole) in order, and their cost. Ties in
      cost go to the audit that sorts first. Inserted turns have an empty text and a null `turn`.
    - `blank`, `duplicate` and `truncated`: row counts by first matching fault: only whitespace, the same role and text
      as an earlier row, or no final `.`, `!` or `?`. Blank and duplicate rows are always deleted.
    - `illegal` and `gaps`: counts of invalid role transitions and of skipped turn numbers (null on 64-bit overflow).

    Rows are ordered by `turn` (nulls first), then by role and text. Null roles and texts are treated as empty, repeated
    rows count as duplicates, and text is never truncated. Rows with a null `conv_id` form one conversation, and empty
    input returns no rows. Other columns are ignored.
    """
    tables = BroadcastModel(turns.sparkSession, BlockTables(costs, layout.block_length))
    cleaned = (sanitize_text(name).alias(name) for name in ("role", "text"))
    rows = turns.select(
        F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), *cleaned
    ).selectExpr(
        "*",
        "coalesce(string(conv_id), '') AS chat",
        f"{ROW_BYTES}L + octet_length(role) + octet_length(text) AS weight",
    )
    sizes = rows.groupBy("chat").agg(
        (F.sum("weight") > layout.segment_bytes).alias("is_large")
    )
    large_chats = sizes.where("is_large")
    if large_chats.isEmpty():
        return _repair_segments(_prepare_whole_conversations(rows), tables)
    rows = lookup_join(rows, materialize(large_chats), ["chat"], "left")
    small_chats = _prepare_whole_conversations(rows.where("is_large IS NULL"))
    return _repair_segments(small_chats, tables).union(
        _repair_segments(
            _segment_conversations(rows.where("is_large"), tables, layout), tables
        )
    )


def _prepare_whole_conversations(rows: DataFrame) -> DataFrame:
    grouped = rows.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("rows")
    )
    with_messages = grouped.withColumn("said", F.arrays_zip("rows.role", "rows.text"))
    is_duplicate = F.transform(
        "said", lambda message, index: F.array_position("said", message) <= index
    )
    return _diagnose_segments(
        with_messages.select(
            "conv_id",
            F.lit(0).cast("bigint").alias("segment"),
            "rows",
            is_duplicate.alias("is_repeat"),
            F.lit(None).cast("struct<turn: bigint, role: string>").alias("previous"),
            *(F.lit(True).alias(name) for name in ("is_whole", "is_last")),
            *_default_boundary_states(),
        )
    )


def _segment_conversations(
    rows: DataFrame, tables: BroadcastModel[BlockTables], layout: PartitionConfig
) -> DataFrame:
    """Split large conversations into one row per segment, in the format of `_prepare_whole_conversations`."""
    # Assign a unique ID before materializing, so that even identical rows can be split across segments.
    with_ids = rows.withColumn("copy", F.monotonically_increasing_id())
    preceding_aggs = {
        "place": total(F.col("weight")),
        "previous": max_aggregate(F.struct("turn", "role")),
    }
    ordered = OrderedGroups.of(with_ids, ["chat"], ["turn", "role", "text", "copy"])
    with_offsets = materialize(
        ordered.fold(preceding_aggs, later={"n_later": total(F.lit(1))}).rows
    )
    first_occurrences = with_offsets.groupBy("chat", "role", F.sha2("text", 256)).agg(
        F.min("place").alias("place")
    )
    flagged = with_offsets.join(
        first_occurrences.select("chat", "place", F.lit(True).alias("is_first")),
        ["chat", "place"],
        "left",
    )
    grouped = flagged.groupBy(
        "chat", "conv_id", F.expr(f"place DIV {layout.segment_bytes} AS segment")
    ).agg(
        F.sort_array(
            F.collect_list(F.struct("place", "turn", "role", "text", "is_first"))
        ).alias("rows"),
        F.min_by("previous", "place").alias("previous"),
        (F.min("n_later") == 0).alias("is_last"),
    )
    segments = materialize(
        _diagnose_segments(
            grouped.withColumn("is_repeat", F.transform("rows.is_first", F.isnull))
        )
    )

    def summarize_segments(symbols: pa.Array) -> pa.Array:
        return _serialize_summaries(
            tables.value.summarise(sequence.values.to_numpy()) for sequence in symbols
        )

    summaries = segments.select(
        "chat",
        "segment",
        F.arrow_udf(summarize_segments, "binary")("symbols").alias("summary"),
    )
    boundary_states = _compute_boundary_states(
        summaries, segments.agg(F.max("segment")).first()[0], layout.fan_in
    )
    return segments.join(boundary_states, ["chat", "segment"]).withColumn(
        "is_whole", F.expr("is_last AND segment = 0")
    )


def _compute_boundary_states(
    summaries: DataFrame, last_segment: int, fan_in: int
) -> DataFrame:
    """Compute each segment's entry state and trailing cost vector. A task holds at most `fan_in` summaries."""

    def merge_summaries(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        merged = reduce(
            Transitions.then,
            _deserialize_summaries(group.sort_by("segment")["summary"]),
        )
        return pa.table(
            {
                "chat": [key[0]],
                "segment": [key[1]],
                "summary": _serialize_summaries([merged]),
            }
        )

    def propagate_states(group: pa.Table) -> pa.Table:
        group = group.sort_by("segment")
        children, (parent,) = (
            _deserialize_summaries(group["summary"]),
            group[:1].to_pylist(),
        )
        vectors = [parent["last_vector"]]
        entry_states = [parent["entry"]]
        for child in reversed(children[1:]):
            vectors.insert(0, child.before[vectors[0]])
        for child, last_vector in zip(children[:-1], vectors):
            entry_states.append(child.exits[last_vector, entry_states[-1]])
        state_columns = {
            "last_vector": np.array(vectors, np.int32),
            "entry": np.array(entry_states, np.int32),
        }
        return pa.table(
            {"chat": group["chat"], "segment": group["segment"]} | state_columns
        )

    grouped = summaries.withColumn("parent", F.expr(f"segment DIV {fan_in}"))
    if last_segment < fan_in:
        with_parent_states = grouped.select("*", *_default_boundary_states())
    else:
        grouped = materialize(grouped)
        merged = grouped.groupBy("chat", "parent").applyInArrow(
            merge_summaries, _SUMMARIES_SCHEMA
        )
        parent_states = _compute_boundary_states(
            merged, last_segment // fan_in, fan_in
        ).withColumnRenamed("segment", "parent")
        with_parent_states = grouped.join(parent_states, ["chat", "parent"])
    return with_parent_states.groupBy("chat", "parent").applyInArrow(
        propagate_states, _BOUNDARY_STATES_SCHEMA
    )


def _default_boundary_states() -> tuple[Column, Column]:
    return F.lit(edits.FINAL_VECTOR).alias("last_vector"), F.lit(edits.START).alias(
        "entry"
    )


def _serialize_summaries(summaries: Iterable[Transitions]) -> pa.Array:
    return pa.array(
        [np.column_stack(summary).astype("<i4").tobytes() for summary in summaries],
        pa.binary(),
    )


def _deserialize_summaries(summaries: pa.ChunkedArray) -> list[Transitions]:
    matrices = (
        np.frombuffer(packed, "<i4").reshape(-1, 1 + len(edits.STATES))
        for packed in summaries.to_pylist()
    )
    return [Transitions(matrix[:, 0], matrix[:, 1:]) for matrix in matrices]


def _diagnose_segments(segments: DataFrame) -> DataFrame:
    """Add `faults` (each row's first matching fault, or null) and `symbols` (the rows encoded for edit planning)."""

    def detect_fault(row: Column, is_duplicate: Column) -> Column:
        is_blank = ~row["text"].rlike(r"\S")
        is_truncated = ~row["text"].rlike(r"[.!?]\s*+\z")
        return (
            F.when(is_blank, BLANK)
            .when(is_duplicate, DUPLICATE)
            .when(is_truncated, TRUNCATED)
        )

    def encode_symbol(row: Column, fault: Column) -> Column:
        roles = (
            F.when(row["role"].startswith(name[0]), state)
            for state, name in ROLES.items()
        )
        role = F.coalesce(*roles, F.lit(edits.OTHER_ROLE))
        return (
            F.when(fault.isNull(), role)
            .when(fault == TRUNCATED, role + edits.TRUNCATED)
            .otherwise(edits.VOID)
        )

    end_marker = F.array_repeat(F.lit(edits.END), F.col("is_last").cast("int"))
    with_faults = segments.withColumn(
        "faults", F.zip_with("rows", "is_repeat", detect_fault)
    )
    return with_faults.withColumn(
        "symbols", F.concat(F.zip_with("rows", "faults", encode_symbol), end_marker)
    )


def _repair_segments(
    segments: DataFrame, tables: BroadcastModel[BlockTables]
) -> DataFrame:
    def plan_batch(
        symbols: pa.Array, last_vectors: pa.Array, entry_states: pa.Array
    ) -> pa.Array:
        return _plan_edits(
            tables.value, symbols, last_vectors.to_numpy(), entry_states.to_numpy()
        )

    def build_turn(step: Column) -> Column:
        edit = step["edit"]
        row = F.when(step["edit"] != edits.INSERT, F.get("rows", step["row"]))
        role = F.when(edit == edits.KEEP, row["role"]).otherwise(step["due"])
        fields = {
            "turn": row["turn"],
            "role": role,
            "text": F.coalesce(row["text"], F.lit("")),
            "edit": edit,
        }
        return F.struct(*(field.alias(name) for name, field in fields.items()))

    def is_invalid_transition(row: Column, index: Column) -> Column:
        previous_role = F.coalesce(
            F.get("rows", index - 1)["role"], F.col("previous.role")
        )
        return ~F.concat(
            F.substring(previous_role, 1, 1), F.substring(row["role"], 1, 1)
        ).isin(*VALID_ROLE_TRANSITIONS)

    turn_numbers = (
        "array_distinct(array_compact(array_prepend(rows.turn, previous.turn)))"
    )
    gap_count = f"coalesce(CAST(array_max({turn_numbers}) AS DECIMAL(20)) - array_min({turn_numbers}) + 1 - size({turn_numbers}), 0)"
    plan_udf = F.arrow_udf(
        plan_batch,
        "struct<cost: bigint, steps: array<struct<edit: string, row: int, due: string>>>",
    )
    # Mark the UDF nondeterministic so the optimizer does not duplicate the call for every column that uses its result.
    return segments.withColumn(
        "plan", plan_udf.asNondeterministic()("symbols", "last_vector", "entry")
    ).select(
        "conv_id",
        "segment",
        "is_whole",
        F.expr(f"try_cast({gap_count} AS BIGINT) AS gaps"),
        *(
            F.expr(
                f"bigint(size(faults) - size(array_remove(faults, '{name}'))) AS {name}"
            )
            for name in FAULTS
        ),
        F.size(F.filter("rows", is_invalid_transition)).cast("bigint").alias("illegal"),
        "plan.cost",
        F.array_join("plan.steps.edit", "").alias("audit"),
        F.transform(
            F.filter("plan.steps", lambda step: step["edit"] != edits.DELETE),
            build_turn,
        ).alias("turns"),
    )


def _plan_edits(
    tables: BlockTables,
    symbols: pa.Array,
    last_vectors: np.ndarray,
    entry_states: np.ndarray,
) -> pa.StructArray:
    """Return each sequence's cost and steps. A step holds an edit, its row index, and the role expected there."""
    flat_symbols, offsets = flatten_lists(symbols)
    costs, states, moves = tables.trace(
        flat_symbols.to_numpy(), offsets, last_vectors, entry_states
    )
    edit_codes, step_offsets = flatten_lists(
        pa.array(map(list, tables.moves.tolist()), pa.list_(pa.string())).take(moves)
    )
    rows = parent_indices(step_offsets)
    # Within a row's move, every step but the last inserts a turn, so the expected role alternates.
    is_odd = (np.arange(len(rows)) - step_offsets[rows]) % 2
    expected_roles = edits.EXPECTED_ROLE[states[rows]]
    roles = pa.array(map(ROLES.get, edits.STATES)).take(
        np.where(is_odd, edits.EXPECTED_ROLE[expected_roles], expected_roles)
    )
    positions = (rows - offsets[parent_indices(offsets)[rows]]).astype(np.int32)
    steps = pa.StructArray.from_arrays(
        [edit_codes, positions, roles], ["edit", "row", "due"]
    )
    return pa.StructArray.from_arrays(
        [costs, build_list_array(steps, step_offsets[offsets])], ["cost", "steps"]
    )
