"""Minimum-cost repair of a conversation's role order, using the Method of Four Russians. Runs on executors.

A conversation is valid if it is empty, or is an optional system turn followed by user/assistant pairs. Its *state* is
the role of the most recent turn. The *cost vector* before a row holds, for each state, the minimum cost of repairing
the remaining rows. Once normalised by subtracting their minimum, these vectors take only a few distinct values, each of
which gets an id. Lookup tables then map each block of rows and the vector after it to the vector before it.

Blocks are looked up from last to first, and each is then expanded backward into per-row vectors. A forward pass uses
those to pick an optimal edit for each row, breaking ties alphabetically by edit code.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from offerlake.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges

DELETE, INSERT, KEEP, REROLE = "DIKR"

START, SYSTEM, USER, ASSISTANT = STATES = range(4)

# The role expected after each state. It is assigned to inserted rows and to rows whose role is changed.
EXPECTED_ROLE = np.array([USER, USER, ASSISTANT, USER])

# A row's symbol is its role (plus `TRUNCATED` if its text is truncated), or `VOID` if it must be deleted. `END` follows
# the last row of a conversation, and `PADDING` fills a partial block.
OTHER_ROLE = 0
TRUNCATED = 4
VOID = 8
END = 9
PADDING = 10
_SYMBOLS = range(11)

# Id of the cost vector after the end of a conversation.
FINAL_VECTOR = 0

_MAX_TABLE_ENTRIES = 2**23


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a row is free, but a truncated row incurs the `truncated` penalty unless deleted."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError("Every edit must cost something.")


class Transitions(NamedTuple):
    """Maps the cost vector after a span of rows to the vector `before` it and to the `exits` for each entry state."""

    before: np.ndarray
    exits: np.ndarray

    def then(self, other: "Transitions") -> "Transitions":
        """Compose these transitions with `other`, which covers the rows that follow."""
        exits = np.take_along_axis(other.exits, self.exits[other.before], axis=-1)
        return Transitions(self.before[other.before], exits)


class Trace(NamedTuple):
    """The repair cost of each sequence, plus each row's entry state and index into `BlockTables.moves`."""

    costs: np.ndarray
    states: np.ndarray
    moves: np.ndarray


class BlockTables:
    """Lookup tables for all blocks of `block_length` symbols. `moves` lists a row's possible edits, such as `IK`."""

    def __init__(self, costs: EditCosts = EditCosts(), block_length: int = 3):
        self._costs = costs
        self._block_length = block_length
        n_blocks = len(_SYMBOLS) ** block_length
        vectors = [tuple(self._with_inserts([0, np.inf, np.inf, 0]))]
        steps = []
        vector_ids = {vectors[FINAL_VECTOR]: FINAL_VECTOR}
        for after in vectors:
            if len(vectors) * n_blocks > _MAX_TABLE_ENTRIES:
                raise ValueError(
                    "These costs make too many cost vectors. Use smaller costs or shorter blocks."
                )
            for symbol in _SYMBOLS:
                before = self._step_back(after, symbol)
                normalised = tuple(cost - min(before) for cost in before)
                if vector_ids.setdefault(normalised, len(vectors)) == len(vectors):
                    vectors.append(normalised)
                moves, exits = zip(
                    *(
                        self._first_move(before, after, symbol, state)
                        for state in STATES
                    )
                )
                steps.append((vector_ids[normalised], min(before), exits, moves))
        row_tables = [np.array(column) for column in zip(*steps)]
        before, deltas, exits, moves = (
            table.reshape(-1, len(_SYMBOLS), *table.shape[1:]) for table in row_tables
        )
        self._vectors = np.array(vectors)
        self._rows = Transitions(before, exits)
        self.moves, self._row_moves = np.unique_inverse(moves)

        vector = np.repeat(np.arange(len(vectors))[:, None], n_blocks, axis=1)
        block_exits = np.broadcast_to(STATES, (*vector.shape, len(STATES)))
        block_deltas = 0
        for symbol in reversed(
            np.unravel_index(np.arange(n_blocks), [len(_SYMBOLS)] * block_length)
        ):
            block_exits = np.take_along_axis(
                block_exits, exits[vector, symbol], axis=-1
            )
            vector, block_deltas = (
                before[vector, symbol],
                block_deltas + deltas[vector, symbol],
            )
        self._blocks = Transitions(vector.astype(np.int32), block_exits.astype(np.int8))
        self._block_gains = block_deltas.astype(np.int32)

    def trace(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        end_vectors: np.ndarray,
        start_states: np.ndarray,
    ) -> Trace:
        """Repair a batch of sequences, given the id of the cost vector after each one and its start state."""
        digits, codes, block_offsets = self._in_blocks(symbols, offsets)
        steps = list(_iter_block_positions(block_offsets))
        vectors = end_vectors.copy()
        after = np.zeros(len(codes), int)
        for sequences, blocks in reversed(steps):
            after[blocks] = vectors[sequences]
            vectors[sequences] = self._blocks.before[after[blocks], codes[blocks]]
        states = start_states.copy()
        entry_states = np.zeros(len(codes), int)
        for sequences, blocks in steps:
            entry_states[blocks] = states[sequences]
            states[sequences] = self._blocks.exits[
                after[blocks], codes[blocks], entry_states[blocks]
            ]
        deltas = np.bincount(
            parent_indices(block_offsets),
            self._block_gains[after, codes],
            len(start_states),
        ).astype(int)
        costs = (
            deltas
            + self._vectors[vectors, start_states]
            - self._vectors[end_vectors, states]
        )

        row_vectors = np.zeros_like(digits)
        row_states = np.zeros_like(digits)
        for i in reversed(range(self._block_length)):
            row_vectors[:, i], after = after, self._rows.before[after, digits[:, i]]
        for i in range(self._block_length):
            row_states[:, i], entry_states = (
                entry_states,
                self._rows.exits[row_vectors[:, i], digits[:, i], entry_states],
            )
        rows = concat_ranges(block_offsets[:-1] * self._block_length, np.diff(offsets))
        return Trace(
            costs,
            row_states.ravel()[rows],
            self._row_moves[row_vectors, digits, row_states].ravel()[rows],
        )

    def summarise(self, symbols: np.ndarray) -> Transitions:
        """Compose the transitions of one conversation segment whose start state and end vector are not yet known."""
        composed = Transitions(
            np.arange(len(self._vectors)), np.broadcast_to(STATES, self._vectors.shape)
        )
        for code in self._in_blocks(symbols, np.array([0, len(symbols)]))[1][::-1]:
            composed = Transitions(
                self._blocks.before[:, code], self._blocks.exits[:, code]
            ).then(composed)
        return composed

    def _in_blocks(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split sequences into padded blocks. Return their symbols, their integer codes and per-sequence offsets."""
        block_offsets = lengths_to_offsets(-(-np.diff(offsets) // self._block_length))
        digits = np.full((block_offsets[-1], self._block_length), PADDING)
        digits.ravel()[
            concat_ranges(block_offsets[:-1] * self._block_length, np.diff(offsets))
        ] = symbols
        return (
            digits,
            np.ravel_multi_index(digits.T, [len(_SYMBOLS)] * self._block_length),
            block_offsets,
        )

    def _options(self, symbol: int, state: int) -> dict[str, tuple[int, int]]:
        """Map each edit that consumes a row to its cost and destination state."""
        if symbol in (END, PADDING):
            return (
                {"": (0, state)}
                if symbol == PADDING or state in (START, ASSISTANT)
                else {}
            )
        options = {DELETE: (self._costs.delete, state)}
        if symbol != VOID:
            is_truncated, role = divmod(symbol, TRUNCATED)
            penalty = is_truncated * self._costs.truncated
            options[REROLE] = (self._costs.rerole + penalty, EXPECTED_ROLE[state])
            if role == EXPECTED_ROLE[state] or (state, role) == (START, SYSTEM):
                options[KEEP] = (penalty, role)
        return options

    def _step_back(self, after: tuple[int, ...], symbol: int) -> list[int]:
        totals = (
            [cost + after[dest] for cost, dest in self._options(symbol, state).values()]
            for state in STATES
        )
        return self._with_inserts(
            [min(candidates, default=np.inf) for candidates in totals]
        )

    def _with_inserts(self, vector: list[float]) -> list[int]:
        for _ in STATES:
            vector = [
                min(cost, self._costs.insert + vector[dest])
                for cost, dest in zip(vector, EXPECTED_ROLE.tolist())
            ]
        return vector

    def _first_move(
        self, before: list[int], after: tuple[int, ...], symbol: int, state: int
    ) -> tuple[str, int]:
        """Return a row's minimum-cost edit sequence and the next state, breaking ties alphabetically by edit code."""
        options = self._options(symbol, state).items()
        optimal_moves = [
            (edit, dest)
            for edit, (cost, dest) in options
            if cost + after[dest] == before[state]
        ]
        if self._costs.insert + before[EXPECTED_ROLE[state]] == before[state]:
            remaining_edits, dest = self._first_move(
                before, after, symbol, EXPECTED_ROLE[state]
            )
            optimal_moves.append((INSERT + remaining_edits, dest))
        return min(optimal_moves)


def _iter_block_positions(
    offsets: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each position, yield the indices of the sequences that have a block there and the indices of those blocks."""
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths)
    for position, n_exhausted in enumerate(np.cumsum(np.bincount(lengths))[:-1]):
        sequences = longest_first[: len(lengths) - n_exhausted]
        yield sequences, offsets[sequences] + position
