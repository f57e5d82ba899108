"""Hash words into a fixed-shape tree and a fixed-size embedding table, without a vocabulary.

Hashes determine a word's path from the root to a leaf. Each node on the path has a row in the table, and the word's
embedding is the sum of those rows and one extra row selected by another hash of the whole word. Two words may collide
on some rows, but rarely on all. See Svenstrup et al., "Hash Embeddings for Efficient Word Representations", 2017.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from offerlake.llm.arrays import flatten_bytes, lengths_to_offsets

# The odd 64-bit multiplier of Fibonacci hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class EncodedWords(NamedTuple):
    """Leaf indices and embedding row indices for distinct words. Each word has one row per tree level, plus one."""

    leaves: np.ndarray
    rows: np.ndarray


@dataclass(frozen=True)
class WordTree:
    """A tree with per-level branching factors `fanouts`, where a node's children occupy a contiguous block of rows.

    A level has at most `max_blocks` blocks, so deeper nodes share them. The first level hashes a word's prefix and
    trailing punctuation, so that rare words share parameters with similar ones. Deeper levels hash the whole word.
    """

    fanouts: tuple[int, ...] = (128, 64, 64)
    max_blocks: int = 1_024
    extra_rows: int = 16_384

    @property
    def n_leaves(self) -> int:
        """The number of leaves in the tree."""
        return math.prod(self.fanouts)

    @property
    def n_rows(self) -> int:
        """The number of rows in the embedding table."""
        return int(self._level_starts[-1]) + self.extra_rows

    def place(self, words: pa.Array) -> EncodedWords:
        """Hash each word to its leaf and embedding rows."""
        data, offsets = flatten_bytes(words)
        starts, ends = offsets[:-1], offsets[1:]
        positions = np.arange(len(data)) - np.repeat(starts, ends - starts)
        sums = np.append(
            np.uint64(0),
            np.cumsum(_mix_hash((positions << 8 | data).astype(np.uint64))),
        )
        last_byte = np.append(np.uint8(0), data)[ends]
        affix_hash = (
            sums[np.minimum(starts + 2, ends)]
            - sums[starts]
            + last_byte * ((ends > starts) & (last_byte < ord("A")))
        )
        word_hash = sums[ends] - sums[starts]
        leaves = np.zeros(len(words), np.int64)
        rows = []
        for level, fanout in enumerate(self.fanouts):
            child = (
                _mix_hash(word_hash + level if level else affix_hash) % fanout
            ).astype(np.int64)
            rows.append(self.first_child_rows(level, leaves) + child)
            leaves = leaves * fanout + child
        rows.append(
            self._level_starts[-1]
            + (_mix_hash(word_hash) % self.extra_rows).astype(np.int64)
        )
        return EncodedWords(leaves, np.stack(rows, axis=1, dtype=np.int32))

    def first_child_rows(self, level: int, parents: np.ndarray) -> np.ndarray:
        """Return the first row of each parent's child block at `level`."""
        return (
            self._level_starts[level]
            + self.blocks(level, parents) * self.fanouts[level]
        )

    def blocks(self, level: int, parents: np.ndarray) -> np.ndarray:
        """Return the index of each parent's child block within `level`."""
        if math.prod(self.fanouts[:level]) <= self.max_blocks:
            return parents
        return (_mix_hash(parents.astype(np.uint64)) % self.max_blocks).astype(np.int64)

    @cached_property
    def _level_starts(self) -> np.ndarray:
        levels = enumerate(self.fanouts)
        return lengths_to_offsets(
            [
                min(math.prod(self.fanouts[:level]), self.max_blocks) * fanout
                for level, fanout in levels
            ]
        )


def _mix_hash(values: np.ndarray) -> np.ndarray:
    for _ in range(2):
        values = (values + 1) * _HASH_MULTIPLIER
        values ^= values >> 32
    return values
