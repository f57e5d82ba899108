"""Simple-8b encoding of token ids (Anh and Moffat, "Index compression using 64-bit words", 2010).

The top four bits of a 64-bit word select how many values are packed into the remaining 60 bits. A single large id
would increase the bit width of all its neighbours, so ids >= `ESCAPE` are stored as `ESCAPE`, and the excess goes to a
second stream with the same encoding. Values are split into blocks of size `BLOCK`, and no word crosses a block
boundary. This allows packing to be vectorised across blocks, and block offsets give random access to any range.
"""

from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

from offerlake.llm.arrays import lengths_to_offsets

# Values per word and bits per value, indexed by selector.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

BLOCK = 1024
ESCAPE = 2**15 - 1

_PAYLOAD_BITS = 60


@dataclass(frozen=True)
class WordStream:
    """A Simple-8b stream of values below 2^60. Block `b` occupies `words[block_starts[b] : block_starts[b + 1]]`."""

    words: np.ndarray
    block_starts: np.ndarray

    @classmethod
    def pack(cls, values: np.ndarray) -> "WordStream":
        """Greedily pack as many consecutive values as possible into each word."""
        best_selectors = _choose_selectors(values)
        word_starts = _find_word_starts(best_selectors)
        selectors = best_selectors[word_starts]
        words = selectors.astype(np.uint64) << _PAYLOAD_BITS
        for word_indices, count, width in _group_by_selector(selectors):
            starts = word_starts[word_indices]
            packed = words[word_indices]
            for slot in range(count if width else 0):
                packed |= values[starts + slot].astype(np.uint64) << (slot * width)
            words[word_indices] = packed
        return cls(words, np.searchsorted(word_starts, _block_boundaries(len(values))))

    def unpack(self, start: int, stop: int) -> np.ndarray:
        """Decode the values in `[start, stop)`, reading only the blocks that contain them."""
        start_block = start // BLOCK
        stop_block = -(-stop // BLOCK)
        words = self.words[
            self.block_starts[start_block] : self.block_starts[stop_block]
        ]
        selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
        word_starts = lengths_to_offsets(COUNTS[selectors])
        values = np.zeros(word_starts[-1], np.uint64)
        for word_indices, count, width in _group_by_selector(selectors):
            starts = word_starts[word_indices]
            packed = words[word_indices]
            for slot in range(count if width else 0):
                values[starts + slot] = (packed >> (slot * width)) & (2**width - 1)
        return values[start - start_block * BLOCK : stop - start_block * BLOCK]


@dataclass(frozen=True)
class PackedIds:
    """A compressed sequence of `length` ids.

    `escapes_before` holds the number of escaped ids before each block, which is that block's offset into `excess`.
    """

    length: int
    main: WordStream
    excess: WordStream
    escapes_before: np.ndarray

    @classmethod
    def pack(cls, ids: np.ndarray) -> "PackedIds":
        """Encode ids in the range 0 to 2^60 - 1."""
        if len(ids) and not 0 <= int(ids.min()) <= int(ids.max()) < 2**_PAYLOAD_BITS:
            raise ValueError("Ids must lie between 0 and 2^60 - 1.")
        escape_indices = np.flatnonzero(ids >= ESCAPE)
        main = WordStream.pack(np.minimum(ids, ESCAPE))
        excess = WordStream.pack(ids[escape_indices] - ESCAPE)
        return cls(
            len(ids),
            main,
            excess,
            np.searchsorted(escape_indices, _block_boundaries(len(ids))),
        )

    def unpack(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode the ids in `[start, stop)`, or all ids by default."""
        offset_in_block = start % BLOCK
        ids = self.main.unpack(
            start - offset_in_block, self.length if stop is None else stop
        )
        escape_indices = np.flatnonzero(ids == ESCAPE)
        excess_start = int(self.escapes_before[start // BLOCK])
        ids[escape_indices] += self.excess.unpack(
            excess_start, excess_start + len(escape_indices)
        )
        return ids[offset_in_block:]

    def write(self, file: BinaryIO) -> None:
        """Append the length, the escape counts, and each stream's words and block offsets to a file."""
        streams = (
            self.main.words,
            self.main.block_starts,
            self.excess.words,
            self.excess.block_starts,
        )
        for values in (np.array([self.length]), self.escapes_before, *streams):
            write_numbers(file, values)

    @classmethod
    def read(cls, file: BinaryIO) -> "PackedIds":
        """Read packed ids serialised by `write`."""
        (length,), escapes_before = read_numbers(file), read_numbers(file)
        main, excess = (
            WordStream(read_numbers(file).view("<u8"), read_numbers(file))
            for _ in range(2)
        )
        return cls(int(length), main, excess, escapes_before)


def write_numbers(file: BinaryIO, values: np.ndarray) -> None:
    """Append a length-prefixed array, with both the length and the values as little-endian 64-bit integers."""
    file.write(len(values).to_bytes(8, "little"))
    file.write(values.astype("<i8").tobytes())


def read_numbers(file: BinaryIO) -> np.ndarray:
    """Read an array written by `write_numbers`. Raises ValueError if the file is truncated."""
    count = int(np.frombuffer(file.read(8), "<i8", 1)[0])
    return np.frombuffer(file.read(8 * count), "<i8", count)


def _choose_selectors(values: np.ndarray) -> np.ndarray:
    """For each start position, choose the selector that packs the most values without crossing a block boundary."""
    selectors = np.full(len(values), len(COUNTS) - 1, np.uint8)
    rolling_max, window = values, 1
    for count, width in zip(COUNTS[-2::-1].tolist(), WIDTHS[-2::-1].tolist()):
        # Each count is at most twice the previous one, so two shifted windows cover the new window.
        rolling_max = np.maximum(
            rolling_max[: window - count], rolling_max[count - window :]
        )
        window = count
        fits = rolling_max < 2**width
        if not fits.any():
            break
        selectors[: len(fits)] -= fits
    min_selectors = np.searchsorted(-COUNTS, np.arange(-BLOCK, 0)).astype(np.uint8)
    return np.maximum(selectors, np.resize(min_selectors, len(values)))


def _find_word_starts(selectors: np.ndarray) -> np.ndarray:
    """Return the index of each word's first value, advancing all blocks by one word per iteration."""
    is_start = np.zeros(len(selectors), bool)
    boundaries = _block_boundaries(len(selectors))
    positions, ends = boundaries[:-1], boundaries[1:]
    while len(positions):
        is_start[positions] = True
        positions = positions + COUNTS[selectors[positions]]
        is_active = positions < ends
        positions = positions[is_active]
        ends = ends[is_active]
    return np.flatnonzero(is_start)


def _block_boundaries(length: int) -> np.ndarray:
    return np.append(np.arange(0, length, BLOCK), length)


def _group_by_selector(selectors: np.ndarray) -> list[tuple[np.ndarray, int, int]]:
    used = np.flatnonzero(np.bincount(selectors))
    return [
        (
            np.flatnonzero(selectors == selector),
            int(COUNTS[selector]),
            int(WIDTHS[selector]),
        )
        for selector in used
    ]
