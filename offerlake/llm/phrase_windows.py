"""Cutting texts into windows of words, and counting the phrases that windows begin with. All of it runs inside tasks.

Each word but the last of a piece of text starts a *window*: itself and the words after it, up to the longest phrase.
Every occurrence of a phrase is thus the beginning of exactly one window.
"""

import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from offerlake.llm.arrays import (
    build_binary_array,
    flatten_bytes,
    flatten_lists,
    build_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    split_words,
)

# The characters at which a piece of text ends. No phrase runs across one.
PHRASE_DELIMITERS = ".,;:!?\n\x0b\x0c\r"

# The odd 64-bit multiplier of Fibonacci hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

PhraseCounts = tuple[pa.Array, np.ndarray]


class PhraseWindows:
    """The windows of some texts, with A to Z in lower case. Each has a bucket by its language and first two words."""

    def __init__(
        self, texts: pa.Array, langs: pa.Array, max_words: int, n_buckets: int
    ):
        pieces, piece_offsets = _pieces(texts)
        self._words, word_offsets = split_words(pieces)
        piece_of = parent_indices(word_offsets)
        coded = langs.dictionary_encode()
        self._langs = coded.dictionary
        self._lang_of = coded.indices.to_numpy().astype(np.int64)[
            parent_indices(piece_offsets)
        ][piece_of]
        words_left = word_offsets[1:][piece_of] - np.arange(len(piece_of))
        self._starts = starts = np.flatnonzero(words_left > 1)
        self._lengths = np.minimum(words_left[starts], max_words)

        data, byte_offsets = flatten_bytes(self._words)
        self._n_bytes = (
            byte_offsets[starts + self._lengths] - byte_offsets[starts] + self._lengths
        )
        # These hashes only deal windows out, so words that share one are still counted apart.
        of_byte = np.array(
            [zlib.crc32(bytes([byte])) for byte in range(256)], np.uint32
        )
        of_word = np.add.reduceat(of_byte[data], byte_offsets[:-1], dtype=np.uint32)
        of_lang = np.array(
            [zlib.crc32(lang.encode()) for lang in self._langs.to_pylist()], np.uint64
        )
        hashes = of_lang[self._lang_of[starts]]
        for word in (starts, starts + 1):
            hashes = (hashes + of_word[word]) * _HASH_MULTIPLIER
        self._n_buckets = n_buckets
        self._cells = self._lang_of[starts] * n_buckets + (
            (hashes >> 32) * n_buckets >> 32
        ).view(np.int64)

    def word_counts(self) -> dict[str, pa.Array | np.ndarray]:
        """The columns `lang`, `word` and `count`."""
        coded = self._words.dictionary_encode()
        keys, counts = np.unique(
            self._lang_of << 32 | coded.indices.to_numpy(), return_counts=True
        )
        return {
            "lang": self._langs.take(keys >> 32),
            "word": coded.dictionary.take(keys & 2**32 - 1),
            "count": counts,
        }

    def bucket_bytes(self) -> np.ndarray:
        """The size of the windows in each bucket."""
        return np.bincount(
            self._cells % self._n_buckets, self._n_bytes, self._n_buckets
        ).astype(np.int64)

    def parcels(self) -> pa.RecordBatch:
        """For each `lang` and `bucket`, its `windows` as compressed lines, and their `n_bytes` before compression."""
        # Narrow numbers are sorted by radix, which is several times faster.
        order = np.argsort(
            self._cells.astype(np.min_scalar_type(self._cells.max(initial=0))),
            kind="stable",
        )
        cells = self._cells[order]
        lengths = self._lengths[order]
        words = self._words.take(concat_ranges(self._starts[order], lengths))
        lines = pc.binary_join(
            build_list_array(words, lengths_to_offsets(lengths)), " "
        )
        firsts = np.flatnonzero(np.diff(cells, prepend=-1))
        joined = pc.binary_join(
            build_list_array(lines, np.append(firsts, len(cells))), "\n"
        )
        langs, buckets = np.divmod(cells[firsts], self._n_buckets)
        compressor = zstandard.ZstdCompressor(level=1)
        packed = pa.array(
            [compressor.compress(parcel.as_buffer()) for parcel in joined], pa.binary()
        )
        n_bytes = np.add.reduceat(self._n_bytes[order], firsts)
        return pa.record_batch(
            dict(
                lang=self._langs.take(langs),
                bucket=buckets,
                n_bytes=n_bytes,
                windows=packed,
            )
        )


class Shard:
    """The windows of some parcels. Phrases are counted length by length, only where the shorter one was of interest."""

    def __init__(self, parcels: Iterable[pa.BinaryScalar]):
        decompressor = zstandard.ZstdDecompressor()
        lines = b"\n".join(
            [*(decompressor.decompress(parcel.as_buffer()) for parcel in parcels), b""]
        )
        self._data = data = np.frombuffer(lines, np.uint8)
        self._word_ends = np.flatnonzero(
            (data == ord(" ")) | (data == ord("\n"))
        ).astype(np.int32)
        self._last_words = np.flatnonzero(data[self._word_ends] == ord("\n"))

    def frequent(self, min_count: int) -> Iterator[PhraseCounts]:
        """All phrases of two words or more that occur `min_count` times, with their counts."""

        def tally(phrases: pa.Array) -> tuple[PhraseCounts, np.ndarray]:
            coded = phrases.dictionary_encode()
            numbers = coded.indices.to_numpy()
            counts = np.bincount(numbers)
            is_frequent = counts >= min_count
            return (
                coded.dictionary.filter(is_frequent),
                counts[is_frequent],
            ), is_frequent[numbers]

        return self._grow(tally)

    def count(self, candidates: pa.Array) -> Iterator[PhraseCounts]:
        """Those of some distinct phrases that occur, with their counts. They must include each one's beginnings."""
        n_spaces = pc.count_substring(candidates, " ").to_numpy()

        def tally(phrases: pa.Array) -> tuple[PhraseCounts, np.ndarray]:
            alike = candidates.filter(n_spaces == phrases[0].as_py().count(" "))
            numbers = pc.index_in(phrases, alike).fill_null(len(alike)).to_numpy()
            counts = np.bincount(numbers, minlength=len(alike) + 1)[:-1]
            return (alike.filter(counts > 0), counts[counts > 0]), numbers < len(alike)

        return self._grow(tally)

    def _grow(
        self, tally: Callable[[pa.Array], tuple[PhraseCounts, np.ndarray]]
    ) -> Iterator[PhraseCounts]:
        """Lengthen the phrase at the start of each window, for as long as `tally` says that it counts."""
        lasts = self._last_words
        starts = np.append(0, self._word_ends[lasts] + 1)[:-1]
        words = np.append(0, lasts + 1)[:-1] + 1
        while len(starts):
            edges = np.column_stack([starts, self._word_ends[words]]).ravel()
            counted, goes_on = tally(
                build_binary_array(self._data, edges)
                .take(np.arange(0, len(edges), 2))
                .view(pa.string())
            )
            yield counted
            longer = np.flatnonzero(goes_on & (words < lasts))
            starts = starts[longer]
            words = words[longer] + 1
            lasts = lasts[longer]


def _pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    plain = bytes.maketrans(
        PHRASE_DELIMITERS.encode(), b"\n" * len(PHRASE_DELIMITERS)
    ).lower()
    data, offsets = flatten_bytes(texts)
    lines = build_binary_array(
        np.frombuffer(data.tobytes().translate(plain), np.uint8), offsets
    ).view(pa.string())
    return flatten_lists(pc.split_pattern(lines, "\n"))
