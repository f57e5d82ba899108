r"""Pre-tokenization for byte-level BPE: split texts into pieces whose boundaries merges never cross.

The pieces are the matches of the standard pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

A piece boundary depends only on nearby characters, so whole batches are split with vectorized array operations instead
of a regular expression.
"""

import re
import sys
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

from offerlake.llm.arrays import (
    build_binary_array,
    flatten_bytes,
    flatten_code_points,
    concat_ranges,
)

# Suffixes that form a separate piece together with a leading apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _LETTER, _NUMBER, _WHITE = range(4)


class PreTokenizer:
    """Splits texts into pieces. Each special token is one piece, and the text on either side is split independently."""

    def __init__(self, special_tokens: Sequence[str]):
        self._kinds = _character_classes()
        longest_first = sorted(
            (token.encode() for token in special_tokens), key=len, reverse=True
        )
        self._special = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if longest_first
            else None
        )

    def split(self, texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
        """Return a flat array of UTF-8 pieces and each text's offsets into it."""
        data, text_byte_offsets = flatten_bytes(texts)
        code_points, text_offsets = flatten_code_points(texts)
        byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        search_ranges = pairwise(text_byte_offsets.tolist()) if self._special else ()
        byte_spans = [
            match.span()
            for start, end in search_ranges
            for match in self._special.finditer(data, start, end)
        ]
        special_spans = np.searchsorted(
            byte_offsets, np.array(byte_spans, np.int64).reshape(-1, 2)
        )

        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[text_offsets] = is_boundary[special_spans.ravel()] = True
        is_start = self._piece_starts(code_points, is_boundary)
        is_start[
            concat_ranges(
                special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
            )
        ] = False
        starts = np.flatnonzero(is_start)
        return build_binary_array(data, byte_offsets[starts]), np.searchsorted(
            starts, text_offsets
        )

    def _piece_starts(
        self, code_points: np.ndarray, is_boundary: np.ndarray
    ) -> np.ndarray:
        char_classes = self._kinds[code_points]
        is_start = is_boundary.copy()
        is_start[1:-1] |= char_classes[1:] != char_classes[:-1]

        # Split off the last whitespace character before a word. If it is a plain space, attach it to the word.
        is_whitespace = char_classes == _WHITE
        before_word = is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]
        is_start[:-2] |= before_word
        is_start[1:-1] &= ~(before_word & (code_points[:-1] == ord(" ")))

        apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
        for suffix in CONTRACTIONS:
            positions = apostrophes
            for offset, letter in enumerate(suffix, 1):
                positions = positions[~is_boundary[positions + offset]]
                positions = positions[code_points[positions + offset] == ord(letter)]
            is_start[positions + 1] = False
            is_start[positions + 1 + len(suffix)] = True
        return is_start


def _character_classes() -> np.ndarray:
    """Classify every code point with the `tokenizers` regex engine, whose Unicode version tokenizer files assume."""
    all_chars = str(np.arange(sys.maxunicode + 1, dtype="<u4"), "utf-32-le", "ignore")
    char_classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    chunk_size = 1 << 16
    for char_class, exclude_pattern in (
        (_LETTER, r"\P{L}+"),
        (_NUMBER, r"\P{N}+"),
        (_WHITE, r"\S+"),
    ):
        filter_chars = normalizers.Replace(Regex(exclude_pattern), "").normalize_str
        members = "".join(
            filter_chars(all_chars[i : i + chunk_size])
            for i in range(0, len(all_chars), chunk_size)
        )
        char_classes[np.frombuffer(members.encode("utf-32-le"), "<u4")] = char_class
    return char_classes
