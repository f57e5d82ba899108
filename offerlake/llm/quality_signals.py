"""Full-text counts of symbols, capitals and repetition, used to distinguish prose from menus, spam and markup."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from offerlake.llm.arrays import (
    flatten_bytes,
    flatten_lists,
    parent_indices,
    split_words,
)
from offerlake.llm.tasks import apply_text_udf

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5

COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_marks",
)

_LETTER, _CAPITAL, _SYMBOL, _MARK, _UNCOUNTED = _KINDS = range(5)


def text_counts(text_col: str = "text") -> Column:
    """Return a struct of `COUNT_FIELDS` computed over the full text. All counts are 0 for a null or empty text.

    - `n_words` counts words delimited by ASCII whitespace, and `word_chars` their code points.
    - Of those, `n_symbols` counts `SYMBOLS`, `n_marks` digits and other ASCII punctuation, and `n_capitals` A to Z.
    - `n_lines` counts non-blank lines, split on line feeds, and `n_dup_lines` those that duplicate an earlier line.
    - `n_repeat_words` counts words covered by a repeated `REPEAT_WINDOW`-gram, including its first occurrence.
    """
    return apply_text_udf(
        _count_all,
        f"struct<{', '.join(f'{name}: bigint' for name in COUNT_FIELDS)}>",
        text_col,
    )


def _count_all(texts: pa.Array) -> pa.StructArray:
    counts = _count_characters(texts) | _count_words(texts) | _count_lines(texts)
    return pa.StructArray.from_arrays(
        [counts[name] for name in COUNT_FIELDS], COUNT_FIELDS
    )


def _count_characters(texts: pa.Array) -> dict[str, np.ndarray]:
    byte_classes = np.full(256, _LETTER, np.uint8)
    byte_classes[list((string.digits + string.punctuation).encode())] = _MARK
    byte_classes[list(SYMBOLS.encode())] = _SYMBOL
    byte_classes[list(string.ascii_uppercase.encode())] = _CAPITAL
    # Skip UTF-8 continuation bytes so that a multi-byte character is counted once.
    byte_classes[[*string.whitespace.encode(), *range(0x80, 0xC0)]] = _UNCOUNTED
    data, offsets = flatten_bytes(texts)
    bin_indices = parent_indices(offsets) * len(_KINDS) + byte_classes[data]
    class_counts = (
        np.bincount(bin_indices, minlength=len(texts) * len(_KINDS))
        .reshape(-1, len(_KINDS))
        .T
    )
    return {
        "word_chars": class_counts[:_UNCOUNTED].sum(axis=0),
        "n_symbols": class_counts[_SYMBOL],
        "n_capitals": class_counts[_CAPITAL],
        "n_marks": class_counts[_MARK],
    }


def _count_words(texts: pa.Array) -> dict[str, np.ndarray]:
    words, offsets = split_words(texts)
    row_ids = parent_indices(offsets)
    word_ids = _factorize(words)
    starts = np.flatnonzero(
        row_ids[: 1 - REPEAT_WINDOW] == row_ids[REPEAT_WINDOW - 1 :]
    )
    positions = starts[:, None] + np.arange(REPEAT_WINDOW)
    ngram_ids = _factorize_rows(
        np.column_stack([row_ids[starts].astype(word_ids.dtype), word_ids[positions]])
    )
    is_repeated = np.zeros(len(words), bool)
    is_repeated[positions[np.bincount(ngram_ids)[ngram_ids] > 1]] = True
    return {
        "n_words": np.diff(offsets),
        "n_repeat_words": np.bincount(row_ids[is_repeated], minlength=len(texts)),
    }


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    lines, offsets = flatten_lists(pc.split_pattern(texts, "\n"))
    has_word = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    row_ids = parent_indices(offsets)[has_word]
    unique_line_rows = np.unique(row_ids << 32 | _factorize(lines)[has_word]) >> 32
    n_lines = np.bincount(row_ids, minlength=len(texts))
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines - np.bincount(unique_line_rows, minlength=len(texts)),
    }


def _factorize(values: pa.Array) -> np.ndarray:
    """Encode values as zero-based integer codes, one code per distinct value."""
    return values.dictionary_encode().indices.to_numpy()


def _factorize_rows(matrix: np.ndarray) -> np.ndarray:
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return _factorize(
        pa.Array.from_buffers(
            row_type, len(matrix), [None, pa.py_buffer(matrix.ravel())]
        )
    )
