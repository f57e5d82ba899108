"""Tests for Simple-8b encoding and write/read round trips of tokenised corpora."""

import io
import random
import string
import struct
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from offerlake.llm.corpus import BYTE_TOKENIZER, WORD_TOKENIZER
from offerlake.llm.piece_cache import resolve_tokenizer_path
from offerlake.llm.queries import packed_token_ids
from offerlake.llm.simple8b import BLOCK, COUNTS, ESCAPE, WIDTHS, PackedIds, WordStream
from offerlake.llm.token_files import (
    LibraryEncoder,
    read_token_files,
    write_token_files,
)
from offerlake.sources.tables import create_small_table
from tests.support import options, read_rows

WORD_TOKENIZER_PATH = resolve_tokenizer_path(WORD_TOKENIZER)
BY_WORD = LibraryEncoder(WORD_TOKENIZER_PATH, by_word=True)
BY_TEXT = LibraryEncoder(WORD_TOKENIZER_PATH)

# Runs of values as (bit width, length) pairs, chosen to exercise every selector.
RUNS = st.lists(
    st.tuples(st.sampled_from([*WIDTHS.tolist(), 16, 32]), st.integers(0, 700)),
    max_size=8,
)


def generate_values(runs) -> np.ndarray:
    rng = np.random.default_rng(0)
    return np.concatenate(
        [np.zeros(0, int), *(rng.integers(0, 2**bits, length) for bits, length in runs)]
    )


def pack_words_greedily(values: list[int]) -> list[int]:
    words = []
    while values:
        for selector, (count, width) in enumerate(
            zip(COUNTS.tolist(), WIDTHS.tolist())
        ):
            if len(values) >= count and max(values[:count]) < 2**width:
                words.append(
                    selector << 60
                    | sum(
                        value << slot * width
                        for slot, value in enumerate(values[:count])
                    )
                )
                values = values[count:]
                break
    return words


@settings(max_examples=60, deadline=None, database=None)
@given(RUNS)
def test_packed_words_match_greedy_encoder(runs):
    values = generate_values(runs)
    blocks = [
        pack_words_greedily(values[start : start + BLOCK].tolist())
        for start in range(0, len(values), BLOCK)
    ]
    stream = WordStream.pack(values)
    assert stream.words.tolist() == [word for block in blocks for word in block]
    assert np.diff(stream.block_starts).tolist() == [len(block) for block in blocks]


@settings(max_examples=100, deadline=None, database=None)
@given(RUNS, st.floats(0, 1), st.floats(0, 1))
def test_any_id_range_round_trips(runs, fraction_a, fraction_b):
    ids = np.append(generate_values(runs), [ESCAPE - 1, ESCAPE, ESCAPE + 1])
    buffer = io.BytesIO()
    PackedIds.pack(ids).write(buffer)
    packed = PackedIds.read(io.BytesIO(buffer.getvalue()))
    start, stop = sorted(
        int(fraction * len(ids)) for fraction in (fraction_a, fraction_b)
    )
    assert packed.unpack().tolist() == ids.tolist()
    assert packed.unpack(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(ValueError):
        PackedIds.read(io.BytesIO(buffer.getvalue()[:-1]))


def test_escaped_id_does_not_increase_bit_width_and_negative_id_raises():
    assert len(PackedIds.pack(np.array([5, 2**31, 6, 7] * 100)).main.words) == 100
    with pytest.raises(ValueError, match="between"):
        PackedIds.pack(np.array([-1]))


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.text(" \n\taAΣ's.1\xa0\N{COMBINING ACUTE ACCENT}", max_size=12)
        | st.text(max_size=12),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    assert (
        BY_WORD.encode(pa.array(texts)).to_pylist()
        == BY_TEXT.encode(pa.array(texts)).to_pylist()
    )


def test_splitting_on_punctuation_and_digits_preserves_token_ids():
    rng = random.Random(0)
    parts = [
        *string.punctuation,
        *"''||aeSst007 \x01",
        "ll",
        "re",
        "the",
        "<|endoftext|>",
        "<|startoftext|>",
        "é",
        "Σ",
    ]
    parts += [
        "\N{COMBINING ACUTE ACCENT}",
        "\N{COMBINING LONG SOLIDUS OVERLAY}",
        "\N{SUPERSCRIPT TWO}",
        "İ",
    ]
    texts = pa.array(
        ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(5_000)]
    )
    assert BY_WORD.encode(texts).to_pylist() == BY_TEXT.encode(texts).to_pylist()


def test_job_assigns_token_offsets_in_doc_id_order(spark, any_corpus):
    tokenizer = Tokenizer.from_file(WORD_TOKENIZER_PATH)
    expected = []
    offset = 0
    for row in sorted(
        read_rows(any_corpus, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 1]
        expected.append(
            (
                row["doc_id"],
                offset,
                len(ids),
                zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
            )
        )
        offset += len(ids)
    assert sorted(packed_token_ids(spark, any_corpus).collect()) == expected


def test_sharded_round_trip_handles_duplicate_ids_null_ids_and_orphan_files(
    spark, tmp_path
):
    rows = [(i // 2, f"text {i}", "other") for i in range(40)] + [
        (None, "z", None),
        (3, "text 6", ""),
    ]
    docs_df = create_small_table(spark, rows, "doc_id int, text string, start string")
    output_dir = str(tmp_path / "a corpus")
    encoder = LibraryEncoder(resolve_tokenizer_path(BYTE_TOKENIZER))
    with options(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        manifest_df = write_token_files(
            docs_df, output_dir, encoder, end_id=50_256, ids_per_shard=10
        )
    assert manifest_df.count() > 8
    Path(output_dir, "shards", "000000-0000-failed.s8b").write_bytes(b"half a file")

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))
    actual = read_token_files(spark, output_dir).orderBy("start").collect()
    assert [
        (row.doc_id, tokenizer.decode(np.frombuffer(row.ids, "<u4").tolist()))
        for row in actual
    ] == [
        (None, "z"),
        *sorted(row[:2] for row in rows if row[0] is not None),
    ]
    assert [row.start + row.n_tokens for row in actual[:-1]] == [
        row.start for row in actual[1:]
    ]
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, output_dir, encoder, end_id=0)
