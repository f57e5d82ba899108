"""Test byte-level BPE against the `tokenizers` library."""

import hashlib
import json
import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from offerlake.llm.bpe import (
    BytePairCodec,
    decode,
    decode_documents,
    encode_documents,
    load_codec,
)
from offerlake.llm.corpus import BYTE_TOKENIZER, WORD_TOKENIZER
from offerlake.llm.piece_cache import PieceCache, resolve_tokenizer_path
from offerlake.llm.queries import bpe_round_trip
from offerlake.sources.tables import create_small_table
from tests.support import read_rows

PATH = resolve_tokenizer_path(BYTE_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(PATH)

FRAGMENTS = [
    *"' s t re ve m ll d S a é 1 ² ! 🚀 <| endoftext |> <|endoftext|>".split(),
    *" \n\t\xa0\x85\x1c",
    "  ",
]
TEXTS = st.one_of(
    st.text(max_size=30), st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join)
)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(TEXTS, min_size=1, max_size=8))
def test_encode_matches_reference_tokenizer(texts):
    assert load_codec(PATH).encode(pa.array(texts)).to_pylist() == [
        REFERENCE_TOKENIZER.encode(text).ids for text in texts
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.one_of(st.integers(90, 260), st.integers(0, 50_300)), max_size=10))
def test_decode_matches_reference_tokenizer(ids):
    [decoded] = decode(
        pa.array([ids], pa.list_(pa.int32())), load_codec(PATH).spellings
    ).to_pylist()
    assert decoded == REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False)


def test_special_tokens_and_contractions_do_not_span_adjacent_texts():
    texts = ["a<|endof", "text|>'", "s ", "b"]
    assert load_codec(PATH).encode(pa.array(texts)).to_pylist() == [
        REFERENCE_TOKENIZER.encode(text).ids for text in texts
    ]


@pytest.mark.parametrize("seed", range(3))
def test_overlapping_and_unreachable_merges_match_reference(seed):
    rng = random.Random(seed)
    definition = json.loads(REFERENCE_TOKENIZER.to_str()) | {"added_tokens": []}
    vocabulary = {
        token: token_id
        for token, token_id in definition["model"]["vocab"].items()
        if token_id < 256
    }
    tokens, merges = ["a", "b"], []
    while len(merges) < 40:
        left, right = rng.choices(tokens[: 2 + len(tokens) // 2], k=2)
        if left + right not in vocabulary:
            vocabulary[left + right] = len(vocabulary)
            tokens.append(left + right)
            merges.append([left, right])
    definition["model"] |= {"vocab": vocabulary, "merges": merges}
    reference = Tokenizer.from_str(json.dumps(definition))
    texts = tokens + [
        "".join(rng.choices("ab", k=rng.randint(1, 25))) for _ in range(2_000)
    ]
    assert BytePairCodec(definition).encode(pa.array(texts)).to_pylist() == [
        reference.encode(text).ids for text in texts
    ]


def test_full_cache_does_not_change_token_ids(monkeypatch):
    codec = load_codec(PATH)
    monkeypatch.setattr(codec, "_cache", PieceCache(capacity=40))
    for text in ("one two three", "two three four five", "one five", ""):
        assert codec.encode(pa.array([text])).to_pylist() == [
            REFERENCE_TOKENIZER.encode(text).ids
        ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_codec(resolve_tokenizer_path(WORD_TOKENIZER))


def test_handles_duplicate_rows_column_collisions_and_null_ids(spark):
    rows = [(None, "hi there", "old"), (None, "hi there", "old"), (1, None, None)]
    encoded_df = encode_documents(
        create_small_table(spark, rows, "doc_id bigint, text string, TOKEN_IDS string"),
        PATH,
    )
    assert decode_documents(encoded_df, PATH).collect() == [
        *[(None, "hi there", REFERENCE_TOKENIZER.encode("hi there").ids, "hi there")]
        * 2,
        (1, None, [], ""),
    ]
    invalid_df = create_small_table(
        spark, [(None,), ([None, -1, 0, 99_999],)], "token_ids array<int>"
    )
    assert [row.decoded for row in decode_documents(invalid_df, PATH).collect()] == [
        "",
        "!",
    ]


def test_round_trip_hashes_every_document_and_encodes_once(spark, any_corpus):
    expected = []
    for row in read_rows(any_corpus, "documents"):
        ids = REFERENCE_TOKENIZER.encode(row["text"] or "").ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    digests_df = bpe_round_trip(spark, any_corpus)
    assert (
        digests_df._jdf.queryExecution().executedPlan().toString().count("over_texts")
        == 1
    )
    assert sorted(digests_df.collect()) == sorted(expected)
