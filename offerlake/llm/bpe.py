"""Byte-level BPE encoding and decoding. The encoder uses dynamic programming over prefixes.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is *compatible*: encoding the
pair's text yields the same two tokens (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). So of all
tokens that end at a position, only one is compatible with the last token of the preceding prefix. An Aho-Corasick
automaton finds the tokens that are suffixes of each prefix, the compatible one is stored, and backtracking from the
end recovers the token ids. No merges are applied, and the running time is linear regardless of word length.
"""

import json
import math
from array import array
from functools import cache
from hashlib import sha256

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.llm.arrays import build_binary_array, flatten_bytes, flatten_lists
from offerlake.llm.piece_cache import PieceCache
from offerlake.llm.pretokenize import PreTokenizer
from offerlake.llm.tasks import BroadcastModel, apply_text_udf

# Bytes that map to their own code point in tokenizer files. The rest map to consecutive code points from U+0100.
VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# Per-worker cache limits.
_CACHE_BYTES = 24 * 1024 * 1024
_MAX_MEMOISED_PAIRS = 300_000

# Delimits pieces when they are joined into one search string with one character per byte.
_SEPARATOR = chr(256)


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str,
    text_col: str = "text",
    output_col: str = "token_ids",
) -> DataFrame:
    """Add the token ids of each full text, matching the `tokenizers` library without added special tokens.

    Null or empty text yields no ids, and a special token that appears in the text maps to its own id. Rows are encoded
    independently without a shuffle, so duplicates are preserved and empty input returns no rows. Other columns pass
    through; an existing `output_col` is overwritten.
    """
    codec = BroadcastModel(docs.sparkSession, load_codec(tokenizer_path))
    return docs.withColumn(
        output_col,
        apply_text_udf(lambda texts: codec.value.encode(texts), "array<int>", text_col),
    )


def decode_documents(
    df: DataFrame,
    tokenizer_path: str,
    ids_col: str = "token_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add the text decoded from each row's token ids, including special tokens.

    A null list decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    Other columns pass through; an existing `output_col` is overwritten.
    """
    token_bytes = BroadcastModel(df.sparkSession, load_codec(tokenizer_path).spellings)

    def decode_ids(token_ids: pa.Array) -> pa.Array:
        return decode(token_ids, token_bytes.value)

    return df.withColumn(output_col, F.arrow_udf(decode_ids, "string")(ids_col))


def round_trip_documents(
    docs: DataFrame,
    tokenizer_path: str,
    text_col: str = "text",
    output_col: str = "coded",
) -> DataFrame:
    """Like `encode_documents`, but add a struct of the `token_ids`, their `ids_sha256` and the `decoded` text.

    The ids are hashed as little-endian 32-bit integers. Everything runs in one Python worker, because decoding in a
    separate step would double the workers per task and therefore the memory usage.
    """
    codec = BroadcastModel(docs.sparkSession, load_codec(tokenizer_path))

    def round_trip(texts: pa.Array) -> pa.Array:
        token_ids = codec.value.encode(texts)
        digests = pa.array(
            [
                sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
                for ids in token_ids
            ]
        )
        fields = [token_ids, digests, decode(token_ids, codec.value.spellings)]
        return pa.StructArray.from_arrays(
            fields, ["token_ids", "ids_sha256", "decoded"]
        )

    return_type = "struct<token_ids: array<int>, ids_sha256: string, decoded: string>"
    return docs.withColumn(
        output_col, apply_text_udf(round_trip, return_type, text_col)
    )


@cache
def load_codec(tokenizer_path: str) -> "BytePairCodec":
    """Load a byte-level BPE tokenizer from a `tokenizers` JSON file."""
    with open(tokenizer_path, encoding="utf-8") as file:
        return BytePairCodec(json.load(file))


def decode(token_ids: pa.Array, token_bytes: pa.Array) -> pa.Array:
    """Decode each list of token ids to text, using `token_bytes` as the id-to-bytes lookup table."""
    ids, offsets = flatten_lists(token_ids)
    in_vocab = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(token_bytes)))
    data, token_offsets = flatten_bytes(
        token_bytes.take(pc.if_else(in_vocab, ids, None))
    )
    texts = build_binary_array(data, token_offsets[offsets]).to_pylist()
    return pa.array([text.decode(errors="replace") for text in texts], pa.string())


class MergeTable:
    """BPE merge rules: the source pair and merge rank of each token."""

    def __init__(self, merges: list[tuple[int, int, int]], byte_tokens: set[int]):
        self._rank_of_pair = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self._origin = dict.fromkeys(byte_tokens, (-1, -1, -1))
        # A token is reachable if its own text encodes to it. Only reachable tokens can appear in an encoding.
        self.reachable = set(byte_tokens)
        for rank, (left, right, token) in enumerate(merges):
            if (
                token in self._origin
                or left not in self._origin
                or right not in self._origin
            ):
                raise ValueError(
                    f"Merge {rank} must make a new token out of two earlier ones."
                )
            self._origin[token] = (rank, left, right)
            if (
                left in self.reachable
                and right in self.reachable
                and self.compatible(left, right, before=rank)
            ):
                self.reachable.add(token)

    def compatible(self, left: int, right: int, before: float = math.inf) -> bool:
        """Check that no merge with a rank below `before` crosses the boundary between two tokens as they are built.

        Undoes their merges in reverse order, checking the pair at the boundary at each step.
        """
        while self._rank_of_pair.get((left, right), math.inf) >= before:
            (left_rank, _, left_end), (right_rank, right_start, _) = (
                self._origin[left],
                self._origin[right],
            )
            if left_rank > right_rank:
                left, before = left_end, left_rank
            elif right_rank >= 0:
                # Equal-rank merges apply left to right, so a cross-boundary merge wins a tie on this side.
                right, before = right_start, right_rank + 1
            else:
                return True
        return False


class BytePairCodec:
    """Encodes batches of texts inside a task. `spellings` maps each token id to its bytes."""

    def __init__(self, config: dict):
        _require_plain_byte_level(config)
        vocabulary = config["model"]["vocab"]
        remapped_bytes = [byte for byte in range(256) if byte not in VISIBLE_BYTES]
        byte_decoder = dict(enumerate(remapped_bytes, 0x100))
        tokens = {
            token: text.translate(byte_decoder) for text, token in vocabulary.items()
        }
        added_tokens = {
            token["id"]: token["content"] for token in config["added_tokens"]
        }
        byte_tokens = {token for token, text in tokens.items() if len(text) == 1}
        if len(byte_tokens) != 256:
            raise ValueError("The vocabulary must have a token for every byte.")
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        self._merges = MergeTable(
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs],
            byte_tokens,
        )

        self._automaton = ahocorasick.Automaton()
        for token in sorted(self._merges.reachable):
            self._automaton.add_word(tokens[token], (token, len(tokens[token])))
        self._automaton.make_automaton()

        id_to_bytes = {
            token: text.encode("latin-1")
            for token, text in tokens.items()
            if token not in added_tokens
        }
        id_to_bytes |= {
            token: content.encode() for token, content in added_tokens.items()
        }
        self.spellings = pa.array(
            [id_to_bytes.get(token, b"") for token in range(max(id_to_bytes) + 1)],
            pa.binary(),
        )
        self._added = list(added_tokens)
        self._pre_tokenizer = PreTokenizer(list(added_tokens.values()))
        self._cache = PieceCache(_CACHE_BYTES)
        self._compatible: dict[int, bool] = {}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        return self._cache.encode(
            *self._pre_tokenizer.split(texts), self._encode_pieces
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        return pc.list_value_length(self.encode(texts)).to_numpy()

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        joined = "".join(
            [_SEPARATOR + piece.decode("latin-1") for piece in pieces.to_pylist()]
        )
        sentinel = len(self.spellings)
        last_tokens = self._last_tokens(joined, sentinel)
        ends = np.cumsum(pc.binary_length(pieces).to_numpy() + 1) - 1
        for token in self._added:
            for end in ends[
                pc.equal(pieces, self.spellings[token]).to_numpy(zero_copy_only=False)
            ]:
                last_tokens[end] = token

        token_lengths = [*pc.binary_length(self.spellings).to_numpy().tolist(), 1]
        reversed_tokens = array("i")
        position = len(joined) - 1
        while position >= 0:
            token = last_tokens[position]
            reversed_tokens.append(token)
            position -= token_lengths[token]
        tokens = np.frombuffer(reversed_tokens, np.intc)[::-1]
        separators = np.flatnonzero(np.append(tokens, sentinel) == sentinel)
        return tokens[tokens != sentinel], separators - np.arange(len(separators))

    def _last_tokens(self, joined: str, sentinel: int) -> list[int]:
        """Return the last token of the encoded piece prefix ending at each position, or `sentinel` at separators."""
        if len(self._compatible) > _MAX_MEMOISED_PAIRS:
            self._compatible.clear()
        memo = self._compatible
        compatible = self._merges.compatible
        last_tokens = [sentinel] * len(joined)
        resolved_end = -1
        for end, (token, length) in self._automaton.iter(joined):
            if end == resolved_end:
                continue
            previous = last_tokens[end - length]
            if previous != sentinel:
                pair_key = previous * sentinel + token
                is_compatible = memo.get(pair_key)
                if is_compatible is None:
                    is_compatible = memo[pair_key] = compatible(previous, token)
                if not is_compatible:
                    continue
            last_tokens[end], resolved_end = token, end
        return last_tokens


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(
            "Only plain byte-level BPE is supported: no normalizer, prefix space, dropout or affixes."
        )
