"""Read and write a tokenised corpus as binary shard files, in ascending order of `doc_id`.

    <folder>/shards/<task>-<number>-<attempt>.s8b    MAGIC, followed by frames
    <folder>/manifest/                               Parquet, one row per shard; `start` is its global token offset

A frame stores complete documents as arrays of 64-bit words (see `simple8b.write_numbers`): the `doc_id`s, the indices
of null `doc_id`s, the token counts, and then the token ids as `simple8b.PackedIds`.

Each task attempt writes its own files. Spark commits the manifest last, and it lists only files from successful
attempts. At worst, a lost executor leaves orphan files that are never read.
"""

import string
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from offerlake.llm.arrays import (
    build_binary_array,
    flatten_bytes,
    flatten_lists,
    build_list_array,
    lengths_to_offsets,
    split_words,
)
from offerlake.llm.piece_cache import PieceCache
from offerlake.llm.simple8b import PackedIds, read_numbers, write_numbers
from offerlake.llm.tasks import BroadcastModel, split_text_batches, sanitize_text
from offerlake.operators.ordered import OrderedGroups, total
from offerlake.session import get_fan_out_partitions, register_pickle_by_value
from offerlake.sources.files import Folder

MAGIC = b"S8BIDS01"
IDS_PER_SHARD = 64 * 1024 * 1024

_MANIFEST_SCHEMA = (
    "task int, number int, file string, n_frames int, n_docs bigint, n_tokens bigint"
)

# Character class of each byte. Apostrophes and pipes are unclassified because they attach to letters in contractions
# and special tokens.
_LETTER, _DIGIT, _MARK = 1, 2, 3
_BYTE_CLASSES = np.zeros(256, np.uint8)
_BYTE_CLASSES[list(string.ascii_letters.encode())] = _LETTER
_BYTE_CLASSES[list(string.digits.encode())] = _DIGIT
_BYTE_CLASSES[[ord(char) for char in string.punctuation if char not in "'|"]] = _MARK


class LibraryEncoder:
    """Encodes texts with the `tokenizers` library, without special tokens, truncation or padding.

    Set `by_word` if the tokenizer discards whitespace and encodes letter runs, single digits and punctuation runs
    independently. Each distinct piece is then encoded once per worker and cached, giving the same ids much faster.
    """

    def __init__(self, tokenizer_path: str, by_word: bool = False):
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = PieceCache() if by_word else None

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if self._cache is None:
            return build_list_array(*self._encode_each(texts))
        return self._cache.encode(*_pieces(texts), self._encode_each)

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode
        ids = [
            encode(text, add_special_tokens=False).ids
            for text in texts.cast(pa.string()).to_pylist()
        ]
        return np.fromiter(chain.from_iterable(ids), np.int32), lengths_to_offsets(
            list(map(len, ids))
        )


@dataclass(frozen=True)
class Frame:
    """A batch of consecutive documents. The token ids of document `i` span `[offsets[i], offsets[i + 1])`."""

    doc_ids: pa.Array
    offsets: np.ndarray
    ids: PackedIds

    def write(self, file: BinaryIO) -> None:
        """Append the frame to a shard."""
        write_numbers(file, self.doc_ids.fill_null(0).to_numpy())
        write_numbers(file, np.flatnonzero(self.doc_ids.is_null()))
        write_numbers(file, np.diff(self.offsets))
        self.ids.write(file)

    @classmethod
    def read(cls, file: BinaryIO) -> "Frame":
        """Read a shard's next frame."""
        doc_ids, null_indices, lengths = (read_numbers(file) for _ in range(3))
        is_null = np.isin(np.arange(len(doc_ids)), null_indices)
        return cls(
            pa.array(doc_ids, mask=is_null),
            lengths_to_offsets(lengths),
            PackedIds.read(file),
        )


def write_token_files(
    docs: DataFrame,
    path: str,
    encoder: LibraryEncoder,
    end_id: int,
    ids_per_shard: int = IDS_PER_SHARD,
) -> DataFrame:
    """Tokenise each `text`, append `end_id`, write the shards to `path` on shared storage, and return the manifest.

    A null or empty text produces only `end_id`, and documents are never split across shards. Rows with duplicate
    `doc_id`s are all written, ordered by text, and null ids sort first. Other columns are ignored. Empty input
    produces an empty manifest. Raises FileExistsError if `path` already contains a corpus.
    """
    spark = docs.sparkSession
    if Folder(spark, path).has("manifest"):
        raise FileExistsError(f"{path} already holds a tokenised corpus.")
    shards_dir = Folder(spark, f"{path}/shards")
    shards_dir.create()
    shards_uri = shards_dir.uri
    broadcast_encoder = BroadcastModel(spark, encoder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames = (
            _encode_frame(batch, broadcast_encoder.value, end_id)
            for batch in split_text_batches(batches)
        )
        return _write_shards(frames, shards_uri, ids_per_shard)

    # Sort before encoding, because range partitioning evaluates its input a second time to sample the boundaries.
    sorted_docs = (
        docs.select(F.col("doc_id").cast("bigint"), sanitize_text("text").alias("text"))
        .repartitionByRange(get_fan_out_partitions(spark), "doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    stats = sorted_docs.mapInArrow(write_partition, _MANIFEST_SCHEMA).withColumn(
        "corpus", F.lit(0)
    )
    manifest = OrderedGroups.of(stats, ["corpus"], ["task", "number"]).fold(
        earlier={"start": total(F.col("n_tokens"))}
    )
    manifest.rows.select(
        "file", "start", "n_frames", "n_docs", "n_tokens"
    ).write.parquet(f"{path}/manifest")
    return spark.read.parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document with `doc_id`, `start`, `n_tokens` and `ids` (little-endian uint32 bytes)."""
    register_pickle_by_value()
    shards_uri = Folder(spark, f"{path}/shards").uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_shard(shards_uri, shard)

    manifest = spark.read.parquet(f"{path}/manifest").repartition(
        get_fan_out_partitions(spark)
    )
    return manifest.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _pieces(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Pre-tokenise texts, returning the pieces and each text's offsets into them.

    Words are split at the boundaries between ASCII letter runs, single digits and punctuation runs.
    """
    words, offsets = split_words(texts)
    data, word_starts = flatten_bytes(words)
    byte_classes = _BYTE_CLASSES[data]
    prev_class = byte_classes[:-1]
    next_class = byte_classes[1:]
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = (
        (prev_class > 0)
        & (next_class > 0)
        & ((prev_class != next_class) | (next_class == _DIGIT))
    )
    is_start[word_starts] = True
    starts = np.flatnonzero(is_start)
    return build_binary_array(data, starts), np.searchsorted(
        starts, word_starts[offsets]
    )


def _encode_frame(batch: pa.RecordBatch, encoder: LibraryEncoder, end_id: int) -> Frame:
    ids, offsets = flatten_lists(encoder.encode(batch["text"]))
    ids_with_eos = np.insert(ids.to_numpy(), offsets[1:], end_id)
    return Frame(
        batch["doc_id"], offsets + np.arange(len(offsets)), PackedIds.pack(ids_with_eos)
    )


def _write_shards(
    frames: Iterator[Frame], shards_uri: str, ids_per_shard: int
) -> Iterable[pa.RecordBatch]:
    fs, shards_dir = FileSystem.from_uri(shards_uri)
    partition = TaskContext.get().partitionId()
    for index, first_frame in enumerate(frames):
        name = f"{partition:06d}-{index:04d}-{uuid.uuid4().hex}.s8b"
        n_frames = n_docs = n_tokens = 0
        with fs.open_output_stream(f"{shards_dir}/{name}") as file:
            file.write(MAGIC)
            for frame in chain([first_frame], frames):
                frame.write(file)
                n_frames, n_docs, n_tokens = (
                    n_frames + 1,
                    n_docs + len(frame.doc_ids),
                    n_tokens + frame.ids.length,
                )
                if n_tokens >= ids_per_shard:
                    break
        entry = {
            "task": np.int32(partition),
            "number": np.int32(index),
            "file": name,
            "n_frames": np.int32(n_frames),
        }
        yield pa.RecordBatch.from_pylist(
            [entry | {"n_docs": n_docs, "n_tokens": n_tokens}]
        )


def _read_shard(shards_uri: str, shard: dict) -> Iterator[pa.RecordBatch]:
    fs, shards_dir = FileSystem.from_uri(shards_uri)
    start = shard["start"]
    with fs.open_input_stream(f"{shards_dir}/{shard['file']}") as file:
        if file.read(len(MAGIC)) != MAGIC:
            raise ValueError(f"{shard['file']} is not a shard of token ids.")
        for _ in range(shard["n_frames"]):
            frame = Frame.read(file)
            ids = build_binary_array(
                frame.ids.unpack().astype("<u4"), 4 * frame.offsets
            )
            token_spans = {
                "start": start + frame.offsets[:-1],
                "n_tokens": np.diff(frame.offsets),
            }
            yield pa.record_batch({"doc_id": frame.doc_ids, **token_spans, "ids": ids})
            start += frame.ids.length
