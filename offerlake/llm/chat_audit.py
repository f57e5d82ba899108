"""Parse formatted chat windows to verify that no turn was lost, altered or included in the loss twice."""

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offerlake.llm.chat_template import parse, unescape
from offerlake.llm.tasks import (
    parse_arrow_schema,
    to_record_batches,
    split_text_batches,
)
from offerlake.session import register_pickle_by_value

DIGESTS_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,"
    " formatted_chars bigint, n_windows bigint"
)


def compute_chat_digests(windows: DataFrame) -> DataFrame:
    """Compute one `DIGESTS_SCHEMA` row per conversation, using only the output of `format_chats`.

    `turns_sha256` hashes the role and text of each new turn, each followed by a newline. `loss_sha256` hashes the
    unescaped text in the loss spans. Single-window conversations are hashed before the shuffle. Every other
    conversation streams through a single task, since hashing is sequential.
    """
    register_pickle_by_value()
    windows = windows.withColumn(
        "digest", F.lit(None).cast(StructType.fromDDL(DIGESTS_SCHEMA))
    )
    window_schema = parse_arrow_schema(windows.schema.toDDL())
    schema = parse_arrow_schema(DIGESTS_SCHEMA)

    def hash_single_window_chats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            (
                row | {"digest": _compute_digest([row]), "text": ""}
                if row["is_whole"]
                else row
            )
            for row in _rows(batches)
        )
        return to_record_batches(rows, window_schema)

    def hash_remaining_chats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chats = groupby(_rows(batches), itemgetter("conv_id", "digest"))
        return to_record_batches(
            (digest or _compute_digest(rows) for (_, digest), rows in chats), schema
        )

    partitioned = windows.mapInArrow(
        hash_single_window_chats, windows.schema
    ).repartition("conv_id")
    return partitioned.sortWithinPartitions("conv_id", "first_turn").mapInArrow(
        hash_remaining_chats, DIGESTS_SCHEMA
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in split_text_batches(batches) for row in batch.to_pylist())


def _compute_digest(windows: Iterable[dict]) -> dict:
    turns_hash, loss_hash = sha256(), sha256()
    counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars", "n_windows"), 0)
    for window in windows:
        conv_id = window["conv_id"]
        formatted = window["text"]
        for role, text in parse(formatted)[window["n_repeated"] :]:
            turns_hash.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        for span in window["loss_spans"]:
            target = unescape(formatted[span["start"] : span["end"]])
            loss_hash.update(target.encode())
            counts["loss_chars"] += len(target)
        counts["formatted_chars"] += len(formatted)
        counts["n_windows"] += 1
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **counts,
    }
