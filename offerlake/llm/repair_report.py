"""Repair report with one row per conversation: its faults, its edits, and a digest of the result."""

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.llm.chat_repair import FAULTS
from offerlake.llm.tasks import (
    parse_arrow_schema,
    to_record_batches,
    split_text_batches,
)
from offerlake.session import register_pickle_by_value

_SUM_COLUMNS = (*FAULTS, "illegal", "cost")

REPORT_SCHEMA = f"conv_id bigint, gaps bigint, {' bigint, '.join(_SUM_COLUMNS)} bigint, audit string, repaired_sha256 string"


def report_repairs(repaired: DataFrame) -> DataFrame:
    """Aggregate the output of `repair_conversations` into one `REPORT_SCHEMA` row per conversation.

    `repaired_sha256` hashes the turns formatted as `role:text` and joined by line feeds. Single-segment conversations
    are hashed without a shuffle. Because hashing is sequential, each multi-segment conversation is streamed through a
    single task, one segment at a time.
    """
    register_pickle_by_value()
    schema = parse_arrow_schema(REPORT_SCHEMA)

    def aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = (
            segment
            for batch in split_text_batches(batches)
            for segment in batch.to_pylist()
        )
        return to_record_batches(
            (
                _build_report_row(*group)
                for group in groupby(segments, itemgetter("conv_id"))
            ),
            schema,
        )

    formatted_turns = F.transform(
        "turns", lambda turn: F.concat_ws(":", turn["role"], turn["text"])
    )
    columns = ["conv_id", "gaps", *_SUM_COLUMNS, "audit"]
    text = F.array_join(formatted_turns, "\n")
    unsplit_df = repaired.where("is_whole").select(
        *columns, F.sha2(text, 256).alias("repaired_sha256")
    )
    split_df = (
        repaired.where("NOT is_whole")
        .select(*columns, "segment", text.alias("text"))
        .repartition("conv_id")
    )
    return unsplit_df.union(
        split_df.sortWithinPartitions("conv_id", "segment").mapInArrow(
            aggregate, REPORT_SCHEMA
        )
    )


def _build_report_row(conv_id: int | None, segments: Iterable[dict]) -> dict:
    sums, gaps, audit, digest, separator = (
        dict.fromkeys(_SUM_COLUMNS, 0),
        0,
        [],
        sha256(),
        "",
    )
    for segment in segments:
        sums = {name: sums[name] + segment[name] for name in _SUM_COLUMNS}
        gaps += 2**63 if segment["gaps"] is None else segment["gaps"]
        audit.append(segment["audit"])
        if segment["text"]:
            digest.update((separator + segment["text"]).encode())
            separator = "\n"
    string_fields = {"audit": "".join(audit), "repaired_sha256": digest.hexdigest()}
    return (
        {"conv_id": conv_id, "gaps": gaps if gaps < 2**63 else None}
        | sums
        | string_fields
    )
