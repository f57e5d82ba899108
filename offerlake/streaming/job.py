"""Base class and shared utilities for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from offerlake.operators.skew import NUM_SALTS
from offerlake.session import apply_defaults
from offerlake.sources.lake import Lake


class RunningJob(Protocol):
    """A handle to a running job: either a single streaming query or a `StreamChain`."""

    def awaitTermination(self) -> None:
        """Block until the job terminates, and raise its exception if it failed."""

    def stop(self) -> None:
        """Stop the job."""


class StreamChain:
    """Chained streaming queries, each feeding the next. If one terminates or fails, all are stopped."""

    def __init__(self, *queries: StreamingQuery):
        self.queries = queries

    def awaitTermination(self) -> None:
        try:
            while not any(query.awaitTermination(timeout=1) for query in self.queries):
                continue
        finally:
            self.stop()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


class StreamJob(ABC):
    """Base class for streaming jobs that maintain lake tables. Progress and state are checkpointed in the same lake."""

    name: str

    def __init__(self, lake: Lake):
        apply_defaults(lake.spark)
        self.lake = lake

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, which may be stateful."""
        return stream

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of `transform` output. The last batch may be replayed after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, stream: DataFrame, interval: str | None = None) -> RunningJob:
        """Resume from the checkpoint, triggering every `interval`. If unset, process all available input and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self.write_batch)
        )
        return (
            writer.option("checkpointLocation", self.lake.path(f"_streams/{self.name}"))
            .trigger(**trigger)
            .start()
        )


def deduplicate_stream(stream: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select `columns` and emit each distinct row once, in the first micro-batch containing it. Uses no watermark.

    Rows are first deduplicated with a salt based on the input partition, so a hot key does not overload one task.
    """
    salted = stream.select(
        *columns, (F.spark_partition_id() % NUM_SALTS).alias("_salt")
    )
    return salted.dropDuplicates().drop("_salt").dropDuplicates()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse within a micro-batch and unpersist on exit. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
