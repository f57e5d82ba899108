"""Helpers for broadcasting models to Python workers and processing text in size-limited batches."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from typing import Generic, TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from offerlake.llm.arrays import slice_by_size
from offerlake.session import apply_defaults, register_pickle_by_value

T = TypeVar("T")

# Bytes of text that a worker processes at once. Intermediate arrays are about 50x the input size for per-character
# operations, and a quarter of that for per-word operations. A document over the limit is still processed whole.
CHARACTER_SLICE_BYTES = 1024 * 1024
WORD_SLICE_BYTES = 4 * CHARACTER_SLICE_BYTES

MAX_BROADCAST_BYTES = 256 * 1024 * 1024


class BroadcastModel(Generic[T]):
    """A size-checked model, broadcast once per executor and deserialised once per Python worker.

    Anything cached by a worker's copy is therefore reused by its later tasks. Results never depend on this reuse.
    """

    def __init__(self, spark: SparkSession, model: T):
        apply_defaults(spark)
        register_pickle_by_value()
        pickled = cloudpickle.dumps(model)
        if len(pickled) > MAX_BROADCAST_BYTES:
            raise ValueError(
                f"A model of {len(pickled):,} bytes is too large to send to every executor."
            )
        self._broadcast = spark.sparkContext.broadcast({"packed": pickled})

    @property
    def value(self) -> T:
        """The process-local copy of the model, deserialised on first access."""
        cache = self._broadcast.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache.pop("packed"))
        return cache["value"]


def sanitize_text(column: str) -> Column:
    """Apply the text cleanup shared by all operators: replace nulls with "" and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, column: str
) -> Column:
    """Apply `func`, which returns one value per text, to slices of a text column. Other columns stay in the JVM."""
    register_pickle_by_value()

    def process_batch(texts: pa.Array) -> pa.Array:
        spans = slice_by_size(pc.binary_length(texts).to_numpy(), CHARACTER_SLICE_BYTES)
        values = pa.concat_arrays(
            [func(texts[span].cast(pa.string())) for span in spans]
        )
        # Arrow's allocator would otherwise retain its peak memory for as long as Spark reuses the worker.
        pa.default_memory_pool().release_unused()
        return values

    # Mark as nondeterministic, or the optimizer duplicates the call in every filter and Python UDF using its result.
    return F.arrow_udf(process_batch, return_type).asNondeterministic()(
        sanitize_text(column)
    )


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about `WORD_SLICE_BYTES` in its `text` column."""
    for batch in batches:
        yield from (
            batch[span]
            for span in slice_by_size(
                pc.binary_length(batch["text"]).to_numpy(), WORD_SLICE_BYTES
            )
        )


def to_record_batches(
    records: Iterator[dict], schema: pa.Schema, batch_size: int = 256
) -> Iterator[pa.RecordBatch]:
    """Group a task's output records into Arrow batches of at most `batch_size` rows."""
    while chunk := list(islice(records, batch_size)):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def parse_arrow_schema(ddl: str) -> pa.Schema:
    """Parse a Spark DDL string into an Arrow schema. Requires a SparkSession, so it cannot run on executors."""
    return to_arrow_schema(StructType.fromDDL(ddl))
