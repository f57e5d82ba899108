"""Distributed search over cells, each pairing a block of queries (`visitors`) with a shard of candidate rows.

Both sides are partitioned into cells of bounded size. Each cell is searched in a single task that emits only the best
matches, so candidate query-row pairs are never shuffled.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offerlake.operators.skew import lookup_join
from offerlake.session import get_parallelism, register_pickle_by_value
from offerlake.workspace import materialize

CELL_KEY = ["shard", "block"]

# Cells are hash-partitioned. Extra partitions reduce collisions, so most cells get their own task.
_PARTITIONS_PER_CELL = 4

_BITMAP_CACHE_SIZE = 2_048

# Number of rows to extract from a bitmap one at a time before falling back to unpacking all its bits.
_SPARSE_ROW_THRESHOLD = 16


class CellTables(NamedTuple):
    """Query and candidate DataFrames keyed by `CELL_KEY`, with an approximate cell count."""

    visitors: DataFrame
    rows: DataFrame
    n_cells: int

    def search(
        self,
        search_fn: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str | StructType,
    ) -> DataFrame:
        """Apply `search_fn` to each cell's queries and rows. Either side may be empty."""
        # Both sides may share lineage, so re-alias one side's columns to avoid ambiguous references.
        sides = self.visitors, self.rows.toDF(*self.rows.columns)
        n_partitions = _PARTITIONS_PER_CELL * max(self.n_cells, 1)
        queries, rows = (
            side.repartition(n_partitions, *CELL_KEY).groupBy(CELL_KEY)
            for side in sides
        )
        register_pickle_by_value()
        return queries.cogroup(rows).applyInArrow(search_fn, schema)


def assign_shards(
    rows: DataFrame, key: str, load: Column, distribute_by: str
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a `shard` column, and each key's `shards`. `load` is a row's fraction of shard capacity.

    Small keys share a shard, while large keys are split across several by hashing `distribute_by`.
    """
    key_loads = materialize(rows.groupBy(key).agg(F.sum(load).alias("n_parts")))
    n_shards = max(
        math.ceil(key_loads.agg(F.sum("n_parts")).first()[0] or 0),
        get_parallelism(rows.sparkSession),
    )
    shard = F.expr(
        f"pmod(hash({key}) + pmod(xxhash64({distribute_by}), ceil(n_parts)), {n_shards})"
    )
    shards = f"transform(sequence(0L, ceil(n_parts) - 1), part -> pmod(hash({key}) + part, {n_shards})) AS shards"
    return lookup_join(rows, key_loads, [key]).withColumn("shard", shard).drop(
        "n_parts"
    ), key_loads.selectExpr(key, shards)


def assign_cells(queries: DataFrame, rows: DataFrame, distribute_by: str) -> CellTables:
    """Split each `shard`'s queries into blocks and replicate its rows to every block.

    A query's `load` is its fraction of block capacity.
    """
    shard_loads = materialize(queries.groupBy("shard").agg(F.sum("load").alias("load")))
    total_load, n_shards = shard_loads.agg(
        F.coalesce(F.sum("load"), F.lit(1.0)), F.count("*")
    ).first()
    # Use smaller blocks for small inputs so that every core gets one.
    block_capacity = min(1.0, 1.01 * total_load / get_parallelism(queries.sparkSession))
    block_counts = shard_loads.select(
        "shard", F.ceil(F.col("load") / block_capacity).alias("n_blocks")
    )
    cell_queries = lookup_join(queries, block_counts, ["shard"]).withColumn(
        "block", F.pmod(F.xxhash64(distribute_by), "n_blocks")
    )
    replicated_rows = lookup_join(rows, block_counts, ["shard"]).withColumn(
        "block", F.expr("explode(sequence(0L, n_blocks - 1))")
    )
    return CellTables(
        cell_queries.drop("load", "n_blocks"),
        replicated_rows.drop("n_blocks"),
        n_shards + int(total_load / block_capacity),
    )


def cogroup_by_key(
    queries: pa.Table, rows: pa.Table, key: str
) -> Iterator[tuple[pa.Table, pa.Table, int]]:
    """Yield (queries, rows, row offset) for each key present on both sides. `rows` must be sorted by `key`."""
    queries = queries.sort_by(key)
    row_spans = _spans(rows[key])
    for value, query_span in _spans(queries[key]).items():
        if value in row_spans:
            yield queries.slice(*query_span), rows.slice(*row_spans[value]), row_spans[
                value
            ][0]


class BitmapIndex(dict):
    """Maps each item to an integer bitmap of the rows containing it. Bitmaps are built lazily into a bounded cache."""

    def __init__(
        self, items: pa.Array | pa.ChunkedArray, rows: np.ndarray, n_rows: int
    ):
        super().__init__()
        order = pc.sort_indices(items)
        self._spans = _spans(items.take(order))
        self._rows = rows[order.to_numpy()]
        self._width = 8 * math.ceil(n_rows / 8)
        self.every_row = (2**n_rows - 1) << (self._width - n_rows)

    def __missing__(self, item: object) -> int:
        if item not in self._spans:
            return 0
        if len(self) == _BITMAP_CACHE_SIZE:
            self.clear()
        start, length = self._spans[item]
        mask = np.zeros(self._width, bool)
        mask[self._rows[start : start + length]] = True
        return self.setdefault(item, int.from_bytes(np.packbits(mask).tobytes()))

    def rows(self, bitmap: int, limit: int | None = None) -> list[int]:
        """Return the row indices set in `bitmap` in ascending order, or only the first `limit` if given."""
        rows = []
        while bitmap and len(rows) != limit:
            if len(rows) == _SPARSE_ROW_THRESHOLD:
                mask = np.unpackbits(
                    np.frombuffer(bitmap.to_bytes(self._width // 8), np.uint8)
                )
                return (rows + np.flatnonzero(mask.view(bool)).tolist())[:limit]
            rows.append(self._width - bitmap.bit_length())
            bitmap ^= 1 << (bitmap.bit_length() - 1)
        return rows


def _spans(sorted_values: pa.Array | pa.ChunkedArray) -> dict[object, tuple[int, int]]:
    """Map each value in a sorted column to the (offset, length) of its run."""
    values, counts = pc.value_counts(sorted_values).flatten()
    lengths = counts.to_numpy()
    return dict(
        zip(
            values.to_pylist(),
            zip((np.cumsum(lengths) - lengths).tolist(), lengths.tolist()),
        )
    )
