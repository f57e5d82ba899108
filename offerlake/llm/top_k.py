"""Distributed top-k framework for both vector searches: query blocks scan the shards of an index in rounds.

Rows are indexed by group, and each query lists the groups it probes. Small groups share a bucket (`shelf`), which is
hash-partitioned into shards of bounded size. Adjacent buckets form a segment (`aisle`), whose shards are batched into
stripes. Each shard is written once, and each query once per segment it probes. A task receives only the block and
stripe to read, so scans shuffle no vectors, and it carries each query's k-th score from one shard to the next.

In the first round, a query scans one stripe of its first group's segment. Each later round covers many times as many
stripes and uses the current k-th scores as thresholds, so it returns only rows that can still enter the top k.
"""

import math
import pickle
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyarrow.parquet import ParquetFile
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.llm.arrays import flatten_lists, parent_indices, concat_ranges
from offerlake.operators.versions import earliest_per_key, top_per_key
from offerlake.session import get_parallelism, register_pickle_by_value
from offerlake.sources.files import Folder
from offerlake.sources.tables import create_small_table
from offerlake.workspace import materialize, new_scratch_path

# Per-bucket shard counts are broadcast, so the number of groups is capped. The number of shards is not.
MAX_GROUPS = 65_536

# A task scans one block of queries against one stripe of shards at a time.
QUERIES_PER_BLOCK = 8_192
SHARDS_PER_STRIPE = 16

_MAX_TASKS = 1 << 17
_PAIRS_PER_BATCH = 1 << 14


class TopKAccumulator:
    """Tracks the top `k` rows for each query by exact inner product, breaking ties by lowest id."""

    def __init__(
        self, query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, k: int
    ):
        self.queries = queries
        # Per-query score thresholds: a row that scores lower cannot enter the top k. They never decrease.
        self.floors = floors
        self._query_ids, self._k = query_ids, k
        self._ids = np.zeros((len(queries), k), np.int64)
        self._scores = np.zeros((len(queries), k), queries.dtype)
        self._filled = np.zeros((len(queries), k), bool)

    def offer(
        self,
        query_idx: np.ndarray,
        rows: np.ndarray,
        ids: np.ndarray,
        vectors: np.ndarray,
    ) -> None:
        """Score (query, row) pairs exactly and update the top k, skipping self-matches.

        `rows` holds indices into `ids` and `vectors`.
        """
        non_self = np.flatnonzero(self._query_ids[query_idx] != ids[rows])
        for start in range(0, len(non_self), _PAIRS_PER_BATCH):
            batch = non_self[start : start + _PAIRS_PER_BATCH]
            scores = _inner_products(
                self.queries[query_idx[batch]], vectors[rows[batch]]
            )
            self._merge(query_idx[batch], ids[rows[batch]], scores)

    def scan(self, section: "Section", query_idx: np.ndarray) -> None:
        """Scan a section for the selected queries, resuming from their current top k and score thresholds."""
        acc = TopKAccumulator(
            self._query_ids[query_idx],
            self.queries[query_idx],
            self.floors[query_idx],
            self._k,
        )
        acc._ids, acc._scores, acc._filled = (
            self._ids[query_idx],
            self._scores[query_idx],
            self._filled[query_idx],
        )
        section.scan(acc)
        self._ids[query_idx], self._scores[query_idx], self._filled[query_idx] = (
            acc._ids,
            acc._scores,
            acc._filled,
        )
        self.floors[query_idx] = acc.floors

    def table(self) -> pa.Table:
        """Return the current top-k results as a table of `query_id`, `vec_id` and `score`."""
        query_idx, _ = cells = np.nonzero(self._filled)
        columns = [self._query_ids[query_idx], self._ids[cells], self._scores[cells]]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    def _merge(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        kth_scores = self._scores[query_idx, -1]
        kth_ids = self._ids[query_idx, -1]
        qualifies = (
            ~self._filled[query_idx, -1]
            | (scores > kth_scores)
            | (scores == kth_scores) & (ids < kth_ids)
        )
        changed = np.unique(query_idx[qualifies])
        existing_idx, slots = np.nonzero(self._filled[changed])
        existing_idx = changed[existing_idx]
        query_idx = np.concatenate([query_idx[qualifies], existing_idx])
        ids = np.concatenate([ids[qualifies], self._ids[existing_idx, slots]])
        scores = np.concatenate([scores[qualifies], self._scores[existing_idx, slots]])

        order = np.lexsort((ids, -scores, query_idx))
        ranks = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        best = order[ranks < self._k]
        cells = query_idx[best], ranks[ranks < self._k]
        self._ids[cells], self._scores[cells], self._filled[cells] = (
            ids[best],
            scores[best],
            True,
        )
        full = changed[self._filled[changed, -1]]
        self.floors[full] = np.maximum(self.floors[full], self._scores[full, -1])


class Section(Protocol):
    """The rows of one group within a shard."""

    def scan(self, accumulator: TopKAccumulator) -> None:
        """Pass `accumulator` the candidate rows that may reach its queries' score thresholds."""


@dataclass(frozen=True)
class ShardedIndex:
    """A vector index whose `shards` are stored at `shards_uri`, partitioned by `shelf` and `part`.

    `layout` holds each bucket's shard count (`n_parts`), segment (`aisle`) and shard offset within that segment
    (`parts_before`). `n_stripes` maps each segment to its stripe count.
    """

    shards: DataFrame
    shards_uri: str
    layout: DataFrame
    n_stripes: dict[int, int]
    dimensions: int
    groups_per_shelf: int

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        dimensions: int,
        factory: Callable[[np.ndarray, np.ndarray], Section],
        shard_rows: int,
    ) -> "ShardedIndex":
        """Index each `vec_id` and `vector` by its zero-based `group`, in shards of about `shard_rows` rows."""
        register_pickle_by_value()
        sizes = dict(rows.groupBy("group").count().limit(MAX_GROUPS + 1).collect())
        if len(sizes) > MAX_GROUPS:
            raise ValueError(f"An index has at most {MAX_GROUPS:,} groups.")
        groups_per_bucket = max(
            1, round(shard_rows * len(sizes) / max(sum(sizes.values()), 1))
        )
        bucket_sizes = Counter()
        for group, size in sizes.items():
            bucket_sizes[group // groups_per_bucket] += size
        layout_rows, shard_counts = [], Counter()
        for bucket, size in sorted(bucket_sizes.items()):
            segment, n_parts = bucket // SHARDS_PER_STRIPE, max(
                1, round(size / shard_rows)
            )
            layout_rows.append((bucket, n_parts, segment, shard_counts[segment]))
            shard_counts[segment] += n_parts
        layout = create_small_table(
            rows.sparkSession,
            layout_rows,
            "shelf int, n_parts int, aisle int, parts_before int",
        )
        n_stripes = {
            segment: math.ceil(n_parts / SHARDS_PER_STRIPE)
            for segment, n_parts in shard_counts.items()
        }

        def build_shard(table: pa.Table) -> pa.Table:
            table = table.sort_by("vec_id")
            ids = table["vec_id"].to_numpy()
            groups = table["group"].to_numpy()
            vectors = matrix(table["vector"], dimensions)
            sections = {
                group: factory(ids[groups == group], vectors[groups == group])
                for group in np.unique(groups)
            }
            return table.select(["shelf", "part"])[:1].append_column(
                "shard", [[cloudpickle.dumps(sections)]]
            )

        bucketed = rows.select(
            "vec_id",
            "vector",
            "group",
            _bucket_index(F.col("group"), groups_per_bucket).alias("shelf"),
        )
        part_expr = "int(pmod(xxhash64(vec_id), n_parts)) AS part"
        partitioned = bucketed.join(F.broadcast(layout), "shelf").selectExpr(
            *bucketed.columns, part_expr
        )
        shards = partitioned.groupBy("shelf", "part").applyInArrow(
            build_shard, "shelf int, part int, shard binary"
        )
        return cls(
            *_write_partitioned(shards, "shelf", "part"),
            layout,
            n_stripes,
            dimensions,
            groups_per_bucket,
        )

    def search(
        self, queries: DataFrame, k: int, block_queries: int = QUERIES_PER_BLOCK
    ) -> DataFrame:
        """Return `query_id`, `rank`, `vec_id` and `score` for the top `k` rows in each query's `groups`."""
        queries = materialize(
            queries.selectExpr("vec_id AS query_id", "vector", "groups")
        )
        select_top_k = partial(
            top_per_key,
            keys=["query_id"],
            order=[F.desc("score"), "vec_id"],
            limit=k,
            rank="rank",
        )
        initial_probes = self._probes(queries.withColumn("floor", F.lit(None))).where(
            "is_home"
        )
        results = select_top_k(
            self._scan(
                initial_probes.withColumn("first_stripe", F.lit(0)),
                range(1),
                k,
                block_queries,
            )
        )

        stripes = range(SHARDS_PER_STRIPE)
        while sum(self.n_stripes.values()) > 1 and stripes.start < max(
            self.n_stripes.values()
        ):
            results = materialize(results.drop("rank"))
            floors = results.groupBy("query_id").agg(
                F.when(F.count("*") == k, F.min("score")).alias("floor")
            )
            probes = self._probes(queries.join(floors, "query_id", "left")).selectExpr(
                "*", "int(is_home) first_stripe"
            )
            results = select_top_k(
                results.unionByName(self._scan(probes, stripes, k, block_queries))
            )
            stripes = range(stripes.stop, stripes.stop * SHARDS_PER_STRIPE)
        return results.select("query_id", "rank", "vec_id", "score")

    def _probes(self, queries: DataFrame) -> DataFrame:
        """Return one row per query and probed segment, with `groups` covering at least those it probes there."""
        groups_per_segment = self.groups_per_shelf * SHARDS_PER_STRIPE
        position = F.col("place")
        get_segment = partial(_bucket_index, length=groups_per_segment)
        ordered = queries.withColumns(
            {"home": get_segment(F.get("groups", 0)), "groups": F.sort_array("groups")}
        )
        exploded = ordered.select("*", F.posexplode("groups").alias("place", "group"))
        segment = get_segment(F.col("group"))
        segment_starts = exploded.where(
            (position == 0) | (get_segment(F.get("groups", position - 1)) < segment)
        )
        groups = F.slice("groups", position + 1, groups_per_segment)
        return segment_starts.withColumns(
            {"aisle": segment, "groups": groups, "is_home": segment == F.col("home")}
        )

    def _scan(
        self, probes: DataFrame, stripes: range, k: int, block_queries: int
    ) -> DataFrame:
        """Return each probe's top-k candidates from each of its segment's `stripes`, starting at `first_stripe`."""
        spark = probes.sparkSession
        dimensions = self.dimensions
        shards_uri = self.shards_uri
        n_stripes = {
            segment: len(range(stripes.start, min(stripes.stop, end)))
            for segment, end in self.n_stripes.items()
        }
        min_blocks = math.ceil(get_parallelism(spark) / max(sum(n_stripes.values()), 1))
        # This collects one row per segment, so it is also bounded by `MAX_GROUPS`.
        probe_counts = (
            (segment, count)
            for segment, count in probes.groupBy("aisle").count().collect()
            if n_stripes.get(segment)
        )
        n_blocks = [
            (segment, max(math.ceil(count / block_queries), min_blocks))
            for segment, count in probe_counts
        ]
        blocks = F.broadcast(
            create_small_table(spark, n_blocks, "aisle int, n_blocks int")
        )
        columns = (
            "aisle",
            "query_id",
            "vector",
            "groups",
            "first_stripe",
            "double(floor) AS floor",
        )
        partitioned = probes.join(blocks, "aisle").selectExpr(
            *columns, "pmod(hash(query_id), n_blocks) AS block"
        )
        _, blocks_uri = _write_partitioned(
            partitioned.repartition("aisle", "block"), "aisle", "block"
        )

        def scan_tile(
            aisle: int, block: int, stripe: int, shards: list[str]
        ) -> Iterator[pa.RecordBatch]:
            for table in _read(f"{blocks_uri}/aisle={aisle}/block={block}"):
                queries = table.filter(
                    table["first_stripe"].to_numpy() <= stripe
                ).sort_by("query_id")
                floors = queries["floor"].fill_null(-math.inf).to_numpy().copy()
                accumulator = TopKAccumulator(
                    queries["query_id"].to_numpy(),
                    matrix(queries["vector"], dimensions),
                    floors,
                    k,
                )
                groups, offsets = flatten_lists(queries["groups"].combine_chunks())
                groups = groups.to_numpy()
                query_idx = parent_indices(offsets)
                for shard in (
                    shard
                    for name in sorted(shards)
                    for shard in _read(f"{shards_uri}/{name}")
                ):
                    for group, section in pickle.loads(
                        shard["shard"][0].as_buffer()
                    ).items():
                        if group in groups:
                            accumulator.scan(section, query_idx[groups == group])
                yield from accumulator.table().to_batches()

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                result
                for batch in batches
                for tile in batch.to_pylist()
                for result in scan_tile(**tile)
            )

        tiles = self._stripes(stripes).join(blocks, "aisle")
        tiles = tiles.selectExpr(
            "aisle", "explode(sequence(0, n_blocks - 1)) AS block", "stripe", "shards"
        )
        n_tasks = min(
            max(sum(count * n_stripes[segment] for segment, count in n_blocks), 1),
            _MAX_TASKS,
        )
        score_type = probes.schema["vector"].dataType.elementType.simpleString()
        return tiles.repartition(n_tasks).mapInArrow(
            scan_partition, f"query_id bigint, vec_id bigint, score {score_type}"
        )

    def _stripes(self, stripes: range) -> DataFrame:
        """Return one row per segment (`aisle`) and requested stripe, with its shard directories in `shards`."""
        parts = self.layout.selectExpr("*", "explode(sequence(0, n_parts - 1)) AS part")
        striped = parts.withColumn(
            "stripe",
            _bucket_index(F.col("parts_before") + F.col("part"), SHARDS_PER_STRIPE),
        )
        selected = striped.where(
            F.col("stripe").between(stripes[0], stripes[-1])
        ).groupBy("aisle", "stripe")
        return selected.agg(
            F.collect_list(F.format_string("shelf=%d/part=%d", "shelf", "part")).alias(
                "shards"
            )
        )


def filter_finite_vectors(rows: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """Return `vec_id` and `vector`, cast to doubles, for rows with a non-null id and only finite components.

    Rows are deduplicated by id, keeping the vector that sorts first. Other columns are ignored.
    """
    vectors = rows.select(
        F.col("vec_id").cast("bigint"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda component: F.abs(component) < math.inf)
    valid = vectors.where(F.col("vec_id").isNotNull() & is_finite)
    # Counting ids is far cheaper than shuffling the vectors, so deduplicate only if an id repeats.
    ids_are_unique = (
        vectors.groupBy("vec_id")
        .count()
        .where("vec_id IS NOT NULL AND count > 1")
        .isEmpty()
    )
    return valid if ids_are_unique else earliest_per_key(valid, ["vec_id"], ["vector"])


def matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Stack vectors as the rows of a matrix, zero-padding or truncating each to `dimensions`."""
    values, offsets = flatten_lists(
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    values = values.to_numpy()
    lengths = np.minimum(np.diff(offsets), dimensions)
    rows = np.zeros((len(vectors), dimensions), values.dtype)
    rows[np.arange(dimensions) < lengths[:, None]] = values[
        concat_ranges(offsets[:-1], lengths)
    ]
    return rows


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    # Sum from left to right so that equal vectors get identical scores in any batch or shard.
    scores = np.cumsum(left * right, axis=1)[:, -1]
    if scores.dtype != np.int64:
        return scores
    approx = np.einsum("ij,ij->i", left, right, dtype=float)
    return np.where(
        np.abs(approx) < 2.0**63,
        scores,
        np.sign(approx).astype(np.int64) * np.iinfo(np.int64).max,
    )


def _bucket_index(number: Column, length: int) -> Column:
    return F.floor(number / length).cast("int")


def _write_partitioned(rows: DataFrame, *partition_cols: str) -> tuple[DataFrame, str]:
    """Write rows to shared scratch storage as partitioned Parquet, and return the reloaded DataFrame and its URI."""
    spark = rows.sparkSession
    path = new_scratch_path(rows.sparkSession, "vectors")
    rows.write.parquet(path, partitionBy=list(partition_cols))
    return spark.read.schema(rows.schema).parquet(path), Folder(spark, path).uri


def _read(uri: str) -> Iterator[pa.Table]:
    """Read the Parquet files of one partition written by `_write_partitioned`, from within a task."""
    filesystem, folder = FileSystem.from_uri(uri)
    for file in filesystem.get_file_info(FileSelector(folder, allow_not_found=True)):
        if file.extension == "parquet":
            with ParquetFile(file.path, filesystem=filesystem) as reader:
                yield reader.read(use_threads=False)
