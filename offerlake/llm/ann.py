"""Approximate maximum inner product search using an inverted file (IVF) index and adaptive dimension sampling.

After a random rotation, the squared distance over the leading dimensions is an unbiased sample of the full distance
(Gao and Long, "High-Dimensional Approximate Nearest Neighbor Search", 2023). Each inverted list's rotated vectors are
scanned in column blocks. A row can beat a query's k-th score only within a known distance bound, so after each block a
hypothesis test prunes rows that are unlikely to meet it. The rest are scored exactly on the original vectors.

The centroids, and the number of lists to probe for a target recall, are fitted on a bounded sample. Every row is
indexed.
"""

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.llm.arrays import build_list_array
from offerlake.llm.tasks import BroadcastModel
from offerlake.llm.top_k import TopKAccumulator, ShardedIndex, matrix
from offerlake.workspace import materialize

BLOCK_DIMENSIONS = 16

_SAMPLE_ROWS_PER_LIST = 8
_FITTING_ROUNDS = 8
_CALIBRATION_QUERIES = 256
_ROW_BATCH_SIZE = 512

# While more than this fraction of pairs remains, a dense matrix product is faster than gathering individual pairs.
_DENSE_SCAN_THRESHOLD = 0.1

# Relative tolerance on the squared norms, to cover float32 rounding in the partial distances.
_ROUNDING_TOLERANCE = 1e-4


@dataclass(frozen=True)
class IndexConfig:
    """Index settings that control the trade-off between cost and recall.

    `probed_recall` is the target fraction of true neighbours in the probed lists. A row is pruned once its partial
    distance is `deviations` standard deviations too large. Fitting holds at most `sample_rows` vectors in memory.
    """

    probed_recall: float = 0.97
    deviations: float = 3.0
    sample_rows: int = 32_768
    list_rows: int = 1_024
    shard_rows: int = 4_096
    seed: int = 0


@dataclass(frozen=True)
class NeighbourIndex:
    """An IVF index of `vectors`, clustered into `lists` around `centres`. A top-`k` search probes `n_probes` lists."""

    vectors: DataFrame
    lists: ShardedIndex
    centres: np.ndarray
    k: int
    n_probes: int

    @classmethod
    def build(
        cls, vectors: DataFrame, k: int, config: IndexConfig = IndexConfig()
    ) -> "NeighbourIndex":
        """Index the output of `filter_finite_vectors`, skipping zero vectors. Shorter vectors are zero-padded."""
        vectors = materialize(_filter_nonzero_vectors(vectors))
        n_rows, dimensions = vectors.agg(
            F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))
        ).first()
        rng = np.random.default_rng(config.seed)
        sample = rng.permutation(_sample_vectors(vectors, n_rows, dimensions, config))
        n_lists = min(
            max(n_rows // config.list_rows, n_rows.bit_length()),
            len(sample) // _SAMPLE_ROWS_PER_LIST,
        )
        centroids = (
            _fit_centroids(sample, n_lists) if n_lists else np.zeros((1, dimensions))
        )

        rotation = np.linalg.qr(rng.normal(size=(dimensions, dimensions))).Q
        clustered = materialize(
            vectors.withColumn("group", _nearest_lists(vectors, centroids, 1)[0])
        )
        shard_factory = partial(
            ColumnBlocks, rotation=rotation, deviations=config.deviations
        )
        lists = ShardedIndex.build(
            clustered, dimensions, shard_factory, config.shard_rows
        )
        return cls(
            vectors,
            lists,
            centroids,
            k,
            _estimate_n_probes(sample, centroids, k, config.probed_recall),
        )

    def search(self, queries: DataFrame | Column) -> DataFrame:
        """Return `query_id`, `rank`, `vec_id` and exact `score` for up to `k` best matches found per query.

        `queries` is the output of `filter_finite_vectors`, or a predicate on the indexed vectors. Zero queries and
        matches with the query's own id are excluded. Ties go to the lower id. Returns no rows if either side is empty.
        """
        query_df = (
            self.vectors.where(queries)
            if isinstance(queries, Column)
            else _filter_nonzero_vectors(queries)
        )
        routed = query_df.withColumn(
            "groups", _nearest_lists(query_df, self.centres, self.n_probes)
        )
        return self.lists.search(routed, self.k)


def recall(approx: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of (`query_id`, `vec_id`) pairs in `exact` found in `approx`, or 1 if `exact` is empty."""
    pairs = exact.join(
        approx.select("query_id", "vec_id", F.lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return pairs.agg(F.expr("coalesce(avg(coalesce(hit, 0)), 1D)")).first()[0]


class _VectorBlocks(NamedTuple):
    """Rotated vectors split into blocks: `columns` has one matrix per block, `squares` the per-block squared norms."""

    columns: list[np.ndarray]
    squares: np.ndarray


class ColumnBlocks:
    """A shard of one inverted list, scanned as rotated vectors in blocks of `BLOCK_DIMENSIONS` columns.

    Every query batch reads the shard, so it stores only the original vectors, as float32 when that is lossless.
    Rotating them at scan time costs as much as scanning them for one query per dimension.
    """

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        rotation: np.ndarray,
        deviations: float,
    ):
        self._ids = ids
        self._vectors = _downcast_if_lossless(vectors)
        # Dividing by the largest component keeps squared values within float32 range.
        self._scale = np.abs(vectors).max()
        self._rotation = rotation
        self._cuts = range(BLOCK_DIMENSIONS, len(rotation), BLOCK_DIMENSIONS)
        # The fraction of a squared distance in the leading dimensions follows a beta distribution.
        mean = np.array([*self._cuts, len(rotation)]) / len(rotation)
        stddev = np.sqrt(2 * mean * (1 - mean) / (len(rotation) + 2))
        self._plausible_shares = np.minimum(mean + deviations * stddev, 1).tolist()

    def scan(self, top_k: TopKAccumulator) -> None:
        """Pass unpruned rows to `top_k`, in growing batches so that early matches tighten the pruning bounds."""
        indexed = self._in_blocks(self._vectors / self._scale)
        # Scaling a query does not change its ranking, and pruning works best when its norm matches the rows' norms.
        query_scales = _lengths(top_k.queries) / math.sqrt(
            indexed.squares.sum(axis=0).mean()
        )
        queries = self._in_blocks(top_k.queries / query_scales)
        query_sq_norms, row_sq_norms = (
            side.squares.sum(axis=0) * (1 + _ROUNDING_TOLERANCE)
            for side in (queries, indexed)
        )
        start, batch_size = 0, 64
        while start < len(self._ids):
            rows = slice(start, start + batch_size)
            min_scores = (top_k.floors / query_scales[:, 0] / self._scale).astype(
                np.float32
            )
            bounds = (query_sq_norms - 2 * min_scores)[:, None] + row_sq_norms[rows]
            query_idx, row_idx = self._survivors(queries, indexed, rows, bounds)
            top_k.offer(query_idx, start + row_idx, self._ids, self._vectors)
            start = start + batch_size
            batch_size = min(2 * batch_size, _ROW_BATCH_SIZE)

    def _in_blocks(self, vectors: np.ndarray) -> _VectorBlocks:
        rotated = (vectors @ self._rotation).astype(np.float32)
        blocks = [
            np.ascontiguousarray(block) for block in np.hsplit(rotated, self._cuts)
        ]
        return _VectorBlocks(
            blocks, np.array([np.square(block).sum(axis=1) for block in blocks])
        )

    def _survivors(
        self,
        queries: _VectorBlocks,
        indexed: _VectorBlocks,
        rows: slice,
        bounds: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Return the query and row indices of pairs in `rows` whose squared distance is plausibly within `bounds`."""
        block_iter = zip(*queries, *indexed, self._plausible_shares)
        distances = np.zeros_like(bounds)
        is_candidate = np.ones(bounds.shape, bool)
        for (
            query_block,
            query_sq_norms,
            block,
            row_sq_norms,
            max_fraction,
        ) in block_iter:
            distances += (
                query_sq_norms[:, None]
                + row_sq_norms[rows]
                - 2 * query_block @ block[rows].T
            )
            is_candidate &= distances <= max_fraction * bounds
            if (
                np.count_nonzero(is_candidate)
                < _DENSE_SCAN_THRESHOLD * is_candidate.size
            ):
                break
        query_idx, row_idx = np.nonzero(is_candidate)
        distances = distances[query_idx, row_idx]
        for query_block, _, block, _, max_fraction in block_iter:
            diffs = query_block[query_idx] - block[rows][row_idx]
            distances += np.einsum("ij,ij->i", diffs, diffs)
            is_candidate = distances <= max_fraction * bounds[query_idx, row_idx]
            query_idx = query_idx[is_candidate]
            row_idx = row_idx[is_candidate]
            distances = distances[is_candidate]
        return query_idx, row_idx


def _filter_nonzero_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.select("vec_id", "vector").where(
        F.exists("vector", lambda component: component != 0)
    )


def _downcast_if_lossless(vectors: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        downcast = vectors.astype(np.float32)
    return downcast if np.array_equal(downcast, vectors) else vectors


def _lengths(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row as a column vector, avoiding overflow and clamped to be positive."""
    return np.maximum(
        np.hypot.reduce(vectors, axis=1, keepdims=True, initial=0), np.finfo(float).tiny
    )


def _sample_vectors(
    vectors: DataFrame, n_rows: int, dimensions: int, config: IndexConfig
) -> np.ndarray:
    """Return a hash-based sample of at most `sample_rows` distinct vectors."""
    bucket = F.pmod(F.xxhash64("vec_id", F.lit(config.seed)), F.lit(max(n_rows, 1)))
    sample = (
        vectors.where(bucket < config.sample_rows)
        .orderBy(bucket, "vec_id")
        .limit(config.sample_rows)
    )
    return np.unique(matrix(sample.toArrow()["vector"], dimensions), axis=0)


def _fit_centroids(sample: np.ndarray, n_lists: int) -> np.ndarray:
    """Fit centroids with spherical k-means, initialized from the first rows."""
    unit_vectors = sample / _lengths(sample)
    centroids = unit_vectors[:n_lists]
    for _ in range(_FITTING_ROUNDS):
        sums = centroids.copy()
        np.add.at(
            sums, _nearest_centroids(unit_vectors, centroids, 1)[:, 0], unit_vectors
        )
        centroids = sums / _lengths(sums)
    return centroids


def _estimate_n_probes(
    sample: np.ndarray, centroids: np.ndarray, k: int, target_recall: float
) -> int:
    """Estimate how many lists to probe to reach `target_recall` on the sample and always cover more than `k` rows.

    Neighbours are further apart in a sample than in the full dataset, so the estimate is conservative.
    """
    if len(sample) <= k:
        return len(centroids)
    list_ids = _nearest_centroids(sample, centroids, 1)[:, 0]
    ranks = []
    for query_idx, query in enumerate(sample[:_CALIBRATION_QUERIES]):
        scores = sample @ query
        scores[query_idx] = -np.inf
        ranks.append(
            np.argsort(np.argsort(-centroids @ query))[
                list_ids[np.argpartition(-scores, k - 1)[:k]]
            ]
        )
    min_rows_probed = np.cumsum(
        np.sort(np.bincount(list_ids, minlength=len(centroids)))
    )
    return 1 + int(
        max(
            np.quantile(ranks, target_recall, method="higher"),
            np.searchsorted(min_rows_probed, k + 1),
        )
    )


def _nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, count: int
) -> np.ndarray:
    nearest = []
    for batch in np.split(
        vectors, range(_ROW_BATCH_SIZE, len(vectors), _ROW_BATCH_SIZE)
    ):
        scores = batch @ centroids.T
        nearest.append(
            scores.argmax(axis=1, keepdims=True)
            if count == 1
            else np.argsort(-scores, axis=1)[:, :count]
        )
    return np.concatenate(nearest, dtype=np.int32)


def _nearest_lists(df: DataFrame, centroids: np.ndarray, count: int) -> Column:
    centroids_bc = BroadcastModel(df.sparkSession, centroids)

    def find_nearest(vectors: pa.Array) -> pa.Array:
        list_ids = _nearest_centroids(
            matrix(vectors, centroids_bc.value.shape[1]), centroids_bc.value, count
        )
        return build_list_array(list_ids.ravel(), np.arange(len(list_ids) + 1) * count)

    return F.arrow_udf(find_nearest, "array<int>")("vector")
