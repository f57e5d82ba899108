"""Exact maximum inner product search, using one KD-tree per shard.

A tree splits its rows at the median of their widest dimension, and each node stores the tight bounding box of its rows.
The box's highest-scoring corner is an upper bound on their scores. All queries in a block traverse the tree together,
best bound first. A query prunes branches whose bound is below its current k-th score, from this or an earlier shard.

Pruning works well when the vectors have low intrinsic dimensionality. Otherwise most leaves are visited, and the search
costs about as much as a blocked matrix product.
"""

import heapq

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.llm.top_k import TopKAccumulator, ShardedIndex
from offerlake.workspace import materialize

SHARD_ROWS = 8_192
LEAF_ROWS = 128

# Tolerance relative to the maximum score magnitude. It is well above the floating-point rounding error in the bounds.
_ROUNDING_TOLERANCE = 1e-10


def quantize(vectors: DataFrame, scale: float) -> DataFrame:
    """Map each component x of `filter_finite_vectors` output to floor(scale * x), clamped to the int64 range."""
    return vectors.withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * scale))
    )


def exact_top_k(
    vectors: DataFrame,
    queries: DataFrame | Column,
    k: int,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for up to `k` highest inner products per query.

    `vectors` must come from `filter_finite_vectors`, optionally followed by `quantize`. Integer vectors get integer
    scores, clamped to the int64 range. `queries` is a DataFrame of the same form, or a filter condition on `vectors`.
    A query never matches its own ID. Ties go to the lower ID, zero vectors are included, and shorter vectors are
    zero-padded. Returns no rows if either input is empty.
    """
    vectors = materialize(vectors.select("vec_id", "vector", F.lit(0).alias("group")))
    dimensions = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    index = ShardedIndex.build(vectors, dimensions, KdTree, shard_rows)
    query_vectors = vectors.where(queries) if isinstance(queries, Column) else queries
    return index.search(query_vectors.withColumn("groups", F.array(F.lit(0))), k)


class KdTree:
    """A balanced KD-tree. Node `n` has children `2n + 1` and `2n + 2`, and covers a range of the reordered rows."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS
    ):
        order = np.arange(len(ids))
        self._n_inner = 2 ** ((len(ids) - 1) // leaf_rows).bit_length() - 1
        self._runs, boxes = [(0, len(ids))], []
        for node, (start, end) in enumerate(self._runs):
            rows = vectors[order[start:end]]
            low, high = rows.min(axis=0), rows.max(axis=0)
            boxes.append(np.concatenate([high, low]))
            if node < self._n_inner:
                half = len(rows) // 2
                order[start:end] = order[start:end][
                    np.argpartition(rows[:, np.argmax(high - low)], half)
                ]
                self._runs += [(start, start + half), (start + half, end)]
        self._ids = ids[order]
        self._vectors = vectors[order]
        self._boxes = np.array(boxes, float)

    def scan(self, top_k: TopKAccumulator) -> None:
        """Pass every row that meets a query's score threshold to the `top_k` accumulator."""
        queries = top_k.queries.astype(float)
        # The upper bound uses the box's maximum where the query is positive, and its minimum elsewhere.
        bound_weights = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
        tolerance = (
            _ROUNDING_TOLERANCE
            * np.abs(queries).sum(axis=1)
            * np.abs(self._boxes[0]).max()
        )
        heap = [(0.0, 0, np.arange(len(queries)), bound_weights @ self._boxes[0])]
        while heap:
            _, node, query_indices, bounds = heapq.heappop(heap)
            query_indices = query_indices[
                bounds + tolerance[query_indices] >= top_k.floors[query_indices]
            ]
            if not len(query_indices):
                continue
            if node < self._n_inner:
                children = [2 * node + 1, 2 * node + 2]
                for child, child_bounds in zip(
                    children, self._boxes[children] @ bound_weights[query_indices].T
                ):
                    heapq.heappush(
                        heap, (-child_bounds.max(), child, query_indices, child_bounds)
                    )
            else:
                start, end = self._runs[node]
                scores = queries[query_indices] @ self._vectors[start:end].T.astype(
                    float
                )
                hits, rows = np.nonzero(
                    scores >= (top_k.floors - tolerance)[query_indices, None]
                )
                top_k.offer(query_indices[hits], start + rows, self._ids, self._vectors)
