"""Connected components.

Each task first merges its own edges locally. Components that span tasks are then merged by alternating large-star and
small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). In practice the number of
iterations is logarithmic even for long chains, and the number of edges never grows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.operators.skew import lookup_join
from offerlake.session import register_pickle_by_value
from offerlake.workspace import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each `node` in the two-column edge list `edges_df` to its `component`, identified by its minimum node ID.

    The minimum node itself has no output row. Converges fastest when a component's edges are colocated.
    """
    register_pickle_by_value()
    # A retried task may merge its edges differently, so materialize its output before the shuffle.
    edges = _materialize_edges(
        materialize(edges_df.mapInArrow(_merge_locally, "node bigint, root bigint"))
    )
    while not _only_stars(edges):
        edges = _small_star(_large_star(edges))
    return edges.toDF("node", "component")


def _merge_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each Arrow batch's edges with one edge from every node to the minimum node reachable in that batch."""
    for batch in batches:
        nodes, endpoints = np.unique(
            [column.to_numpy() for column in batch.columns], return_inverse=True
        )
        roots = merge_roots(np.arange(len(nodes)), endpoints.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "root": nodes[roots]})


def merge_roots(roots: np.ndarray, endpoints: np.ndarray) -> np.ndarray:
    """Update `roots`, the minimum reachable node per node index, with the edges in the 2 x N array `endpoints`."""
    endpoints = roots[endpoints]
    while (is_unmerged := endpoints[0] != endpoints[1]).any():
        endpoints = endpoints[:, is_unmerged]
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    return roots


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood, including itself."""
    joined_df = lookup_join(
        edges, _lowest_neighbours(edges).toDF("low", "lowest"), ["low"], "left"
    )
    return _materialize_edges(joined_df.select("high", F.coalesce("lowest", "low")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    joined_df = lookup_join(
        edges, _lowest_neighbours(edges).toDF("high", "lowest"), ["high"]
    )
    return _materialize_edges(
        joined_df.selectExpr("if(low = lowest, high, low)", "lowest")
    )


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").min("low")


def _only_stars(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has exactly one edge."""
    endpoints_df = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, is_high)"
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        F.expr("bool_or(is_high) AND count(*) > 1").alias("unsettled")
    )
    return not nodes_df.agg(F.bool_or("unsettled")).first()[0]


def _materialize_edges(pairs_df: DataFrame) -> DataFrame:
    edges = (
        pairs_df.toDF("a", "b")
        .where("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    return materialize(edges.distinct())
