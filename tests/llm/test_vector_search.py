"""Tests for exact and approximate vector search against a brute-force reference."""

import math

import numpy as np
from pyspark.sql import functions as F

from offerlake.llm import top_k
from offerlake.llm.ann import ColumnBlocks, NeighbourIndex, IndexConfig, recall
from offerlake.llm.kd_search import KdTree, exact_top_k, quantize
from offerlake.llm.queries import approximate_neighbours, exact_neighbours
from offerlake.llm.top_k import TopKAccumulator, ShardedIndex, filter_finite_vectors
from offerlake.sources.tables import create_small_table
from tests.llm.support import run_statement
from tests.support import assert_same_rows, read_rows, collect_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_search(vectors: dict, query_ids, k: int) -> list[tuple]:
    results = []
    for query_id in sorted(query_ids):
        scores = {
            vec_id: np.cumsum(np.multiply(vectors[query_id], row))[-1].item()
            for vec_id, row in vectors.items()
        }
        top_ids = sorted(
            set(vectors) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return results


def make_vectors(spark, rows: np.ndarray):
    return filter_finite_vectors(
        create_small_table(spark, list(enumerate(rows.tolist())), VECTORS_SCHEMA)
    )


class CountingLeaders(TopKAccumulator):
    """Top-k accumulator that counts `offer` calls and the query-vector pairs that are scored exactly."""

    n_offers = n_pairs = 0

    def offer(self, query_indices, *args):
        self.n_offers, self.n_pairs = self.n_offers + 1, self.n_pairs + len(
            query_indices
        )
        super().offer(query_indices, *args)


def test_exact_job_matches_sql(spark, any_corpus):
    assert_same_rows(
        collect_rows(exact_neighbours(spark, any_corpus)),
        run_statement(any_corpus, "exact_neighbours"),
    )


def test_approximate_job_reaches_90_percent_recall_with_exact_scores(spark, any_corpus):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_rows(any_corpus, "embeddings")
        if any(row["embedding"] or [])
        and all(x is not None and math.isfinite(x) for x in row["embedding"])
    }
    ranked = brute_force_search(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], len(vectors)
    )
    ground_truth = {
        (query_id, vec_id): (rank, score) for query_id, rank, vec_id, score in ranked
    }
    actual = sorted(approximate_neighbours(spark, any_corpus).collect())
    assert [row[:2] for row in actual] == [row[:2] for row in ranked if row[1] <= 20]
    assert actual == sorted(
        actual, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    assert all(row.score == ground_truth[row.query_id, row.vec_id][1] for row in actual)
    assert sum(
        ground_truth[row.query_id, row.vec_id][0] <= 20 for row in actual
    ) >= 0.9 * len(actual)


def test_search_is_exact_with_multiple_shards_blocks_and_ties(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(top_k, "SHARDS_PER_STRIPE", 2)
    rows = np.random.default_rng(0).integers(-3, 4, (900, 3))
    rows[::3] = rows[0]
    vectors_df = quantize(make_vectors(spark, rows), 1)
    index = ShardedIndex.build(
        vectors_df.withColumn("group", F.lit(0)), 3, KdTree, shard_rows=300
    )
    result_df = index.search(
        vectors_df.where("vec_id < 30").withColumn("groups", F.array(F.lit(0))),
        7,
        block_queries=8,
    )
    assert sorted(result_df.collect()) == brute_force_search(
        dict(enumerate(rows)), range(30), 7
    )


def test_queries_search_only_requested_groups_in_shared_shards(spark, monkeypatch):
    monkeypatch.setattr(top_k, "SHARDS_PER_STRIPE", 2)
    rows = np.random.default_rng(4).integers(-9, 10, (400, 3))
    vectors_df = quantize(make_vectors(spark, rows), 1)
    index = ShardedIndex.build(
        vectors_df.selectExpr("*", "int(vec_id % 10) AS group"),
        3,
        KdTree,
        shard_rows=160,
    )
    assert (index.groups_per_shelf, index.shards.count()) == (4, 3)

    queries_df = vectors_df.where("vec_id < 4").selectExpr(
        "*", "array(9, int(vec_id), 7, 4) AS groups"
    )
    expected = []
    for query_id in range(4):
        candidates = {
            vec_id: row
            for vec_id, row in enumerate(rows)
            if vec_id % 10 in (9, query_id, 7, 4)
        }
        expected += brute_force_search(candidates, [query_id], 50)
    assert sorted(index.search(queries_df, 50).collect()) == expected


def test_kd_tree_prunes_most_leaves_in_low_dimensions_and_all_below_score_threshold():
    rows = np.random.default_rng(1).normal(size=(8_000, 2))
    tree = KdTree(np.arange(len(rows)), rows, leaf_rows=16)
    accumulator = CountingLeaders(np.array([0]), rows[:1], np.array([-np.inf]), 5)
    tree.scan(accumulator)
    assert accumulator.table()["vec_id"].to_pylist() == [
        row[2] for row in brute_force_search(dict(enumerate(rows)), [0], 5)
    ]
    assert accumulator.n_offers < 25
    accumulator = CountingLeaders(np.array([0]), rows[:1], np.array([99.0]), 5)
    tree.scan(accumulator)
    assert accumulator.n_offers == 0


def test_scan_prunes_most_rows_early_with_high_recall():
    rng = np.random.default_rng(2)
    rows = rng.normal(size=(3_000, 70)) * rng.uniform(500, 2_000, (3_000, 1))
    accumulator = CountingLeaders(np.arange(20), rows[:20], np.full(20, -np.inf), 10)
    ColumnBlocks(
        np.arange(len(rows)),
        rows,
        np.linalg.qr(rng.normal(size=(70, 70))).Q,
        deviations=3,
    ).scan(accumulator)
    actual = set(
        zip(*accumulator.table().select(["query_id", "vec_id"]).to_pydict().values())
    )
    assert (
        len(
            actual
            & {
                (row[0], row[2])
                for row in brute_force_search(dict(enumerate(rows)), range(20), 10)
            }
        )
        >= 196
    )
    assert accumulator.n_pairs < 0.06 * 20 * len(rows)


def test_clustered_vectors_with_skewed_inverted_list_need_few_probes(spark):
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(30, 24))[rng.integers(0, 30, 3_000)] + rng.normal(
        0, 0.2, (3_000, 24)
    )
    rows[::3] = rows[0]
    vectors_df = make_vectors(spark, rows)
    is_query = F.col("vec_id") % 20 == 0
    index = NeighbourIndex.build(
        vectors_df, 10, IndexConfig(sample_rows=1_500, list_rows=100, shard_rows=200)
    )
    assert index.n_probes <= len(index.centres) / 4
    assert index.lists.layout.agg(F.max("n_parts")).first()[0] >= 5
    assert (
        recall(
            index.search(vectors_df.where(is_query)),
            exact_top_k(vectors_df, is_query, 10),
        )
        >= 0.9
    )


def test_search_handles_small_input_with_malformed_and_extreme_vectors(spark):
    rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (1, [5.0, 5.0]),
        (2, [3.0]),
        (3, [0.0, 0.0]),
        (4, []),
        (None, [1.0, 1.0]),
    ]
    rows += [
        (5, [2.0**30 + 1, 0.0]),
        (6, [2.0**30 + 3, 0.0]),
        (7, [1e30, 0.0]),
        (8, [1.0, None]),
        (9, None),
    ]
    vectors_df = filter_finite_vectors(
        create_small_table(spark, rows, VECTORS_SCHEMA).selectExpr(
            "*", "'x' AS vector", "'y' AS group"
        )
    )
    exact_df = exact_top_k(quantize(vectors_df, 1), F.col("vec_id") == 5, 20)
    assert [row[2:] for row in sorted(exact_df.collect())] == [
        (7, 2**63 - 1),
        (6, (2**30 + 1) * (2**30 + 3)),
        (2, 3 * (2**30 + 1)),
        (1, 2**30 + 1),
        (3, 0),
        (4, 0),
    ]
    approximate_df = NeighbourIndex.build(vectors_df, 20).search(F.col("vec_id") <= 1)
    assert [row.vec_id for row in sorted(approximate_df.collect())] == [7, 6, 5, 2]
