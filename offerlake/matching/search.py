"""Rank offers against each seeker's free-text query (the `wish` column) using BM25."""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.functions.text import words
from offerlake.operators.cells import assign_cells
from offerlake.operators.documents import with_computed
from offerlake.operators.skew import lookup_join, semi_join
from offerlake.operators.versions import top_per_key
from offerlake.session import get_parallelism
from offerlake.workspace import materialize_in_bounded_tasks, materialize

# Standard BM25 parameters: term frequency saturation (K1) and document length normalization (B).
K1 = 1.2
B = 0.75

# Approximate number of words per offer shard and per query block. Neither affects the results.
WORDS_PER_SHARD = 3_000_000
WORDS_PER_BLOCK = 2_000_000

# Approximate number of trie lookups that a task performs per batch.
_LOOKUPS_AT_ONCE = 500_000

# Approximate memory footprint of an offer during indexing, measured in narrow rows.
_ROWS_PER_OFFER = 8


def search_offers_ranked(
    seekers: DataFrame, offers: DataFrame, top: int = 10
) -> DataFrame:
    """Return each seeker's `top` offers among those whose title and description together contain every query term.

    To avoid joining offers to queries, the distinct queries are stored in a trie, rarest term first. Each offer
    traverses the trie using its own terms, accumulating its score one node at a time, and each query keeps its `top`
    offers. The work per offer is therefore bounded by its own terms, regardless of how many queries share one of them.
    The traversal runs inside the tasks, each of which handles one shard of offers and one block of queries.
    """
    query_terms = F.sort_array(F.array_distinct(words(F.col("wish")))).alias("wish")
    seeker_queries = materialize(seekers.select("seeker_id", query_terms)).where(
        "size(wish) > 0"
    )
    # The empty string is a sentinel term added to every offer, so offers without any query term stay in the index.
    vocabulary = materialize(
        seeker_queries.select(
            F.explode(F.array_append("wish", "")).alias("word")
        ).distinct()
    )
    index = materialize_in_bounded_tasks(
        _ROWS_PER_OFFER * offers.count(), _build_index, offers, vocabulary
    )
    n_offers, mean_length, n_words = index.agg(
        F.count("*"), F.avg("length"), F.sum(F.size("words"))
    ).first()
    queries = materialize(_build_queries(seeker_queries, index, n_offers))

    n_shards = max(
        math.ceil((n_words or 0) / WORDS_PER_SHARD),
        get_parallelism(offers.sparkSession),
    )
    length_norm = K1 * (
        1 - B + B * F.try_divide("length", F.lit(mean_length).cast("double"))
    )
    shard = F.pmod(F.xxhash64("offer_id"), F.lit(n_shards))
    sharded_offers = index.select(
        "offer_id", "words", length_norm.alias("damping"), shard.alias("shard")
    )
    routing_cols = (
        f"size(terms) / {WORDS_PER_BLOCK} AS load",
        f"explode(sequence(0L, {n_shards - 1}L)) AS shard",
    )
    replicated_queries = queries.selectExpr(
        "search_id", "terms.word AS words", "terms.idf AS idfs", *routing_cols
    )
    scored = assign_cells(replicated_queries, sharded_offers, "search_id").search(
        lambda block, docs: _search_shard(block, docs, top),
        "search_id bigint, offer_id bigint, score double",
    )
    ranked = top_per_key(
        scored, ["search_id"], [F.rint(F.col("score") * 1e6).desc(), "offer_id"], top
    )

    results = materialize(ranked.join(queries.select("search_id", "wish"), "search_id"))
    return lookup_join(seeker_queries, results, ["wish"]).select(
        "seeker_id", "rank_no", "offer_id", "score"
    )


def _build_index(offers: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return one row per offer with its token count (`length`) and its in-vocabulary `words`, including duplicates."""
    docs = with_computed(
        offers, "words", words(F.concat_ws(" ", "title", "description"))
    )
    tokens = docs.selectExpr("offer_id", "size(words) AS length", "words").selectExpr(
        "offer_id", "length", "explode(array_append(words, '')) AS word"
    )
    matched_tokens = semi_join(tokens, vocabulary, ["word"])
    return matched_tokens.groupBy("offer_id", "length").agg(
        F.collect_list("word").alias("words")
    )


def _build_queries(
    seeker_queries: DataFrame, index: DataFrame, n_offers: int
) -> DataFrame:
    """Return one row per distinct query whose terms are all indexed, with its `terms` and their IDFs, rarest first."""
    doc_freqs = (
        index.select(F.explode(F.array_distinct("words")).alias("word"))
        .groupBy("word")
        .count()
    )
    idf = F.log(1 + (n_offers - F.col("count") + 0.5) / (F.col("count") + 0.5))
    distinct_queries = seeker_queries.groupBy("wish").agg(
        F.min("seeker_id").alias("search_id")
    )
    terms = (
        distinct_queries.withColumn("word", F.explode("wish"))
        .join(doc_freqs, "word")
        .groupBy("search_id", "wish")
    )
    queries = terms.agg(
        F.sort_array(
            F.collect_list(F.struct(idf.alias("idf"), "word")), asc=False
        ).alias("terms")
    )
    return queries.where("size(terms) = size(wish)")


def _search_shard(queries: pa.Table, offers: pa.Table, top: int) -> pa.Table:
    """Return each query's `top` offers within one shard."""
    offers = offers.sort_by("offer_id")
    thresholds = np.zeros(len(queries))
    batches = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    n_new = 0
    for matches in (
        _QueryTrie(queries).walk(offers) if len(queries) and len(offers) else ()
    ):
        meets_threshold = np.rint(matches[2] * 1e6) >= thresholds[matches[0]]
        batches.append(tuple(column[meets_threshold] for column in matches))
        n_new += np.count_nonzero(meets_threshold)
        if n_new > len(batches[0][0]):
            batches = [_select_top_matches(batches, thresholds, top)]
            n_new = 0
    query_idx, offer_idx, scores = _select_top_matches(batches, thresholds, top)
    ids = {
        "search_id": queries["search_id"].take(query_idx),
        "offer_id": offers["offer_id"].take(offer_idx),
    }
    return pa.table(
        {name: column.cast("int64") for name, column in ids.items()} | {"score": scores}
    )


def _select_top_matches(
    batches: list[tuple[np.ndarray, ...]], thresholds: np.ndarray, top: int
) -> tuple[np.ndarray, ...]:
    """Return each query's `top` matches, raising `thresholds` in place to the rounded score at rank `top`."""
    query_idx, offer_idx, scores = map(np.concatenate, zip(*batches))
    rounded = np.rint(scores * 1e6)
    order = np.lexsort((offer_idx, -rounded, query_idx))
    ranks = np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
    cutoff_idx = order[ranks == top - 1]
    top_idx = order[ranks < top]
    thresholds[query_idx[cutoff_idx]] = rounded[cutoff_idx]
    return query_idx[top_idx], offer_idx[top_idx], scores[top_idx]


class _QueryTrie:
    """Prefix tree of queries. Term IDs are assigned rarest first, so they increase along every path."""

    def __init__(self, queries: pa.Table):
        terms = pa.table(
            {
                "word": pc.list_flatten(queries["words"]),
                "idf": pc.list_flatten(queries["idfs"]),
            }
        )
        vocab = (
            terms.group_by(["word", "idf"])
            .aggregate([])
            .sort_by([("idf", "descending"), ("word", "descending")])
        )
        self._words = vocab["word"].combine_chunks()
        self._idfs = vocab["idf"].to_numpy()
        term_ids = pc.index_in(terms["word"], self._words).to_numpy()
        lengths = pc.list_value_length(queries["words"]).to_numpy()
        starts = np.cumsum(lengths) - lengths
        active = np.arange(len(queries))
        nodes = np.zeros(len(queries), np.int64)
        edges = []
        n_nodes = 1
        for depth in range(lengths.max()):
            active = active[lengths[active] > depth]
            edge_idx, level_edges = pd.factorize(
                nodes[active] * len(vocab) + term_ids[starts[active] + depth]
            )
            nodes[active] = n_nodes + edge_idx
            n_nodes += len(level_edges)
            edges.append(level_edges)
        # Each edge encodes (parent node, term ID) as one integer. The root is node 0, and edge n leads to node n + 1.
        self._edges = pd.Index(np.concatenate(edges))
        self._branches = (
            np.bincount(self._edges.to_numpy() // len(vocab), minlength=n_nodes) > 0
        )
        self._wish_at = np.full(n_nodes, -1)
        self._wish_at[nodes] = np.arange(len(queries))

    def walk(self, offers: pa.Table) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield bounded batches of (query indices, offer indices, scores) where the offer contains every query term."""
        term_ids = (
            pc.index_in(pc.list_flatten(offers["words"]), self._words)
            .fill_null(-1)
            .to_numpy()
        )
        offer_idx = np.arange(len(offers)).repeat(
            pc.list_value_length(offers["words"]).to_numpy()
        )
        pair_keys, term_freqs = np.unique(
            (offer_idx * len(self._words) + term_ids)[term_ids >= 0], return_counts=True
        )
        offer_idx, term_ids = np.divmod(pair_keys, len(self._words))
        term_scores = (
            self._idfs[term_ids]
            * (K1 + 1)
            / (1 + offers["damping"].to_numpy()[offer_idx] / term_freqs)
        )
        offsets = np.searchsorted(offer_idx, np.arange(len(offers) + 1))

        # Each entry is a batch of traversal states: a node, the partial score and the offer's remaining term range.
        stack = [
            (
                np.zeros(len(offers), np.int64),
                np.zeros(len(offers)),
                offsets[:-1],
                np.diff(offsets),
            )
        ]
        while stack:
            nodes, scores, starts, lengths = batch = stack.pop()
            if len(nodes) > 1 and lengths.sum() > _LOOKUPS_AT_ONCE:
                stack += zip(*(np.array_split(column, 2) for column in batch))
                continue
            state_idx = np.arange(len(nodes)).repeat(lengths)
            pos = (starts - np.cumsum(lengths) + lengths)[state_idx] + np.arange(
                len(state_idx)
            )
            nodes = (
                self._edges.get_indexer(
                    nodes[state_idx] * len(self._words) + term_ids[pos]
                )
                + 1
            )
            matched = np.flatnonzero(nodes)
            nodes, pos = nodes[matched], pos[matched]
            scores = scores[state_idx[matched]] + term_scores[pos]
            is_terminal = self._wish_at[nodes] >= 0
            has_child = self._branches[nodes]
            yield self._wish_at[nodes[is_terminal]], offer_idx[
                pos[is_terminal]
            ], scores[is_terminal]
            if len(pos := pos[has_child]):
                stack.append(
                    (
                        nodes[has_child],
                        scores[has_child],
                        pos + 1,
                        offsets[offer_idx[pos] + 1] - pos - 1,
                    )
                )
