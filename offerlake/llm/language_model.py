"""Score documents with a neural language model trained on the corpus itself.

A text is tokenized into ASCII-lowercased words followed by one end token. Exact token counts are stored in a
distributed table that grows with the corpus. The log-bilinear network has a fixed size: every token, however rare, is
hashed to an embedding and to a leaf of a `WordTree`. Probabilities within a leaf use add-one smoothing, and each
top-level branch reserves one pseudocount for unseen words. Probabilities therefore sum to 1 in every context.

Training runs for one epoch, split into a few rounds. Each round hash-partitions its documents into shards of bounded
size, trains one replica of the network per shard, and averages the replicas in Spark. The result therefore depends
neither on the cluster nor on how the input is partitioned.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.llm.arrays import flatten_lists, parent_indices
from offerlake.llm.log_bilinear import LogBilinear, NoiseContrastiveTrainer, Normaliser
from offerlake.llm.tasks import BroadcastModel, split_text_batches, sanitize_text
from offerlake.llm.word_tree import WordTree
from offerlake.session import register_pickle_by_value
from offerlake.workspace import materialize

# Words are never empty, so the empty string can serve as the end-of-text token.
END = ""

# Boundaries of the training rounds, in 64ths of the documents. Early rounds are short so that the replicas share an
# embedding space before they diverge.
_ROUND_BOUNDARIES = (0, 8, 24, 64)

# Only tokens up to this length are broadcast, which bounds the broadcast size.
_MAX_LOCAL_TOKEN_BYTES = 64

# Replica updates are summed in blocks of `_BLOCK_ROWS` rows, with a fan-in of `COPIES_AT_ONCE`.
_BLOCK_ROWS = 4_096
COPIES_AT_ONCE = 256

_PARTIAL_SCORES_SCHEMA = (
    "doc_id bigint, text_hash bigint, token string, occurrences bigint, lift_if_seen float,"
    " sums struct<n_tokens: bigint, local_known: bigint, local_logs: double, lift: double>"
)


@dataclass(frozen=True)
class ModelConfig:
    """Model and training settings. Each row of `tree` has `dimensions` weights and a bias: about 6 MB total by default.

    Each training round uses at least `min_shards` shards of up to about `shard_tokens` tokens. Up to `local_counts`
    token counts are broadcast rather than joined, which does not affect the scores.
    """

    tree: WordTree = WordTree()
    dimensions: int = 15
    shard_tokens: int = 4_000_000
    min_shards: int = 6
    local_counts: int = 2**18
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: all token `counts`, the `local` subset to broadcast, and the `network` with its prior."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    local: pa.RecordBatch
    network: LogBilinear
    masses: np.ndarray


def train_language_model(
    docs: DataFrame, config: ModelConfig = ModelConfig()
) -> LanguageModel:
    """Count tokens and train the network on the full `text` of every row. `doc_id` is only used for sharding.

    A null or empty text is a single end token, and duplicate rows are all counted. Empty input produces a model that
    treats every token as unseen.
    """
    register_pickle_by_value()
    texts = docs.select(
        sanitize_text("text").alias("text"),
        F.xxhash64("doc_id", "text", F.lit(config.seed)).alias("draw"),
    )
    partial_counts = texts.select("text").mapInArrow(
        _count_tokens, "token string, count bigint"
    )
    counts = materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    n_tokens, n_distinct, local_vocab = _summarize_vocabulary(
        counts, config.local_counts
    )

    network = LogBilinear.untrained(config.tree, config.dimensions, config.seed)
    for low, high in pairwise(_ROUND_BOUNDARIES):
        n_shards = max(
            math.ceil(
                n_tokens * (high - low) / _ROUND_BOUNDARIES[-1] / config.shard_tokens
            ),
            config.min_shards,
        )
        round_texts = texts.where(
            F.pmod("draw", F.lit(_ROUND_BOUNDARIES[-1])).between(low, high - 1)
        )
        shards = round_texts.repartition(n_shards, "draw").sortWithinPartitions("draw")
        network = _train_round(shards, n_shards, network, (config.seed, low))
    return LanguageModel(
        counts,
        n_tokens,
        n_distinct,
        local_vocab,
        network,
        _leaf_masses(counts, config.tree),
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id`, `n_tokens`, `n_known` tokens, and two log10 probabilities of its full `text`.

    `score` comes from the model, and `base_score` from an add-one smoothed unigram baseline. A null or empty text is a
    single end token. Rows are keyed by ID and text, so IDs may be null or non-unique, and duplicate rows are preserved.
    Empty input returns no rows, and other columns are ignored.
    """
    tree = model.network.tree
    broadcast = BroadcastModel(
        docs.sparkSession, (model.local, tree, Normaliser(model.network, model.masses))
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            yield from _compute_partial_scores(batch, *broadcast.value)

    texts = docs.select(
        F.col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    partial_scores = texts.withColumn("text_hash", F.xxhash64("text")).mapInArrow(
        score_batches, _PARTIAL_SCORES_SCHEMA
    )
    # The remaining tokens are long or were rare in training. Adaptive query execution handles any skew in this join.
    with_counts = partial_scores.join(model.counts, "token", "left")
    totals = with_counts.groupBy("doc_id", "text_hash").agg(
        F.count("sums").cast("int").alias("copies"),
        *(
            F.max(f"sums.{name}").alias(name)
            for name in partial_scores.schema["sums"].dataType.names
        ),
        F.expr("sum(if(count IS NULL, 0, occurrences)) AS joined_known"),
        F.expr("sum(occurrences * log10(coalesce(count, 0) + 1)) AS joined_logs"),
        F.expr("sum(if(count IS NULL, 0, lift_if_seen)) AS joined_lift"),
    )
    base_log_total = math.log10(model.n_tokens + model.n_distinct + 1)
    model_log_total = math.log10(model.n_tokens + model.n_distinct + tree.fanouts[0])
    n_tokens = F.col("n_tokens")
    log_counts = F.expr("local_logs + joined_logs / copies")
    return totals.withColumn("copy", F.expr("explode(array_repeat(0, copies))")).select(
        "doc_id",
        n_tokens,
        F.expr("local_known + joined_known div copies AS n_known"),
        (log_counts - n_tokens * base_log_total).alias("base_score"),
        (
            log_counts
            - n_tokens * model_log_total
            + F.expr("lift + joined_lift / copies")
        ).alias("score"),
    )


def _tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened tokens and each text's offsets. Appending a space makes the split emit the end token."""
    terminated = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), END, " "
    )
    return flatten_lists(
        pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))
    )


def _trigrams(tokens: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the vocabulary, and the IDs of each token and the two before it. Texts are left-padded with `END`."""
    encoded = pa.concat_arrays([pa.array([END]), tokens]).dictionary_encode()
    token_ids = encoded.indices.to_numpy()[1:]
    prev_ids = np.roll(token_ids, 1)
    return encoded.dictionary, np.stack(
        [token_ids, prev_ids, np.roll(token_ids, 2) * (prev_ids != 0)], axis=1
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            pc.value_counts(_tokens(batch["text"])[0]).flatten(), ["token", "count"]
        )


def _summarize_vocabulary(
    counts: DataFrame, capacity: int
) -> tuple[int, int, pa.RecordBatch]:
    """Return the total token count, the vocabulary size, and up to `capacity` most frequent tokens with counts."""
    bucket = F.floor(4 * F.log2("count"))
    histogram = sorted(
        counts.groupBy(bucket).agg(F.count("*"), F.sum("count")).collect(), reverse=True
    )
    buckets, distinct_counts, token_counts = (
        np.array(histogram, np.int64).reshape(-1, 3).T
    )
    min_bucket = buckets[np.cumsum(distinct_counts) > capacity].max(initial=-1) + 1
    frequent = counts.where(
        (bucket >= int(min_bucket))
        & (F.octet_length("token") <= _MAX_LOCAL_TOKEN_BYTES)
    ).toArrow()
    frequent = frequent.sort_by([("count", "descending"), ("token", "ascending")])
    local_vocab = {
        "token": frequent["token"].combine_chunks().cast(pa.string()),
        "count": frequent["count"].combine_chunks(),
    }
    return (
        int(token_counts.sum()),
        int(distinct_counts.sum()),
        pa.record_batch(local_vocab),
    )


def _leaf_masses(counts: DataFrame, tree: WordTree) -> np.ndarray:
    """Sum the add-one smoothed token counts for each leaf."""

    def sum_by_leaf(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        masses = np.zeros(tree.n_leaves, np.int64)
        for batch in batches:
            np.add.at(
                masses, tree.place(batch["token"]).leaves, batch["count"].to_numpy() + 1
            )
        yield pa.record_batch(
            {"leaf": np.flatnonzero(masses), "mass": masses[masses > 0]}
        )

    sums = (
        counts.mapInArrow(sum_by_leaf, "leaf bigint, mass bigint")
        .groupBy("leaf")
        .sum("mass")
        .toArrow()
    )
    return np.bincount(*(column.to_numpy() for column in sums.columns), tree.n_leaves)


def _train_round(
    shards: DataFrame, n_shards: int, network: LogBilinear, seed: tuple[int, ...]
) -> LogBilinear:
    """Train one replica per partition, then average each parameter row's updates, weighted by replica evidence."""
    broadcast = BroadcastModel(shards.sparkSession, network)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        initial_network = broadcast.value
        replica_id = TaskContext.get().partitionId()
        trainer = NoiseContrastiveTrainer(initial_network, (*seed, replica_id))
        for batch in split_text_batches(batches):
            vocab, trigrams = _trigrams(_tokens(batch["text"])[0])
            trainer.learn(initial_network.tree.place(vocab), trigrams)
        evidence = trainer.evidence[:, None]
        weighted_updates = np.hstack(
            [evidence * (trainer.model.table - initial_network.table), evidence]
        )
        for start in range(0, len(weighted_updates), _BLOCK_ROWS):
            block = weighted_updates[start : start + _BLOCK_ROWS]
            if block.any():
                yield pa.record_batch(
                    {"first": [start], "copy": [replica_id], "cells": [block.tobytes()]}
                )

    updates = shards.select("text").mapInArrow(
        train_partition, "first bigint, copy bigint, cells binary"
    )
    while n_shards > 1:
        groups = updates.withColumn(
            "group", F.expr(f"copy DIV {COPIES_AT_ONCE}")
        ).groupBy("first", "group")
        updates = groups.applyInArrow(_sum_model_updates, updates.schema)
        n_shards = math.ceil(n_shards / COPIES_AT_ONCE)
    sums = np.zeros((len(network.table), network.table.shape[1] + 1), np.float32)
    for start, _, cells in updates.collect():
        sums[start : start + _BLOCK_ROWS] += np.frombuffer(cells, np.float32).reshape(
            -1, sums.shape[1]
        )
    return replace(
        network,
        table=network.table
        + sums[:, :-1] / np.where(sums[:, -1:] > 0, sums[:, -1:], 1),
    )


def _sum_model_updates(copies: pa.Table) -> pa.Table:
    total = sum(
        np.frombuffer(cells.as_buffer(), np.float32)
        for cells in copies.sort_by("copy")["cells"]
    )
    return pa.table(
        {
            "first": copies["first"][:1],
            "copy": copies["group"][:1],
            "cells": [total.tobytes()],
        }
    )


def _compute_partial_scores(
    batch: pa.RecordBatch,
    local_vocab: pa.RecordBatch,
    tree: WordTree,
    normaliser: Normaliser,
) -> Iterator[pa.RecordBatch]:
    """Yield `_PARTIAL_SCORES_SCHEMA` rows: each document's `sums`, then its tokens that are not in `local_vocab`."""
    tokens, offsets = _tokens(batch["text"])
    vocab, trigrams = _trigrams(tokens)
    rows = parent_indices(offsets)
    n_rows = len(batch)
    token_ids = trigrams[:, 0]
    counts = (
        local_vocab["count"]
        .take(pc.index_in(vocab, local_vocab["token"]))
        .fill_null(0)
        .to_numpy()
    )
    lifts = normaliser.log_lifts(tree.place(vocab), trigrams) / math.log(10)
    is_local = (counts > 0)[token_ids]
    subtree_lifts = lifts[:, 1:].sum(axis=1)
    sums = {
        "n_tokens": np.diff(offsets),
        "local_known": np.bincount(rows[is_local], minlength=n_rows),
        "local_logs": np.bincount(rows, np.log10(counts + 1)[token_ids]),
        "lift": np.bincount(rows, lifts[:, 0] + subtree_lifts * is_local),
    }
    sums = pa.record_batch(sums).to_struct_array()
    keys = batch.select(["doc_id", "text_hash"])
    names = [*keys.column_names, "token", "occurrences", "lift_if_seen", "sums"]
    # These rows need join keys that match no token, avoid skew, and are deterministic across task retries.
    placeholder_tokens = pa.array(
        [f"{key['doc_id']} {key['text_hash']}" for key in keys.to_pylist()]
    )
    zero_columns = np.zeros(n_rows, np.int64), np.zeros(n_rows, np.float32)
    yield pa.record_batch(
        [*keys.columns, placeholder_tokens, *zero_columns, sums], names
    )

    unmatched = np.flatnonzero(~is_local)
    pairs, pair_indices, occurrences = np.unique(
        rows[unmatched] << 32 | token_ids[unmatched],
        return_inverse=True,
        return_counts=True,
    )
    lift_if_seen = np.bincount(pair_indices, subtree_lifts[unmatched]).astype(
        np.float32
    )
    token_columns = [
        vocab.take(pairs & 2**32 - 1),
        occurrences,
        lift_if_seen,
        pa.nulls(len(pairs), sums.type),
    ]
    yield pa.record_batch([*keys.take(pairs >> 32).columns, *token_columns], names)
