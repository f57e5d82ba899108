"""Mine all frequent phrases in a corpus with the Partition algorithm (Savasere, Omiecinski and Navathe, 1995).

A phrase that meets the global minimum support must, in at least one shard, meet that support scaled by the shard's
fraction of the data. Each shard is therefore mined exhaustively at its local support, the union of the results forms
the candidate set, and a second pass counts the candidates exactly across all shards.

Sharding by document alone would drive the local support down to 1 as the corpus grows, and every task would need all
candidates. Instead, word windows are hashed into buckets by their first two words, and each bucket is split into shards
by input partition. A larger corpus gets more buckets. Shard size and local support thus stay stable, a skewed word pair
simply gets more shards, and each candidate is sent only to the few shards of its bucket. Phrases are never broadcast
or collected.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.llm.arrays import slice_by_size
from offerlake.llm.phrase_windows import PhraseCounts, Shard, PhraseWindows
from offerlake.llm.tasks import parse_arrow_schema, split_text_batches, sanitize_text
from offerlake.session import (
    apply_defaults,
    get_parallelism,
    get_fan_out_partitions,
    register_pickle_by_value,
)
from offerlake.workspace import materialize

# The code for an undetermined language (ISO 639-2).
UNDETERMINED_LANGUAGE = "und"

# Caps the broadcast table of bucket sizes. Beyond roughly 100 TB, each bucket gets more shards instead.
MAX_BUCKETS = 2**20

PHRASES_SCHEMA = "lang string, phrase string, count bigint"

_CORPUS_STATS_SCHEMA = "lang string, word string, bucket bigint, count bigint"
_WINDOW_BATCHES_SCHEMA = "lang string, bucket bigint, n_bytes bigint, windows binary"
_SHARD_KEY = ("bucket", "shard")


@dataclass(frozen=True)
class ShardingConfig:
    """Targets about `shard_bytes` of windows per shard and at least `min_shards` per bucket. Never affects results.

    Replicating candidates to every shard is too expensive for a bucket with more than `max_listed` shards. Such a
    bucket uses a local support of 1, which makes every phrase a candidate without an explicit list.
    """

    shard_bytes: int = 24 * 1024 * 1024
    min_shards: int = 4
    max_listed: int = 16


@dataclass(frozen=True)
class FrequentPhrases:
    """Mining results: `counts` of frequent words and phrases (`PHRASES_SCHEMA`) and `totals` (`n_words` per `lang`)."""

    counts: DataFrame
    totals: DataFrame


def mine_phrases(
    docs_df: DataFrame,
    min_count: int,
    max_words: int,
    sharding: ShardingConfig = ShardingConfig(),
) -> FrequentPhrases:
    """Find, per `lang`, all words and phrases of up to `max_words` words that occur at least `min_count` times.

    Each `text` is read in full, ASCII-lowercased, and split into segments at `PHRASE_DELIMITERS` and into words at
    spaces and tabs. A phrase is consecutive words in one segment, joined by spaces; overlapping occurrences all count.
    Null text is treated as empty, a null language becomes `UNDETERMINED_LANGUAGE`, and duplicate rows all count.
    Empty input returns empty DataFrames. Other columns are ignored.
    """
    if min_count < 1 or max_words < 2:
        raise ValueError("Phrases have at least two words and occur at least once.")
    spark = docs_df.sparkSession
    apply_defaults(spark)
    register_pickle_by_value()
    lang = F.when(F.col("lang").isNull(), UNDETERMINED_LANGUAGE).otherwise(
        sanitize_text("lang")
    )
    texts_df = docs_df.select(lang.alias("lang"), sanitize_text("text").alias("text"))
    # Each word appears in at most `max_words` windows.
    max_total_bytes = max_words * (
        docs_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    )
    n_shards = math.ceil(max_total_bytes / sharding.shard_bytes)
    n_buckets = min(
        max(math.ceil(n_shards / sharding.min_shards), get_parallelism(spark)),
        MAX_BUCKETS,
    )

    def build_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[PhraseWindows]:
        return (
            PhraseWindows(batch["text"], batch["lang"], max_words, n_buckets)
            for batch in split_text_batches(batches)
        )

    stats_df = _compute_corpus_stats(texts_df, build_windows, min_count)
    window_batches_df = texts_df.mapInArrow(
        lambda batches: (windows.parcels() for windows in build_windows(batches)),
        _WINDOW_BATCHES_SCHEMA,
    )
    shards_df = _assign_shards(
        window_batches_df, stats_df.where("bucket IS NOT NULL"), sharding
    )
    # Both passes reuse this shuffle.
    shards_df = shards_df.repartition(
        max(min(n_shards, MAX_BUCKETS), get_fan_out_partitions(spark)), *_SHARD_KEY
    )
    counts_df = _count_candidates(
        shards_df, _find_candidates(shards_df, min_count, sharding), sharding
    )
    words_df = stats_df.where("word IS NOT NULL").selectExpr(
        "lang", "word AS phrase", "count"
    )
    totals_df = stats_df.where("word IS NULL AND bucket IS NULL").selectExpr(
        "lang", "count AS n_words"
    )
    return FrequentPhrases(
        materialize(counts_df.where(F.col("count") >= min_count).union(words_df)),
        totals_df,
    )


def _compute_corpus_stats(
    texts_df: DataFrame,
    build_windows: Callable[[Iterator[pa.RecordBatch]], Iterator[PhraseWindows]],
    min_count: int,
) -> DataFrame:
    """Count each frequent `word` per `lang`, the total words per `lang`, and the bytes per `bucket`."""
    schema = parse_arrow_schema(_CORPUS_STATS_SCHEMA)

    def to_record_batch(columns: dict) -> pa.RecordBatch:
        null_columns = {
            field.name: pa.nulls(len(columns["count"]), field.type) for field in schema
        }
        return pa.record_batch(null_columns | columns, schema=schema)

    def compute_partition_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bucket_sizes = np.zeros(1, np.int64)
        for windows in build_windows(batches):
            word_counts = to_record_batch(windows.word_counts())
            totals = (
                pa.table(word_counts)
                .group_by("lang", use_threads=False)
                .aggregate([("count", "sum")])
            )
            yield word_counts
            yield to_record_batch(
                {
                    "lang": totals["lang"].combine_chunks(),
                    "count": totals["count_sum"].combine_chunks(),
                }
            )
            bucket_sizes = bucket_sizes + windows.bucket_bytes()
        yield to_record_batch(
            {
                "bucket": np.flatnonzero(bucket_sizes),
                "count": bucket_sizes[bucket_sizes > 0],
            }
        )

    stats_df = (
        texts_df.mapInArrow(compute_partition_stats, _CORPUS_STATS_SCHEMA)
        .groupBy("lang", "word", "bucket")
        .agg(F.sum("count").alias("count"))
    )
    return materialize(
        stats_df.where(F.col("word").isNull() | (F.col("count") >= min_count))
    )


def _assign_shards(
    window_batches_df: DataFrame, buckets_df: DataFrame, sharding: ShardingConfig
) -> DataFrame:
    """Add each window batch's `shard`, along with its bucket's `n_shards` and `bucket_bytes`."""
    n_shards = F.greatest(
        F.ceil(F.col("count") / sharding.shard_bytes), F.lit(sharding.min_shards)
    )
    sizes_df = buckets_df.select(
        "bucket", F.col("count").alias("bucket_bytes"), n_shards.alias("n_shards")
    )
    # A retried task may batch its windows differently, but it still sends every window to the same shard.
    return window_batches_df.join(F.broadcast(sizes_df), "bucket").withColumn(
        "shard", F.spark_partition_id() % F.col("n_shards")
    )


def _find_candidates(
    shards_df: DataFrame, min_count: int, sharding: ShardingConfig
) -> DataFrame:
    """Return the distinct phrases that are frequent in at least one shard, with their `bucket` and its `n_shards`."""
    schema = parse_arrow_schema(PHRASES_SCHEMA)

    def mine_shard(window_batches: pa.Table) -> pa.Table:
        bucket, n_shards, bucket_bytes = (
            window_batches[name][0] for name in ("bucket", "n_shards", "bucket_bytes")
        )
        lang_shards = (
            _iter_language_shards(window_batches, sharding)
            if n_shards.as_py() <= sharding.max_listed
            else ()
        )
        counts_by_lang = (
            (lang, shard.frequent(-(-min_count * n_bytes // bucket_bytes.as_py())))
            for lang, shard, n_bytes in lang_shards
        )
        phrases = _to_arrow_table(counts_by_lang, schema).drop_columns("count")
        phrases = phrases.append_column("bucket", pa.repeat(bucket, len(phrases)))
        return phrases.append_column("n_shards", pa.repeat(n_shards, len(phrases)))

    output_schema = "lang string, phrase string, bucket bigint, n_shards bigint"
    return (
        shards_df.groupBy(*_SHARD_KEY)
        .applyInArrow(mine_shard, output_schema)
        .distinct()
    )


def _count_candidates(
    shards_df: DataFrame, candidates_df: DataFrame, sharding: ShardingConfig
) -> DataFrame:
    """Count each candidate across all shards of its bucket. The result has `PHRASES_SCHEMA`."""
    schema = parse_arrow_schema(PHRASES_SCHEMA)

    def count_in_shard(window_batches: pa.Table, candidates: pa.Table) -> pa.Table:
        def count_for_lang(lang: pa.Scalar, shard: Shard) -> Iterator[PhraseCounts]:
            if window_batches["n_shards"][0].as_py() > sharding.max_listed:
                return shard.frequent(1)
            return shard.count(
                candidates["phrase"]
                .filter(pc.equal(candidates["lang"], lang))
                .combine_chunks()
            )

        return _to_arrow_table(
            (
                (lang, count_for_lang(lang, shard))
                for lang, shard, _ in _iter_language_shards(window_batches, sharding)
            ),
            schema,
        )

    shard_candidates_df = candidates_df.selectExpr(
        "lang", "phrase", "bucket", "explode(sequence(0L, n_shards - 1)) AS shard"
    )
    counts_df = (
        shards_df.groupBy(*_SHARD_KEY)
        .cogroup(shard_candidates_df.groupBy(*_SHARD_KEY))
        .applyInArrow(count_in_shard, PHRASES_SCHEMA)
    )
    return counts_df.groupBy("lang", "phrase").agg(F.sum("count").alias("count"))


def _iter_language_shards(
    window_batches: pa.Table, sharding: ShardingConfig
) -> Iterator[tuple[pa.Scalar, Shard, int]]:
    """Yield a shard's windows per language, with the byte size across all languages. Oversized shards are split."""
    for chunk in (
        window_batches[row_slice]
        for row_slice in slice_by_size(
            window_batches["n_bytes"].to_numpy(), 3 * sharding.shard_bytes // 2
        )
    ):
        for lang in pc.unique(chunk["lang"]):
            yield lang, Shard(
                chunk["windows"].filter(pc.equal(chunk["lang"], lang))
            ), pc.sum(chunk["n_bytes"]).as_py()


def _to_arrow_table(
    counts_by_lang: Iterator[tuple[pa.Scalar, Iterator[PhraseCounts]]],
    schema: pa.Schema,
) -> pa.Table:
    column_batches = (
        [pa.repeat(lang, len(counts)), phrases, counts]
        for lang, levels in counts_by_lang
        for phrases, counts in levels
    )
    return pa.Table.from_batches(
        (pa.record_batch(batch, schema=schema) for batch in column_batches), schema
    )
