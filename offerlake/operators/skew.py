"""Joins that tolerate data skew, where one key has a large share of the rows.

Each join checks a side's size before broadcasting it, and falls back to a shuffle join for larger inputs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.session import get_fan_out_partitions

# Minimum row count for a hot key. Clusters and tests can override the threshold with the session option.
HOT_KEY_ROWS_OPTION = "spark.offerlake.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 10_000

# Only the most frequent keys get skew handling. Any other key has under 0.1% of the rows and is processed normally.
MAX_HOT_KEYS = 1_000

NUM_SALTS = 32

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
BLOOM_WORDS = 2**20


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: a table's total file size, not reduced by filters or aggregations."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], min_rows: int | None = None
) -> Column | None:
    """Return a predicate matching the hot keys of `df`, or None if there are none. Scans the key columns once."""
    threshold = min_rows or int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_OPTION, str(DEFAULT_HOT_KEY_ROWS))
    )
    key_hash = F.xxhash64(*keys)
    key_counts_df = (
        df.groupBy(key_hash.alias("key")).count().where(F.col("count") >= threshold)
    )
    hot_hashes = [
        str(row.key)
        for row in key_counts_df.orderBy(F.desc("count")).take(MAX_HOT_KEYS)
    ]
    return (
        F.expr(f"xxhash64({', '.join(keys)}) IN ({', '.join(hot_hashes)})")
        if hot_hashes
        else None
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, which may have skewed join keys, to `lookup_df`, which has at most a few rows per key.

    If the lookup table is too large to broadcast, only its rows for the hot keys (at most `MAX_HOT_KEYS` keys) are
    broadcast. Hot rows then join without a shuffle, and the remaining rows shuffle evenly.

    Nothing is materialized, but counting the keys takes an extra scan of the key columns. If `df` is expensive to
    compute, materialize it first, or use a regular join and let adaptive query execution split skewed partitions.
    """
    keys = list(keys)
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), keys, how)
    is_hot = find_hot_keys(df, keys)
    if is_hot is None:
        return df.join(lookup_df, keys, how)
    # Hot keys are matched by hash, so the join keys must have the same data types on both sides.
    lookup_df = lookup_df.withColumns(
        {key: F.col(key).cast(df.schema[key].dataType) for key in keys}
    )
    hot_df = df.where(is_hot).join(F.broadcast(lookup_df.where(is_hot)), keys, how)
    return hot_df.unionByName(df.where(~is_hot).join(lookup_df, keys, how))


def salted_join(
    df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    num_salts: int | Column = NUM_SALTS,
) -> DataFrame:
    """Inner-join `df`, which may be streaming, to a smaller table that may have many rows per key.

    The cost of this join comes from output fan-out, which adaptive query execution cannot detect. If `other_df` is
    too large to broadcast, each key's rows are hashed on `salt_by` into `num_salts` buckets, and `other_df` is
    replicated for each bucket. `num_salts` may be an expression over the join keys.
    """
    if fits_broadcast(other_df):
        return df.join(F.broadcast(other_df), list(keys))
    salted_keys = [*keys, "_salt"]
    salted_df = df.withColumn("_salt", F.pmod(F.hash(*salt_by), F.lit(num_salts)))
    replicated_df = other_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    num_partitions = get_fan_out_partitions(df.sparkSession)
    return (
        salted_df.repartition(num_partitions, *salted_keys)
        .join(replicated_df.hint("merge"), salted_keys)
        .drop("_salt")
    )


def semi_join(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep exactly the rows whose key is in `keys_df`, filtering out nearly all others before any shuffle.

    If `keys_df` is too large to broadcast, a Bloom filter is broadcast instead, and only rows passing it are shuffled.
    """
    keys, keys_df = list(keys), keys_df.select(
        *(F.col(key).cast(df.schema[key].dataType) for key in keys)
    )
    if fits_broadcast(keys_df):
        return df.join(F.broadcast(keys_df), keys, "left_semi")
    word_index = F.pmod(F.xxhash64(*keys), F.lit(BLOOM_WORDS))
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, hash({seed}, {', '.join(keys)}))" for seed in range(3)
        )
    )
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        bitmask.bitwiseAND(F.col("_bits")) == bitmask
    )
    return df.join(F.broadcast(bloom_df), might_contain, "left_semi").join(
        keys_df.distinct(), keys, "left_semi"
    )


def semi_join_with_pushdown(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Run `semi_join`, pushing the min/max key range of `keys_df` down to the scan to enable file skipping."""
    min_key, max_key = keys_df.agg(F.min(key), F.max(key)).first()
    return semi_join(
        df.where(F.col(key).between(F.lit(min_key), F.lit(max_key))), keys_df, [key]
    )
