"""Co-occurrence counts for pairs of items."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.operators.skew import lookup_join
from offerlake.session import get_fan_out_partitions
from offerlake.workspace import materialize

# Large baskets are split into chunks of about this many items to distribute pair generation across tasks.
ITEMS_PER_CHUNK = 64


def chunk_baskets(baskets: DataFrame) -> DataFrame:
    """Split baskets, given as distinct sorted sets of `items` with a `weight` each, into chunks for `count_pairs`."""
    basket_id_expr = f"if(size(items) > {ITEMS_PER_CHUNK}, sha2(to_json(items), 256), NULL) AS basket"
    chunks_expr = f"transform(sequence(1, greatest(size(items), 1), {ITEMS_PER_CHUNK}), at -> slice(items, at, {ITEMS_PER_CHUNK}))"
    chunked_df = baskets.selectExpr(basket_id_expr, "weight", f"{chunks_expr} AS parts")
    return chunked_df.selectExpr("basket", "weight", "explode(parts) AS items")


def collect_basket_chunks(
    df: DataFrame, keys: Sequence[str], item_col: str
) -> DataFrame:
    """Chunk each key's distinct `item_col` values for `count_pairs`, without collecting a large basket into one row."""
    items_df = materialize(df.select(*keys, item_col).distinct())
    chunk_counts_df = (
        items_df.groupBy(*keys)
        .agg(F.ceil(F.count("*") / ITEMS_PER_CHUNK).alias("n_parts"))
        .where("n_parts > 1")
    )
    basket_id = F.when(F.col("n_parts").isNotNull(), F.to_json(F.struct(*keys))).alias(
        "basket"
    )
    joined_df = lookup_join(items_df, materialize(chunk_counts_df), keys, "left")
    chunk_groups = joined_df.groupBy(
        *keys, basket_id, F.pmod(F.hash(item_col), "n_parts")
    )
    chunks_df = chunk_groups.agg(F.sort_array(F.collect_list(item_col)).alias("items"))
    return materialize(
        chunks_df.groupBy("basket", "items").agg(F.count("*").alias("weight"))
    )


def count_pairs(chunks_df: DataFrame, min_count: int = 1) -> DataFrame:
    """Count co-occurring item pairs. Each input row is a whole basket, or a chunk of the one identified by `basket`.

    Returns `item_a` < `item_b` with the total weight of baskets containing both (`n_both`) and each (`n_a`, `n_b`).
    Pairs are partially aggregated before the shuffle and different baskets are never joined, so an item in a third
    of the baskets causes no skew. `chunks_df` is scanned several times and should be materialized.
    """
    num_partitions = get_fan_out_partitions(chunks_df.sparkSession)
    intra_chunk_df = (
        chunks_df.where("size(items) > 1")
        .repartition(num_partitions)
        .selectExpr("*", "posexplode(items) AS (at, item_a)")
        .selectExpr(
            "weight", "item_a", "explode(slice(items, at + 2, size(items))) AS item_b"
        )
    )
    cross_chunk_df = (
        chunks_df.join(chunks_df.selectExpr("basket", "items AS others"), "basket")
        .where("items[0] < others[0]")
        .repartition(num_partitions)
        .selectExpr("weight", "others", "explode(items) AS item")
        .selectExpr("weight", "item", "explode(others) AS other")
        .selectExpr("weight", "least(item, other)", "greatest(item, other)")
    )
    pair_counts_df = (
        intra_chunk_df.union(cross_chunk_df)
        .groupBy("item_a", "item_b")
        .agg(F.sum("weight").alias("n_both"))
    )
    pairs_df = pair_counts_df.where(F.col("n_both") >= min_count)
    item_counts_df = (
        chunks_df.select(F.explode("items").alias("item"), "weight")
        .groupBy("item")
        .sum("weight")
    )
    for side in "ab":
        pairs_df = pairs_df.join(
            item_counts_df.toDF(f"item_{side}", f"n_{side}"), f"item_{side}"
        )
    return pairs_df.select("item_a", "item_b", "n_both", "n_a", "n_b")
