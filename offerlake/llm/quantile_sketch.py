"""Mergeable quantile sketches with bounded relative error, stored as DataFrames (Masson et al., "DDSketch", 2019).

A sketch is the set of rows for one key, holding the `count` of values in each logarithmic `bin`. It therefore has at
most a few thousand rows, regardless of input size. Merging sums the counts and is lossless: the result is the same
however the values were partitioned across tasks, runs or days.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.0025

_GAMMA = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)

# Sentinel bin for zero, so far below the bin of any positive number that its value underflows to 0.
_ZERO_BIN = -(2**31)


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Sketch `value_col` per key, skipping null, negative and non-finite values. Only partial sketches are shuffled."""
    value = F.col(value_col).cast("double")
    bin_index = (
        F.when(value > 0, F.ceil(F.log(value) / math.log(_GAMMA)))
        .otherwise(_ZERO_BIN)
        .cast("int")
    )
    return (
        df.where((value >= 0) & (value < math.inf))
        .groupBy(*keys, bin_index.alias("bin"))
        .count()
    )


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge finer-grained sketches, or a union of sketch tables, into one sketch per key."""
    return sketches.groupBy(*keys, "bin").agg(F.sum("count").alias("count"))


def sketch_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Merge sketches by `keys` and return each key's `n_values` and one named column per quantile.

    Quantile q of n values is the value at index floor(q * (n - 1)) in ascending order, within `RELATIVE_ERROR`.
    """
    window = Window.partitionBy(*keys)
    totals = {
        "n_values": F.sum("count").over(window),
        "so_far": F.sum("count").over(window.orderBy("bin")),
    }
    bin_value = 2 * F.pow(F.lit(_GAMMA), "bin") / (_GAMMA + 1)
    quantiles = (
        F.min(
            F.when(
                F.col("so_far") > F.floor(probability * (F.col("n_values") - 1)),
                bin_value,
            )
        ).alias(name)
        for name, probability in probabilities.items()
    )
    return (
        merge_sketches(sketches, keys)
        .withColumns(totals)
        .groupBy(*keys, "n_values")
        .agg(*quantiles)
    )
