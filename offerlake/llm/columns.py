"""Add temporary columns to a caller's DataFrame without name collisions."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.operators.skew import lookup_join


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a column name that is not already in `df`, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"{prefix}_{suffix}") not in existing_names
    )


def join_lookup(
    df: DataFrame, key: Column, lookup: DataFrame, lookup_key: Column
) -> tuple[DataFrame, str]:
    """Left join `lookup` as a struct column, and return the result with that column's name.

    `lookup` must have at most one row per key. The struct is null for unmatched rows.
    """
    key_col = unique_column_name(df, "key")
    match_col = unique_column_name(df, "found")
    lookup_structs = lookup.select(
        lookup_key.alias(key_col), F.struct("*").alias(match_col)
    )
    return (
        lookup_join(
            df.withColumn(key_col, key), lookup_structs, [key_col], "left"
        ).drop(key_col),
        match_col,
    )
