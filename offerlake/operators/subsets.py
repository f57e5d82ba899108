"""Set-overlap joins without pairwise comparison.

Any two rows have exactly one largest common subset: their intersection. Exploding each row into all subsets of its
set makes that intersection an equi-join key, so rows can be counted or pruned to the top N per key before joining.
The cost then scales with rows rather than pairs, no matter how many rows share the same items. It is also
exponential in set size, so the rare wide sets are joined on individual items instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.operators.skew import salted_join
from offerlake.workspace import materialize_all


def with_subsets(
    df: DataFrame, items_col: str, max_items: int, min_fraction: float = 0.0
) -> DataFrame:
    """Explode the sorted set `items_col` into its non-empty subsets with at least `min_fraction` of its elements.

    Adds the key `subset`, its `subset_size`, and `mask`, a bitmask of its elements. Rows with more than
    `max_items` items are excluded; use `join_wide` for those.
    """
    elements_expr = ", ".join(
        f"if(mask & {1 << i} = 0, NULL, get({items_col}, {i}))"
        for i in range(max_items)
    )
    masks_df = df.where(F.size(items_col).between(1, max_items)).selectExpr(
        "*", f"explode(sequence(1, shiftleft(1, size({items_col})) - 1)) AS mask"
    )
    # The 0xFF delimiter never occurs in UTF-8, so subset keys cannot collide. The hash prefix lets sorts, which
    # compare the first eight bytes cheaply, distinguish the many subsets that start with the same item.
    concat_expr = f"concat_ws(string(X'FF'), {elements_expr})"
    return masks_df.where(
        f"bit_count(mask) / size({items_col}) >= {min_fraction}D"
    ).selectExpr(
        "*",
        f"binary(concat(hash({concat_expr}), ':', {concat_expr})) AS subset",
        "bit_count(mask) AS subset_size",
    )


def join_wide(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    is_left_wide: Column,
    is_right_wide: Column,
) -> DataFrame:
    """Join on `keys`, producing only the pairs in which at least one row has a wide set."""
    wide_left_df, wide_right_df = materialize_all(
        left.where(is_left_wide), right.where(is_right_wide)
    )
    wide_right_pairs_df = salted_join(left, wide_right_df, keys, left.columns)
    return wide_right_pairs_df.unionByName(
        salted_join(right.where(~is_right_wide), wide_left_df, keys, right.columns)
    )
