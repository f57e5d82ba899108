"""Split history into backfill time windows that each fit in one page."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.functions.dates import (
    epoch_second,
    day_start_epoch,
    day_end_epoch,
    month_start,
)
from offerlake.protocol import RANGE, RANGE_PAGE_SIZE
from offerlake.session import get_fan_out_partitions

# A month has fewer than 2**22 seconds, so 22 bisections are enough to reach one-second windows.
_MAX_SPLIT_DEPTH = 22


def plan_backfill_windows(offers: DataFrame, limit: int = RANGE_PAGE_SIZE) -> DataFrame:
    """Bisect each month of the range feed's current offers until every window contains at most `limit` offers.

    Backfilling with these windows needs no pagination, which avoids both the offset limit and pagination drift.
    A one-second window that still exceeds `limit` is flagged `over_limit`.

    Split points do not depend on the data, so all levels are counted in a single pass instead of one pass per
    level. A window is final if it needs no split and its parent window did.
    """
    created_at = F.col("created_at")
    month = month_start(created_at)
    counts_per_second = (
        offers.where((F.col("source") == RANGE) & created_at.isNotNull())
        .groupBy(
            day_start_epoch(month),
            day_end_epoch(F.last_day(month)),
            epoch_second(created_at),
        )
        .count()
        .toDF("lo0", "hi0", "at", "count")
        # Co-locate nearby seconds: they share most windows, so partial aggregation reduces the next shuffle.
        .repartition(get_fan_out_partitions(offers.sparkSession), F.expr("at DIV 4096"))
    )
    is_lower_half = F.col("lo") == F.col("outer_lo")
    half_aggs = [
        F.struct(
            F.max(F.when(in_half, F.col("lo"))).alias("lo_epoch"),
            F.max(F.when(in_half, F.col("hi"))).alias("hi_epoch"),
            F.sum(F.when(in_half, F.col("count"))).alias("n_offers"),
        )
        for in_half in (is_lower_half, ~is_lower_half)
    ]
    splits = (
        _build_enclosing_windows(counts_per_second)
        .groupBy("outer_lo", "outer_hi")
        .agg(F.sum("count").alias("n_outer"), F.array(*half_aggs).alias("halves"))
        .where(F.col("outer_hi").isNull() | (F.col("n_outer") > limit))
    )
    windows = splits.select(F.inline("halves")).withColumn(
        "over_limit", F.col("n_offers") > limit
    )
    return windows.where("NOT over_limit OR lo_epoch = hi_epoch")


def _build_enclosing_windows(counts_per_second: DataFrame) -> DataFrame:
    """Expand each second into its enclosing windows, from its month down to one second, with their parent bounds."""
    bound_exprs = []
    window_exprs = ["lo0, bigint(NULL), lo0, hi0"]
    for level in range(_MAX_SPLIT_DEPTH):
        # A right shift rounds down, whereas DIV would round negative (pre-1970) epochs towards zero.
        midpoint = f"shiftright(lo{level} + hi{level}, 1)"
        bound_exprs.append(
            f"CASE WHEN at <= {midpoint} THEN lo{level} ELSE {midpoint} + 1 END AS lo{level + 1}"
        )
        bound_exprs.append(
            f"CASE WHEN at <= {midpoint} THEN {midpoint} ELSE hi{level} END AS hi{level + 1}"
        )
        window_exprs.append(f"lo{level}, hi{level}, lo{level + 1}, hi{level + 1}")
    stack_expr = f"stack({len(window_exprs)}, {', '.join(window_exprs)}) AS (outer_lo, outer_hi, lo, hi)"
    return (
        counts_per_second.selectExpr("*", *bound_exprs)
        .selectExpr("count", stack_expr)
        .where("outer_lo IS DISTINCT FROM outer_hi")
    )
