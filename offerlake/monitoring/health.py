"""Feed health monitoring: daily metrics and outage detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.operators.ordered import (
    OrderedGroups,
    max_aggregate,
    rank_values,
    total,
    value_at_position,
)
from offerlake.operators.pages import TOO_MANY_REQUESTS, call_failed
from offerlake.sources.raw_zone import DAY_PARTITION_COLUMNS
from offerlake.workspace import materialize


def feed_health_daily(responses: DataFrame) -> DataFrame:
    """Aggregate calls, failures, throttling, retries, bytes, and exact p50 and p95 latency per source and day."""
    calls = materialize(
        responses.withColumns(
            {
                "dt": F.col("fetched_at").cast("date"),
                "body_bytes": F.octet_length("body"),
            }
        )
        .drop("body", "content_range", "fetched_at")
        .distinct()
    )
    totals = calls.groupBy(*DAY_PARTITION_COLUMNS).agg(
        F.count("*").alias("n_calls"),
        F.count_if(call_failed()).alias("n_failed"),
        F.count_if(F.col("status") == TOO_MANY_REQUESTS).alias("n_throttled"),
        F.sum("body_bytes").alias("body_bytes"),
    )
    # Every call for a page after the first is a retry, so only first attempts need to be counted.
    first_attempts = (
        calls.groupBy("search_id", "page_no")
        .agg(F.min_by(F.struct(*DAY_PARTITION_COLUMNS), "response_id").alias("first"))
        .groupBy("first.source", "first.dt")
        .agg(F.count("*").alias("n_first_calls"))
    )
    percentiles = (
        value_at_position(
            "elapsed_ms", F.expr(f"(n_values * {percent} + 99) DIV 100 - 1")
        ).alias(f"p{percent}_ms")
        for percent in (50, 95)
    )
    latency = (
        rank_values(calls, DAY_PARTITION_COLUMNS, "elapsed_ms")
        .groupBy(*DAY_PARTITION_COLUMNS)
        .agg(*percentiles)
    )
    daily_stats = totals.join(first_attempts, list(DAY_PARTITION_COLUMNS), "left").join(
        latency, list(DAY_PARTITION_COLUMNS), "left"
    )
    return daily_stats.selectExpr(
        *DAY_PARTITION_COLUMNS,
        "n_calls",
        "n_failed",
        "n_throttled",
        "n_calls - coalesce(n_first_calls, 0) AS n_retries",
        "coalesce(body_bytes, 0) AS body_bytes",
        "p50_ms",
        "p95_ms",
    )


def feed_outages(responses: DataFrame, min_calls: int = 4) -> DataFrame:
    """Find each source's outages of at least `min_calls` consecutive failed calls, with their recovery times."""
    order_by = ["fetched_at", "response_id"]
    failed = F.col("failed")
    calls = responses.select(
        "source", *order_by, "search_id", call_failed().alias("failed")
    ).distinct()
    # Gaps and islands: a run of failures and the success that ends it share the same count of preceding successes.
    running_aggs = {
        "run": total((~failed).cast("int")),
        "previous": max_aggregate(F.struct(*order_by, "failed")),
    }
    runs = (
        OrderedGroups.of(calls, ["source"], order_by)
        .fold(earlier=running_aggs)
        .rows.where("failed OR previous.failed")
    )
    failed_at = F.when(failed, F.col("fetched_at"))
    outages = runs.groupBy("source", "run").agg(
        F.min(F.when(failed, F.struct(*order_by))).alias("first"),
        F.max(failed_at).alias("ended_at"),
        F.max(F.when(~failed, F.col("fetched_at"))).alias("recovered_at"),
        F.count(failed_at).alias("n_calls"),
        F.count_distinct(F.when(failed, F.col("search_id"))).alias("n_searches"),
    )
    return outages.where(F.col("n_calls") >= min_calls).selectExpr(
        "first.response_id AS first_response_id",
        "source",
        "first.fetched_at AS started_at",
        "ended_at",
        "recovered_at",
        "n_calls",
        "n_searches",
    )
