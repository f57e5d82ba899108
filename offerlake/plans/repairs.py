"""Plan retries for failed pages and backfills for days that were never fetched."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlake.operators.days import with_search_day
from offerlake.operators.pages import EMPTY, OK, call_failed
from offerlake.plans.paging import (
    PAGE_KEY,
    classify_calls,
    plan_pages,
    with_latest_responses,
)
from offerlake.workspace import materialize


def find_failed_pages(searches: DataFrame, calls: DataFrame) -> DataFrame:
    """Return planned pages whose latest response in the classified `calls` is missing or unusable, with that response."""
    return with_latest_responses(plan_pages(searches, calls), calls).where(
        ~F.col("outcome").isin(OK, EMPTY)
    )


def plan_page_retries(searches: DataFrame, responses: DataFrame) -> DataFrame:
    """List the planned pages whose latest call is missing or unusable, so they can be retried individually."""
    calls = materialize(classify_calls(responses))
    attempt_counts = calls.groupBy(PAGE_KEY).agg(
        F.count_distinct("response_id").alias("n_calls")
    )
    return (
        find_failed_pages(searches, calls)
        .join(attempt_counts, PAGE_KEY, "left")
        .selectExpr(
            *PAGE_KEY,
            "source",
            "outcome AS reason",
            "coalesce(n_calls, 0) AS n_calls",
            "status AS last_status"
        )
    )


def find_missed_days(searches: DataFrame, responses: DataFrame) -> DataFrame:
    """Find the date ranges with no successful search between each keyword's first and last search.

    A day is covered if the latest first-page call of any of its searches succeeded, even if it returned no offers.
    """
    first_page_statuses = (
        responses.where(F.col("page_no") == 0)
        .groupBy("search_id")
        .agg(F.max_by("status", "response_id").alias("status"))
    )
    daily_coverage = (
        with_search_day(searches)
        .join(first_page_statuses, "search_id", "left")
        .groupBy("source", "keyword", "dt")
        .agg(
            F.count("*").alias("n_searches"), F.bool_or(~call_failed()).alias("covered")
        )
    )
    # Gaps and islands: each group is keyed by its start date and includes the covered day that ends the gap.
    # The window functions run over daily aggregates, not individual searches.
    keyword_window = Window.partitionBy("source", "keyword").orderBy("dt")
    covered_day = F.when(F.col("covered"), F.col("dt"))
    prev_covered_day = F.max(covered_day).over(
        keyword_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = (
        daily_coverage.withColumn(
            "first_dt",
            F.coalesce(
                F.date_add(prev_covered_day, 1), F.min("dt").over(keyword_window)
            ),
        )
        .groupBy("source", "keyword", "first_dt")
        .agg(
            F.coalesce(F.date_sub(F.max(covered_day), 1), F.max("dt")).alias("last_dt"),
            F.expr("sum(if(covered, 0, n_searches))").alias("n_failed_searches"),
        )
    )
    return gaps.where("first_dt <= last_dt").selectExpr(
        "source",
        "keyword",
        "first_dt",
        "last_dt",
        "datediff(last_dt, first_dt) + 1 AS n_days",
        "n_failed_searches",
    )
