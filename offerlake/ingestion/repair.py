"""Repair truncated or voided searches by retrying only their failed pages."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.ingestion.counts import count_lines_and_refs_per_day, count_lines_per_day
from offerlake.ingestion.landing import (
    FetchResult,
    audit_and_record,
    select_latest_runs,
    read_landed_searches,
    stage,
)
from offerlake.ingestion.scan import parse_calls
from offerlake.operators.pages import EMPTY, OK, get_latest_responses
from offerlake.operators.skew import semi_join
from offerlake.plans.paging import PAGE_KEY, SEARCH_COLUMNS
from offerlake.plans.repairs import find_failed_pages
from offerlake.sources.feeds import Feed
from offerlake.sources.lake import Lake
from offerlake.sources.raw_zone import DAY_PARTITION_COLUMNS
from offerlake.sources.stored import StoredTable
from offerlake.sources.tables import SCHEMAS
from offerlake.workspace import run_concurrently, materialize

FAILED_PAGES_SCHEMA = (
    "search_id bigint, page_no int, source string, dt date, reason string"
)


def retries_table(lake: Lake) -> StoredTable:
    """Return the table of all retry responses. The original responses are left in place."""
    return lake.table("retried_responses", SCHEMAS["responses"])


def failed_pages_table(lake: Lake) -> StoredTable:
    """Return the table of pages still failing after the last repair, with each retained response's failure reason."""
    return lake.table("still_broken_pages", FAILED_PAGES_SCHEMA)


def repair(fetch_result: FetchResult, feed: Feed, lake: Lake) -> DataFrame:
    """Retry the failed pages of landed searches, and republish the day partitions that change as a result.

    A retry response replaces the original only if it is usable. Each changed day is rewritten as if the original run
    had received those responses, even if that yields fewer lines, unless it would be empty. Pages recovered by an
    earlier repair are reused rather than requested again, so repairs are idempotent.

    Returns the number of pages retried and recovered per source and day, with the line counts before and after.
    """
    counts_before = count_lines_per_day(lake.raw.read(), "lines_before")
    searches = fetch_result.audit.select(*SEARCH_COLUMNS)
    retried_pages, recovered_calls = _retry_failed_pages(
        find_failed_pages(searches, fetch_result.calls), feed, lake
    )
    # No further pages were planned for a search whose first page failed, so fetch them once that page is recovered.
    resumed_searches = searches.join(
        recovered_calls.where("page_no = 0"), "search_id", "left_semi"
    )
    followup_pages, followup_calls = _retry_failed_pages(
        find_failed_pages(
            resumed_searches, _upsert_retried_calls(fetch_result.calls, recovered_calls)
        ),
        feed,
        lake,
    )
    retried_pages = retried_pages.union(followup_pages)
    recovered_calls = recovered_calls.union(followup_calls)

    repaired_result = audit_and_record(
        searches, _upsert_retried_calls(fetch_result.calls, recovered_calls), lake
    )
    latest_runs = select_latest_runs(repaired_result)
    page_status = retried_pages.join(
        recovered_calls.select(*PAGE_KEY, F.lit(True).alias("is_mended")),
        PAGE_KEY,
        "left",
    )
    changed_days, _ = run_concurrently(
        lake.spark,
        lambda: materialize(
            _find_changed_days(latest_runs, read_landed_searches(lake))
        ),
        lambda: failed_pages_table(lake).publish(
            page_status.where("is_mended IS NULL")
        ),
    )
    lake.raw.publish(
        stage(
            repaired_result.calls,
            semi_join(latest_runs, changed_days, DAY_PARTITION_COLUMNS),
            lake,
        )
    )

    retry_counts = page_status.groupBy(*DAY_PARTITION_COLUMNS).agg(
        F.count("*").alias("n_requested"), F.count("is_mended").alias("n_mended")
    )
    counts_after = count_lines_and_refs_per_day(lake.raw.read(), "lines_after")
    report_parts = (
        searches.select(*DAY_PARTITION_COLUMNS).distinct(),
        retry_counts,
        counts_before,
        counts_after,
        changed_days.withColumn("rewritten", F.lit(True)),
    )
    return (
        reduce(
            lambda acc, df: acc.join(df, list(DAY_PARTITION_COLUMNS), "left"),
            report_parts,
        )
        .fillna(0)
        .fillna(False)
    )


def _retry_failed_pages(
    failed_pages: DataFrame, feed: Feed, lake: Lake
) -> tuple[DataFrame, DataFrame]:
    """Retry failed pages. Return the pages with their `reason`, and usable responses from this or earlier repairs."""
    pages = materialize(
        failed_pages.selectExpr(
            *SEARCH_COLUMNS, "page_no", "row_range", "outcome AS reason"
        )
    )
    retries = retries_table(lake)

    def read_usable_responses() -> DataFrame:
        responses = get_latest_responses(
            parse_calls(semi_join(retries.read(), pages, PAGE_KEY))
        )
        return responses.where(F.col("outcome").isin(OK, EMPTY))

    pending_pages = (
        pages.join(read_usable_responses(), PAGE_KEY, "left_anti")
        if retries.live_folders()
        else pages
    )
    retries.append(feed.fetch_pages(pending_pages))
    return pages, read_usable_responses()


def _upsert_retried_calls(calls: DataFrame, recovered_calls: DataFrame) -> DataFrame:
    return calls.join(recovered_calls, PAGE_KEY, "left_anti").unionByName(
        recovered_calls
    )


def _find_changed_days(latest_runs: DataFrame, landed_searches: DataFrame) -> DataFrame:
    """Return the day partitions in `latest_runs` whose searches or page counts differ from those already landed."""
    comparison_key = [*DAY_PARTITION_COLUMNS, "search_id", "pages_kept"]
    signed_rows = latest_runs.select(*comparison_key, F.lit(1).alias("side")).union(
        landed_searches.select(*comparison_key, F.lit(-1))
    )
    mismatches = (
        signed_rows.groupBy(comparison_key)
        .agg(F.sum("side").alias("side"))
        .where("side != 0")
    )
    return mismatches.select(*DAY_PARTITION_COLUMNS).intersect(
        latest_runs.select(*DAY_PARTITION_COLUMNS)
    )
