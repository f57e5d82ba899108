"""Ingestion jobs that run on the tables in a data directory, replaying recorded calls in place of live feeds.

Jobs write to the lake at `output_dir`, or to a new one in the shared workspace.
"""

import math
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.ingestion import (
    audit,
    backfill,
    counts,
    daily,
    exports,
    landing,
    lineage,
    repair,
    retention,
    revisions,
    scan,
)
from offerlake.operators.days import with_landing_key
from offerlake.operators.documents import with_offer_ref
from offerlake.operators.pages import OK, get_latest_responses
from offerlake.plans import paging
from offerlake.protocol import PAGED, RANGE
from offerlake.sources import raw_zone
from offerlake.sources.chunked import ChunkingPolicy, QuotaExceededError, ReplayedFeed
from offerlake.sources.feeds import Feed, RecordedFeed
from offerlake.sources.http import HttpFeed
from offerlake.sources.lake import Lake
from offerlake.sources.tables import load_table, load_tables
from offerlake.workspace import materialize

EXAMPLE_RUN_TIME = datetime(2024, 1, 16, 6)
EXAMPLE_INTERRUPTION = date(2024, 1, 31)
EXAMPLE_EXPIRY_TIME = datetime(2024, 3, 4, 12)

_PAGE_COLUMNS = ("search_id", "page_no", "response_id", "outcome", "n_offers")


def ingest_range_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all range feed searches, replacing empty JSON objects with null, and return the written lines."""
    return _ingest_source(spark, data_dir, Lake(spark, output_dir), RANGE)


def ingest_paged_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all paged feed searches with payloads unchanged, and return the written lines."""
    return _ingest_source(spark, data_dir, Lake(spark, output_dir), PAGED)


def daily_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = EXAMPLE_RUN_TIME,
) -> DataFrame:
    """Ingest the previous day's offers from both feeds, and report each source's counts and output location."""
    return daily.daily_run(
        *replay_feeds(spark, data_dir), Lake(spark, output_dir), run_time
    )


def ingest_complete_searches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest only the searches that were fetched completely."""
    return landing.ingest_complete_searches(
        *replay_feeds(spark, data_dir), Lake(spark, output_dir)
    )


def backfill_raw_zone(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore the raw zone from earlier runs, then backfill all searches into it."""
    return backfill.backfill(
        *replay_feeds(spark, data_dir), restore_raw_zone(spark, data_dir, output_dir)
    )


def resume_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_after: date = EXAMPLE_INTERRUPTION,
) -> DataFrame:
    """Interrupt a backfill with the day after `stop_after` fetched but not landed, then resume it."""
    lake = Lake(spark, output_dir)
    searches, feed = replay_feeds(spark, data_dir)
    first_attempt = backfill.BackfillAttempt.begin(searches, feed, lake)
    first_attempt.finish(first_attempt.fetch(stop_after))
    first_attempt.fetch(stop_after + timedelta(days=1))
    backfill.BackfillAttempt.begin(searches, feed, lake).run()
    return backfill.backfill_progress(lake)


def publish_raw_days(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore the raw zone, simulate a run interrupted before publishing, then land all searches.

    Returns each day's visible line count after the interruption and a summary of its final contents.
    """
    lake = restore_raw_zone(spark, data_dir, output_dir)
    fetch_result = landing.fetch(*replay_feeds(spark, data_dir), lake)
    unpublished_days = landing.stage(
        fetch_result.calls, landing.select_latest_runs(fetch_result), lake
    )
    object_names = {day.object_name for day in (*lake.raw.days(), *unpublished_days)}
    counts_before_publish = counts.count_lines_per_day(
        lake.raw.read(lake.raw.resolve(*object_names)), "lines_meanwhile"
    )
    landing.land(fetch_result, lake)
    day_summaries = counts.summarize_day_boundaries(
        lake.raw.read_placed(lake.raw.resolve(*object_names))
    )
    return with_landing_key(
        day_summaries.join(counts_before_publish, ["source", "dt"], "left")
    ).select(
        "source",
        "dt",
        "object_name",
        "lines_meanwhile",
        "n_lines",
        "first_ref",
        "last_ref",
    )


def expire_raw_publications(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = EXAMPLE_EXPIRY_TIME,
) -> DataFrame:
    """Restore a zone's publication history, and expire publications that have been unreferenced for a week.

    Returns each expired publication with its day's current publication and line count after expiry.
    """
    zone = _restore_publication_history(spark, data_dir, output_dir).raw
    expired = retention.expire_publications(spark, zone.root, run_time)
    object_names = [
        row.object_name
        for row in with_landing_key(expired).select("object_name").distinct().collect()
    ]
    current_counts = counts.count_lines_per_day(
        zone.read(zone.resolve(*object_names)), "current_lines"
    )
    return expired.join(current_counts, ["source", "dt"], "left").select(
        retention.restored_id("publication").alias("publication_id"),
        *("source", "dt", "reason", "unused_since", "n_lines", "n_bytes"),
        retention.restored_id("current").alias("current_id"),
        "current_lines",
    )


def diff_raw_publications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore a zone's publication history, and diff each publication against the one it replaced."""
    return revisions.diff_publications(
        _restore_publication_history(spark, data_dir, output_dir).raw
    ).select(
        retention.restored_id("publication").alias("publication_id"),
        retention.restored_id("replaced").alias("replaced_id"),
        *("source", "dt", "n_kept", "n_added", "n_removed", "first_change"),
    )


def restore_shrunken_days(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore a zone's publication history, and roll back each day truncated by a rerun to its largest version.

    Returns every published day with its line and byte counts after the rollback.
    """
    lake = _restore_publication_history(spark, data_dir, output_dir)
    rollback_report = revisions.restore_shrunken_days(lake)
    return rollback_report.join(
        raw_zone.count_landed(lake.raw.read()), ["source", "dt"]
    ).select(
        *(
            "source",
            "dt",
            retention.restored_id("publication").alias("publication_id"),
            "lines_before",
        ),
        *(retention.restored_id("restored").alias("restored_id"), "n_lines", "n_bytes"),
    )


def resume_page_fetch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fetch all searches under a quota of five pages per four searches, resuming in a second run if it is exceeded.

    Returns each page with its chunk number, run number, request count and latest response id.
    """
    lake = Lake(spark, output_dir)
    searches, responses = load_tables(spark, data_dir, "searches", "responses")
    chunk_pages = max(math.ceil(searches.count() / 4), 1)
    limited_feed = ReplayedFeed(
        responses,
        lake,
        ChunkingPolicy(chunk_pages=chunk_pages, page_quota=5 * chunk_pages),
    )
    last_chunk_before_resume = None
    try:
        limited_feed.fetch(searches)
    except QuotaExceededError:
        last_chunk_before_resume = (
            limited_feed.calls.read().agg(F.max("chunk_no")).first()[0]
        )
        ReplayedFeed(responses, lake, ChunkingPolicy(chunk_pages=chunk_pages)).fetch(
            searches
        )
    calls_by_page = limited_feed.calls.read().groupBy(*paging.PAGE_KEY)
    return calls_by_page.agg(
        F.max("chunk_no").alias("chunk_no"),
        F.when(F.max("chunk_no") > F.lit(last_chunk_before_resume), 2)
        .otherwise(1)
        .alias("run_no"),
        F.count_distinct("chunk_no").alias("n_requests"),
        F.max("response_id").alias("response_id"),
    )


def retry_broken_searches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all searches, retry failed pages against `retry_responses`, and republish the repaired days."""
    lake = Lake(spark, output_dir)
    fetch_result = landing.fetch(*replay_feeds(spark, data_dir), lake)
    landing.land(fetch_result, lake)
    retries = load_table(spark, data_dir, "retry_responses").withColumnRenamed(
        "retry_id", "response_id"
    )
    return repair.repair(fetch_result, RecordedFeed(retries), lake)


def trace_landed_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all searches, then trace each line to its search, keyword and result position using only the lake."""
    lake = Lake(spark, output_dir)
    landing.ingest(*replay_feeds(spark, data_dir), lake)
    return lineage.trace_lines(lake)


def fetch_live_feeds(spark: SparkSession, data_dir: str, feed: HttpFeed) -> DataFrame:
    """Fetch all searches over HTTP, and return every call made, as recorded in the feed's lake."""
    return feed.fetch(load_table(spark, data_dir, "searches"))


def audit_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the pages and offers fetched before each search's first bad page with the feed's advertised total."""
    search_audit = audit.audit_fetch(
        *load_tables(spark, data_dir, "searches", "responses")
    )
    return search_audit.select(
        "search_id",
        "source",
        "pages_planned",
        "pages_kept",
        "ending",
        "n_fetched",
        "advertised",
        "missing",
    )


def scan_range_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the pages of every range feed search, and return each page's outcome."""
    return scan.scan_feed(*replay_feeds(spark, data_dir, RANGE)).select(*_PAGE_COLUMNS)


def scan_paged_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the pages of every paged feed search, and return each page's outcome."""
    return scan.scan_feed(*replay_feeds(spark, data_dir, PAGED)).select(*_PAGE_COLUMNS)


def union_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union each search's first page with the remaining pages planned from it, keeping only successful pages."""
    searches, responses = load_tables(spark, data_dir, "searches", "responses")
    calls = materialize(paging.classify_calls(responses))
    first_pages = paging.first_pages_with_responses(searches, calls)
    remaining_pages = paging.with_latest_responses(
        paging.expand_pages(paging.plan_searches(first_pages)), calls
    )
    return paging.union_pages(
        first_pages.select(*_PAGE_COLUMNS), remaining_pages.select(*_PAGE_COLUMNS)
    ).where(F.col("outcome") == OK)


def keep_page_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages of each search that precede its first empty or failed page."""
    searches, responses = load_tables(spark, data_dir, "searches", "responses")
    calls = materialize(paging.classify_calls(responses))
    return audit.keep_page_prefix(
        get_latest_responses(calls), audit.audit_searches(searches, calls)
    ).select(*_PAGE_COLUMNS)


def extract_yesterdays_offers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = EXAMPLE_RUN_TIME,
) -> DataFrame:
    """Export the stored offers that match the daily search, and read them back."""
    zone = Lake(spark, output_dir).zone("extracts")
    return exports.extract_yesterdays_offers(
        load_table(spark, data_dir, "offers"), zone, run_time
    )


def land_offers_ndjson(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export every offer version as a JSON line, and read the lines back."""
    lines = exports.export_offers(
        load_table(spark, data_dir, "offers"), Lake(spark, output_dir).zone("exports")
    )
    n_offices = F.array_size("offices").alias("n_offices")
    return lines.select(
        "source", "dt", "line_no", "record_id", "title", n_offices, "payload"
    )


def count_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, line count and size of each daily object in the raw zone."""
    return raw_zone.count_landed(load_table(spark, data_dir, "raw_lines"))


def land_ndjson(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the `raw_lines` table as daily files, and return per-day statistics computed from their contents."""
    return raw_zone.count_landed(
        restore_raw_zone(spark, data_dir, output_dir).raw.read()
    )


def order_by_arrival(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the `raw_lines` table as daily files, and return the lines numbered within each day partition."""
    zone = restore_raw_zone(spark, data_dir, output_dir).raw
    return zone.read_numbered().select("source", "dt", "line_no", "payload")


def replace_days(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore the raw zone, rewrite range feed days that contain empty JSON objects, and return per-day statistics."""
    zone = restore_raw_zone(spark, data_dir, output_dir).raw
    backfill.clean_landed_days(zone)
    return raw_zone.count_landed(zone.read())


def restore_raw_zone(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    source: str | None = None,
) -> Lake:
    """Write the `raw_lines` table, optionally filtered by source, as daily files in a lake's raw zone."""
    lake = Lake(spark, output_dir)
    lake.raw.land_ndjson(
        _filter_by_source(load_table(spark, data_dir, "raw_lines"), source), ["line_id"]
    )
    return lake


def _restore_publication_history(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Lake:
    lake = Lake(spark, output_dir)
    retention.restore_publications(
        *load_tables(spark, data_dir, "publications", "publication_lines"), lake.raw
    )
    return lake


def _ingest_source(
    spark: SparkSession, data_dir: str, lake: Lake, source: str
) -> DataFrame:
    landing.ingest(*replay_feeds(spark, data_dir, source), lake)
    lines = with_offer_ref(lake.raw.read_numbered(lake.raw.days(source=source)))
    return lines.select("dt", "line_no", "offer_ref", "payload")


def replay_feeds(
    spark: SparkSession, data_dir: str, source: str | None = None
) -> tuple[DataFrame, Feed]:
    """Return the searches in `data_dir`, optionally for one source, and a feed that replays their recorded calls."""
    searches, responses = load_tables(spark, data_dir, "searches", "responses")
    return _filter_by_source(searches, source), RecordedFeed(
        _filter_by_source(responses, source)
    )


def _filter_by_source(df: DataFrame, source: str | None) -> DataFrame:
    return df.where(F.col("source") == source) if source else df
