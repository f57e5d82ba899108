"""Entry points that run the planning jobs on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.plans import keywords, paging, repairs, windows
from offerlake.protocol import PAGED, RANGE
from offerlake.sources.tables import load_current_offers, load_tables


def build_range_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all range feed requests (keyword, date bounds and row range), up to the offset limit."""
    requests = paging.build_requests(
        paging.plan_pages(*_load_searches_and_first_calls(spark, data_dir, RANGE))
    )
    return requests.select(
        "search_id",
        "page_no",
        "keyword",
        "min_creation_date",
        "max_creation_date",
        "row_range",
    )


def build_paged_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all paged feed requests, each with its parameter string and JSON body."""
    requests = paging.build_requests(
        paging.plan_pages(*_load_searches_and_first_calls(spark, data_dir, PAGED))
    )
    return requests.select("search_id", "page_no", "params", "request_body")


def build_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the HTTP requests for both feeds: method, query parameters as JSON, and body."""
    requests = paging.build_requests(
        paging.plan_pages(
            *_load_searches_and_first_calls(spark, data_dir, RANGE, PAGED)
        )
    )
    return requests.select(
        "search_id",
        "page_no",
        "method",
        F.to_json("query").alias("query"),
        "request_body",
    )


def expand_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row ranges to request after the first page of each range search."""
    plans = paging.plan_searches(
        paging.first_pages_with_responses(
            *_load_searches_and_first_calls(spark, data_dir, RANGE)
        )
    )
    return paging.expand_pages(plans).select("search_id", "page_no", "row_range")


def expand_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page numbers to request after the first page of each paged search."""
    plans = paging.plan_searches(
        paging.first_pages_with_responses(
            *_load_searches_and_first_calls(spark, data_dir, PAGED)
        )
    )
    return paging.expand_pages(plans).select("search_id", "page_no")


def cap_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last page of each range search before and after applying the offset limit."""
    plans = paging.with_last_page(
        paging.first_pages_with_responses(
            *_load_searches_and_first_calls(spark, data_dir, RANGE)
        )
    )
    capped_plans = paging.cap_offsets(
        plans.withColumn("uncapped_last_page", F.col("last_page"))
    )
    return capped_plans.select("search_id", "uncapped_last_page", "last_page")


def plan_page_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the individual pages to retry."""
    return repairs.plan_page_retries(
        *load_tables(spark, data_dir, "searches", "responses")
    )


def find_missed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges to backfill for each keyword."""
    return repairs.find_missed_days(
        *load_tables(spark, data_dir, "searches", "responses")
    )


def plan_backfill_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the range feed's history into time windows that each fit in one page."""
    return windows.plan_backfill_windows(load_current_offers(spark, data_dir))


def keyword_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overlap in fetched offers for each pair of keywords."""
    return keywords.keyword_overlap(
        keywords.extract_keyword_hits(
            *load_tables(spark, data_dir, "searches", "responses")
        )
    )


def keyword_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select twenty keywords by greedy maximum coverage of distinct offers."""
    return keywords.keyword_cover(
        keywords.extract_keyword_hits(
            *load_tables(spark, data_dir, "searches", "responses")
        )
    )


def _load_searches_and_first_calls(
    spark: SparkSession, data_dir: str, *sources: str
) -> tuple[DataFrame, DataFrame]:
    source_filter = F.col("source").isin(*sources)
    searches, responses = load_tables(spark, data_dir, "searches", "responses")
    return searches.where(source_filter), paging.classify_calls(
        responses.where(source_filter & (F.col("page_no") == 0))
    )
