"""Standalone queries that each run one ingestion step against the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.functions.dates import day_start_epoch, day_end_epoch
from offerlake.functions.text import contains_keyword
from offerlake.operators import days, documents, filters, pages
from offerlake.protocol import DEFAULT_COUNTRY, DEFAULT_KEYWORD, PAGED, RANGE
from offerlake.sources.tables import load_table, spread

EXAMPLE_DAY = date(2024, 1, 15)

_OFFER_COLUMNS = (
    "response_id",
    "pos",
    "source",
    "search_id",
    "page_no",
    "offer_ref",
    "n_fields",
    "payload",
)


def filter_created_day(
    spark: SparkSession, data_dir: str, day: date = EXAMPLE_DAY
) -> DataFrame:
    """Return the offer versions created on the given UTC day."""
    filtered_df = filters.filter_created_day(load_table(spark, data_dir, "offers"), day)
    return filtered_df.select("record_id", "offer_id", "source", "created_at")


def filter_published_epoch(
    spark: SparkSession, data_dir: str, day: date = EXAMPLE_DAY
) -> DataFrame:
    """Return the offer versions published between the first and last epoch second of `day`."""
    bounds = day_start_epoch(F.lit(day)), day_end_epoch(F.lit(day))
    filtered_df = filters.filter_published_epoch(
        load_table(spark, data_dir, "offers"), *bounds
    )
    return filtered_df.select(
        "record_id", "offer_id", "source", "published_at_timestamp"
    )


def filter_keyword(
    spark: SparkSession, data_dir: str, keyword: str = DEFAULT_KEYWORD
) -> DataFrame:
    """Return the offer versions containing `keyword` as a whole word, with a match flag per searched column."""
    filtered_df = filters.filter_keyword(load_table(spark, data_dir, "offers"), keyword)
    match_flags = (
        contains_keyword(F.col(name), F.lit(keyword)).alias(f"in_{name}")
        for name in filters.SEARCHED_TEXTS
    )
    return filtered_df.select("record_id", "offer_id", *match_flags)


def filter_office_country(
    spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Return the offer versions that have an office in `country`, with total and matching office counts."""
    filtered_df = filters.filter_office_country(
        load_table(spark, data_dir, "offers"), country
    )
    n_non_matching = F.size(F.array_remove("offices.country_code", country))
    return filtered_df.select(
        "record_id",
        "offer_id",
        F.size("offices").alias("n_offices"),
        (F.size("offices") - n_non_matching).alias("n_matching"),
    )


def classify_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome, offer count and reported total for each recorded response."""
    classified_df = pages.classify_pages(
        spread(load_table(spark, data_dir, "responses"))
    )
    return classified_df.select(
        "response_id", "search_id", "page_no", "outcome", "n_offers", "total"
    ).distinct()


def with_content_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row bounds and total from the Content-Range header of each range feed response."""
    responses = load_table(spark, data_dir, "responses").where(F.col("source") == RANGE)
    return (
        pages.with_content_range(responses)
        .select("response_id", "first_row", "last_row", "total_rows")
        .distinct()
    )


def unnest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all offers from successful responses, including pages that ingestion never reached."""
    return pages.unnest_pages(_load_calls(spark, data_dir, RANGE, PAGED)).select(
        *_OFFER_COLUMNS
    )


def unnest_range_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all offers from range feed responses."""
    return pages.unnest_pages(_load_calls(spark, data_dir, RANGE)).select(
        *_OFFER_COLUMNS
    )


def unnest_search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all hits from the first result of each paged feed response."""
    return pages.unnest_pages(_load_calls(spark, data_dir, PAGED)).select(
        *_OFFER_COLUMNS
    )


def null_empty_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw zone line with its empty JSON objects replaced by null."""
    cleaned_df = documents.null_empty_objects(
        spread(load_table(spark, data_dir, "raw_lines"))
    )
    return cleaned_df.select("line_id", "cleaned", "n_replaced")


def to_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize all columns of each offer version as single-line JSON."""
    versions = load_table(spark, data_dir, "offers")
    return documents.to_json_lines(versions, versions.columns).select(
        "record_id", "payload"
    )


def with_day_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search's target date, with its bounds as ISO strings and epoch seconds."""
    windows_df = days.with_day_window(load_table(spark, data_dir, "searches"))
    return windows_df.select(
        "search_id",
        "dt",
        "min_creation_date",
        "max_creation_date",
        "min_epoch",
        "max_epoch",
    )


def with_landing_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw zone object name for each search's offers."""
    landing_keys_df = days.with_landing_key(
        days.with_search_day(load_table(spark, data_dir, "searches"))
    )
    return landing_keys_df.select("search_id", "source", "dt", "object_name")


def _load_calls(spark: SparkSession, data_dir: str, *sources: str) -> DataFrame:
    return pages.deduplicate_calls(
        load_table(spark, data_dir, "responses").where(F.col("source").isin(*sources))
    )
