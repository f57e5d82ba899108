"""Entry points that replay the tables in a data directory through the streaming jobs.

They write to the lake at `output_dir`, or to a new one in the shared workspace.
"""

from pyspark.sql import DataFrame, SparkSession

from offerlake.sources.lake import Lake
from offerlake.sources.tables import load_table, spread
from offerlake.streaming.offers import (
    DailyCounts,
    NewOffers,
    SeekerDigests,
    UpsertOffers,
)
from offerlake.streaming.replay import replay_days, replay_rows
from offerlake.streaming.responses import ErrorAlerts, LandResponses, SearchCompletion


def stream_land_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the offers from each response as it arrives, and count the lines written."""
    job = LandResponses(
        Lake(spark, output_dir), load_table(spark, data_dir, "searches")
    )
    return replay_rows(
        job, spread(load_table(spark, data_dir, "responses")), "fetched_at"
    )


def stream_search_completion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the progress of each search as its pages arrive."""
    job = SearchCompletion(Lake(spark, output_dir))
    return replay_rows(
        job, spread(load_table(spark, data_dir, "responses")), "fetched_at"
    )


def stream_error_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert on 15-minute windows in which a feed's error rate is at least 50%."""
    calls = load_table(spark, data_dir, "responses").drop("body")
    return replay_rows(ErrorAlerts(Lake(spark, output_dir)), calls, "fetched_at")


def stream_new_offers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit each offer the first time it appears in the raw zone."""
    return replay_days(
        NewOffers(Lake(spark, output_dir)), load_table(spark, data_dir, "raw_lines")
    )


def stream_upsert_offers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest version of each offer into the serving table."""
    offers = replay_rows(
        UpsertOffers(Lake(spark, output_dir)),
        load_table(spark, data_dir, "offers"),
        "received_at",
    )
    return offers.select(
        "offer_id", "record_id", "source", "updated_at", "title", "contract_type"
    )


def stream_daily_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily counts of the offers that match the daily search."""
    versions = load_table(spark, data_dir, "offers").select(
        "offer_id",
        "source",
        "received_at",
        "published_at_timestamp",
        "title",
        "description",
        "offices",
    )
    return replay_rows(DailyCounts(Lake(spark, output_dir)), versions, "received_at")


def stream_seeker_digests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each seeker's daily digests of new matching offers."""
    job = SeekerDigests(Lake(spark, output_dir), load_table(spark, data_dir, "seekers"))
    versions = load_table(spark, data_dir, "offers").select(
        "offer_id", "received_at", "offices", "skills"
    )
    return replay_rows(job, spread(versions), "received_at")
