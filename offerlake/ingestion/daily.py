"""Scheduled daily ingestion of the previous day's offers."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.functions.dates import utc_day
from offerlake.ingestion.landing import OnError, ingest
from offerlake.operators.days import with_landing_key
from offerlake.operators.filters import filter_created_day
from offerlake.protocol import SOURCES
from offerlake.sources.feeds import Feed
from offerlake.sources.lake import Lake
from offerlake.sources.tables import create_small_table


def schedule_searches(
    spark: SparkSession,
    keywords: Sequence[str],
    first_day: date,
    last_day: date,
    sources: Sequence[str] = SOURCES,
) -> DataFrame:
    """Generate one search per source, keyword and day in an inclusive date range.

    Search ids are derived from the source, keyword and day, so scheduling the same day again is idempotent.
    """
    source_keywords = [
        (source, keyword)
        for source in dict.fromkeys(sources)
        for keyword in dict.fromkeys(keywords)
    ]
    day_offsets = F.when(
        F.lit(first_day <= last_day),
        F.sequence(F.lit(1), F.lit((last_day - first_day).days + 1)),
    )
    runs = create_small_table(
        spark, source_keywords, "source string, keyword string"
    ).withColumn("day_no", F.explode(day_offsets))
    runs = runs.withColumn(
        "run_at", F.date_add(F.lit(first_day), "day_no").cast("timestamp_ntz")
    ).drop("day_no")
    return runs.select(F.xxhash64(*runs.columns).alias("search_id"), "*")


def daily_run(
    searches: DataFrame,
    feed: Feed,
    lake: Lake,
    run_time: datetime,
    on_error: OnError = OnError.TRUNCATE,
) -> DataFrame:
    """Ingest the searches due on the UTC date of `run_time`, and report each source's counts and output location.

    The date comes from `run_time` rather than the system clock, so a run that crosses midnight or is repeated later
    writes to the same object name. A source with no offers writes nothing but still appears in the report.
    """
    run_date = utc_day(run_time)
    due_searches = filter_created_day(searches, run_date, time="run_at")
    landed_searches = ingest(due_searches, feed, lake, on_error)
    schema = "source string, n_searches bigint, n_keywords bigint, n_offers bigint"
    partial_counts = (
        create_small_table(
            lake.spark, [(source, 0, 0, 0) for source in SOURCES], schema
        )
        .union(due_searches.selectExpr("source", "1", "0", "0"))
        .union(landed_searches.selectExpr("source", "0", "1", "n_fetched"))
    )
    count_columns = ("n_searches", "n_keywords", "n_offers")
    report = partial_counts.groupBy("source").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
    report = with_landing_key(
        report.withColumn("dt", F.lit(run_date - timedelta(days=1)))
    )
    return report.selectExpr(
        "source", "dt", "object_name", *count_columns, "n_offers > 0 AS written"
    )
