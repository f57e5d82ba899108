"""Export offers stored as typed rows to a raw zone."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.functions.dates import day_start_epoch, day_end_epoch, utc_day
from offerlake.operators.documents import to_json_lines
from offerlake.operators.filters import (
    filter_keyword,
    filter_office_country,
    filter_published_epoch,
)
from offerlake.operators.skew import semi_join
from offerlake.operators.versions import current_offers
from offerlake.protocol import DEFAULT_COUNTRY, DEFAULT_KEYWORD
from offerlake.sources.raw_zone import (
    DAY_PARTITION_COLUMNS,
    RawZone,
    count_landed,
    order_by_arrival,
)
from offerlake.workspace import materialize

EXPORTED_COLUMNS = [
    "record_id",
    "offer_id",
    "title",
    "description",
    "published_at_timestamp",
    "offices",
    "skills",
]


def export_offers(versions: DataFrame, zone: RawZone) -> DataFrame:
    """Write rows as JSON lines partitioned by source and received date, then read them back numbered and parsed."""
    export_rows = versions.select(
        "source", F.col("received_at").cast("date").alias("dt"), *EXPORTED_COLUMNS
    )
    zone.replace_days(
        to_json_lines(order_by_arrival(export_rows, ["record_id"]), EXPORTED_COLUMNS)
    )
    parsed_offer = F.from_json("payload", versions.select(EXPORTED_COLUMNS).schema)
    return (
        zone.read_numbered()
        .withColumn("offer", parsed_offer)
        .select(*DAY_PARTITION_COLUMNS, "line_no", "offer.*", "payload")
    )


def extract_yesterdays_offers(
    versions: DataFrame,
    zone: RawZone,
    run_time: datetime,
    keyword: str = DEFAULT_KEYWORD,
    country: str = DEFAULT_COUNTRY,
) -> DataFrame:
    """Run the daily search against stored offers instead of a feed, write the matches, and read them back.

    An offer matches if its current version was published on the UTC day before `run_time`, mentions the keyword
    and has an office in the country.
    """
    yesterday = utc_day(run_time) - timedelta(days=1)
    day = F.lit(yesterday)
    published = filter_published_epoch(
        versions, day_start_epoch(day), day_end_epoch(day)
    )
    candidates = materialize(
        current_offers(
            filter_keyword(filter_office_country(published, country), keyword)
        )
    )
    # Read full rows only for the target day. Checking that they are current needs only those offers' version columns.
    current_matches = candidates.join(
        current_offers(semi_join(versions, candidates, ["offer_id"])).select(
            "record_id"
        ),
        "record_id",
    )
    zone.land_ndjson(
        to_json_lines(current_matches, versions.columns).withColumn("dt", day),
        ["offer_id"],
    )

    lines = zone.read(
        [
            day_files
            for day_files in zone.days()
            if day_files.dt == yesterday.isoformat()
        ]
    )
    # Safe to broadcast: a single day has only one row per source.
    object_stats = F.broadcast(count_landed(lines))
    offers = lines.join(object_stats, list(DAY_PARTITION_COLUMNS)).withColumn(
        "offer", F.from_json("payload", "offer_id bigint, title string")
    )
    return offers.selectExpr("offer.*", "object_name", "n_lines AS n_in_object")
