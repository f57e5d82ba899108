"""Streaming jobs that process raw lines and offer versions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.functions.dates import epoch_day
from offerlake.functions.offers import office_town_codes
from offerlake.functions.text import normalize_skills
from offerlake.operators.filters import filter_keyword, filter_office_country
from offerlake.operators.skew import NUM_SALTS, find_hot_keys, salted_join
from offerlake.operators.versions import VERSION_ORDER, current_offers
from offerlake.protocol import DEFAULT_COUNTRY, DEFAULT_KEYWORD
from offerlake.sources.files import Folder
from offerlake.sources.lake import Lake
from offerlake.sources.raw_zone import DAY_PARTITION_COLUMNS, DayFiles
from offerlake.sources.stored import MinValueTable
from offerlake.sources.tables import SCHEMAS
from offerlake.staging.validation import filter_valid_lines
from offerlake.streaming.job import (
    RunningJob,
    StreamChain,
    StreamJob,
    cached,
    deduplicate_stream,
)
from offerlake.workspace import materialize

# "Wide" rows, with more skills than this, would explode into too many pairs. They join on tagged single skills instead.
MAX_PAIRED_SKILLS = 12
_WIDE_OFFER_TAG = "wide offer"
_WIDE_SEEKER_TAG = "wide seeker"

# A join key with this many seekers is hot, and its offers are salted across many buckets. Other keys use the minimum.
_HOT_KEY_THRESHOLD = 32
_MIN_SALT_BUCKETS = 2

_JOIN_KEYS = ["key_hash", "town_code", "key"]
_OFFER_KEY = ("source", "offer_ref")
_OBSERVATION_SCHEMA = "source string, offer_ref string, first_dt date"


class OfferObservations(StreamJob):
    """Records the offers seen in each micro-batch of raw zone partitions. A replayed batch may write duplicates."""

    name = "offer_sightings"

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        lines = self.lake.raw.read([DayFiles(*day) for day in batch.collect()])
        observations = (
            filter_valid_lines(lines)
            .groupBy(*_OFFER_KEY)
            .agg(F.min("dt").alias("first_dt"))
        )
        observations.write.parquet(self.lake.path(self.name), mode="append")

    def result(self) -> DataFrame:
        """Return the observations as a streaming DataFrame."""
        Folder(self.lake.spark, self.lake.path(self.name)).create()
        return self.lake.spark.readStream.schema(_OBSERVATION_SCHEMA).parquet(
            self.lake.path(self.name)
        )


class NewOffers(StreamJob):
    """Appends each offer to `new_offers` when it first appears in the raw zone. Assumes days arrive in order.

    One query extracts observations from published partitions, and a second keeps each offer's first observation in
    keyed state. A micro-batch therefore looks up only its own offers and never scans earlier output.
    """

    name = "new_offers"

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.offers = lake.table("new_offers", _OBSERVATION_SCHEMA)

    def start(self, stream: DataFrame, interval: str | None = None) -> RunningJob:
        observations_job = OfferObservations(self.lake)
        upstream_query = observations_job.start(stream, interval)
        if interval:
            return StreamChain(
                upstream_query, super().start(observations_job.result(), interval)
            )
        upstream_query.awaitTermination()
        return super().start(observations_job.result())

    def transform(self, stream: DataFrame) -> DataFrame:
        # In a streaming query, current_timestamp() is the micro-batch timestamp, which is stable across replays.
        offers = stream.withColumn("batch", F.current_timestamp()).groupBy(*_OFFER_KEY)
        return offers.agg(
            F.min("first_dt").alias("first_dt"),
            (F.min("batch") == F.max("batch")).alias("is_new"),
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.offers.append_batch(batch.where("is_new"), batch_id)

    def result(self) -> DataFrame:
        """Return all rows emitted downstream."""
        return self.offers.read()


class UpsertOffers(StreamJob):
    """Upserts the latest version of each offer into `serving_offers`, even when versions arrive out of order.

    The table orders each offer's rows by version, so the job is stateless and a micro-batch writes only its own rows.
    """

    name = "upsert_offers"

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.offers = lake.keyed_table(
            "serving_offers", SCHEMAS["offers"], ["offer_id"], VERSION_ORDER
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.offers.append_batch(current_offers(batch), batch_id)

    def result(self) -> DataFrame:
        """Return the current offers."""
        return self.offers.read()


class DailyCounts(StreamJob):
    """Counts the offers matching the daily search per source and day, including late arrivals."""

    name = "daily_counts"

    def __init__(
        self, lake: Lake, keyword: str = DEFAULT_KEYWORD, country: str = DEFAULT_COUNTRY
    ):
        super().__init__(lake)
        self.keyword = keyword
        self.country = country
        self.counts = lake.keyed_table(
            "daily_counts",
            "source string, dt date, n_offers bigint",
            DAY_PARTITION_COLUMNS,
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        dated_offers = stream.withColumn(
            "dt", epoch_day(F.col("published_at_timestamp"))
        ).dropna(subset="dt")
        matching_offers = filter_keyword(
            filter_office_country(dated_offers, self.country), self.keyword
        )
        return (
            deduplicate_stream(matching_offers, [*DAY_PARTITION_COLUMNS, "offer_id"])
            .groupBy(*DAY_PARTITION_COLUMNS)
            .agg(F.count("*").alias("n_offers"))
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.counts.append_batch(batch, batch_id)

    def result(self) -> DataFrame:
        """Return the latest count for each source and day."""
        return self.counts.read()


class SeekerDigests(StreamJob):
    """Matches seekers to offers in their town that list at least two of their skills, announcing each match once.

    Streaming state holds the first seen date of each distinct offer version, so it does not grow with the number of
    seekers. The announcements table keeps the earliest date for each seeker and offer.
    """

    name = "seeker_digests"

    def __init__(self, lake: Lake, seekers: DataFrame):
        super().__init__(lake)
        profiles = seekers.select(
            "seeker_id", "town_code", normalize_skills(F.col("skills")).alias("own")
        ).dropna()
        self.interests = materialize(
            _explode_match_keys(
                profiles,
                "own",
                narrow=[_WIDE_OFFER_TAG],
                wide=[_WIDE_OFFER_TAG, _WIDE_SEEKER_TAG],
            )
        )
        self._offer_tags = (
            []
            if profiles.where(F.size("own") > MAX_PAIRED_SKILLS).isEmpty()
            else [_WIDE_SEEKER_TAG]
        )
        is_hot_key = find_hot_keys(self.interests, _JOIN_KEYS[:1], _HOT_KEY_THRESHOLD)
        self._salts = (
            _MIN_SALT_BUCKETS
            if is_hot_key is None
            else F.when(is_hot_key, NUM_SALTS).otherwise(_MIN_SALT_BUCKETS)
        )
        self.announcements = MinValueTable(
            lake.spark,
            lake.path("announcements"),
            "seeker_id bigint, offer_id bigint, dt date",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        received_date = F.col("received_at").cast("date").alias("dt")
        required_skills = normalize_skills(F.col("skills")).alias("asked")
        versions = stream.select(
            "offer_id",
            received_date,
            required_skills,
            office_town_codes().alias("towns"),
        )
        first_seen = versions.groupBy("offer_id", "asked", "towns").agg(
            F.min("dt").alias("dt")
        )
        offers_by_town = first_seen.withColumn("town_code", F.explode("towns")).drop(
            "towns"
        )
        keyed_offers = _explode_match_keys(
            offers_by_town, "asked", narrow=self._offer_tags, wide=[_WIDE_OFFER_TAG]
        )
        # Joining on a town and a skill pair yields only true matches, even if one of the skills is very common.
        candidates = salted_join(
            keyed_offers, self.interests, _JOIN_KEYS, ["offer_id"], self._salts
        )
        return candidates.where(
            "own IS NULL OR size(array_intersect(own, asked)) >= 2"
        ).select("seeker_id", "offer_id", "dt")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as matches:
            self.announcements.append_batch(matches, batch_id)

    def result(self) -> DataFrame:
        """Return one digest per seeker and day, with its offer count and lowest offer id."""
        digests = self.announcements.read().groupBy("seeker_id", "dt")
        return digests.agg(
            F.count("*").alias("n_offers"), F.min("offer_id").alias("first_offer_id")
        )


def _explode_match_keys(
    df: DataFrame, skills_col: str, narrow: list[str], wide: list[str]
) -> DataFrame:
    """Explode to one row per join `key` from `_match_keys`. Only single-skill keys need and retain the skills array."""
    exploded = df.withColumn("key", F.explode(_match_keys(skills_col, narrow, wide)))
    # Sorting on a hash first avoids most string comparisons in the join.
    key_hash = F.xxhash64("town_code", "key")
    return exploded.withColumns(
        {
            "key_hash": key_hash,
            skills_col: F.when(F.size("key") == 1, F.col(skills_col)),
        }
    )


def _match_keys(skills_col: str, narrow: list[str], wide: list[str]) -> Column:
    """Build join keys from sorted skills: every skill pair, plus each skill prefixed with each `narrow` tag.

    Rows with more than `MAX_PAIRED_SKILLS` skills get only single-skill keys, prefixed with each `wide` tag.
    """
    pairs_expr = f"flatten(transform({skills_col}, (a, at) -> transform(slice({skills_col}, 1, at), b -> array(b, a))))"
    narrow_keys, wide_keys = (
        [
            F.expr(f"transform({skills_col}, skill -> array('{tag}:' || skill))")
            for tag in tags
        ]
        for tags in (narrow, wide)
    )
    is_wide = F.size(skills_col) > MAX_PAIRED_SKILLS
    return F.when(is_wide, F.concat(*wide_keys)).otherwise(
        F.concat(F.expr(pairs_expr), *narrow_keys)
    )
