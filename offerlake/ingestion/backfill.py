"""Multi-day backfills that can resume after an interruption."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.ingestion.counts import count_lines_and_refs_per_day, count_lines_per_day
from offerlake.ingestion.landing import FetchResult, OnError, fetch, ingest, land
from offerlake.operators.days import with_search_day
from offerlake.operators.documents import null_empty_objects
from offerlake.operators.skew import lookup_join
from offerlake.protocol import RANGE
from offerlake.sources.feeds import Feed
from offerlake.sources.lake import Lake
from offerlake.sources.raw_zone import DAY_PARTITION_COLUMNS, RawZone
from offerlake.sources.stored import StoredTable
from offerlake.workspace import materialize

# Attempts with the same name share a checkpoint. Use a new name to refetch all days, e.g. after adding a keyword.
DEFAULT_NAME = "backfill"


def backfill(
    searches: DataFrame, feed: Feed, lake: Lake, on_error: OnError = OnError.TRUNCATE
) -> DataFrame:
    """Ingest searches, overwriting matching raw partitions, and report each day as `added`, `replaced` or `kept`.

    Line counts are read from the files before and after ingestion. A day is kept unchanged if all of its searches
    failed or were empty.
    """
    counts_before = count_lines_per_day(lake.raw.read(), "lines_before")
    landed = (
        ingest(searches, feed, lake, on_error)
        .groupBy(*DAY_PARTITION_COLUMNS)
        .agg(F.lit(True).alias("landed"))
    )
    counts_after = count_lines_per_day(lake.raw.read(), "lines_after")
    days = counts_after.join(counts_before, list(DAY_PARTITION_COLUMNS), "left").join(
        landed, list(DAY_PARTITION_COLUMNS), "left"
    )
    outcome = "CASE WHEN lines_before IS NULL THEN 'added' WHEN landed THEN 'replaced' ELSE 'kept' END AS outcome"
    return days.selectExpr(
        *DAY_PARTITION_COLUMNS,
        outcome,
        "coalesce(lines_before, 0) AS lines_before",
        "lines_after",
    )


def clean_landed_days(zone: RawZone) -> None:
    """Rewrite range feed partitions to replace empty objects with null, preserving all lines and their order."""
    lines = null_empty_objects(zone.read_numbered(zone.days(source=RANGE)))
    lines = materialize(
        lines.selectExpr(
            *DAY_PARTITION_COLUMNS, "line_no", "cleaned AS payload", "n_replaced"
        )
    )
    affected_partitions = materialize(
        lines.where("n_replaced > 0").select(*DAY_PARTITION_COLUMNS).distinct()
    )
    zone.land_ndjson(
        lookup_join(lines, affected_partitions, DAY_PARTITION_COLUMNS), ["line_no"]
    )


def finished_days(lake: Lake, name: str = DEFAULT_NAME) -> StoredTable:
    """Return the named backfill's checkpoint table, which records the attempt that finished each source and day."""
    return lake.table(
        f"finished_days/{name}", "source string, dt date, finished_in int"
    )


@dataclass(frozen=True)
class BackfillAttempt:
    """A backfill attempt that can be safely interrupted at any point. Attempts share state only through the lake.

    Days are fetched without being published, then landed, then checkpointed. An interruption before landing leaves the
    raw zone unchanged. After an interruption between landing and checkpointing, the next attempt overwrites those days.
    """

    searches: DataFrame
    feed: Feed
    lake: Lake
    on_error: OnError
    name: str
    number: int

    @classmethod
    def begin(
        cls,
        searches: DataFrame,
        feed: Feed,
        lake: Lake,
        on_error: OnError = OnError.TRUNCATE,
        name: str = DEFAULT_NAME,
    ) -> "BackfillAttempt":
        """Start a new attempt, incrementing the last checkpointed attempt number."""
        last_attempt = (
            finished_days(lake, name).read().agg(F.max("finished_in")).first()[0] or 0
        )
        return cls(searches, feed, lake, on_error, name, last_attempt + 1)

    def pending(self) -> DataFrame:
        """Return the searches for days that no attempt has finished."""
        finished = finished_days(self.lake, self.name).read()
        return lookup_join(
            with_search_day(self.searches), finished, DAY_PARTITION_COLUMNS, "left_anti"
        )

    def fetch(self, last_day: date) -> FetchResult:
        """Fetch pending days up to and including `last_day` without publishing them."""
        return fetch(
            self.pending().where(F.col("dt") <= F.lit(last_day)), self.feed, self.lake
        )

    def finish(self, fetched: FetchResult) -> None:
        """Land the fetched days and checkpoint them as finished, including days with no offers."""
        land(fetched, self.lake, self.on_error)
        days = fetched.audit.groupBy(*DAY_PARTITION_COLUMNS).agg(
            F.lit(self.number).alias("finished_in")
        )
        finished_days(self.lake, self.name).append(days)

    def run(self, days_per_step: int = 92) -> None:
        """Process all pending days in batches, oldest first. An interruption loses at most one batch of work."""
        days = sorted(
            row.dt for row in self.pending().select("dt").distinct().collect()
        )
        while days:
            last_day = max(day for day in days if (day - days[0]).days < days_per_step)
            self.finish(self.fetch(last_day))
            days = [day for day in days if day > last_day]


def backfill_progress(lake: Lake) -> DataFrame:
    """Return each finished day with its attempt number and the counts of lines and distinct offer ids in its files."""
    counts = count_lines_and_refs_per_day(lake.raw.read(), "n_lines")
    return (
        finished_days(lake)
        .read()
        .join(counts, list(DAY_PARTITION_COLUMNS), "left")
        .fillna(0, ["n_lines", "n_refs"])
    )
