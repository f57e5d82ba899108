"""End-to-end ingestion: fetch, audit, deduplicate reruns, and land offers in the raw zone."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.functions.json_values import empty_objects_as_null
from offerlake.ingestion.audit import (
    AUDIT_SCHEMA,
    COMPLETE,
    CUT_SHORT,
    VOIDED,
    audit_searches,
    keep_page_prefix,
)
from offerlake.ingestion.scan import fetch_calls
from offerlake.operators.ordered import OrderedGroups, total
from offerlake.operators.pages import get_latest_responses
from offerlake.operators.skew import semi_join
from offerlake.operators.versions import latest_per_key
from offerlake.plans.paging import ALL_PAGES, PAGE_KEY, number_pages
from offerlake.protocol import RANGE
from offerlake.session import get_fan_out_partitions
from offerlake.sources.feeds import Feed
from offerlake.sources.lake import Lake
from offerlake.sources.raw_zone import DAY_PARTITION_COLUMNS, DayFiles, order_by_arrival
from offerlake.sources.stored import KeyedTable, StoredTable
from offerlake.sources.tables import create_small_table
from offerlake.workspace import run_concurrently, materialize

logger = logging.getLogger(__name__)

# Deduplication key: searches with the same values in these columns are reruns of each other.
RERUN_KEY = (*DAY_PARTITION_COLUMNS, "keyword")

REJECTED_SCHEMA = "search_id bigint, source string, dt date, keyword string, ending string, missing bigint"

LANDING_SCHEMA = "source string, dt date, keyword string, search_id bigint, pages_kept int, n_fetched bigint, publication string"
_LANDED_COLUMNS = [*RERUN_KEY, "search_id", "pages_kept", "n_fetched"]


class OnError(Enum):
    """Policy for handling an incomplete search."""

    TRUNCATE = "truncate"
    """Write the pages before the first bad one. Nothing is written for a voided search."""

    SKIP = "skip"
    """Skip the search. If none of its runs is complete, its previously landed lines stay in the day partition."""

    FAIL = "fail"
    """Raise an error before any offer is written."""


class IncompleteSearchError(RuntimeError):
    """Raised under `OnError.FAIL` when any search was voided or truncated."""


@dataclass(frozen=True)
class FetchResult:
    """Fetched and audited searches that have not yet been published to the raw zone."""

    calls: DataFrame
    audit: DataFrame
    n_incomplete: int


def audit_table(lake: Lake) -> KeyedTable:
    """Return the table of each fetched search's latest audit. `verdict` flags voided or truncated searches."""
    return lake.keyed_table("search_audit", AUDIT_SCHEMA, ["search_id"])


def fetch(searches: DataFrame, feed: Feed, lake: Lake) -> FetchResult:
    """Fetch and validate every page of the searches, and record the audit results."""
    return audit_and_record(searches, fetch_calls(searches, feed), lake)


def audit_and_record(searches: DataFrame, calls: DataFrame, lake: Lake) -> FetchResult:
    """Audit the searches against their parsed `calls`, and append the results to the audit table."""
    audit = audit_table(lake).append(audit_searches(searches, calls))
    n_voided, n_truncated = audit.agg(
        *(F.count_if(F.col("verdict") == verdict) for verdict in (VOIDED, CUT_SHORT))
    ).first()
    if n_voided or n_truncated:
        logger.warning(
            "%d searches were voided and %d cut short; see the table search_audit.",
            n_voided,
            n_truncated,
        )
    return FetchResult(calls, audit, n_voided + n_truncated)


def land(
    fetch_result: FetchResult, lake: Lake, on_error: OnError = OnError.TRUNCATE
) -> DataFrame:
    """Publish the offers from each search's latest usable run to the raw zone, and return those runs' audit rows.

    Day partitions that receive offers are fully overwritten, so `fetch_result` must cover all keywords for its days.
    Other partitions are unchanged. Lines are ordered by search, page and position, and offers are not deduplicated.
    """
    latest_runs = select_latest_runs(fetch_result, on_error)
    carryover_searches = (
        _find_carryover_searches(latest_runs, fetch_result, lake)
        if on_error is OnError.SKIP
        else None
    )
    lake.raw.publish(stage(fetch_result.calls, latest_runs, lake, carryover_searches))
    return latest_runs


def select_latest_runs(
    fetch_result: FetchResult, on_error: OnError = OnError.TRUNCATE
) -> DataFrame:
    """Return the audit row of each search's latest non-empty run allowed by the `on_error` policy."""
    if on_error is OnError.FAIL and fetch_result.n_incomplete:
        raise IncompleteSearchError(
            f"{fetch_result.n_incomplete} searches were not read in full; see the table search_audit."
        )
    is_acceptable = (
        F.col("verdict") != VOIDED
        if on_error is OnError.TRUNCATE
        else F.col("verdict") == COMPLETE
    )
    usable_runs = fetch_result.audit.where(is_acceptable & (F.col("n_fetched") > 0))
    return latest_per_key(usable_runs, RERUN_KEY, ["run_at", "search_id"])


def stage(
    calls: DataFrame,
    latest_runs: DataFrame,
    lake: Lake,
    carryover_searches: DataFrame | None = None,
) -> list[DayFiles]:
    """Write the day partitions for `latest_runs` and record which searches they contain, without publishing them.

    `carryover_searches` is a subset of `read_landed_searches` whose existing lines in the zone are preserved.
    """
    pages = keep_page_prefix(get_latest_responses(calls), latest_runs).select(
        *DAY_PARTITION_COLUMNS, *PAGE_KEY, "payloads"
    )
    landing_records = latest_runs.select(_LANDED_COLUMNS)
    if carryover_searches is not None:
        pages, landing_records = pages.union(
            _read_carryover_pages(carryover_searches, lake)
        ), landing_records.union(carryover_searches.select(_LANDED_COLUMNS))
    # Landing records only take effect on publish, so they can be written concurrently with the data.
    publication = lake.raw.new_publication()
    staged_days, _ = run_concurrently(
        lake.spark,
        lambda: lake.raw.stage(explode_payloads(pages, PAGE_KEY), publication),
        lambda: _landings_table(lake).append(
            landing_records.withColumn("publication", F.lit(publication))
        ),
    )
    return staged_days


def republish(lake: Lake, versions: Sequence[DayFiles]) -> None:
    """Roll day partitions back to earlier versions, one per day, preserving their lines, order and search lineage.

    The data is rewritten, so the earlier versions can still expire and streaming readers see a new publication.
    """
    if len({version.object_name for version in versions}) < len(versions):
        raise ValueError("Only one copy of a day can be current.")
    if versions:
        publication = lake.raw.new_publication()
        _landings_table(lake).append(
            read_landed_searches(lake, versions).withColumn(
                "publication", F.lit(publication)
            )
        )
        staged_days = lake.raw.stage(
            order_by_arrival(lake.raw.read_numbered(versions), ["line_no"]), publication
        )
        lake.raw.publish(lake.raw.with_emptied(staged_days, versions))


def read_landed_searches(
    lake: Lake, days: Sequence[DayFiles] | None = None
) -> DataFrame:
    """Return the searches landed in `days` (default: all current partitions), with `pages_kept` and `n_fetched`."""
    days = lake.raw.days() if days is None else days
    keys = [(day.source, date.fromisoformat(day.dt), day.publication) for day in days]
    publications = create_small_table(
        lake.spark, keys, "source string, dt date, publication string"
    )
    return (
        _landings_table(lake)
        .read()
        .join(publications, publications.columns, "left_semi")
    )


def with_line_offsets(landed_searches: DataFrame) -> DataFrame:
    """Add `lines_before`, each search's line offset within its day. `landed_searches` must cover whole days."""
    return (
        OrderedGroups.of(landed_searches, DAY_PARTITION_COLUMNS, ["search_id"])
        .fold(earlier={"lines_before": total(F.col("n_fetched"))})
        .rows
    )


def explode_line_numbers(search_offsets: DataFrame) -> DataFrame:
    """Explode each search from `with_line_offsets` into one row per `line_no`, treated as a single-offer page."""
    pages = number_pages(
        search_offsets,
        ALL_PAGES,
        "n_fetched - 1",
        get_fan_out_partitions(search_offsets.sparkSession),
    )
    # Force a sort-merge join: the optimizer estimates one row per search and might broadcast the exploded rows.
    return pages.selectExpr("*", "lines_before + page_no + 1 AS line_no").hint("merge")


def ingest(
    searches: DataFrame, feed: Feed, lake: Lake, on_error: OnError = OnError.TRUNCATE
) -> DataFrame:
    """Fetch and land the searches, and return the audit rows of those that landed."""
    return land(fetch(searches, feed, lake), lake, on_error)


def ingest_complete_searches(searches: DataFrame, feed: Feed, lake: Lake) -> DataFrame:
    """Land only complete searches, and quarantine the rest in `rejected_searches`.

    Returns one row per source, day and keyword with the landed search, if any, and the number of rejected searches.
    """
    fetch_result = fetch(searches, feed, lake)
    is_rejected = F.col("verdict") != COMPLETE
    lake.keyed_table("rejected_searches", REJECTED_SCHEMA, ["search_id"]).append(
        fetch_result.audit.where(is_rejected)
    )
    landed_searches = land(fetch_result, lake, OnError.SKIP).select(
        *RERUN_KEY, "search_id", "n_fetched"
    )
    counts = fetch_result.audit.groupBy(*RERUN_KEY).agg(
        F.count("*").alias("n_searches"), F.count_if(is_rejected).alias("n_rejected")
    )
    return counts.join(landed_searches, list(RERUN_KEY), "left").selectExpr(
        *RERUN_KEY,
        "search_id",
        "coalesce(n_fetched, 0) AS n_offers",
        "n_searches",
        "n_rejected",
    )


def explode_payloads(pages: DataFrame, order: Sequence[str]) -> DataFrame:
    """Explode page `payloads` into ordered lines, replacing empty JSON objects with null for the range feed only."""
    offers = pages.select(
        *DAY_PARTITION_COLUMNS, *order, F.posexplode("payloads").alias("pos", "payload")
    )
    lines = order_by_arrival(offers, [*order, "pos"])
    # Clean after sorting, or the sort's sampling pass would repeat the work. Payloads have no spaces between tokens.
    payload = F.col("payload")
    needs_cleaning = (F.col("source") == RANGE) & payload.contains("{}")
    return lines.withColumn(
        "payload",
        F.when(needs_cleaning, empty_objects_as_null(payload)).otherwise(payload),
    )


def _landings_table(lake: Lake) -> StoredTable:
    return lake.table("landings", LANDING_SCHEMA)


def _find_carryover_searches(
    latest_runs: DataFrame, fetch_result: FetchResult, lake: Lake
) -> DataFrame | None:
    """Return landed searches in the days being overwritten whose reruns are all incomplete, with `lines_before`."""
    if not fetch_result.n_incomplete or not lake.raw.days():
        return None
    search_offsets = with_line_offsets(
        semi_join(read_landed_searches(lake), latest_runs, DAY_PARTITION_COLUMNS)
    )
    keyword_status = fetch_result.audit.groupBy(*RERUN_KEY).agg(
        F.bool_and(F.col("verdict") != COMPLETE).alias("skipped")
    )
    carryover_searches = materialize(
        search_offsets.join(
            keyword_status.where("skipped"), list(RERUN_KEY), "left_semi"
        )
    )
    return None if carryover_searches.isEmpty() else carryover_searches


def _read_carryover_pages(carryover_searches: DataFrame, lake: Lake) -> DataFrame:
    """Read the existing raw zone lines of `carryover_searches` as single-offer pages."""
    partition_keys = (
        carryover_searches.selectExpr("source", "string(dt)").distinct().collect()
    )
    lines = lake.raw.read_numbered(
        [day for day in lake.raw.days() if (day.source, day.dt) in partition_keys]
    )
    return lines.join(
        explode_line_numbers(carryover_searches), [*DAY_PARTITION_COLUMNS, "line_no"]
    ).select(*DAY_PARTITION_COLUMNS, *PAGE_KEY, F.array("payload"))
