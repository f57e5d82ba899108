"""Streaming jobs that process HTTP responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.ingestion.landing import explode_payloads
from offerlake.operators.days import with_search_day
from offerlake.operators.documents import with_offer_ref
from offerlake.operators.pages import (
    EMPTY,
    OK,
    call_failed,
    classify_pages,
    deduplicate_calls,
    offer_payloads,
    with_content,
)
from offerlake.operators.skew import semi_join, semi_join_with_pushdown
from offerlake.plans.paging import plan_searches
from offerlake.session import get_parallelism
from offerlake.sources.lake import Lake
from offerlake.sources.raw_zone import DAY_PARTITION_COLUMNS, LINE_SCHEMA, JsonLines
from offerlake.sources.tables import SCHEMAS
from offerlake.streaming.job import StreamJob, cached, deduplicate_stream
from offerlake.workspace import run_concurrently

# Number of pages of a search stored in each streaming state entry.
PAGES_PER_ENTRY = 32

_LAST_PLANNED_EXPR = "coalesce(pages[0].last_page, 0) AS last_planned"


class LandResponses(StreamJob):
    """Appends each response's offers exactly once to JSON Lines files partitioned by source and day.

    Responses with no matching search go to the `orphan_responses` table.
    """

    name = "land_responses"

    def __init__(self, lake: Lake, searches: DataFrame):
        super().__init__(lake)
        self.search_days = with_search_day(searches).select("search_id", "dt")
        # Partition by batch within each day so replays are idempotent: a replayed batch overwrites its own partition.
        self.lines = JsonLines(
            lake.spark,
            lake.path("live"),
            f"{LINE_SCHEMA}, batch bigint",
            [*DAY_PARTITION_COLUMNS, "batch"],
        )
        self.orphans = lake.table("orphan_responses", SCHEMAS["responses"])
        self.seen = lake.table("seen_responses", "response_id bigint, batch bigint")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        has_search = F.col("dt").isNotNull()
        calls = with_content(
            deduplicate_calls(batch).join(self.search_days, "search_id", "left")
        )
        calls = calls.withColumn("payloads", F.when(has_search, offer_payloads())).drop(
            "document"
        )
        column_updates = {
            "body": F.when(~has_search, F.col("body")),
            "batch": F.lit(batch_id).cast("bigint"),
        }
        with cached(calls.withColumns(column_updates)) as calls:
            duplicates = semi_join_with_pushdown(
                self.seen.read().where(F.col("batch") < batch_id), calls, "response_id"
            )
            new_calls = calls.join(duplicates, "response_id", "left_anti")
            run_concurrently(
                self.lake.spark,
                lambda: self.lines.replace_partitions(
                    explode_payloads(new_calls, ["batch", "response_id"])
                ),
                lambda: self.orphans.append_batch(
                    new_calls.where(~has_search), batch_id
                ),
                lambda: self.seen.append_batch(new_calls, batch_id),
            )

    def result(self) -> DataFrame:
        """Return counts of written lines, distinct offer ids and JSON `null` lines per source and day."""
        lines = with_offer_ref(self.lines.read())
        return lines.groupBy(*DAY_PARTITION_COLUMNS).agg(
            F.count("*").alias("n_lines"),
            F.count_distinct("offer_ref").alias("n_refs"),
            F.count_if(F.col("payload") == "null").alias("n_null_lines"),
        )


class SearchCompletion(StreamJob):
    """Tracks each search's status (`complete`, `failed` or `waiting`) as its pages arrive in any order.

    Streaming state holds the latest response for each page in bounded-size entries, and each micro-batch emits the
    entries it updated. Almost all searches fit in one entry, which is enough to compute their status. Only "deep"
    searches, which span multiple entries, also have their entries stored in a table and aggregated from there.
    """

    name = "search_completion"

    def __init__(self, lake: Lake):
        super().__init__(lake)
        page_type = "struct<response_id: bigint, page_no: int, outcome: string, n_offers: int, last_page: int>"
        entry_schema = f"search_id bigint, entry bigint, pages array<{page_type}>"
        self.deep_entries = lake.keyed_table(
            "deep_search_pages", entry_schema, ["search_id", "entry"]
        )
        self.progress = lake.keyed_table(
            "search_progress",
            "search_id bigint, pages_expected int, pages_good int, n_offers bigint, progress string",
            ["search_id"],
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        calls = plan_searches(classify_pages(stream)).selectExpr(
            "search_id",
            "struct(response_id, page_no, outcome, n_offers, last_page) AS page",
            # Every call also updates its search's first entry, which holds the pagination plan.
            f"explode(array_distinct(array(0L, greatest(page_no, 0) DIV {PAGES_PER_ENTRY}))) AS entry",
        )
        calls = calls.withColumn(
            "slot", F.col("page.page_no") - F.col("entry") * PAGES_PER_ENTRY
        )
        slot_columns = [f"slot_{slot}" for slot in range(PAGES_PER_ENTRY)]
        latest_responses = (
            F.expr(f"max(if(slot = {slot}, page, NULL)) AS {name}")
            for slot, name in enumerate(slot_columns)
        )
        # Once any first-page response marks a search as deep, the flag stays set, so its stored entries never go stale.
        is_deep = F.expr(
            f"bool_or(entry > 0 OR slot <=> 0 AND page.last_page >= {PAGES_PER_ENTRY}) AS is_deep"
        )
        entries = calls.groupBy("search_id", "entry").agg(is_deep, *latest_responses)
        return entries.select(
            "search_id", "entry", F.array(*slot_columns).alias("pages"), "is_deep"
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Repartition because Spark cannot cache a batch that still reports its aggregation's output ordering. Keep the
        # partition count low, since every task derived from the batch sends the whole plan's metrics to the driver.
        with cached(
            batch.repartition(get_parallelism(self.lake.spark), "search_id", "entry")
        ) as entries:
            shallow_entries = entries.where("NOT is_deep")
            deep_entries = entries.where("is_deep")
            progress = _compute_search_status(
                _compute_entry_totals(
                    shallow_entries.selectExpr("*", _LAST_PLANNED_EXPR)
                )
            )
            if deep_entries.count():
                self.deep_entries.append_batch(deep_entries, batch_id)
                affected_entries = semi_join(
                    self.deep_entries.read(), deep_entries, ["search_id"]
                )
                progress = search_progress(affected_entries).unionByName(progress)
            self.progress.append_batch(progress, batch_id)

    def result(self) -> DataFrame:
        """Return the latest progress of every search seen so far."""
        return self.progress.read()


def search_progress(entries: DataFrame) -> DataFrame:
    """Compute search progress from each page's latest response, ignoring pages beyond the first page's plan."""
    plans = entries.where("entry = 0").selectExpr("search_id", _LAST_PLANNED_EXPR)
    searches = _compute_entry_totals(
        entries.join(plans.hint("merge"), "search_id")
    ).groupBy("search_id", "last_planned")
    agg_exprs = (
        "int(sum(pages_good)) AS pages_good",
        "sum(n_offers) AS n_offers",
        "bool_or(failed) AS failed",
    )
    return _compute_search_status(searches.agg(*map(F.expr, agg_exprs)))


def _compute_entry_totals(entries: DataFrame) -> DataFrame:
    """Compute each entry's successful page count, offer count and failure flag over pages up to `last_planned`."""
    expected_pages = "filter(pages, page -> page.page_no <= last_planned)"
    is_successful = f"answer.outcome IN ('{OK}', '{EMPTY}')"
    return entries.selectExpr(
        "search_id",
        "last_planned",
        f"size(filter({expected_pages}, answer -> {is_successful})) AS pages_good",
        f"aggregate({expected_pages}, 0L, (sum, answer) -> sum + answer.n_offers) AS n_offers",
        f"exists({expected_pages}, answer -> NOT {is_successful}) AS failed",
    )


def _compute_search_status(searches: DataFrame) -> DataFrame:
    progress_expr = "if(pages_good > last_planned, 'complete', if(failed, 'failed', 'waiting')) AS progress"
    return searches.selectExpr(
        "search_id",
        "last_planned + 1 AS pages_expected",
        "pages_good",
        "n_offers",
        progress_expr,
    )


class ErrorAlerts(StreamJob):
    """Maintains sliding-window call counts, setting `alert` when failures reach both `min_failed` and 50% of calls.

    Late-arriving calls are still counted, and may trigger or clear an alert.
    """

    name = "error_alerts"

    def __init__(
        self,
        lake: Lake,
        length: str = "15 minutes",
        slide: str = "5 minutes",
        min_failed: int = 4,
    ):
        super().__init__(lake)
        self.window = F.window("fetched_at", length, slide)
        self.min_failed = min_failed
        self.windows = lake.keyed_table(
            "error_alerts",
            "source string, window_start timestamp_ntz, n_calls bigint, n_failed bigint, alert boolean",
            ["source", "window_start"],
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        calls = deduplicate_stream(
            stream, ["response_id", "source", "fetched_at", "status"]
        )
        windows = calls.groupBy(
            "source", self.window["start"].alias("window_start")
        ).agg(
            F.count("*").alias("n_calls"), F.count_if(call_failed()).alias("n_failed")
        )
        return windows.withColumn(
            "alert",
            (F.col("n_failed") >= self.min_failed) & F.expr("2 * n_failed >= n_calls"),
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.windows.append_batch(batch, batch_id)

    def result(self) -> DataFrame:
        """Return the active alerts."""
        return self.windows.read().where("alert").drop("alert")
