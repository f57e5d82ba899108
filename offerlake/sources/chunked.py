"""Fetch searches in bounded chunks, checkpointing each one so that a failure loses at most one chunk.

A *fetch* is one pass over a table of searches or pages. Empty marker files in the lake record its start and completion.
Fetching the same table again resumes an incomplete fetch, requesting only the pages that have no stored call or that
failed during an outage. If the previous fetch completed, all pages are requested again.
"""

import math
import time
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlake.operators.ordered import OrderedGroups, total
from offerlake.operators.pages import EMPTY, OK, TOO_MANY_REQUESTS, get_latest_responses
from offerlake.plans.paging import (
    ALL_PAGES,
    FIRST_PAGE,
    PAGE_KEY,
    SEARCH_COLUMNS,
    first_pages_with_responses,
    classify_calls,
    expand_pages,
    first_pages,
    plan_searches,
)
from offerlake.sources.feeds import RecordedFeed
from offerlake.sources.files import Folder
from offerlake.sources.lake import Lake
from offerlake.sources.tables import SCHEMAS
from offerlake.workspace import materialize

_COMPLETION_MARKER = ".ended"


@dataclass(frozen=True, kw_only=True)
class ChunkingPolicy:
    """Chunking, quota and resume settings for a fetch.

    Pages after a search's first are requested in waves, each reaching `wave_growth` times as far as the previous one.
    A larger value needs fewer waves, while a smaller one wastes fewer calls on a corrupt page count.

    Each wave is requested in chunks of at most `chunk_pages`. A run stops before the chunk that would exceed
    `page_quota` pages. An incomplete fetch can be resumed for `resume_hours`, after which its responses are stale.

    As a circuit breaker, a run also stops after a chunk in which one feed left at least `outage_pages` pages
    unanswered. A page that has failed in `outage_tries` outages is not retried, so every fetch can complete.
    """

    wave_growth: int = 64
    chunk_pages: int = 2_000
    page_quota: float = math.inf
    resume_hours: float = 72.0
    outage_pages: float = math.inf
    outage_tries: int = 3

    def __post_init__(self):
        if self.wave_growth < 2:
            raise ValueError("wave_growth must be at least 2")
        if not 1 <= self.chunk_pages <= self.page_quota:
            raise ValueError("chunk_pages must be from 1 to page_quota")
        if min(self.outage_pages, self.outage_tries) < 1:
            raise ValueError("outage_pages and outage_tries must be at least 1")


class QuotaExceededError(RuntimeError):
    """The run has exhausted its page quota. Its responses are stored, and the next run resumes from there."""


class FeedUnavailableError(RuntimeError):
    """A feed has stopped responding. The next run retries its unanswered pages and resumes from there."""


@dataclass
class _FetchState:
    fetch_id: str
    is_resumed: bool
    next_chunk: int = 0


class ChunkedFeed(ABC):
    """A feed that appends each chunk's calls to the lake's `responses` table before starting the next chunk.

    Feeds that would return different responses for the same pages must have different `identity` values.
    """

    def __init__(self, lake: Lake, policy: ChunkingPolicy, identity: str):
        self.calls = lake.table(
            "responses", f"{SCHEMAS['responses']}, fetch_id string, chunk_no int"
        )
        self._lake = lake
        self._pacing = policy
        self._identity = identity
        self._pages_left = policy.page_quota

    @abstractmethod
    def call(self, pages: DataFrame) -> DataFrame:
        """Return at least one `responses` row for each page in a chunk. A null id means that no call was made."""

    def fetch(self, searches: DataFrame) -> DataFrame:
        """Request the first page of each search, then its remaining pages, and return the calls made.

        A search stops early only after a wave with an empty page or no successful page. A transient error therefore
        does not stop pagination, and a corrupt page count cannot trigger millions of requests.
        """
        wave, pages = FIRST_PAGE, first_pages(searches)
        with self._fetch_of("searches", pages) as state:
            self._request(state, pages)
            plans = materialize(
                plan_searches(
                    first_pages_with_responses(
                        searches, classify_calls(self._made(state, wave))
                    )
                )
            )
            while (
                max_page := plans.where(F.col("last_page") >= wave.stop)
                .agg(F.max("last_page"))
                .first()[0]
            ):
                wave = range(
                    wave.stop, min(wave.stop * self._pacing.wave_growth, max_page + 1)
                )
                self._request(state, expand_pages(plans, wave))
                if wave.stop > max_page:
                    break
                should_continue = F.expr(
                    f"bool_or(outcome = '{OK}') AND NOT bool_or(outcome = '{EMPTY}') AS goes_on"
                )
                outcomes = (
                    get_latest_responses(classify_calls(self._made(state, wave)))
                    .groupBy("search_id")
                    .agg(should_continue)
                )
                plans = materialize(
                    plans.join(outcomes.where("goes_on"), "search_id", "left_semi")
                )
        return self._made(state, ALL_PAGES)

    def fetch_pages(self, pages: DataFrame) -> DataFrame:
        """Request only the given planned pages and return the calls made."""
        pages = materialize(pages)
        with self._fetch_of("pages", pages) as state:
            self._request(state, pages)
        return self._made(state, ALL_PAGES)

    @contextmanager
    def _fetch_of(self, kind: str, pages: DataFrame) -> Iterator[_FetchState]:
        """Resume the incomplete fetch for these initial pages, or start one. Mark it complete if the block succeeds."""
        checksum = F.sum(
            F.xxhash64(*SEARCH_COLUMNS, "page_no", "row_range").cast("decimal(38)")
        )
        digest = sha256(
            f"{self._identity} {kind} {pages.agg(checksum).first()[0]}".encode()
        ).hexdigest()[:32]
        journal = Folder(self._lake.spark, self._lake.path(f"fetches/{digest}"))
        now = time.time_ns() // 1_000
        marker = max(journal.find("[0-9]*"), default=f"0{_COMPLETION_MARKER}")
        started_at = int(marker.removesuffix(_COMPLETION_MARKER))
        is_resumed = (
            not marker.endswith(_COMPLETION_MARKER)
            and now - started_at <= self._pacing.resume_hours * 3_600e6
        )
        if not is_resumed:
            journal.touch(marker := f"{max(now, started_at + 1):020d}")
        state = _FetchState(f"{marker}-{digest}", is_resumed)
        if is_resumed:
            state.next_chunk = (
                self._stored(state).agg(F.max("chunk_no") + 1).first()[0] or 0
            )
        yield state
        journal.touch(marker + _COMPLETION_MARKER)

    def _request(self, state: _FetchState, pages: DataFrame) -> None:
        pending = (
            pages.join(self._settled(state), PAGE_KEY, "left_anti")
            if state.is_resumed
            else pages
        )
        for chunk, n_pages in _iter_chunks(pending, PAGE_KEY, self._pacing.chunk_pages):
            if n_pages > self._pages_left:
                raise QuotaExceededError(
                    f"The quota of {self._pacing.page_quota:,} pages is used up. Run again to go on."
                )
            self._pages_left -= n_pages
            chunk_columns = {
                "fetch_id": F.lit(state.fetch_id),
                "chunk_no": F.lit(state.next_chunk),
            }
            calls = self.calls.append(self.call(chunk).withColumns(chunk_columns))
            state.next_chunk += 1
            if n_pages >= self._pacing.outage_pages:
                self._stop_at_outage(calls)

    def _stop_at_outage(self, calls: DataFrame) -> None:
        unanswered = (
            _summarize_page_attempts(calls, self._pacing.outage_pages)
            .where("met_outage")
            .groupBy("source")
            .count()
        )
        if outages := [
            f"{n_pages:,} of the {source} feed"
            for source, n_pages in sorted(unanswered.collect())
        ]:
            raise FeedUnavailableError(
                f"Too many pages got no answer: {' and '.join(outages)}. Run again later to go on."
            )

    def _settled(self, state: _FetchState) -> DataFrame:
        """Return the pages to skip on resume: those attempted outside an outage or with no outage retries left."""
        pages = _summarize_page_attempts(
            self._stored(state), self._pacing.outage_pages
        ).groupBy(*PAGE_KEY)
        is_settled = ~F.bool_and("met_outage") | (
            F.count("*") >= self._pacing.outage_tries
        )
        return pages.agg(is_settled.alias("is_settled")).where("is_settled")

    def _stored(self, state: _FetchState) -> DataFrame:
        # Fetch ids start with a timestamp, so file statistics let the scan skip data from earlier fetches.
        return self.calls.read().where(F.col("fetch_id") == state.fetch_id)

    def _made(self, state: _FetchState, page_numbers: range) -> DataFrame:
        predicate = F.col("response_id").isNotNull() & F.col("page_no").between(
            page_numbers[0], page_numbers[-1]
        )
        return self._stored(state).where(predicate).drop("fetch_id", "chunk_no")


class ReplayedFeed(ChunkedFeed):
    """Serves each chunk from recorded calls, showing what a fetch would request, and when, without network traffic."""

    def __init__(
        self,
        responses: DataFrame,
        lake: Lake,
        policy: ChunkingPolicy = ChunkingPolicy(),
    ):
        super().__init__(lake, policy, identity="replay")
        self._record = RecordedFeed(responses)

    def call(self, pages: DataFrame) -> DataFrame:
        requested_pages = pages.select(*PAGE_KEY, "source")
        return self._record.fetch_pages(pages).unionByName(
            requested_pages, allowMissingColumns=True
        )


def _summarize_page_attempts(calls: DataFrame, outage_pages: float) -> DataFrame:
    """Return one row per chunk and page, flagging unanswered pages and outages.

    A page is unanswered if its last call timed out, was throttled or returned a server error. `met_outage` is set if it
    is one of at least `outage_pages` unanswered pages for its feed and chunk. Response bodies are not read.
    """
    is_unanswered = f"max_by(status IS NULL OR status = {TOO_MANY_REQUESTS} OR status >= 500, response_id) IS TRUE"
    pages = calls.groupBy("chunk_no", "source", *PAGE_KEY).agg(
        F.expr(is_unanswered).alias("is_unanswered")
    )
    n_unanswered = F.count_if("is_unanswered").over(
        Window.partitionBy("chunk_no", "source")
    )
    return pages.withColumn(
        "met_outage", F.col("is_unanswered") & (n_unanswered >= outage_pages)
    )


def _iter_chunks(
    df: DataFrame, order: Sequence[str], chunk_size: int
) -> Iterator[tuple[DataFrame, int]]:
    """Yield materialized chunks of up to `chunk_size` rows, split in `order`, each with its row count."""
    df = materialize(df)
    n_rows = df.count()
    if 0 < n_rows <= chunk_size:
        yield df, n_rows
    elif n_rows:
        single_group = OrderedGroups.of(
            df.withColumn("_all", F.lit(0)), ["_all"], order
        )
        numbered = single_group.fold(earlier={"_before": total(F.lit(1))}).rows
        chunks = materialize(
            numbered.selectExpr(*df.columns, f"_before DIV {chunk_size} AS _chunk"),
            "_chunk",
        )
        for chunk_no, offset in enumerate(range(0, n_rows, chunk_size)):
            yield chunks.where(F.col("_chunk") == chunk_no).drop("_chunk"), min(
                chunk_size, n_rows - offset
            )
