"""Tests for resuming interrupted fetches, using an in-process transport with synthetic responses."""

import json
import sys
from collections import Counter
from pathlib import Path
from urllib.parse import parse_qsl

import pytest
from pyspark import cloudpickle

from offerlake.ingestion.daily import schedule_searches
from offerlake.operators.pages import get_latest_responses
from offerlake.sources.chunked import (
    FeedUnavailableError,
    ChunkingPolicy,
    QuotaExceededError,
)
from tests.test_http import DAY, KEYWORD, FakeFeedServer, make_http_feed

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class LoggedFeed(FakeFeedServer):
    """Fake feed that serves `n_pages` pages and logs every request. Requesting `fatal_page` fails the Spark task.

    Pages return HTTP 200 unless overridden in `statuses`.
    """

    def __init__(
        self, log: Path, n_pages: int, fatal_page: int | None = None, statuses=()
    ):
        super().__init__()
        self.log = log
        self.n_pages = n_pages
        self.fatal_page = fatal_page
        self.statuses = dict(statuses)

    def numbered_page(self, request):
        page = int(
            dict(parse_qsl(json.loads(request.body)["requests"][0]["params"]))["page"]
        )
        with self.log.open("a") as log_file:
            log_file.write(f"{page}\n")
        if page == self.fatal_page:
            raise RuntimeError("The task is lost.")
        result = {"hits": [{"id": str(page)}], "nbPages": self.n_pages}
        return self.answer(self.statuses.get(page, 200), {"results": [result]})


def count_requested_pages(log: Path) -> Counter:
    return Counter(map(int, log.read_text().split()))


@pytest.fixture
def searches(spark):
    return schedule_searches(spark, [KEYWORD], DAY, DAY, ["paged"])


def test_resume_refetches_at_most_the_failed_chunk(
    searches, lake, tmp_path, as_if_large
):
    # Pages are fetched in three waves: 0, 1-3 and 4-10. The last wave is split into chunks 4-6, 7-9 and 10.
    log = tmp_path / "requests"
    policy = {"wave_growth": 4, "chunk_pages": 3}
    with pytest.raises(Exception, match="The task is lost"):
        make_http_feed(lake, LoggedFeed(log, 11, fatal_page=8), **policy).fetch(
            searches
        )

    feed = make_http_feed(lake, LoggedFeed(log, 11), **policy)
    assert sorted(call.page_no for call in feed.fetch(searches).collect()) == list(
        range(11)
    )
    assert (
        {8}
        <= {page for page, count in count_requested_pages(log).items() if count > 1}
        <= {7, 8, 9}
    )
    stored_calls = sorted(feed.calls.read().select("page_no", "chunk_no").collect())
    assert [chunk_no for _, chunk_no in stored_calls] == [
        0,
        1,
        1,
        1,
        2,
        2,
        2,
        3,
        3,
        3,
        4,
    ]


def test_page_quota_splits_range_search_across_runs(spark, lake):
    searches = schedule_searches(spark, [KEYWORD], DAY, DAY, ["range"])
    first, second = (
        make_http_feed(lake, FakeFeedServer(), chunk_pages=2, page_quota=3)
        for _ in range(2)
    )
    with pytest.raises(QuotaExceededError):
        first.fetch(searches)
    assert first.calls.read().count() == 3
    assert {call.page_no: call.status for call in second.fetch(searches).collect()} == {
        0: 206,
        1: 206,
        2: 206,
        3: 204,
    }
    assert second.calls.read().count() == 4


def test_finished_and_stale_fetches_are_not_resumed(searches, lake, tmp_path):
    log = tmp_path / "requests"
    make_http_feed(lake, LoggedFeed(log, 1)).fetch(searches)
    with pytest.raises(QuotaExceededError):
        make_http_feed(lake, LoggedFeed(log, 2), chunk_pages=1, page_quota=1).fetch(
            searches
        )
    assert (
        make_http_feed(lake, LoggedFeed(log, 1), resume_hours=0).fetch(searches).count()
        == 1
    )
    assert count_requested_pages(log) == {0: 3}


def test_outage_aborts_run_and_resume_retries_only_affected_pages(
    searches, lake, tmp_path
):
    # The chunks are pages 0, 1-4 and 5-6. The 404 on page 2 is a final response and does not count as an outage.
    log = tmp_path / "requests"
    policy = {"chunk_pages": 4, "outage_pages": 2, "attempts": 1}
    with pytest.raises(FeedUnavailableError, match="2 of the paged feed"):
        make_http_feed(
            lake, LoggedFeed(log, 7, statuses={2: 404, 3: 503, 4: 429}), **policy
        ).fetch(searches)
    assert set(count_requested_pages(log)) == set(range(5))

    calls_df = make_http_feed(
        lake, LoggedFeed(log, 7, statuses={6: 500}), **policy
    ).fetch(searches)
    assert count_requested_pages(log) == dict.fromkeys(range(7), 1) | {3: 2, 4: 2}
    status_by_page = {
        call.page_no: call.status for call in get_latest_responses(calls_df).collect()
    }
    assert status_by_page == dict.fromkeys(range(7), 200) | {2: 404, 6: 500}


def test_fetch_completes_once_failing_page_exhausts_retries(searches, lake, tmp_path):
    log = tmp_path / "requests"
    policy = {"outage_pages": 1, "outage_tries": 2, "attempts": 1}
    feed = make_http_feed(lake, LoggedFeed(log, 1, statuses={0: 500}), **policy)
    for _ in range(2):
        with pytest.raises(FeedUnavailableError):
            feed.fetch(searches)
    assert [call.status for call in feed.fetch(searches).collect()] == [500, 500]
    assert count_requested_pages(log) == {0: 2}


def test_rejects_page_quota_smaller_than_chunk_size():
    with pytest.raises(ValueError, match="page_quota"):
        ChunkingPolicy(chunk_pages=10, page_quota=9)
