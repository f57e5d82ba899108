"""Tests for the HTTP feed using an in-process transport; no sockets are opened.

All URLs, keys, secrets and tokens are dummy test values.
"""

import io
import json
import sys
from datetime import date
from functools import partial
from pathlib import Path
from urllib.parse import parse_qsl, urlsplit

import pytest
from pyspark import cloudpickle

from offerlake.cli import main
from offerlake.config import FeedConfig
from offerlake.ingestion.daily import daily_run, schedule_searches
from offerlake.sources.http import CallPolicy, ClientCredentials, Endpoint, HttpFeed
from tests.support import RUN_AT, read_zone_lines

requests = pytest.importorskip("requests")
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DAY = date(2024, 1, 15)
KEYWORD = "r&d 100% é"
ENDPOINTS = {
    "range": Endpoint(
        "https://range.test/find",
        credentials=ClientCredentials("https://range.test/token", "me", "s3"),
    ),
    "paged": Endpoint("https://paged.test/queries", headers={"X-Api-Key": "k3y"}),
}


class FakeFeedServer(requests.adapters.BaseAdapter):
    """Adapter that simulates both feeds and validates requests. With `troubled`, each page's first two attempts fail.

    Token requests first return the statuses in `token_errors`. Page `broken_page` of the paged feed always fails.
    """

    def __init__(
        self,
        troubled: bool = False,
        paged_pages: int = 3,
        token_errors=(),
        broken_page: int | None = None,
    ):
        super().__init__()
        self.token_errors = list(token_errors)
        self.broken_page = broken_page
        self.troubled = troubled
        self.paged_pages = paged_pages
        self.tokens = 0
        self.seen = []

    def session(self):
        session = requests.Session()
        session.mount("https://", self)
        return session

    def send(self, request, **_):
        if request.url.endswith("/token"):
            form = dict(parse_qsl(request.body))
            assert form == {
                "grant_type": "client_credentials",
                "client_id": "me",
                "client_secret": "s3",
            }
            if self.token_errors:
                return self.answer(self.token_errors.pop(0), {})
            self.tokens += 1
            return self.answer(200, {"access_token": f"t{self.tokens}"})
        self.seen.append((request.url, request.body))
        attempt = self.seen.count(self.seen[-1])
        if self.troubled and attempt == 1:
            raise requests.Timeout
        if self.troubled and attempt == 2:
            return self.answer(
                401 if request.method == "GET" else 429, {}, {"Retry-After": "0"}
            )
        return (
            self.range_page(request)
            if request.method == "GET"
            else self.numbered_page(request)
        )

    def range_page(self, request):
        query = dict(parse_qsl(urlsplit(request.url).query))
        first, last = map(int, query.pop("range").split("-"))
        assert request.headers["Authorization"] == f"Bearer t{self.tokens}"
        date_bounds = {
            "minCreationDate": f"{DAY}T00:00:00Z",
            "maxCreationDate": f"{DAY}T23:59:59Z",
        }
        assert query == {"motsCles": KEYWORD} | date_bounds
        offers = [
            {"id": f"é{row}", "contact": {}} for row in range(320)[first : last + 1]
        ]
        headers = {"Content-Range": f"offres {first}-{last}/320"}
        return self.answer(206 if offers else 204, {"resultats": offers}, headers)

    def numbered_page(self, request):
        [query] = json.loads(request.body)["requests"]
        params = dict(parse_qsl(query["params"]))
        assert (request.headers["X-Api-Key"], query["indexName"], params["query"]) == (
            "k3y",
            "offers_fr",
            KEYWORD,
        )
        if int(params["page"]) == self.broken_page:
            return self.answer(404, {})
        hits = [{"id": params["page"], "salary": {}}] if int(params["page"]) < 3 else []
        return self.answer(
            200, {"results": [{"hits": hits, "nbHits": 3, "nbPages": self.paged_pages}]}
        )

    @staticmethod
    def answer(status, body, headers=()):
        response = requests.Response()
        response.status_code, response.raw = status, io.BytesIO(
            json.dumps(body, ensure_ascii=False).encode()
        )
        response.headers.update(headers)
        return response

    def close(self):
        pass


def make_http_feed(lake, feeds: FakeFeedServer, **policy) -> HttpFeed:
    return HttpFeed(
        ENDPOINTS,
        lake,
        CallPolicy(connections=2, backoff_seconds=0, **policy),
        open_session=feeds.session,
    )


def test_daily_run_retries_on_timeouts_throttling_and_expired_tokens(spark, lake):
    feed = make_http_feed(lake, FakeFeedServer(troubled=True))
    daily_run(schedule_searches(spark, [KEYWORD], DAY, DAY), feed, lake, RUN_AT)

    assert {
        source: list(map(json.loads, lines))
        for (source, _), lines in read_zone_lines(lake.raw.root).items()
    } == {
        "range": [{"id": f"é{row}", "contact": None} for row in range(320)],
        "paged": [{"id": str(page), "salary": {}} for page in range(3)],
    }
    calls = sorted(feed.calls.read().collect())
    assert len({call.response_id for call in calls}) == len(calls) == 3 * (4 + 3)
    assert [
        call.status for call in calls if (call.source, call.page_no) == ("range", 1)
    ] == [None, 401, 206]


def test_pagination_stops_after_one_wave_on_corrupt_page_count(spark, lake):
    calls_df = make_http_feed(lake, FakeFeedServer(paged_pages=10**9)).fetch(
        schedule_searches(spark, [KEYWORD], DAY, DAY, ["paged"])
    )
    assert calls_df.count() == CallPolicy().wave_growth


def test_page_error_does_not_block_next_wave(spark, lake):
    feed = make_http_feed(
        lake, FakeFeedServer(paged_pages=10**9, broken_page=1), wave_growth=3
    )
    calls_df = feed.fetch(schedule_searches(spark, [KEYWORD], DAY, DAY, ["paged"]))
    assert sorted(call.page_no for call in calls_df.collect()) == list(range(9))


def test_authentication_retries_transient_errors_but_not_rejected_credentials(
    spark, lake
):
    searches = schedule_searches(spark, [KEYWORD], DAY, DAY, ["range"])
    # The second token response has status 200 but contains no access token.
    calls = sorted(
        make_http_feed(lake, FakeFeedServer(token_errors=[503, 200]))
        .fetch(searches)
        .collect()
    )
    assert [call.status for call in calls if call.page_no == 0] == [None, None, 206]
    assert {call.page_no: call.status for call in calls} == {
        0: 206,
        1: 206,
        2: 206,
        3: 204,
    }
    with pytest.raises(Exception, match="SignInRefused"):
        make_http_feed(lake, FakeFeedServer(token_errors=[401])).fetch(searches)


def test_cli_fetches_configured_feeds(spark, lake, tmp_path, monkeypatch):
    config_path = tmp_path / "feeds.toml"
    lines = [
        f'keywords = ["{KEYWORD}"]',
        "[feeds.paged]",
        'url = "https://paged.test"',
        'headers.X-Api-Key = "${KEY}"',
    ]
    config_path.write_text("\n".join(lines), encoding="utf-8")
    monkeypatch.setenv("KEY", "k3y")
    monkeypatch.setattr(
        "offerlake.config.HttpFeed",
        partial(HttpFeed, open_session=FakeFeedServer().session),
    )
    main(
        [
            "daily",
            "--feeds",
            str(config_path),
            "--lake",
            lake.root,
            "--run-time",
            RUN_AT.isoformat(),
        ]
    )
    assert {
        key: len(lines) for key, lines in read_zone_lines(lake.raw.root).items()
    } == {("paged", "2024-01-15"): 3}


def test_config_reads_secrets_from_environment_and_hides_them_in_repr(monkeypatch):
    config_path = Path(__file__).parent.parent / "feeds.example.toml"
    for name in ("RANGE_CLIENT_ID", "RANGE_CLIENT_SECRET", "PAGED_API_KEY"):
        monkeypatch.setenv(name, f"made-up-{name}")
    config = FeedConfig.read(config_path)
    assert (
        config.endpoints["range"].credentials.client_secret
        == "made-up-RANGE_CLIENT_SECRET"
    )
    assert config.endpoints["paged"].headers == {"X-Api-Key": "made-up-PAGED_API_KEY"}
    assert "SECRET" not in repr(config) and "API_KEY" not in repr(config)

    monkeypatch.delenv("PAGED_API_KEY")
    with pytest.raises(ValueError, match="PAGED_API_KEY"):
        FeedConfig.read(config_path)
