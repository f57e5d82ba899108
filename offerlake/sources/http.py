"""HTTP client for the live feeds. Requests run in parallel on the executors, and every response is stored."""

import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import partial
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from offerlake.operators.pages import TOO_MANY_REQUESTS, UNAUTHORIZED
from offerlake.plans.paging import build_requests
from offerlake.protocol import DEFAULT_COUNTRY, DEFAULT_INDEX
from offerlake.session import register_pickle_by_value
from offerlake.sources.chunked import ChunkedFeed, ChunkingPolicy
from offerlake.sources.lake import Lake
from offerlake.sources.tables import SCHEMAS

# A call's id packs its timestamp in microseconds above its connection number, so later calls have higher ids.
_CONNECTION_BITS = 10
MAX_CONNECTIONS = 1 << _CONNECTION_BITS

_CALLS_PER_BATCH = 64


@dataclass(frozen=True)
class ClientCredentials:
    """OAuth2 client credentials used to obtain a bearer token."""

    token_url: str
    client_id: str
    client_secret: str = field(repr=False)
    scope: str = ""


@dataclass(frozen=True)
class Endpoint:
    """A feed's URL and authentication settings: static `headers` such as an API key, `credentials`, or both."""

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    credentials: ClientCredentials | None = None


@dataclass(frozen=True)
class CallPolicy(ChunkingPolicy):
    """Concurrency, rate limit, timeout and retry settings. `calls_per_second` is split evenly across connections."""

    connections: int = 8
    calls_per_second: float = float("inf")
    timeout_seconds: float = 30.0
    attempts: int = 3
    backoff_seconds: float = 1.0

    def __post_init__(self):
        super().__post_init__()
        if not 1 <= self.connections <= MAX_CONNECTIONS:
            raise ValueError(f"connections must be from 1 to {MAX_CONNECTIONS}")


class SignInRefused(RuntimeError):
    """A feed rejected the client's credentials. This error is not retryable."""


def _create_requests_session() -> Any:
    try:
        import requests
    except ImportError as error:
        raise ImportError(
            "Live feeds need the 'requests' package on the executors."
        ) from error
    return requests.Session()


class HttpFeed(ChunkedFeed):
    """Calls the live feeds and appends every call, including failures, to the lake's `responses` table.

    Responses are persisted before they are read, so recomputing a downstream stage never calls a feed again.
    Secrets are serialized in the task closure and never appear in a column or query plan.
    """

    def __init__(
        self,
        endpoints: Mapping[str, Endpoint],
        lake: Lake,
        policy: CallPolicy = CallPolicy(),
        country: str = DEFAULT_COUNTRY,
        index: str = DEFAULT_INDEX,
        open_session: Callable[[], Any] = _create_requests_session,
    ):
        source_urls = sorted(
            (source, endpoint.url) for source, endpoint in endpoints.items()
        )
        super().__init__(lake, policy, identity=repr((source_urls, country, index)))
        self._build_requests = partial(build_requests, country=country, index=index)
        self._connections = policy.connections
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS["responses"]))
        self._send = partial(
            _send_requests, dict(endpoints), policy, open_session, schema
        )
        register_pickle_by_value()

    def call(self, pages: DataFrame) -> DataFrame:
        requests = self._build_requests(pages).repartition(
            self._connections, "search_id", "page_no"
        )
        return requests.mapInArrow(self._send, SCHEMAS["responses"])


def _send_requests(
    endpoints: Mapping[str, Endpoint],
    policy: CallPolicy,
    open_session: Callable[[], Any],
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    with open_session() as session:
        connection = _Connection(
            session, endpoints, policy, TaskContext.get().partitionId()
        )
        calls = (
            call
            for batch in batches
            for request in batch.to_pylist()
            for call in connection.request(request)
        )
        while completed_calls := list(islice(calls, _CALLS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(completed_calls, schema)


class _Connection:
    """One task's HTTP session, with its cached tokens and its share of the rate limit."""

    def __init__(
        self,
        session: Any,
        endpoints: Mapping[str, Endpoint],
        policy: CallPolicy,
        number: int,
    ):
        self._session = session
        self._endpoints = endpoints
        self._policy = policy
        self._number = number
        self._tokens: dict[str, str] = {}
        self._last_micros = 0
        self._not_before = 0.0

    def request(self, request: dict) -> Iterator[dict]:
        """Yield every call made for one page, retrying on timeouts, throttling, server errors and expired tokens."""
        for attempt in range(self._policy.attempts):
            if attempt:
                time.sleep(self._policy.backoff_seconds * 2 ** (attempt - 1))
            call = self._call(request)
            yield call
            status = call.get("status")
            token_expired = status == UNAUTHORIZED and self._tokens.pop(
                request["source"], None
            )
            if not (
                token_expired
                or status is None
                or status == TOO_MANY_REQUESTS
                or status >= 500
            ):
                return

    def _call(self, request: dict) -> dict:
        time.sleep(max(0.0, self._not_before - time.monotonic()))
        self._not_before = (
            time.monotonic() + self._policy.connections / self._policy.calls_per_second
        )
        try:
            headers = self._headers(request)
            started_at = time.monotonic()
            response = self._session.request(
                request["method"],
                self._endpoints[request["source"]].url,
                params=request["query"],
                data=request["request_body"] and request["request_body"].encode(),
                headers=headers,
                timeout=self._policy.timeout_seconds,
            )
        except OSError:
            # Timeouts, connection errors and failed token requests are recorded with a null status and retried.
            return self._stamp(request)
        if (retry_after := response.headers.get("Retry-After", "")).isdecimal():
            self._not_before = max(
                self._not_before, time.monotonic() + int(retry_after)
            )
        response.encoding = response.encoding or "utf-8-sig"
        return self._stamp(request) | {
            "elapsed_ms": int((time.monotonic() - started_at) * 1000),
            "status": response.status_code,
            "content_range": response.headers.get("Content-Range"),
            "body": response.text,
        }

    def _stamp(self, request: dict) -> dict:
        self._last_micros = max(self._last_micros + 1, time.time_ns() // 1000)
        return {
            "response_id": self._last_micros << _CONNECTION_BITS | self._number,
            "search_id": request["search_id"],
            "source": request["source"],
            "page_no": request["page_no"],
            "fetched_at": datetime.now(timezone.utc).replace(tzinfo=None),
        }

    def _headers(self, request: dict) -> dict[str, str]:
        source = request["source"]
        endpoint = self._endpoints[source]
        headers = {"Accept": "application/json"}
        if request["request_body"]:
            headers["Content-Type"] = "application/json"
        if endpoint.credentials:
            if source not in self._tokens:
                self._tokens[source] = self._sign_in(endpoint.credentials)
            headers["Authorization"] = f"Bearer {self._tokens[source]}"
        return headers | dict(endpoint.headers)

    def _sign_in(self, credentials: ClientCredentials) -> str:
        # The form fields of the OAuth2 client credentials grant (RFC 6749, section 4.4).
        form = {
            "grant_type": "client_credentials",
            "client_id": credentials.client_id,
            "client_secret": credentials.client_secret,
            "scope": credentials.scope,
        }
        response = self._session.post(
            credentials.token_url, data=form, timeout=self._policy.timeout_seconds
        )
        if (
            400 <= response.status_code < 500
            and response.status_code != TOO_MANY_REQUESTS
        ):
            raise SignInRefused(
                f"{credentials.token_url} answered the sign-in with status {response.status_code}."
            )
        response.raise_for_status()
        try:
            return response.json()["access_token"]
        except (KeyError, TypeError, ValueError) as error:
            raise ConnectionError(
                f"{credentials.token_url} answered the sign-in without a token."
            ) from error
