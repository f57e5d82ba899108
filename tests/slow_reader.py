"""Pure-Python reference implementation of ingestion that reads one page at a time."""

import json
import re
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal

from tests.support import read_rows


def parse_envelope(response: dict) -> dict | None:
    """Return the JSON object holding a response's offers and counts, or None if it is missing or malformed."""
    try:
        body = json.loads(response["body"], parse_float=Decimal)
        envelope = body if response["source"] == "range" else body["results"][0]
    except (TypeError, ValueError, LookupError):
        return None
    return envelope if isinstance(envelope, dict) else None


def parse_offers(response: dict) -> list:
    offers = (parse_envelope(response) or {}).get(
        "resultats" if response["source"] == "range" else "hits"
    )
    return offers if isinstance(offers, list) else []


def planned_pages(first_response: dict) -> int | None:
    if first_response["source"] == "paged":
        n_pages = parse_envelope(first_response).get("nbPages")
        return n_pages if type(n_pages) is int else None
    if range_match := re.search(
        r"(\d+)-\d+/(\d+)", first_response["content_range"] or ""
    ):
        return 1 + len(range(int(range_match[1]), min(int(range_match[2]), 3001), 150))
    return None


def read_search(responses_by_page: dict[int, dict]) -> list:
    """Return a search's offers, given the latest response for each page."""
    pages, n_pages = [], 1
    while len(pages) < n_pages and (response := responses_by_page.get(len(pages))):
        is_range_source = response["source"] == "range"
        if (response["status"] or 400) >= 400 or (
            is_range_source and response["status"] == 204
        ):
            break
        if parse_envelope(response) is None:
            return []
        if not parse_offers(response) or (
            is_range_source and pages and not response["content_range"]
        ):
            break
        if not pages and (n_pages := planned_pages(response)) is None:
            return []
        pages.append(parse_offers(response))
    return [offer for page in pages for offer in page]


def get_latest_calls(
    responses: list[dict], order: str = "response_id"
) -> dict[int, dict[int, dict]]:
    latest_responses = defaultdict(dict)
    for response in sorted(responses, key=lambda response: response[order]):
        latest_responses[response["search_id"]][response["page_no"]] = response
    return latest_responses


def expected_days(
    data_dir: str, source: str, latest_responses: dict | None = None
) -> dict[tuple[str, str], list[str]]:
    latest_responses = latest_responses or get_latest_calls(
        read_rows(data_dir, "responses")
    )
    latest_searches = {}
    for run in sorted(
        read_rows(data_dir, "searches"),
        key=lambda run: (run["run_at"], run["search_id"]),
    ):
        if run["source"] == source and (
            offers := read_search(latest_responses[run["search_id"]])
        ):
            day = str(run["run_at"].date() - timedelta(days=1))
            latest_searches[day, run["keyword"]] = run["search_id"], day, offers
    offers_by_day = defaultdict(list)
    hook = (lambda obj: obj or None) if source == "range" else None
    for _, day, offers in sorted(latest_searches.values()):
        offers_by_day[source, day] += [
            json.dumps(offer)
            for offer in json.loads(canonical_json(offers), object_hook=hook)
        ]
    return offers_by_day


def canonical_json(value) -> str:
    """Serialise a value to canonical JSON, preserving key order and exact decimal values."""
    return json.dumps(
        value, default=lambda number: ["fraction", *number.as_integer_ratio()]
    )


def spelled(payload: str) -> str:
    return canonical_json(json.loads(payload, parse_float=Decimal))
