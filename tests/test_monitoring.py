"""Tests for the monitoring and planning jobs against hand-computed results."""

import json
from datetime import date, datetime, timedelta

from offerlake.monitoring import queries
from offerlake.plans import queries as plans
from tests.support import RUN_AT, call, offer, paged_call, raw_lines, search

DAY = date(2024, 1, 15)


def later(**offset) -> datetime:
    return RUN_AT + timedelta(**offset)


def test_feed_health_deduplicates_calls_and_groups_by_fetch_date(run):
    calls = [call(1, 1, 0, "range", "é", status=429, elapsed_ms=10)] * 2 + [
        call(2, 1, 1, "range", None, status=None)
    ]
    calls += [
        call(3, 2, 0, "range", "ab", elapsed_ms=30),
        call(4, 1, 0, "range", "", fetched_at=later(days=1)),
    ]
    assert run(queries.feed_health_daily, responses=calls) == [
        ("range", date(2024, 1, 16), 3, 2, 1, 0, 4, 10, 30),
        ("range", date(2024, 1, 17), 1, 0, 0, 1, 0, None, None),
    ]


def test_outage_requires_four_consecutive_failures_per_source(run):
    statuses = [500, 500, 500, 200, None, 404, 503, 429, 304, 500, 500, 500, 500]
    calls = [
        call(i, i // 3, 0, "range", None, status=status, fetched_at=later(minutes=i))
        for i, status in enumerate(statuses)
    ]
    calls += [calls[0], call(99, 9, 0, "paged", "{}", fetched_at=later(minutes=5))]
    assert run(queries.feed_outages, responses=calls) == [
        (4, "range", later(minutes=4), later(minutes=7), later(minutes=8), 4, 2),
        (9, "range", later(minutes=9), later(minutes=12), None, 4, 2),
    ]


def test_pagination_drift_detects_changed_totals_and_cross_page_duplicates(run):
    pages = [(1, 0, "ab"), (1, 1, "bc"), (2, 0, "ab"), (2, 1, "c")]
    pages += [(3, 0, "aa"), (3, 1, "ax"), (3, 1, "bc"), (4, 0, "a")]
    assert run(
        queries.pagination_drift,
        responses=[paged_call(i, *page) for i, page in enumerate(pages)],
    ) == [
        (1, 2, 4, 2, 2, 3, 1, True),
        (2, 2, 3, 1, 2, 3, 0, True),
        (3, 2, 4, 2, 2, 3, 0, False),
    ]


def test_rerun_diff_compares_against_previous_run(run):
    searches = [
        search(9),
        search(3, keyword="Data"),
        *(search(i, run_at=later(hours=1)) for i in (1, 2)),
    ]
    calls = [
        paged_call(1, 9, 0, "aab"),
        paged_call(2, 1, 0, "z"),
        paged_call(3, 1, 0, "cb"),
        paged_call(4, 3, 0, "q"),
    ]
    assert run(queries.rerun_diff, searches=searches, responses=calls) == [
        (1, "a", 9, "removed"),
        (1, "c", 9, "added"),
        (2, "b", 1, "removed"),
        (2, "c", 1, "removed"),
    ]


def test_counts_offers_violating_date_or_country_filters(run):
    hits = [{"published_at_timestamp": "1"}]
    hits += [
        {"published_at_timestamp": 1705363199, "offices": [{"country_code": "FR"}]}
    ]
    hits += [
        {"published_at_timestamp": 1705363200, "offices": [{"country_code": "fr"}]}
    ]
    range_offers = [
        {"dateCreation": f"2024-{ts}Z"}
        for ts in ("01-15T00:00:00", "01-14T23:59:59", "02-30T00:00:00")
    ]
    calls = [
        call(1, 1, 0, "paged", json.dumps({"results": [{"hits": hits}]}), status=204),
        paged_call(3, 7, 0, "a"),
    ]
    calls += [call(2, 2, 0, "range", json.dumps({"resultats": range_offers}))]
    assert run(
        queries.check_server_filters,
        searches=[search(1), search(2, "range")],
        responses=calls,
    ) == [
        ("paged", DAY, 3, 1, 1, 2),
        ("range", DAY, 3, 1, 1, None),
    ]


def test_offers_first_received_after_daily_run_count_as_missed(run):
    defaults = {"created_at": datetime(2024, 1, 15, 12)}
    offers = [
        offer(1, **defaults),
        offer(1, record_id=9, received_at=later(days=9), **defaults),
        offer(4),
    ]
    offers += [
        offer(2, received_at=later(microseconds=1), **defaults),
        offer(3, received_at=later(days=2), **defaults),
    ]
    assert run(queries.late_offer_loss, offers=offers) == [
        ("range", DAY, 3, 2, 2 / 3, 2)
    ]


def test_volume_alerts_use_trailing_same_weekday_baseline(run):
    counts = [4, 8, 2, 9, 0, 10]
    lines = raw_lines(
        *(
            ("range", DAY + timedelta(weeks=week), "")
            for week, n in enumerate(counts)
            for _ in range(n)
        )
    )
    rows = run(queries.landing_volume_alerts, raw_lines=lines)
    assert [row[2:] for row in rows[::7]] == [
        (4, None, "ok"),
        (8, 4.0, "ok"),
        (2, 6.0, "low"),
        (9, 4.0, "high"),
        (0, 6.0, "missing"),
        (10, 5.0, "ok"),
    ]
    assert len(rows) == 36 and rows[8][2:] == (0, 0.0, "missing")


def test_finds_missed_days_between_first_and_last_search(run):
    searches = [search(offset, run_at=later(days=offset)) for offset in (0, 2, 4, 5)]
    calls = [
        paged_call(1, 0, 0, ""),
        paged_call(2, 2, 0, "a"),
        paged_call(3, 2, 0, "a", status=500),
    ]
    calls.append(paged_call(4, 4, 0, "a"))
    assert run(plans.find_missed_days, searches=searches, responses=calls) == [
        ("paged", "data", date(2024, 1, 16), date(2024, 1, 18), 3, 1),
        ("paged", "data", date(2024, 1, 20), date(2024, 1, 20), 1, 1),
    ]


def test_plans_retry_when_latest_response_is_invalid_or_missing(run):
    calls = [
        paged_call(1, 1, 0, "a", n_pages=5),
        paged_call(2, 1, 1, "a", status=500),
        paged_call(3, 1, 1, ""),
    ]
    calls += [
        paged_call(4, 1, 2, "a"),
        paged_call(5, 1, 2, "a", status=429),
        call(6, 1, 4, "paged", "<html>"),
    ]
    assert run(
        plans.plan_page_retries,
        searches=[search(1)],
        responses=[*calls, call(7, 1, 5, "paged", None)],
    ) == [
        (1, 2, "paged", "http_error", 2, 429),
        (1, 3, "paged", "unrecorded", 0, None),
        (1, 4, "paged", "malformed", 1, 200),
    ]


def test_keyword_overlap_is_computed_per_source(run):
    searches = [
        search(1),
        search(2, keyword="Data"),
        search(3, keyword="Data"),
        search(4, "range", "other"),
    ]
    calls = [
        paged_call(1, 1, 0, "aab"),
        paged_call(2, 2, 0, "bc"),
        paged_call(3, 3, 0, "cd"),
        paged_call(4, 9, 0, "a"),
    ]
    calls += [call(5, 4, 0, "range", '{"resultats":[{"id":"a"}]}')]
    assert run(plans.keyword_overlap, searches=searches, responses=calls) == [
        ("Data", "data", 3, 2, 1, 0.25)
    ]
