"""Tests comparing ingestion with a sequential reference reader and covering reruns and failures."""

import json
from datetime import date, datetime, timedelta, timezone

import pytest

from offerlake.ingestion import queries
from offerlake.ingestion.audit import audit_fetch
from offerlake.ingestion.backfill import BackfillAttempt, finished_days
from offerlake.ingestion.daily import daily_run, schedule_searches
from offerlake.ingestion.landing import (
    IncompleteSearchError,
    OnError,
    audit_table,
    fetch,
    ingest,
    land,
)
from offerlake.operators import queries as steps
from offerlake.sources.feeds import RecordedFeed
from tests.slow_reader import canonical_json, expected_days, parse_offers, spelled
from tests.support import (
    RUN_AT,
    assert_matches_sql,
    call,
    read_zone_lines,
    landed_ids,
    paged_call,
    read_rows,
    replay,
    collect_rows,
    search,
)


def get_offer_ref(offer) -> str | None:
    return (
        offer["id"]
        if isinstance(offer, dict) and isinstance(offer.get("id"), str)
        else None
    )


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
@pytest.mark.parametrize(
    "source, ingest",
    [("range", queries.ingest_range_feed), ("paged", queries.ingest_paged_feed)],
)
def test_landed_lines_match_reference_reader(
    spark, request, lake, tables, source, ingest
):
    data_dir = request.getfixturevalue(tables)
    actual = sorted(ingest(spark, data_dir, lake.root).collect())
    expected = expected_days(data_dir, source)
    assert {
        key: list(map(spelled, lines))
        for key, lines in read_zone_lines(lake.raw.root).items()
    } == expected
    assert [
        (str(row.dt), row.line_no, row.offer_ref, spelled(row.payload))
        for row in actual
    ] == [
        (day, line_no, get_offer_ref(json.loads(line)), line)
        for (_, day), lines in sorted(expected.items())
        for line_no, line in enumerate(lines, start=1)
    ]


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
@pytest.mark.parametrize(
    "unnest, sources",
    [
        (steps.unnest_pages, "range paged"),
        (steps.unnest_range_pages, "range"),
        (steps.unnest_search_pages, "paged"),
    ],
)
def test_unnest_preserves_every_element(spark, request, tables, unnest, sources):
    data_dir = request.getfixturevalue(tables)
    expected = {
        (call["response_id"], pos): (
            get_offer_ref(offer),
            len(offer) if isinstance(offer, dict) else None,
            canonical_json(offer),
        )
        for call in read_rows(data_dir, "responses")
        if call["source"] in sources and (call["status"] or 400) < 400
        if (call["source"], call["status"]) != ("range", 204)
        for pos, offer in enumerate(parse_offers(call))
    }
    rows = unnest(spark, data_dir).collect()
    assert len(rows) == len(expected)
    assert {
        (row.response_id, row.pos): (row.offer_ref, row.n_fields, spelled(row.payload))
        for row in rows
    } == expected


def test_error_policies(spark, tmp_path, lake):
    """Apply each policy to a complete run, a rerun truncated by an HTTP 500, and one voided by a malformed body."""
    responses = [
        paged_call(1, 1, 0, "ab", n_pages=2),
        paged_call(2, 1, 1, "cd", n_pages=2),
        paged_call(3, 2, 0, "AB", n_pages=2),
        paged_call(4, 2, 1, "CD", status=500),
        paged_call(5, 3, 0, "xy", n_pages=2),
        paged_call(6, 3, 1, "") | {"body": "<html>"},
    ]
    fetch_result = fetch(
        *replay(spark, tmp_path, [search(1), search(2), search(3)], responses), lake
    )
    audit_rows = (
        audit_table(lake).read().select("search_id", "verdict", "missing").collect()
    )
    assert sorted(audit_rows) == [
        (1, "complete", 0),
        (2, "cut_short", 2),
        (3, "voided", 2),
    ]

    with pytest.raises(IncompleteSearchError, match="2 searches"):
        land(fetch_result, lake, OnError.FAIL)
    assert landed_ids(lake) == {}
    land(fetch_result, lake, OnError.SKIP)
    assert landed_ids(lake) == {"2024-01-15": "abcd"}
    land(fetch_result, lake, OnError.TRUNCATE)
    assert landed_ids(lake) == {"2024-01-15": "AB"}


def test_skip_policy_lands_complete_searches_and_preserves_existing_rows_of_skipped_search(
    spark, tmp_path, lake
):
    searches = [search(1), search(2, keyword="other"), search(3, keyword="third")]
    initial_calls = [
        paged_call(1, 1, 0, "ab"),
        paged_call(2, 2, 0, "cde"),
        paged_call(3, 3, 0, "f"),
    ]
    ingest(*replay(spark, tmp_path / "first", searches, initial_calls), lake)
    for run_no, ids in enumerate(("A", "XYZ")):
        rerun_calls = [
            paged_call(4, 1, 0, ids),
            paged_call(5, 2, 0, "C", status=500),
            paged_call(6, 3, 0, "F"),
        ]
        landed_df = ingest(
            *replay(spark, tmp_path / f"rerun{run_no}", searches, rerun_calls),
            lake,
            OnError.SKIP,
        )
        assert sorted(row.search_id for row in landed_df.collect()) == [1, 3]
        assert landed_ids(lake) == {"2024-01-15": f"{ids}cdeF"}


def test_strict_ingestion_result_is_unaffected_by_existing_lake_data(
    spark, small_dir, lake
):
    ingest(*queries.replay_feeds(spark, small_dir), lake)
    result_df = queries.ingest_complete_searches(spark, small_dir, lake.root)
    assert_matches_sql(result_df, small_dir, "ingest_complete_searches")


@pytest.mark.parametrize("source", ["range", "paged"])
def test_ingestion_preserves_numeric_precision_and_deep_nesting(
    spark, tmp_path, lake, source
):
    numbers = ["9007199254740993.0", "0.12345678901234567890123", "1e400", "-0.0", "7"]
    nested_json = (
        '{"id":"deep","x":' + '[1.5,"]",{"a":' * 1_100 + "{}" + "}]" * 1_100 + "}"
    )
    numeric_json = f'{{"id":"a","n":[{",".join(numbers)}],"s":"1e400 \\" $1"}}'
    pages = [[numeric_json, numbers[1], '"text"', "null"], ['{"id":"b"}', nested_json]]
    envelope = (
        '{"resultats": [%s]}'
        if source == "range"
        else '{"results": [{"nbPages": 2, "hits": [%s]}, 1e999]}'
    )
    bodies = [envelope % ",".join(offers).replace(",{", ",\r\n{") for offers in pages]
    calls = [
        call(i, 1, i, source, body, content_range="0-149/150")
        for i, body in enumerate(bodies)
    ]
    ingest(*replay(spark, tmp_path, [search(1, source)], calls), lake)

    payloads = [*pages[0], *pages[1]]
    expected_lines = (
        [line.replace("{}", "null") for line in payloads]
        if source == "range"
        else payloads
    )
    assert read_zone_lines(lake.raw.root) == {(source, "2024-01-15"): expected_lines}
    unnested = sorted(steps.unnest_pages(spark, str(tmp_path)).collect())
    assert [row.payload for row in unnested] == payloads
    assert (unnested[-1].offer_ref, unnested[-1].n_fields) == ("deep", 2)


def test_fetch_parses_only_calls_for_requested_day_regardless_of_ids(
    spark, tmp_path, lake, as_if_large
):
    searches = schedule_searches(
        spark, ["a", "b", "c"], date(2024, 1, 1), date(2024, 1, 30), ["paged"]
    )
    calls = [
        paged_call(i, row.search_id, 0, "a") for i, row in enumerate(searches.collect())
    ]
    _, feed = replay(spark, tmp_path, [], calls)
    assert (
        fetch(searches.where("date(run_at) = '2024-01-16'"), feed, lake).calls.count()
        == 3
    )


def test_audit_handles_corrupt_page_count_without_enumerating_pages(spark, tmp_path):
    searches, feed = replay(
        spark, tmp_path, [search(1)], [paged_call(1, 1, 0, "a", n_pages=2_000_000_000)]
    )
    [audit] = audit_fetch(searches, feed.responses).collect()
    assert (audit.pages_planned, audit.pages_kept, audit.ending) == (
        2_000_000_000,
        1,
        "unrecorded",
    )


def test_daily_run_is_idempotent_and_preserves_existing_data(spark, tmp_path, lake):
    searches = [search(1), search(2, run_at=RUN_AT + timedelta(days=1))]
    valid_inputs = replay(
        spark,
        tmp_path / "good",
        searches,
        [paged_call(1, 1, 0, "ab"), paged_call(2, 2, 0, "c")],
    )
    daily_run(*valid_inputs, lake, RUN_AT + timedelta(days=1))
    first_result = collect_rows(
        daily_run(*valid_inputs, lake, RUN_AT).orderBy("source")
    )
    same_utc_day = datetime(2024, 1, 17, 0, 30, tzinfo=timezone(timedelta(hours=1)))
    assert (
        collect_rows(daily_run(*valid_inputs, lake, same_utc_day).orderBy("source"))
        == first_result
    )
    assert [
        (row["object_name"], row["n_offers"], row["written"]) for row in first_result
    ] == [
        ("paged/offres_2024-01-15.json", 2, True),
        ("range/offres_2024-01-15.json", 0, False),
    ]

    outage_inputs = replay(
        spark, tmp_path / "outage", searches, [paged_call(3, 1, 0, "", status=503)]
    )
    assert not any(
        row.written for row in daily_run(*outage_inputs, lake, RUN_AT).collect()
    )
    assert landed_ids(lake) == {"2024-01-15": "ab", "2024-01-16": "c"}


class FlakyFeed(RecordedFeed):
    """Feed that records requested search IDs and raises ConnectionError the first time `break_on` is requested."""

    def __init__(self, responses, break_on: int):
        super().__init__(responses)
        self.break_on = break_on
        self.asked = []

    def fetch(self, searches):
        self.asked.append(sorted(row.search_id for row in searches.collect()))
        if self.break_on in self.asked[-1]:
            self.break_on = None
            raise ConnectionError
        return super().fetch(searches)


def test_interrupted_backfill_resumes_from_failed_batch(spark, tmp_path, lake):
    search_rows = [search(i, run_at=RUN_AT + timedelta(days=i)) for i in range(3)]
    searches, base_feed = replay(
        spark,
        tmp_path,
        search_rows,
        [paged_call(0, 0, 0, "a"), paged_call(2, 2, 0, "c")],
    )
    feed = FlakyFeed(base_feed.responses, break_on=2)

    with pytest.raises(ConnectionError):
        BackfillAttempt.begin(searches, feed, lake).run(days_per_step=2)
    assert landed_ids(lake) == {"2024-01-15": "a"}
    BackfillAttempt.begin(searches, feed, lake).run(days_per_step=2)
    BackfillAttempt.begin(searches, feed, lake).run(days_per_step=2)

    assert feed.asked == [[0, 1], [2], [2]]
    assert landed_ids(lake) == {"2024-01-15": "a", "2024-01-17": "c"}
    assert [
        row.finished_in for row in sorted(finished_days(lake).read().collect())
    ] == [1, 1, 2]


def test_scheduled_searches_cover_each_keyword_and_day_once(spark):
    searches = schedule_searches(
        spark, ["a", "b", "a"], date(2024, 2, 28), date(2024, 3, 1)
    ).collect()
    assert len({row.search_id for row in searches}) == len(searches) == 2 * 2 * 3
    assert {str(row.run_at.date()) for row in searches} == {
        "2024-02-29",
        "2024-03-01",
        "2024-03-02",
    }
    assert set(
        schedule_searches(spark, ["b"], date(2024, 2, 29), date(2024, 2, 29)).collect()
    ) < set(searches)
    assert schedule_searches(spark, ["a"], date(2024, 3, 2), date(2024, 3, 1)).isEmpty()
