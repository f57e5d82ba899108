"""Test repairs against a reference implementation that retries one page at a time."""

from collections import Counter
from datetime import timedelta

import pytest

from offerlake.ingestion import queries
from offerlake.ingestion.landing import fetch, land
from offerlake.ingestion.repair import repair, retries_table, failed_pages_table
from tests.slow_reader import (
    parse_envelope,
    expected_days,
    get_latest_calls,
    parse_offers,
    planned_pages,
    spelled,
)
from tests.support import (
    RUN_AT,
    read_zone_lines,
    landed_ids,
    paged_call,
    read_rows,
    replay,
    search,
)


def usable_pages(response: dict | None) -> int:
    """Return 0 for a missing or invalid response, the planned page count for a first page with offers, else 1."""
    if not response or (response["status"] or 400) >= 400:
        return 0
    if (response["source"], response["status"]) == ("range", 204) or (
        parse_envelope(response) is not None and not parse_offers(response)
    ):
        return 1
    if parse_envelope(response) is None:
        return 0
    if response["page_no"] > 0:
        return int(response["source"] == "paged" or bool(response["content_range"]))
    return 0 if planned_pages(response) is None else max(planned_pages(response), 1)


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
def test_repair_matches_ingestion_with_successful_retries_applied(
    spark, request, lake, tables
):
    data_dir = request.getfixturevalue(tables)
    responses = get_latest_calls(read_rows(data_dir, "responses"))
    retries = get_latest_calls(read_rows(data_dir, "retry_responses"), "retry_id")
    requested_counts = Counter()
    recovered_counts = Counter()
    for search_row in read_rows(data_dir, "searches"):
        partition, pages = (
            search_row["source"],
            str(search_row["run_at"].date() - timedelta(days=1)),
        ), responses[search_row["search_id"]]
        requested_counts[partition] += 0
        page_no = 0
        while page_no < max(usable_pages(pages.get(0)), 1):
            if not usable_pages(pages.get(page_no)):
                requested_counts[partition] += 1
                if usable_pages(retry := retries[search_row["search_id"]].get(page_no)):
                    pages[page_no] = retry
                    recovered_counts[partition] += 1
            page_no += 1
    before = expected_days(data_dir, "range") | expected_days(data_dir, "paged")
    after = (
        before
        | expected_days(data_dir, "range", responses)
        | expected_days(data_dir, "paged", responses)
    )

    report = queries.retry_broken_searches(spark, data_dir, lake.root).collect()
    assert {
        partition: list(map(spelled, lines))
        for partition, lines in read_zone_lines(lake.raw.root).items()
    } == after
    assert {(row.source, str(row.dt)): row[2:6] for row in report} == {
        key: (
            requested_counts[key],
            recovered_counts[key],
            len(before[key]),
            len(after[key]),
        )
        for key in requested_counts
    }
    rewritten = {(row.source, str(row.dt)) for row in report if row.rewritten}
    assert rewritten == {
        partition for partition in after if after[partition] != before[partition]
    }
    assert (
        failed_pages_table(lake).read().count()
        == requested_counts.total() - recovered_counts.total()
    )


def test_repair_retries_only_failed_pages_and_is_idempotent(spark, tmp_path, lake):
    searches = [search(i, run_at=RUN_AT + timedelta(days=i)) for i in range(3)]
    initial_responses = [
        paged_call(1, 0, 0, "", status=503),
        paged_call(2, 1, 0, "x", n_pages=2),
        paged_call(3, 2, 0, "y"),
    ]
    retry_responses = [
        paged_call(1, 0, 0, "a", n_pages=3),
        paged_call(2, 0, 1, "ab"),
        paged_call(3, 0, 2, "c", status=500),
    ]
    retry_responses += [
        paged_call(4, 1, 0, "X"),
        paged_call(5, 1, 1, ""),
        paged_call(6, 2, 0, "Y"),
    ]
    fetched = fetch(
        *replay(spark, tmp_path / "first", searches, initial_responses), lake
    )
    land(fetched, lake)
    initial_partitions = lake.raw.days()

    report_df = repair(
        fetched, replay(spark, tmp_path / "again", searches, retry_responses)[1], lake
    )
    assert [row[2:] for row in sorted(report_df.collect())] == [
        (3, 2, 0, 3, 2, True),
        (1, 1, 1, 1, 1, False),
        (0, 0, 1, 1, 1, False),
    ]
    assert landed_ids(lake) == {
        "2024-01-15": "aab",
        "2024-01-16": "x",
        "2024-01-17": "y",
    }
    assert lake.raw.days()[1:] == initial_partitions
    assert sorted(row.response_id for row in retries_table(lake).read().collect()) == [
        1,
        2,
        3,
        5,
    ]
    assert failed_pages_table(lake).read().select(
        "search_id", "page_no", "reason"
    ).collect() == [(0, 2, "unrecorded")]

    repaired_partitions = lake.raw.days()
    outage_responses = [
        paged_call(9, 0, page_no, "", status=503) for page_no in range(2)
    ]
    report_df = repair(
        fetched, replay(spark, tmp_path / "outage", [], outage_responses)[1], lake
    )
    assert not any(row.rewritten for row in report_df.collect())
    assert lake.raw.days() == repaired_partitions
