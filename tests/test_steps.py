"""Test individual ingestion steps, open offer counts and skill suggestions on synthetic, hand-computed cases."""

from datetime import date, datetime

from offerlake.ingestion import queries as ingestion
from offerlake.matching import queries as matching
from offerlake.operators import queries as operators
from offerlake.reports import queries as reports
from tests.support import call, make_offices, offer, paged_call, raw_lines, search

ONE_OFFER = '{"resultats": [{"id": "a"}]}'

# One range search of 320 offers (second page has no header, last page was never recorded) and one paged search.
INPUT_TABLES = {
    "searches": [search(1, "range"), search(2)],
    "responses": [
        call(10, 1, 0, "range", ONE_OFFER, content_range="offres 0-149/320"),
        call(11, 1, 1, "range", ONE_OFFER),
        call(12, 1, 2, "range", ONE_OFFER, content_range="garbled"),
        paged_call(20, 2, 0, "ab", n_pages=3),
        paged_call(21, 2, 1, "cd", status=500),
        paged_call(22, 2, 1, "cd"),
        paged_call(23, 2, 2, ""),
        paged_call(24, 2, 3, "ef"),
    ],
}


def test_feed_scans_return_latest_response_per_planned_page(run):
    expected_range = [
        (1, 0, 10, "ok", 1),
        (1, 1, 11, "headerless", 0),
        (1, 2, 12, "ok", 1),
        (1, 3, None, "unrecorded", 0),
    ]
    assert run(ingestion.scan_range_feed, **INPUT_TABLES) == expected_range
    expected_paged = [(2, 0, 20, "ok", 2), (2, 1, 22, "ok", 2), (2, 2, 23, "empty", 0)]
    assert run(ingestion.scan_paged_feed, **INPUT_TABLES) == expected_paged


def test_union_keeps_all_valid_pages_and_prefix_stops_at_first_invalid_page(run):
    assert [row[2] for row in run(ingestion.union_pages, **INPUT_TABLES)] == [
        10,
        12,
        20,
        22,
    ]
    assert [row[2] for row in run(ingestion.keep_page_prefix, **INPUT_TABLES)] == [
        10,
        20,
        22,
    ]


def test_content_range_is_parsed_only_from_valid_headers(run):
    assert [row[-3:] for row in run(operators.with_content_range, **INPUT_TABLES)][
        :3
    ] == [(0, 149, 320), *[(None,) * 3] * 2]


def test_partition_byte_count_is_utf8_size_of_joined_lines(run):
    day = date(2024, 1, 5)
    lines = raw_lines(("range", day, "é🚀"), ("range", day, ""), ("range", day, "{}"))
    assert run(ingestion.count_landed, raw_lines=lines) == [
        ("range", day, "range/offres_2024-01-05.json", 3, 10)
    ]


def test_open_offers_daily_tracks_relocation_closure_and_reopening(run):
    days = [
        datetime(2024, 2, 27),
        datetime(2024, 2, 29),
        datetime(2024, 3, 1),
        datetime(2024, 3, 3),
    ]
    indexed_town_codes = enumerate(["ab?", "?", "", "a"])
    versions = [
        offer(1, record_id=i, updated_at=days[i], offices=make_offices(*codes))
        for i, codes in indexed_town_codes
    ]
    closures = [
        {"closure_id": 1, "offer_id": 1, "closed_at": days[2]},
        {"closure_id": 2, "offer_id": 1},
    ]
    towns = [
        {"town_code": code, "country_code": "FR", "region_name": "Nord"}
        for code in "ab"
    ]
    rows = run(
        reports.open_offers_daily, offers=versions, closures=closures, towns=towns
    )
    assert [(region, dt.day, *counts) for _, region, dt, *counts in rows] == [
        ("Nord", 27, 1, 1, 0),
        ("Nord", 28, 1, 0, 0),
        ("Nord", 29, 0, 0, 1),
        ("Nord", 3, 1, 1, 0),
        ("unknown", 29, 1, 1, 0),
        ("unknown", 1, 0, 0, 1),
    ]


def test_skill_suggestions_match_for_small_and_large_profiles(run):
    offers = [
        offer(i, skills=list(skills))
        for i, skills in enumerate("a ab x ax bXa bz ay aw apq".split())
    ]
    profiles = [[" A", "b"], ["a", "b", *(f"other{i}" for i in range(20))], None]
    seekers = [
        {"seeker_id": seeker_id, "skills": skills}
        for seeker_id, skills in enumerate(profiles)
    ]
    rows = run(matching.suggest_skills_to_learn, seekers=seekers, offers=offers)
    assert rows == [
        (seeker_id, *row, 2)
        for seeker_id in (0, 1)
        for row in ((1, "x", 2), (2, "w", 1), (3, "y", 1))
    ]
