"""Test request planning, backfill windows and keyword selection."""

import random
from datetime import datetime, timedelta

import pytest

from offerlake.plans import keywords, queries
from offerlake.sources.tables import create_small_table
from tests.support import assert_matches_sql, call, paged_call, search, write_tables


def test_range_requests_paginate_from_first_header_up_to_depth_limit(spark, tmp_path):
    last_range_by_header = {
        "0-99/100": "150-249",
        "0-149/150": "150-299",
        "0-149/151": "300-449",
        "0-149/5000": "3150-3299",
    }
    last_range_by_header |= {f"0-149/{10**30}": "3150-3299", "*/5000": "0-149"}
    responses = [
        call(
            search_id, search_id, 0, "range", '{"resultats":[1]}', content_range=header
        )
        for search_id, header in enumerate(last_range_by_header)
    ]
    searches = [search(search_id, "range") for search_id in range(len(responses))]
    data_dir = write_tables(tmp_path, searches=searches, responses=responses)
    requests = sorted(queries.build_range_requests(spark, data_dir).collect())
    assert list({row.search_id: row.row_range for row in requests}.values()) == list(
        last_range_by_header.values()
    )


def test_paged_request_url_encodes_only_the_keyword(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        searches=[search(1, keyword="r&d é*")],
        responses=[paged_call(1, 1, 0, "a", 2)],
    )
    assert max(queries.build_paged_requests(spark, data_dir).collect()).params == (
        "query=r%26d+%C3%A9*&hitsPerPage=30&page=1&filters=published_at_timestamp>=1705276800"
        " AND published_at_timestamp<=1705363199 AND offices.country_code:FR"
    )


def test_backfill_windows_split_down_to_one_second_when_over_limit(spark, tmp_path):
    rng = random.Random(3)
    timestamps = [datetime(2024, 1, 31, 23, 59, 59, 999_999)] * 200
    timestamps += [
        datetime(1969, 12, 1) + timedelta(seconds=rng.random() * 40 * 86_400)
        for _ in range(900)
    ]
    offers = [
        {
            "record_id": i,
            "offer_id": i,
            "source": "range",
            "updated_at": timestamp,
            "created_at": timestamp,
        }
        for i, timestamp in enumerate(timestamps)
    ]
    data_dir = write_tables(tmp_path, offers=offers)
    windows_df = queries.plan_backfill_windows(spark, data_dir)
    assert_matches_sql(windows_df, data_dir, "plan_backfill_windows")
    assert windows_df.where("over_limit").collect() == [
        (1706745599, 1706745599, 200, True)
    ]


@pytest.mark.parametrize("candidates, safe_candidates", [(62, 16), (12, 5)])
def test_keyword_cover_matches_naive_greedy_algorithm(
    spark, monkeypatch, candidates, safe_candidates
):
    monkeypatch.setattr(keywords, "_CANDIDATES", candidates)
    monkeypatch.setattr(keywords, "_SAFE_CANDIDATES", safe_candidates)
    rng = random.Random(4)
    refs_by_keyword = {
        f"k{i}": {str(rng.randrange(400)) for _ in range(rng.randrange(1, 30))}
        for i in range(90)
    }
    rows = [
        (keyword, "range", ref)
        for keyword, refs in refs_by_keyword.items()
        for ref in refs
    ]
    matches_df = create_small_table(
        spark, rows, "keyword string, source string, offer_ref string"
    )

    expected, covered = [], set()
    for pick_no in range(1, 9):
        best = min(
            refs_by_keyword,
            key=lambda keyword: (-len(refs_by_keyword[keyword] - covered), keyword),
        )
        expected.append(
            (
                pick_no,
                best,
                len(refs_by_keyword[best] - covered),
                len(covered | refs_by_keyword[best]),
            )
        )
        covered |= refs_by_keyword[best]
    assert keywords.keyword_cover(matches_df, picks=8).collect() == expected
