"""Test reports, filters and exports against hand-computed results."""

from datetime import date, datetime, timedelta

from offerlake.ingestion import queries as ingestion
from offerlake.operators import queries as filters
from offerlake.reports import queries
from offerlake.staging import queries as staging
from offerlake.warehouse import queries as warehouse
from tests.support import RUN_AT, make_offices, offer, paged_call, raw_lines, search

MONDAY, MIDNIGHT = date(2024, 1, 15), 1705276800


def on(days: int) -> date:
    return MONDAY + timedelta(days)


def at(days: float) -> datetime:
    return datetime(2024, 1, 15) + timedelta(days)


def test_daily_volume_fills_gaps_and_counts_only_latest_versions(run):
    offers = [
        offer(1, created_at=at(0), employer_id=1),
        offer(2, created_at=at(0.9), employer_id=1),
        offer(4),
    ]
    offers += [offer(3, created_at=at(1)), offer(3, record_id=9, created_at=at(7))]
    daily_rows = run(queries.offer_volume_daily, offers=offers)
    assert [row[1:] for row in (daily_rows[0], daily_rows[1], daily_rows[7])] == [
        (on(0), 2, 1, 2.0, 2),
        (on(1), 0, 0, 1.0, 2),
        (on(7), 1, 0, 1 / 7, 3),
    ]
    assert len(daily_rows) == 8


def test_offers_by_place_counts_each_offer_once_per_location(run):
    towns = [
        {"town_code": code, "town_name": code, "country_code": "FR"} for code in "ab"
    ]
    offers = [offer(1, offices=make_offices("a", "a", "b"), employer_id=1)]
    offers += [offer(2, offices=make_offices("b")), offer(3, offices=make_offices("z"))]
    assert run(queries.offers_by_place, offers=offers, towns=towns) == [
        ("all", None, None, None, 2, 1),
        ("country", "FR", None, None, 2, 1),
        ("region", "FR", "unknown", None, 2, 1),
        ("town", "FR", "unknown", "a", 1, 1),
        ("town", "FR", "unknown", "b", 2, 1),
    ]


def test_top_employers_returns_ten_per_sector_and_month(run):
    employers = [
        {"employer_id": employer_id, "employer_name": "Same"}
        for employer_id in range(12)
    ]
    offers = [
        offer(i, created_at=at(0), employer_id=employer_id)
        for i, employer_id in enumerate([*range(12), 11, 99, None])
    ]
    assert run(queries.top_employers_by_sector, offers=offers, employers=employers) == [
        ("unknown", date(2024, 1, 1), 1, 11, "Same", 2, 2 / 13),
        *(
            (
                "unknown",
                date(2024, 1, 1),
                employer_id + 2,
                employer_id,
                "Same",
                1,
                1 / 13,
            )
            for employer_id in range(9)
        ),
    ]


def test_cube_covers_all_grouping_sets_of_normalized_values(run):
    offers = [
        offer(1, contract_type=" cdi", remote="", experience_years=3, employer_id=1)
    ]
    offers.append(offer(2, contract_type="CDI", remote="Full"))
    cube = {
        row[:3]: row[3:] for row in run(queries.contract_remote_cube, offers=offers)
    }
    assert cube == {
        (source, contract, remote): metrics
        for source in ("range", None)
        for contract in ("CDI", None)
        for remote, metrics in {
            "unknown": (1, 1, 3.0),
            "full": (1, 0, None),
            None: (2, 1, 3.0),
        }.items()
    }


def test_weekly_skill_demand_computes_share_rank_and_week_over_week_change(run):
    skills_by_day = [
        (0, ["a", " A", "b"]),
        (6.9, ["a", "c"]),
        (3, None),
        (3, [""]),
        (7, ["a"]),
        (21, ["a"]),
    ]
    offers = [
        offer(i, created_at=at(days), skills=skills)
        for i, (days, skills) in enumerate(skills_by_day)
    ]
    assert run(queries.skill_demand_weekly, offers=offers) == [
        (on(0), "a", 2, 0.5, 1, 2),
        (on(0), "b", 1, 0.25, 2, 1),
        (on(0), "c", 1, 0.25, 2, 1),
        (on(7), "a", 1, 1.0, 1, -1),
        (on(21), "a", 1, 1.0, 1, 1),
    ]


def test_skill_pairs_require_minimum_support_of_three_offers(run):
    offers = [
        offer(i, skills=list(skills))
        for i, skills in enumerate(["ab", "Ba", "abc", "ac", "d", ""])
    ]
    assert run(queries.skill_pairs, offers=offers) == [("a", "b", 3, 4, 3, 3 * 5 / 12)]


def test_salary_quartiles_are_annualized_and_interpolated(run):
    salaries = [
        (10.0, 30.0, "year"),
        (-1.0, 5.0, "month"),
        (1.0, None, "hour"),
        (0.0, None, "year"),
        (5.0, 5.0, "Year"),
    ]
    columns = ("salary_min", "salary_max", "salary_period")
    offers = [
        offer(i, **dict(zip(columns, salary))) for i, salary in enumerate(salaries)
    ]
    assert run(queries.salary_benchmarks, offers=offers) == [
        ("unknown", "unknown", 3, 40.0, 60.0, 940.0)
    ]


def test_terms_match_literal_whole_words_and_may_overlap(run):
    terms = [{"term": term} for term in ("Data", "big data", "c++", "été", "", "sql")]
    offers = [
        offer(
            1, title="BIG DATA", description="c++, ete, data", skills=[" data", "sql"]
        )
    ]
    offers.append(offer(2, title="database c++17"))
    assert run(queries.tag_offers_by_term, offers=offers, watch_terms=terms) == [
        (1, "Data", True, True, True),
        (1, "big data", True, False, False),
        (1, "c++", False, True, False),
    ]


def test_stored_searches_use_feed_specific_date_column_and_page_size(run):
    paged_fields = {
        "source": "paged",
        "title": "data",
        "published_at_timestamp": MIDNIGHT,
        "offices": make_offices("a"),
    }
    offers = [offer(i, **paged_fields) for i in range(31)] + [
        offer(50, description="Data", created_at=at(1))
    ]
    offers += [
        offer(51, **paged_fields | {"offices": []}),
        offer(52, **paged_fields | {"published_at_timestamp": 0}),
    ]
    offers.append(offer(53, title="data"))
    assert run(
        queries.run_stored_searches, offers=offers, watch_terms=[{"term": "data"}]
    ) == [
        ("data", "paged", on(0), 31, 2),
        ("data", "range", on(1), 1, 1),
    ]


def test_frequent_title_words_counts_offers_and_excludes_rare_words(run):
    titles = ["Data data (H/F)"] * 3 + ["Chef"] * 5 + ["rare"] + [None] * 291
    offers = [offer(i, title=title) for i, title in enumerate(titles)]
    words = run(
        queries.approx_frequent_title_words,
        offers=offers,
        watch_terms=[{"term": "DATA"}],
    )
    assert words == [("chef", 5, False), ("data", 3, True)]


def test_offer_history_creates_version_on_each_change(run):
    updates = [(0, "a"), (1, "a"), (2, "ignored"), (2, None), (3, "a")]
    offers = [
        offer(1, record_id=i, updated_at=at(days), title=title)
        for i, (days, title) in enumerate(updates)
    ]
    history = [version[1:5] for version in run(warehouse.offer_history, offers=offers)]
    assert history == [
        (1, at(0), at(2), "a"),
        (2, at(2), at(3), None),
        (3, at(3), None, "a"),
    ]


def test_filters_respect_boundaries_and_preserve_duplicates(run):
    microsecond = timedelta(microseconds=1)
    timestamps = [at(0) - microsecond, at(0), at(1) - microsecond, at(1), None]
    epochs = [
        MIDNIGHT - 1,
        MIDNIGHT,
        MIDNIGHT + 86_399,
        MIDNIGHT + 86_400,
        MIDNIGHT * 1_000,
    ]
    offices = [
        [{"country_code": "fr"}],
        make_offices("a"),
        [None, *make_offices("a", "a")],
        [],
        None,
    ]
    offers = [
        offer(
            i,
            created_at=timestamps[i],
            published_at_timestamp=epochs[i],
            offices=offices[i],
        )
        for i in range(5)
    ]
    offers.append(offers[1])
    for query in (filters.filter_created_day, filters.filter_published_epoch):
        assert [row[0] for row in run(query, offers=offers)] == [1, 1, 2]
    assert run(filters.filter_office_country, offers=offers) == [
        (1, 1, 1, 1),
        (1, 1, 1, 1),
        (2, 2, 3, 2),
    ]


def test_extract_filters_on_latest_offer_version(run):
    matching_fields = {
        "title": "Data",
        "published_at_timestamp": MIDNIGHT,
        "offices": make_offices("a", "b"),
    }
    offers = [
        offer(1, **matching_fields),
        offer(2, **matching_fields),
        offer(2, record_id=9),
        offer(3),
        offer(3, record_id=8, **matching_fields),
    ]
    file_name = "range/offres_2024-01-15.json"
    assert run(ingestion.extract_yesterdays_offers, offers=offers) == [
        (1, "Data", file_name, 2),
        (3, "Data", file_name, 2),
    ]


def test_ndjson_export_preserves_nulls_accents_and_key_order(run):
    offers = [offer(2, title="é\n", offices=[None], skills=[]), offer(1)]
    first, second = run(ingestion.land_offers_ndjson, offers=offers)
    assert (first[:6], second[2:6]) == (
        ("range", RUN_AT.date(), 1, 1, None, None),
        (2, 2, "é\n", 1),
    )
    assert second[6] == (
        '{"record_id":2,"offer_id":2,"title":"é\\n","description":null,"published_at_timestamp":null,'
        '"offices":[null],"skills":[]}'
    )


def test_backfill_adds_replaces_or_keeps_each_partition(run):
    searches = [search(days, run_at=RUN_AT + timedelta(days)) for days in range(3)]
    responses = [
        paged_call(1, 0, 0, "a"),
        paged_call(2, 1, 0, "a", status=500),
        paged_call(3, 2, 0, "abc"),
    ]
    lines = raw_lines(*(("paged", on(days), "") for days in (0, 0, 1)))
    assert run(
        ingestion.backfill_raw_zone,
        searches=searches,
        responses=responses,
        raw_lines=lines,
    ) == [
        ("paged", on(0), "replaced", 2, 1),
        ("paged", on(1), "kept", 1, 1),
        ("paged", on(2), "added", 0, 3),
    ]


def test_load_paged_offers_handles_schema_evolution(run):
    offices = [
        {"country_code": "FR"},
        None,
        {"country_code": "BE"},
        {"country_code": "FR"},
    ]
    new_payload = {
        "id": "a",
        "name": 5,
        "workplace": {"remote": "full"},
        "remote": "no",
    }
    new_payload |= {"salary": {"min": 3}, "offices": offices}
    legacy_payload = {"id": "b", "organization": {"name": " X"}, "remote": "no"}
    legacy_payload |= {"published_at_timestamp": 7, "salary": {"min": "3"}}
    lines = raw_lines(
        *(
            ("paged", MONDAY, payload)
            for payload in (new_payload, legacy_payload, {"id": 1})
        )
    )
    assert run(staging.load_paged_offers, raw_lines=lines) == [
        (MONDAY, "a", None, None, "full", None, 3.0, 4, "BE|FR"),
        (MONDAY, "b", None, " X", "no", 7, None, None, ""),
    ]


def test_schema_drift_threshold_is_a_quarter_of_daily_objects(run):
    payloads_by_day = {
        0: [{"a": 1, "b": 1}],
        1: ["[]"],
        3: [{"a": "1", "b": None, "c": 1}, {"a": "1"}, {}, {}, {}],
    }
    lines = raw_lines(
        *(
            ("range", on(day), payload)
            for day, payloads in payloads_by_day.items()
            for payload in payloads
        )
    )
    assert [row[1:] for row in run(staging.schema_drift, raw_lines=lines)] == [
        (on(3), "a", "number", on(0), "vanished"),
        (on(3), "a", "string", on(0), "appeared"),
        (on(3), "b", "number", on(0), "vanished"),
    ]


def test_salary_labels_are_parsed_to_annual_amounts(run):
    expected_by_label = {
        " MENSUEL de 2000,5  à 1000 euros sur 13 mois": ("month", 13_000.0, 26_006.5),
        "Horaire de 10 euros": ("hour", 18_200.0, 18_200.0),
        "Annuel de 5 euros sur 13 mois": ("year", 5.0, 5.0),
        "Mensuel de 5 euros net": (None, None, None),
    }
    lines = raw_lines(
        *(
            ("range", MONDAY, {"salaire": {"libelle": label}})
            for label in (*expected_by_label, 7)
        )
    )
    assert {
        row[1]: row[2:] for row in run(staging.parse_salary_labels, raw_lines=lines)
    } == expected_by_label
