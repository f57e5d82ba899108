"""Tests for the matching jobs: hand-computed results and join cardinality on wide or skewed inputs."""

import math
import random
from datetime import datetime, timedelta

import pytest

from offerlake.matching import queries, recommend, search
from offerlake.session import ROWS_PER_TASK_OPTION
from tests.support import (
    assert_matches_sql,
    make_offices,
    max_shuffle_partitions,
    max_join_output_rows,
    offer,
    options,
    count_shuffled_rows,
    write_tables,
)

TOWNS = [
    {
        "town_code": code,
        "town_name": code,
        "country_code": "FR",
        "latitude": latitude,
        "longitude": 0.0,
    }
    for code, latitude in (
        ("here", 0.0),
        ("near", 0.1),
        ("far", 1.0),
        ("nowhere", None),
    )
]


def day(offset: float) -> datetime:
    return datetime(2024, 1, 1) + timedelta(days=offset)


def post(
    offer_id: int,
    created_day: float,
    source: str = "range",
    towns=("here",),
    **overrides,
) -> dict:
    defaults = {
        "title": "Data Engineer",
        "employer_id": 1,
        "offices": make_offices(*towns),
    }
    return (
        offer(
            offer_id,
            source=source,
            created_at=day(created_day),
            updated_at=day(created_day),
        )
        | defaults
        | overrides
    )


def test_paged_offer_links_to_matching_range_offer_closest_in_time(run):
    offers = [post(1, 10, "paged", title="engineer, DATA (H/F)")]
    offers += [post(2, 3), post(4, 8), post(3, 12, towns=("far", "here"))]
    offers += [
        post(5, 17.01),
        post(6, 10, employer_id=2),
        post(7, 10, towns=("far", None)),
        post(8, 10, title="Data"),
    ]
    offers += [
        post(9, 40, "paged"),
        post(10, 10, "paged", employer_id=None),
        post(11, 10, employer_id=None),
    ]
    assert run(queries.match_cross_source_offers, offers=offers) == [(1, 3, 3)]


def test_duplicates_cluster_transitively_across_weeks_and_towns(run):
    offers = [
        post(5, 0),
        post(2, 7, "paged", towns=("here", "far")),
        post(9, 14, towns=("far",)),
        post(1, 14.01),
    ]
    vacancies = run(queries.cluster_duplicate_offers, offers=offers)
    assert vacancies == [(1, 1, 1, 1), (2, 2, 3, 2), (5, 2, 3, 2), (9, 2, 3, 2)]


def test_lifetimes_merge_overlapping_intervals_and_exclude_gaps(run):
    reposts = [
        post(1, 0),
        post(2, 1, "paged"),
        post(3, 7),
        post(4, 7),
        post(4, 7, record_id=40, updated_at=day(9)),
    ]
    singletons = [post(5, 60), post(6, 70, employer_id=2)]
    singletons += [
        offer(7, updated_at=day(1)),
        offer(7, record_id=70, updated_at=day(2)),
    ]
    events = [(1, 3), (1, 5), (2, 0), (2, 4), (3, 8), (4, 8), (4, 9.5), (7, 2), (99, 1)]
    closures = [
        {"closure_id": i, "offer_id": offer_id, "closed_at": day(end)}
        for i, (offer_id, end) in enumerate(events)
    ]
    closures.append({"closure_id": 50, "offer_id": 5})
    assert run(
        queries.vacancy_lifetimes, offers=reposts + singletons, closures=closures
    ) == [
        (1, 4, day(0), day(9.5), 4 + 2.5, 2),
        (5, 1, day(60), None, 3.0, 0),
        (6, 1, day(70), None, 0.0, 0),
        (7, 1, day(1), day(2), 1.0, 0),
    ]


def test_open_vacancies_are_right_censored_at_cutoff(run):
    # The cutoff is day 63, so the second vacancy is censored after 2.5 days.
    intervals = {1: (0, 1.9), 2: (60.5, None), 3: (0, 2), 4: (10, 15), 5: (0, 5.5)}
    offers = [
        post(i, start, title=f"job{i}") for i, (start, _) in intervals.items()
    ] + [post(6, 62, employer_id=None)]
    closures = [
        {"closure_id": i, "offer_id": i, "closed_at": day(end)}
        for i, (_, end) in intervals.items()
        if end
    ]
    employers = [{"employer_id": 1, "sector": "health"}]
    assert run(
        queries.closure_survival_curves,
        offers=offers,
        closures=closures,
        employers=employers,
    ) == [
        pytest.approx(("health", 1, 5, 1, 0, 0.8, 0.8 * math.sqrt(1 / 20))),
        pytest.approx(("health", 2, 4, 1, 1, 0.6, 0.6 * math.sqrt(1 / 20 + 1 / 12))),
        ("health", 5, 2, 2, 0, 0.0, 0.0),
        ("unknown", 1, 1, 0, 1, 1.0, 0.0),
    ]


def test_similar_offers_exclude_same_employer_and_low_similarity(run):
    skills_by_offer = {1: "abcd", 2: "ABCD", 3: "abcde", 4: "abcx", 5: "ab", 6: ""}
    offers = [
        offer(i, skills=list(skills), employer_id=1 if i < 3 else None)
        for i, skills in skills_by_offer.items()
    ]
    assert run(queries.similar_offers, offers=offers) == [
        *(
            (offer_id, *neighbor)
            for offer_id in (1, 2)
            for neighbor in ((3, 0.8, 1), (4, 0.6, 2))
        ),
        *(
            (offer_id, other_id, jaccard, other_id)
            for offer_id, jaccard in ((3, 0.8), (4, 0.6))
            for other_id in (1, 2)
        ),
    ]


def test_recommendations_are_filtered_by_radius_and_ranked_by_fit_then_recency(run):
    offers = [
        post(1, 1, skills=["a"]),
        post(2, 2, towns=("far", "near"), skills=[" B"]),
        post(3, 0, skills=[*"bac"]),
    ]
    offers += [
        post(4, 3, towns=("far", "nowhere"), skills=["a", "b"]),
        post(5, 3, skills=["z"]),
    ]
    offers += [post(6, 0, skills=["a"], created_at=None)]
    seekers = [{"seeker_id": 1, "skills": ["a", "b"], "town_code": "here"}]
    seekers += [
        {"seeker_id": 2, "skills": ["a"], "town_code": "nowhere", "radius_km": 500}
    ]
    assert run(
        queries.recommend_offers, offers=offers, seekers=seekers, towns=TOWNS
    ) == [
        (1, 1, 3, 2 / 3, 0.0),
        (1, 2, 2, 0.5, pytest.approx(6371 * math.radians(0.1))),
        (1, 3, 1, 0.5, 0.0),
        (1, 4, 6, 0.5, 0.0),
    ]


def test_search_requires_all_terms_and_scores_by_bm25(run):
    offers = [
        offer(1, title="Big DATA", description="data"),
        offer(2, title="data"),
        offer(3),
    ]
    offers.append(offer(4, title="big big x y"))
    seekers = [
        {"seeker_id": i, "wish": text}
        for i, text in enumerate(["data, big data", "?", "data never"])
    ]
    length_norm = 1.2 * (0.25 + 0.75 * 3 / 2)
    score = math.log(2) * 2.2 * (1 / (1 + length_norm) + 2 / (2 + length_norm))
    assert run(queries.search_offers_ranked, offers=offers, seekers=seekers) == [
        (0, 1, 1, pytest.approx(score))
    ]


def test_search_avoids_join_explosion_on_common_terms(spark, tmp_path):
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(40)]
    offers = [offer(i, title=" ".join(rng.sample(vocabulary, 7))) for i in range(1_500)]
    query_texts = [
        " ".join(rng.sample(vocabulary, rng.randint(3, 6))) for _ in range(1_500)
    ] + [offers[0]["title"]]
    seekers = [{"seeker_id": i, "wish": text} for i, text in enumerate(query_texts)]
    data_dir = write_tables(tmp_path, offers=offers, seekers=seekers)
    name = "search_offers_ranked"
    n_single_term_pairs = len(query_texts) * len(offers) * 7 / 40
    n_joined = max_join_output_rows(
        spark,
        lambda: assert_matches_sql(
            getattr(queries, name)(spark, data_dir), data_dir, name
        ),
    )
    assert n_joined < n_single_term_pairs / 10


@pytest.mark.parametrize("name", ["similar_offers", "recommend_offers"])
def test_avoids_pairwise_join_on_many_distinct_large_skill_sets(spark, tmp_path, name):
    rng, size = random.Random(2), 1_200

    def make_skills(i: int) -> list[str]:
        near_duplicate = [
            *(f"core{skill}" for skill in range(12)),
            f"own{rng.randrange(5 * size)}",
        ]
        return (
            near_duplicate
            if i % 2
            else [f"s{skill}" for skill in rng.sample(range(150), 13)]
        )

    offers = [
        post(i, rng.randrange(50), skills=make_skills(i), employer_id=i % 7)
        for i in range(size)
    ]
    seekers = [
        {"seeker_id": i, "town_code": "here", "skills": make_skills(i)}
        for i in range(size // 4)
    ]
    data_dir = write_tables(tmp_path, offers=offers, seekers=seekers, towns=TOWNS)
    n_joined = max_join_output_rows(
        spark,
        lambda: assert_matches_sql(
            getattr(queries, name)(spark, data_dir), data_dir, name
        ),
    )
    assert n_joined < 150 * (len(offers) + len(seekers))


def test_avoids_pairwise_join_on_same_job_with_many_town_sets(spark, tmp_path):
    rng = random.Random(3)
    size = 1_500
    towns = [f"town{i}" for i in range(20)]
    town_counts = [14, 13, 11, 10, *(rng.choice([2, 6, 6, 7]) for _ in range(size))]
    offers = [
        post(
            i, rng.uniform(0, 9), ("range", "paged")[i % 2], rng.sample(towns, n_towns)
        )
        for i, n_towns in enumerate(town_counts)
    ]
    data_dir = write_tables(tmp_path, offers=offers)
    name = "match_cross_source_offers"
    n_same_town_pairs = (sum(town_counts) / 2) ** 2 / len(towns)
    n_joined = max_join_output_rows(
        spark,
        lambda: assert_matches_sql(
            getattr(queries, name)(spark, data_dir), data_dir, name
        ),
    )
    assert n_joined < n_same_town_pairs / 20


def test_shuffle_partitions_scale_with_skill_subset_count(spark, tmp_path):
    rng, results = random.Random(4), []
    offers = [
        offer(i, skills=rng.sample("abcdefghij", 5), employer_id=i % 7)
        for i in range(100)
    ]
    data_dir = write_tables(tmp_path, offers=offers)
    with options(spark, {ROWS_PER_TASK_OPTION: "160"}):
        n_partitions = max_shuffle_partitions(
            spark, lambda: results.append(queries.similar_offers(spark, data_dir))
        )
    # A set of five skills has 16 subsets of size three or more.
    assert n_partitions == 100 * 16 / 160
    assert results[0]._jdf.sparkSession().equals(spark._jsparkSession)
    assert_matches_sql(results[0], data_dir, "similar_offers")


def test_sharded_recommendations_do_not_shuffle_skill_subsets(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(recommend, "OFFICES_PER_SHARD", 500)
    rng = random.Random(5)
    skills = [f"s{i}" for i in range(14)]
    towns = ["here", "near", "far", "nowhere"]
    radii = [0, None, 200]
    offers = [
        post(
            i,
            rng.randrange(9),
            towns=rng.sample(towns, 2),
            skills=rng.sample(skills, rng.randint(5, 8)),
        )
        for i in range(1_000)
    ]
    seekers = [
        {
            "seeker_id": i,
            "town_code": towns[i % 4],
            "radius_km": radii[i % 3],
            "skills": rng.sample(skills, n_skills),
        }
        for i, n_skills in enumerate([1, 3, 6, 8, 8] * 12)
    ]
    data_dir = write_tables(tmp_path, offers=offers, seekers=seekers, towns=TOWNS)
    name = "recommend_offers"
    n_shuffled = count_shuffled_rows(
        spark,
        lambda: assert_matches_sql(
            queries.recommend_offers(spark, data_dir), data_dir, name
        ),
    )
    assert n_shuffled < 20 * len(offers)


def test_skill_suggestions_avoid_join_explosion_on_common_skill(spark, tmp_path):
    offers = [offer(i, skills=["common", f"s{i % 300}"]) for i in range(400)]
    seekers = [{"seeker_id": i, "skills": ["common", f"s{i}"]} for i in range(300)]
    data_dir = write_tables(tmp_path, offers=offers, seekers=seekers)
    name = "suggest_skills_to_learn"
    query = getattr(queries, name)
    with options(spark, {ROWS_PER_TASK_OPTION: "300"}):
        n_joined = max_join_output_rows(
            spark, lambda: assert_matches_sql(query(spark, data_dir), data_dir, name)
        )
    assert n_joined < 10 * len(seekers)


def test_search_materializes_only_top_matches_per_query(spark, tmp_path, monkeypatch):
    for setting, size in {
        "WORDS_PER_SHARD": 1_000,
        "WORDS_PER_BLOCK": 400,
        "_LOOKUPS_AT_ONCE": 300,
    }.items():
        monkeypatch.setattr(search, setting, size)
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(10)]
    offers = [
        offer(i, title=" ".join(rng.choices(vocabulary, k=rng.randint(10, 20))))
        for i in range(400)
    ]
    seekers = [
        {"seeker_id": i, "wish": " ".join(rng.sample(vocabulary, 1 + i % 7))}
        for i in range(400)
    ]
    data_dir = write_tables(tmp_path, offers=offers, seekers=seekers)
    name = "search_offers_ranked"
    n_joined = max_join_output_rows(
        spark,
        lambda: assert_matches_sql(
            getattr(queries, name)(spark, data_dir), data_dir, name
        ),
    )
    assert n_joined <= sum(len(row["title"].split()) + 1 for row in offers)
