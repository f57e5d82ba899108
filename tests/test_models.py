"""Tests for model quality on held-out data, saved artifacts, and behaviour with sparse training data."""

import math
import random
import statistics
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from offerlake.functions.offers import office_town_codes
from offerlake.models import queries, recommender, taste_search
from offerlake.models.training import (
    BIAS_TOKEN,
    load_model,
    scores_table,
    skill_tokens,
    text_tokens,
    word_tokens,
)
from offerlake.sources.tables import load_current_offers, load_table, create_small_table
from offerlake.sql import load_statement
from tests.support import (
    assert_same_rows,
    max_join_output_rows,
    offer,
    read_rows,
    collect_rows,
    run_sql,
    write_tables,
)

TRAIN_BEFORE = datetime(2024, 2, 12)


def test_occupation_classifier_is_accurate_and_saved_model_reproduces_predictions(
    spark, medium_dir, lake
):
    rows = queries.classify_occupation(spark, medium_dir, lake.root).collect()
    accuracy = statistics.mean(
        row.predicted_code == row.occupation_code for row in rows if row.occupation_code
    )
    assert accuracy >= 0.8
    assert scores_table(lake, "occupation").read().first().accuracy == pytest.approx(
        accuracy
    )

    tokens_df = load_current_offers(spark, medium_dir).select(
        "offer_id", text_tokens().alias("tokens")
    )
    predictions = dict(
        load_model(lake, "occupation")
        .transform(tokens_df)
        .select("offer_id", "predicted_code")
        .collect()
    )
    assert all(predictions[row.offer_id] == row.predicted_code for row in rows)


def test_salary_mae_is_at_most_half_of_median_baseline(spark, medium_dir, lake):
    rows = queries.predict_salary(spark, medium_dir, lake.root).collect()
    predicted_ids = {row.offer_id for row in rows}
    offers = run_sql(medium_dir, load_statement("current_offers"))
    train_rows = [row for row in offers if row["offer_id"] not in predicted_ids]
    assert all(row["created_at"] < TRAIN_BEFORE for row in train_rows)
    median = statistics.median(row["yearly_pay"] for row in train_rows)
    mae = statistics.mean(
        abs(row.stated_pay - row.predicted_pay) for row in rows if row.stated_pay
    )
    assert mae <= 0.5 * statistics.mean(
        abs(row.stated_pay - median) for row in rows if row.stated_pay
    )
    assert scores_table(lake, "salary").read().first().error == pytest.approx(mae)


def test_theme_clusters_align_with_occupations_and_have_summaries(
    spark, medium_dir, lake
):
    rows = queries.cluster_offer_themes(spark, medium_dir, lake.root).collect()
    cluster_sizes = Counter(row.theme_no for row in rows)
    labelled = [row for row in rows if row.occupation_code]
    codes = [
        Counter(row.occupation_code for row in labelled if row.theme_no == theme)
        for theme in cluster_sizes
    ]
    assert (
        set(cluster_sizes) <= set(range(20))
        and max(cluster_sizes.values()) <= len(rows) / 3
    )
    assert sum(max(counts.values(), default=0) for counts in codes) >= 0.5 * sum(
        counts.total() for counts in codes
    )
    themes = lake.table("themes").read().collect()
    assert {theme.theme_no: theme.n_offers for theme in themes} == cluster_sizes
    assert all(theme.typical_words for theme in themes)


def test_offers_are_hashed_once_and_saved_model_reproduces_themes(
    spark, tmp_path, lake, monkeypatch
):
    hash_count = spark.sparkContext.accumulator(0)
    transform = HashingTF.transform
    counting_col = F.udf(lambda tokens: hash_count.add(1) or tokens, "array<string>")(
        "tokens"
    )
    offers = [
        offer(i, title=f"job{i % 3}", description="team team", skills=[BIAS_TOKEN])
        for i in range(30)
    ]
    data_dir = write_tables(tmp_path, offers=offers)
    with monkeypatch.context() as patch:
        patch.setattr(
            HashingTF,
            "transform",
            lambda self, df: transform(self, df.withColumn("tokens", counting_col)),
        )
        themes = dict(
            queries.cluster_offer_themes(spark, data_dir, lake.root)
            .select("offer_id", "theme_no")
            .collect()
        )
    assert hash_count.value == len(offers)
    assert dict(
        lake.table("themes").read().select("theme_no", "n_offers").collect()
    ) == Counter(themes.values())
    tokens_df = load_current_offers(spark, data_dir).select(
        "offer_id", text_tokens().alias("tokens")
    )
    assert (
        dict(
            load_model(lake, "themes")
            .transform(tokens_df)
            .select("offer_id", "theme_no")
            .collect()
        )
        == themes
    )


def test_forecast_captures_weekly_seasonality_despite_outlier(spark, tmp_path, lake):
    days = [datetime(2024, 1, 1) + timedelta(days=offset) for offset in range(63)]
    timestamps = [
        day for day in days for _ in range(20 if day.weekday() < 5 else 0)
    ] + [datetime(2024, 2, 12)] * 500
    offers = [
        {"record_id": i, "offer_id": i, "created_at": ts}
        for i, ts in enumerate(timestamps)
    ]
    forecast = sorted(
        queries.forecast_offer_volume(
            spark, write_tables(tmp_path, offers=offers), lake.root
        ).collect()
    )
    assert [row[:2] for row in forecast] == [
        ("unknown", date(2024, 2, 19) + timedelta(offset)) for offset in range(14)
    ]
    assert [row.n_forecast for row in forecast] == pytest.approx(
        [row.n_actual for row in forecast]
    )
    assert scores_table(lake, "volume").read().first().baseline_error > 100


def test_forecast_error_is_at_most_80_percent_of_mean_baseline(spark, large_dir, lake):
    forecast = queries.forecast_offer_volume(spark, large_dir, lake.root).collect()
    baseline_sql = f"""
        SELECT coalesce(sector, 'unknown') AS sector,
               count(*) / (DATE '2024-02-19' - min(min(created_at::DATE)) OVER ()) AS mean
        FROM ({load_statement("current_offers")}) LEFT JOIN employers USING (employer_id)
        WHERE created_at < '2024-02-19' GROUP BY 1"""
    means = {row["sector"]: row["mean"] for row in run_sql(large_dir, baseline_sql)}
    error = sum(abs(row.n_forecast - row.n_actual) for row in forecast)
    assert error <= 0.8 * sum(abs(means[row.sector] - row.n_actual) for row in forecast)


def test_rare_token_in_large_vocabulary_predicts_occupation_and_salary(spark, tmp_path):
    defaults = {"created_at": datetime(2024, 2, 1), "salary_period": "year"}
    common = [
        [f"usual{(i * 100 + skill) % 3_000}" for skill in range(100)]
        for i in range(300)
    ]
    offers = [
        offer(
            i,
            skills=common[i],
            occupation_code=f"M{i % 2}",
            salary_min=30e3,
            **defaults,
        )
        for i in range(300)
    ]
    for i, (code, salary) in enumerate([("M0", 20e3), ("M1", 45e3)] * 3):
        offers.append(
            offer(
                400 + i,
                skills=[f"rare {code}"],
                occupation_code=code,
                salary_min=salary,
                **defaults,
            )
        )
    data_dir = write_tables(
        tmp_path,
        offers=[
            *offers,
            offer(500, skills=["rare M0"]),
            offer(501, skills=["rare M1"]),
        ],
    )
    assert [
        row.predicted_code
        for row in sorted(queries.classify_occupation(spark, data_dir).collect())
    ] == ["M0", "M1"]
    low, high = (
        row.predicted_pay
        for row in sorted(queries.predict_salary(spark, data_dir).collect())
    )
    assert high > 1.05 * low


def test_rare_skill_and_seventh_skill_each_affect_recommendations(spark, tmp_path):
    common = [
        offer(i, skills=[f"usual{(i * 5 + skill) % 700}" for skill in range(5)])
        for i in range(700)
    ]
    rare = [offer(i, skills=["rare", "partner"]) for i in (1_000, 1_001)] + [
        offer(1_002, skills=["partner"])
    ]
    base_skills = [f"unasked{skill}" for skill in range(6)]
    seekers = [
        {"seeker_id": i, "skills": skills}
        for i, skills in enumerate([base_skills, [*base_skills, "zz"], ["rare"]])
    ]
    data_dir = write_tables(
        tmp_path, offers=[*common, *rare, offer(2_000, skills=["zz"])], seekers=seekers
    )
    ranked = sorted(queries.learn_seeker_recommender(spark, data_dir).collect())
    baseline, with_seventh, with_rare = (
        [row.offer_id for row in ranked if row.seeker_id == i] for i in range(3)
    )
    assert with_seventh[0] == 2_000 and max(baseline) < 1_000
    assert with_rare[:3] == [1_000, 1_001, 1_002]


@pytest.mark.parametrize(
    "query, hidden, prediction",
    [
        (queries.classify_occupation, "occupation_code", "predicted_code"),
        (queries.predict_salary, "salary_period", "predicted_pay"),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, query, hidden, prediction
):
    tables = {
        name: read_rows(awkward_dir, name) for name in ("offers", "employers", "towns")
    }
    for version in tables["offers"]:
        if not version["created_at"] or version["created_at"] >= TRAIN_BEFORE:
            version[hidden] = None
    with_labels, without_labels = (
        collect_rows(query(spark, data_dir).select("offer_id", prediction))
        for data_dir in (awkward_dir, write_tables(tmp_path, **tables))
    )
    assert all(row[prediction] for row in with_labels)
    assert_same_rows(with_labels, without_labels)


@pytest.mark.parametrize(
    "query",
    [
        queries.classify_occupation,
        queries.predict_salary,
        queries.cluster_offer_themes,
        queries.forecast_offer_volume,
    ],
)
def test_models_predict_from_single_minimal_training_example(spark, tmp_path, query):
    example = {
        "created_at": datetime(2024, 2, 1),
        "occupation_code": "M1",
        "salary_min": 9.0,
        "salary_period": "hour",
    }
    offers = [
        {"record_id": 1, "offer_id": 1} | example,
        {"record_id": 2, "offer_id": 2},
    ]
    rows = query(spark, write_tables(tmp_path, offers=offers)).collect()
    assert rows and all(row[-1] is not None for row in rows)


def test_recommender_covers_all_seekers_and_beats_popularity_baseline(
    spark, medium_dir, lake
):
    ranked = queries.learn_seeker_recommender(spark, medium_dir, lake.root).collect()
    seekers = read_rows(medium_dir, "seekers")
    assert Counter(row.seeker_id for row in ranked) == {
        seeker["seeker_id"]: 10 for seeker in seekers
    }
    metrics = scores_table(lake, "recommender").read().first()
    assert metrics.hit_rate > 1.5 * metrics.baseline_hit_rate


def test_preference_ranking_matches_brute_force_scoring(spark, awkward_dir):
    preferences = [
        (1, "01", ["skill:s0", "skill:s1", "skill:s9"], [1.0, 0.5, 2.0]),
        (2, None, ["skill:s13"], [1.0]),
    ]
    preferences.append(
        (
            3,
            "02",
            sorted(f"skill:s{i}" for i in range(11)),
            [1 / (1 + i % 4) for i in range(11)],
        )
    )
    offers_df = load_current_offers(spark, awkward_dir).select(
        "offer_id",
        "created_at",
        office_town_codes().alias("towns"),
        skill_tokens().alias("skills"),
    )
    expected = []
    for seeker_id, town, skills, weights in preferences:
        scored = []
        for row in offers_df.collect():
            if total_weight := sum(
                weight for skill, weight in zip(skills, weights) if skill in row.skills
            ):
                score = (
                    (recommender.HOME_BOOST if town in row.towns else 1)
                    * total_weight
                    / math.sqrt(len(row.skills))
                )
                scored.append(
                    (round(score, 9), row.created_at or datetime.min, -row.offer_id)
                )
        expected += [
            (seeker_id, -entry[2]) for entry in sorted(scored, reverse=True)[:10]
        ]
    schema = "seeker_id bigint, town_code string, skills array<string>, weights array<double>"
    ranked_df = recommender.rank_offers(
        create_small_table(spark, preferences, schema), offers_df, 10
    )
    assert [
        (row.seeker_id, row.offer_id) for row in sorted(ranked_df.collect())
    ] == expected


def test_offer_matching_only_low_probability_skill_is_scored_by_its_weight(
    spark, tmp_path
):
    skill_sets = [["own", "likely"]] * 4 + [["own", "unlikely"], ["unlikely"]]
    offers = [offer(i, skills=skills) for i, skills in enumerate(skill_sets)]
    data_dir = write_tables(
        tmp_path, offers=offers, seekers=[{"seeker_id": 1, "skills": ["own"]}]
    )
    scores = {
        row.offer_id: row.score
        for row in queries.learn_seeker_recommender(spark, data_dir).collect()
    }
    inferred_weight = (
        1 / (5 + recommender.SHRINKAGE) + 2 / (6 + recommender.SHRINKAGE)
    ) / 2
    assert [scores.get(4), scores.get(5)] == pytest.approx(
        [(1 + inferred_weight) / math.sqrt(2), inferred_weight]
    )


def test_dense_preferences_rank_exactly_across_blocks_and_shards(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(taste_search, "SKILLS_PER_PART", 2_000)
    rng = random.Random(3)
    skills = [f"s{i}" for i in range(40)]
    timestamps = [None, datetime(2024, 1, 1), datetime(2024, 1, 2)]
    offers = [
        (
            i,
            rng.choice(timestamps),
            rng.sample("abc", i % 3),
            rng.sample(skills, rng.choice([0, 1, 1, 2, 3, 5, 20])),
        )
        for i in range(600)
    ]
    offers += [(i, rng.choice(timestamps), ["a"], skills[:3]) for i in range(600, 630)]
    samplers = [
        lambda: 0.5,
        lambda: rng.choice([1.0, *[0.01] * 9]),
        lambda: 0.001 + rng.random() ** 20,
    ]
    preferences = [
        (i, rng.choice([*"abz", None]), skills, [samplers[i % 3]() for _ in skills])
        for i in range(30)
    ]
    expected = []
    for seeker_id, town, _, weights in preferences:
        weight_by_skill, scored = dict(zip(skills, weights)), []
        for offer_id, created_at, towns, offer_skills in offers:
            if offer_skills:
                score = (recommender.HOME_BOOST if town in towns else 1) * sum(
                    map(weight_by_skill.get, offer_skills)
                )
                scored.append(
                    (
                        round(score / math.sqrt(len(offer_skills)), 9),
                        created_at or datetime.min,
                        -offer_id,
                    )
                )
        expected += [
            (seeker_id, -entry[2], pytest.approx(entry[0]))
            for entry in sorted(scored, reverse=True)[:10]
        ]
    ranked_df = recommender.rank_offers(
        create_small_table(
            spark,
            preferences,
            "seeker_id bigint, town_code string, skills array<string>, weights array<double>",
        ),
        create_small_table(
            spark,
            offers,
            "offer_id long, created_at timestamp_ntz, towns array<string>, skills array<string>",
        ),
        10,
    )
    assert [
        (row.seeker_id, row.offer_id, row.score) for row in sorted(ranked_df.collect())
    ] == expected


def test_shared_prior_weights_give_same_scores_as_dense_per_seeker_weights(
    spark, awkward_dir, lake
):
    ranked = sorted(
        queries.learn_seeker_recommender(spark, awkward_dir, lake.root).collect()
    )
    probs = {
        (row.clue, row.skill): row.weight
        for row in lake.table("models/recommender/weights").read().collect()
    }
    offers = (
        load_current_offers(spark, awkward_dir)
        .select(office_town_codes(), skill_tokens())
        .collect()
    )
    columns = ("seeker_id", "town_code", skill_tokens(), word_tokens("word", "wish"))
    expected = []
    for _, town, seeker_skills, words in sorted(
        load_table(spark, awkward_dir, "seekers").select(*columns).collect()
    ):
        tokens, scores = [*seeker_skills, *words, BIAS_TOKEN], []
        for towns, offer_skills in (row for row in offers if row[1]):
            inferred = (
                statistics.fmean(probs.get((token, skill), 0) for token in tokens)
                for skill in offer_skills
            )
            weight = sum(
                1 if skill in seeker_skills else prob
                for skill, prob in zip(offer_skills, inferred)
            )
            scores.append(
                (recommender.HOME_BOOST if town in towns else 1)
                * weight
                / math.sqrt(len(offer_skills))
            )
        expected += sorted(scores, reverse=True)[:10]
    assert [row.score for row in ranked] == pytest.approx(expected)


def test_ranking_prunes_shards_that_cannot_affect_top_offers(spark, monkeypatch):
    monkeypatch.setattr(taste_search, "SKILLS_PER_PART", 100)
    skills_expr = "array('s' || id DIV 20, 's' || (id DIV 20 + 1)) AS skills"
    preferences_df = spark.range(1_000).selectExpr(
        "id seeker_id", "'t' town_code", skills_expr, "array(1D, 0.5D) weights"
    )
    offers_df = spark.range(1_000).selectExpr(
        "id offer_id",
        "TIMESTAMP_NTZ '2024' created_at",
        "array('t') towns",
        skills_expr,
    )
    # There are 80 shards. Replicating every seeker to each shard would produce 80,000 rows.
    assert (
        max_join_output_rows(
            spark,
            lambda: recommender.rank_offers(preferences_df, offers_df, 10).collect(),
        )
        <= 10_000
    )
