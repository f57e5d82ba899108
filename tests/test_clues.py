"""Tests for map-side aggregation of feature (clue) vectors and the recommender that uses it."""

from offerlake.models import queries
from offerlake.operators import clues
from offerlake.sources.tables import create_small_table
from tests.support import offer, count_shuffled_rows, write_tables


def test_ranks_missing_skills_by_weight_and_name_across_vector_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(clues, "WEIGHTS_PER_BLOCK", 2)
    weights = [
        ("x", "a", 9.0),
        ("x", "d", 1.0),
        ("x", "c", 2.0),
        ("y", "d", 3.0),
        ("y", "b", 2.0),
    ]
    vectors = clues.as_vectors(
        create_small_table(spark, weights, "clue string, skill string, weight double")
    )
    rows = [
        (1, ["a"], ["x", "y"], 0.5),
        (2, ["b", "z"], ["y", "unknown"], 1.0),
        (3, [], ["unknown"], 1.0),
    ]
    entities_df = create_small_table(
        spark,
        rows,
        "id bigint, skills array<string>, clues array<string>, share double",
    )
    top_skills_df = clues.rank_missing_skills(entities_df, "id", vectors, 2)
    assert sorted(top_skills_df.collect()) == [
        (1, "b", 1.0),
        (1, "d", 2.0),
        (2, "d", 3.0),
    ]


def test_recommender_avoids_shuffling_every_seeker_skill_pair(spark, tmp_path, lake):
    offers = [offer(i, skills=["common", "usual", f"rare{i}"]) for i in range(500)]
    seekers = [{"seeker_id": i, "skills": ["common", "usual"]} for i in range(500)]
    data_dir = write_tables(tmp_path, offers=offers, seekers=seekers)
    n_shuffled_rows = count_shuffled_rows(
        spark, lambda: queries.learn_seeker_recommender(spark, data_dir, lake.root)
    )
    ranked_df = (
        lake.table("learned_recommendations")
        .read()
        .select("seeker_id", "rank_no", "offer_id")
    )
    assert sorted(ranked_df.collect()) == [
        (seeker_id, i + 1, i) for seeker_id in range(500) for i in range(10)
    ]
    assert 0 < n_shuffled_rows < len(seekers) * len(offers) / 5
