"""Train a recommender that produces a personalized ranking of offers for each seeker.

No click or application data is available, so the model learns from the offers themselves how skills co-occur with
other skills and title words. It then infers relevant skills from a seeker's listed skills and free-text query
(`wish`), even for sparse profiles, and ranks offers by those skills.

The model is a distributed table of P(offer requires skill | feature), where a feature (`clue`) is a skill or word.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.functions.offers import office_town_codes
from offerlake.models.taste_search import rank_by_preference
from offerlake.models.training import (
    BIAS_TOKEN,
    report_scores,
    skill_tokens,
    word_tokens,
)
from offerlake.operators.clues import as_vectors, rank_missing_skills
from offerlake.sources.lake import Lake
from offerlake.sources.tables import spread
from offerlake.workspace import run_concurrently, materialize, materialize_all

NAME = "recommender"

# Pseudo-count added to each feature's offer count, which shrinks its conditional probabilities towards zero.
SHRINKAGE = 5

# Score multiplier for offers in the seeker's home town.
HOME_BOOST = 1.5


def learn_seeker_recommender(
    seekers: DataFrame, offers: DataFrame, lake: Lake, top: int = 10
) -> DataFrame:
    """Train and save the model, report its hit rate on held-out skills, and return each seeker's `top` offers."""
    skills = skill_tokens().alias("skills")
    title_tokens, query_tokens = (
        word_tokens("word", text_col).alias("words") for text_col in ("title", "wish")
    )
    offer_features, profiles = materialize_all(
        offers.select(
            "offer_id",
            "created_at",
            office_town_codes().alias("towns"),
            skills,
            title_tokens,
        ),
        spread(seekers).select("seeker_id", "town_code", skills, query_tokens),
    )
    model = lake.table(f"models/{NAME}/weights").publish(
        train_associations(offer_features)
    )
    preferences = infer_preferences(profiles)
    vectors = as_vectors(model)
    ranked, _ = run_concurrently(
        lake.spark,
        lambda: lake.table("learned_recommendations").publish(
            rank_offers(preferences, offer_features, top, vectors)
        ),
        lambda: _evaluate_hidden_skills(profiles, vectors, lake),
    )
    return ranked


def train_associations(offers: DataFrame) -> DataFrame:
    """Estimate the smoothed probability (`weight`) of each `skill` given each feature (`clue`) it co-occurs with."""
    # Appending a null skill to every offer lets the same aggregation also count the offers per feature.
    exploded = offers.select("skills", F.explode(_feature_tokens()).alias("clue"))
    exploded = exploded.select(
        "clue", F.explode(F.array_append("skills", None)).alias("skill")
    )
    counts = materialize(
        exploded.where("clue IS DISTINCT FROM skill").groupBy("clue", "skill").count()
    )
    feature_counts = counts.where("skill IS NULL").selectExpr(
        "clue", "count AS n_offers"
    )
    pairs = counts.dropna().join(feature_counts, "clue")
    return pairs.selectExpr(
        "clue", "skill", f"count / (n_offers + {SHRINKAGE}) AS weight"
    )


def infer_preferences(profiles: DataFrame) -> DataFrame:
    """Return each seeker's preferences: `weights` of 1 for listed `skills`, and features (`clues`) to infer the rest.

    An unlisted skill is weighted by its mean probability across the features, so each feature has an equal `share`.
    """
    features = profiles.select(
        "seeker_id", "town_code", "skills", _feature_tokens().alias("clues")
    )
    return features.selectExpr(
        "*", "array_repeat(1D, size(skills)) AS weights", "1 / size(clues) AS share"
    )


def rank_offers(
    preferences: DataFrame,
    offers: DataFrame,
    top: int,
    vectors: DataFrame | None = None,
) -> DataFrame:
    """Return each seeker's exact `top` offers, scored by total skill weight / sqrt(number of required skills)."""
    return rank_by_preference(preferences, offers, HOME_BOOST, top, vectors).select(
        "seeker_id", "rank_no", "offer_id", "score"
    )


def _evaluate_hidden_skills(
    profiles: DataFrame, vectors: DataFrame, lake: Lake, k: int = 5
) -> None:
    """Hold out one skill per seeker and report how often it is among the top `k` skills inferred from the rest."""
    held_out_skill = F.expr(
        "array_min(transform(skills, skill -> struct(hash(seeker_id, skill), skill))).skill"
    )
    test_df = profiles.withColumn("hidden", held_out_skill).dropna(subset="hidden")
    # The query often names the held-out skill, so mask it too to avoid leakage.
    masked_cols = {
        "skills": F.array_remove("skills", F.col("hidden")),
        "words": F.array().cast("array<string>"),
    }
    test_df = materialize(test_df.withColumns(masked_cols))

    def find_hits(weights: DataFrame, name: str) -> DataFrame:
        predictions = rank_missing_skills(
            infer_preferences(test_df), "seeker_id", weights, k
        )
        return (
            predictions.join(test_df, "seeker_id")
            .where("skill = hidden")
            .select("seeker_id", F.lit(1).alias(name))
        )

    hits = find_hits(vectors, "hit")
    baseline_hits = find_hits(vectors.where(F.col("clue") == BIAS_TOKEN), "baseline")
    outcomes = test_df.join(hits, "seeker_id", "left").join(
        baseline_hits, "seeker_id", "left"
    )
    report_scores(
        lake,
        NAME,
        outcomes.fillna(0),
        hit_rate=F.avg("hit"),
        baseline_hit_rate=F.avg("baseline"),
    )


def _feature_tokens() -> Column:
    # The bias token appears in every row, so its weights capture each skill's prior probability.
    return F.concat("skills", "words", F.array(F.lit(BIAS_TOKEN)))
