"""Find each seeker's exact top offers by skill overlap when either side has too many skills to enumerate subsets.

Subsets are extended one skill at a time. For each subset, a seeker is joined only to the top few offers, ranked by
fewest skills and then by recency. Any other offer can outrank these only by sharing another skill. A subset is
therefore extended only while it has offers remaining, and only for seekers whose top results the best of those could
still enter.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlake.operators.skew import salted_join
from offerlake.operators.versions import top_per_key
from offerlake.workspace import materialize, materialize_all

# Offers and seekers with more skills than this are not indexed by every subset of their skills.
MAX_SUBSET_SKILLS = 8

# At this subset size, a seeker is joined to all remaining offers.
_LAST_SUBSET_SIZE = 5

_LOCATION_KEY = ["town", "is_wide"]
_JOIN_KEY = [*_LOCATION_KEY, "subset"]

# Computes a score from the weight of the shared skills, the offer's skill count and the seeker's `scale`. It must
# increase with the first argument and decrease with the second.
ScoreFunction = Callable[[Column, Column, Column], Column]


def newest_first() -> list[Column]:
    """Return the tie-breaking sort order for offers with equal scores."""
    return [F.desc_nulls_last("created_at"), F.asc("offer_id")]


def select_top_offers(candidates: DataFrame, top: int) -> DataFrame:
    """Return each seeker's `top` distinct offers with `rank_no`, keeping the highest `score` for each pair."""
    pairs = candidates.groupBy("seeker_id", "offer_id", "created_at").agg(
        F.max("score").alias("score")
    )
    return top_per_key(pairs, ["seeker_id"], [F.desc("score"), *newest_first()], top)


def find_top_wide_overlaps(
    seekers: DataFrame, posts: DataFrame, score_fn: ScoreFunction, top: int
) -> DataFrame:
    """Return each seeker's `top` offers among pairs that share a skill, where either side exceeds `MAX_SUBSET_SKILLS`.

    `seekers` has one row per `seeker_id` and searched `town`, with a `scale` and a map from skills to positive
    `weights`. `posts` has `offer_id`, `created_at` and the sets `towns` and `skills`. Ranking follows
    `select_top_offers`.
    """
    is_wide_expr = f"explode(if(size(weights) > {MAX_SUBSET_SKILLS}, array(true, false), array(true))) AS is_wide"
    posts_by_town = posts.selectExpr(
        "offer_id",
        "created_at",
        "skills",
        "size(skills) AS n_skills",
        "explode(towns) AS town",
    ).withColumn("is_wide", F.col("n_skills") > MAX_SUBSET_SKILLS)
    seekers, posts = materialize_all(
        seekers.selectExpr("seeker_id", "town", "scale", "weights", is_wide_expr),
        top_per_key(posts_by_town, ["town", "skills"], newest_first(), top).drop(
            "rank_no"
        ),
    )
    offer_skills = posts.selectExpr(
        *_LOCATION_KEY, "offer_id", "created_at", "n_skills", "explode(skills) AS skill"
    )
    seeker_skills = seekers.selectExpr(
        *_LOCATION_KEY, "seeker_id", "scale", "explode(weights) AS (skill, overlap)"
    )
    seeker_subsets, offer_subsets = (
        df.withColumn("subset", F.array("skill")).drop("skill")
        for df in (seeker_skills, offer_skills)
    )

    results = remaining_skills = None
    for size in range(1, _LAST_SUBSET_SIZE + 1):
        offer_subsets = materialize(
            offer_subsets.join(
                seeker_subsets.select(_JOIN_KEY).distinct(), _JOIN_KEY, "left_semi"
            )
        )
        ranked = materialize(
            top_per_key(
                offer_subsets, _JOIN_KEY, ["n_skills", *newest_first()], top + 1
            )
        )
        candidates = (
            offer_subsets
            if size == _LAST_SUBSET_SIZE
            else ranked.where(F.col("rank_no") <= top)
        )
        scored = _score_candidates(
            salted_join(seeker_subsets, candidates, _JOIN_KEY, ["seeker_id"]),
            seekers,
            posts,
            score_fn,
        )
        results = materialize(
            select_top_offers(
                (
                    scored
                    if results is None
                    else scored.unionByName(results.drop("rank_no"))
                ),
                top,
            )
        )
        if size == _LAST_SUBSET_SIZE:
            break

        extendable = seeker_subsets.join(
            ranked.where(F.col("rank_no") > top), _JOIN_KEY
        )
        remaining_skills = remaining_skills or materialize(
            _get_remaining_skills(extendable)
        )
        seeker_subsets = materialize(
            _prune_subsets(
                _extend_subsets(extendable, remaining_skills, "seeker_id"),
                results,
                score_fn,
                top,
            )
        )
        if seeker_subsets.isEmpty():
            break
        remaining_offers = offer_subsets.join(
            candidates, [*_JOIN_KEY, "offer_id"], "left_anti"
        )
        offer_subsets = _extend_subsets(
            remaining_offers,
            offer_skills.select(*_LOCATION_KEY, "offer_id", "skill"),
            "offer_id",
        )
    return results.drop("rank_no")


def _score_candidates(
    candidates: DataFrame, seekers: DataFrame, posts: DataFrame, score_fn: ScoreFunction
) -> DataFrame:
    pairs = candidates.select(*_LOCATION_KEY, "seeker_id", "offer_id").distinct()
    enriched = pairs.join(seekers, [*_LOCATION_KEY, "seeker_id"]).join(
        posts, [*_LOCATION_KEY, "offer_id"]
    )
    overlap = F.expr(
        "aggregate(array_intersect(skills, map_keys(weights)), 0D, (sum, skill) -> sum + weights[skill])"
    )
    score = score_fn(overlap, F.col("n_skills"), F.col("scale"))
    return enriched.select("seeker_id", "offer_id", "created_at", score.alias("score"))


def _get_remaining_skills(extendable: DataFrame) -> DataFrame:
    """Return each seeker's skills that still have offers, with their `weight` and its inclusive suffix sum, `rest`."""
    skills = extendable.selectExpr(
        *_LOCATION_KEY, "seeker_id", "subset[0] AS skill", "overlap AS weight"
    )
    suffix_window = Window.partitionBy(*_LOCATION_KEY, "seeker_id").orderBy(
        F.desc("skill")
    )
    return skills.withColumn("rest", F.sum("weight").over(suffix_window))


def _extend_subsets(subsets: DataFrame, skills: DataFrame, id_col: str) -> DataFrame:
    """Extend each subset with each skill of the same `id_col` that sorts after its last element."""
    extensions = subsets.join(skills, [*_LOCATION_KEY, id_col]).where(
        "skill > element_at(subset, -1)"
    )
    return extensions.withColumn(
        "subset", F.array_append("subset", F.col("skill"))
    ).drop("skill")


def _prune_subsets(
    subsets: DataFrame, results: DataFrame, score_fn: ScoreFunction, top: int
) -> DataFrame:
    """Keep the subsets whose best remaining offer could enter the seeker's `top` results at its upper-bound score."""
    sort_key = "struct(score, created_at, ~offer_id AS id)"
    thresholds = results.where(F.col("rank_no") == top).selectExpr(
        "seeker_id", f"{sort_key} AS floor"
    )
    upper_bounds = subsets.withColumn(
        "score",
        score_fn(F.col("overlap") + F.col("rest"), F.col("n_skills"), F.col("scale")),
    )
    viable = upper_bounds.join(thresholds, "seeker_id", "left").where(
        f"floor IS NULL OR {sort_key} > floor"
    )
    return viable.selectExpr(
        *_JOIN_KEY, "seeker_id", "scale", "overlap + weight AS overlap"
    )
