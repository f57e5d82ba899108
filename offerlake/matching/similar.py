"""For each offer, find offers from other employers that require similar skills."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlake.functions.text import normalize_skills
from offerlake.operators.documents import with_computed
from offerlake.operators.skew import lookup_join, salted_join
from offerlake.operators.subsets import join_wide, with_subsets
from offerlake.operators.versions import top_per_key
from offerlake.session import get_fan_out_partitions
from offerlake.sources.tables import spread
from offerlake.workspace import materialize_in_bounded_tasks, materialize

# Skill sets larger than this are "wide" and are not expanded into subsets.
MAX_SUBSET_SKILLS = 10

# Number of sets a wide set is initially compared with per prefix skill. Their scores are used to prune the rest.
_INITIAL_SETS = 16

_CANDIDATE_COLUMNS = (
    "offer_id",
    "employer_id",
    "other_id",
    "other_employer_id",
    "jaccard",
)
_OTHER_ALIASES = ("offer_id AS other_id", "employer_id AS other_employer_id")


def similar_offers(
    offers: DataFrame, top: int = 5, min_jaccard: float = 0.6
) -> DataFrame:
    """Return each offer's `top` matches by Jaccard similarity of skills, excluding offers from the same employer.

    The result is exact. Among the offers that share a given skill subset with an offer, those with the fewest
    other skills are the most similar, so only a few top candidates per subset are needed.
    """
    skills = normalize_skills(F.col("skills")).alias("skills")
    features = materialize(offers.select("offer_id", "employer_id", skills)).withColumn(
        "n_skills", F.size("skills")
    )
    n_subsets = with_subsets(features, "skills", MAX_SUBSET_SKILLS, min_jaccard).count()
    n_wide_skills = (
        features.where(_is_wide("n_skills")).agg(F.sum("n_skills")).first()[0] or 0
    )
    return materialize_in_bounded_tasks(
        n_subsets + n_wide_skills,
        lambda df: _find_most_similar(df, top, min_jaccard),
        features,
    )


def _find_most_similar(offers: DataFrame, top: int, min_jaccard: float) -> DataFrame:
    repartitioned = offers.repartition(
        get_fan_out_partitions(offers.sparkSession), "offer_id"
    )
    candidates = _match_by_subset(repartitioned, top, min_jaccard)
    if not offers.where(F.col("n_skills") > MAX_SUBSET_SKILLS).isEmpty():
        candidates = candidates.union(_match_by_full_set(offers, top, min_jaccard))
    eligible = candidates.where(
        f"jaccard >= {min_jaccard}D AND offer_id != other_id AND (employer_id = other_employer_id) IS NOT TRUE"
    )
    # Keep the maximum: a pair also matches on subsets smaller than its full overlap, which understate its similarity.
    pairs = (
        eligible.repartition("offer_id")
        .groupBy("offer_id", "other_id")
        .agg(F.max("jaccard").alias("jaccard"))
    )
    ranked = top_per_key(pairs, ["offer_id"], [F.desc("jaccard"), "other_id"], top)
    return ranked.withColumnRenamed("other_id", "similar_offer_id")


def _match_by_subset(offers: DataFrame, top: int, min_jaccard: float) -> DataFrame:
    subsets = with_subsets(offers, "skills", MAX_SUBSET_SKILLS, min_jaccard).drop(
        "skills"
    )
    others = subsets.selectExpr("subset", *_OTHER_ALIASES, "n_skills AS n_other")
    top_candidates = materialize(
        _collect_top_candidates(others, "subset", ["n_other", "other_id"], top).where(
            "size(leaders) > 1"
        )
    )
    pairs = lookup_join(subsets, top_candidates, ["subset"]).select(
        "*", F.inline("leaders")
    )
    return pairs.withColumn(
        "jaccard", F.expr("subset_size / (n_skills + n_other - subset_size)")
    ).select(*_CANDIDATE_COLUMNS)


def _match_by_full_set(offers: DataFrame, top: int, min_jaccard: float) -> DataFrame:
    """Match pairs where either offer has too many skills to enumerate subsets, deduplicating identical skill sets.

    Sufficiently similar sets must share one of their rarest skills, so only those are join keys (prefix filtering;
    Bayardo et al., "Scaling Up All Pairs Similarity Search", 2007). Each set is first compared with a few others per
    prefix skill, and then only with those that could still rank higher.
    """
    eligible = offers.where(F.col("n_skills") >= min_jaccard * MAX_SUBSET_SKILLS)
    sets = _collect_top_candidates(
        eligible.selectExpr("skills", *_OTHER_ALIASES), "skills", ["other_id"], top
    )
    sets = materialize(sets.withColumn("set_id", F.array_min("leaders.other_id")))
    set_skills = materialize(_order_skills_by_rarity(sets))
    prefixes = set_skills.where(f"n_left / n >= {min_jaccard}D")

    seeds = materialize(
        top_per_key(
            prefixes,
            ["skill", _is_wide("n")],
            [F.expr("n - n_left"), "set_id"],
            _INITIAL_SETS,
        )
    )
    others = seeds.selectExpr("skill", "set_id AS other_set_id", "n AS other_n")
    seed_pairs = join_wide(
        spread(prefixes), others, ["skill"], _is_wide("n"), _is_wide("other_n")
    )
    scored = materialize(_score_set_pairs(seed_pairs, sets, min_jaccard))
    order = [F.desc("jaccard"), "other_id"]

    remaining = prefixes.join(seeds, ["skill", "set_id"], "left_anti")
    if not remaining.isEmpty():
        sort_keys = "transform(leaders, leader -> named_struct('jaccard', leader.jaccard, 'id', ~leader.other_id))"
        threshold_expr = (
            f"if(size(leaders) = {2 * top}, array_min({sort_keys}), NULL) AS floor"
        )
        thresholds = _collect_top_candidates(scored, "set_id", order, top).selectExpr(
            "set_id", threshold_expr
        )
        pairs = _find_candidate_pairs(
            prefixes.join(thresholds, "set_id", "left"),
            remaining,
            set_skills,
            min_jaccard,
        )
        scored = scored.union(_score_set_pairs(pairs, sets, min_jaccard)).distinct()
    top_candidates = materialize(
        _collect_top_candidates(scored, "set_id", order, top).join(
            sets.drop("leaders"), "set_id"
        )
    )
    return (
        lookup_join(eligible, top_candidates, ["skills"])
        .select("*", F.inline("leaders"))
        .select(*_CANDIDATE_COLUMNS)
    )


def _order_skills_by_rarity(sets: DataFrame) -> DataFrame:
    """Explode sets by `skill`, with set size `n`, rank `n_left` (1 = most common) and sole employer `owner`, if any."""
    employers = "array_distinct(leaders.other_employer_id)"
    sole_employer = f"if(size({employers}) = 1, {employers}[0], NULL) AS owner"
    skills = sets.selectExpr(
        "set_id", sole_employer, "size(skills) AS n", "explode(skills) AS skill"
    )
    rank = F.row_number().over(
        Window.partitionBy("set_id").orderBy(F.desc("count"), F.desc("skill"))
    )
    return lookup_join(skills, skills.groupBy("skill").count(), ["skill"]).select(
        *skills.columns, rank.alias("n_left")
    )


def _find_candidate_pairs(
    prefixes: DataFrame, remaining: DataFrame, set_skills: DataFrame, min_jaccard: float
) -> DataFrame:
    """Pair each set with the `remaining` sets that could rank above its pruning threshold (`floor`).

    Both sides are keyed by the first two skills they could share, which bounds their overlap. Remaining sets with the
    same bound form a block, and each set is checked against that bound before being joined to the block's members.
    """
    # An empty second skill covers the case where one shared skill is enough.
    second_skills = set_skills.selectExpr(
        "set_id",
        "stack(2, skill, n_left, if(n_left = 1, '', NULL), 0) AS (second, n_after)",
    )
    prefix_filter = f"second IS NOT NULL AND n_after < n_left AND (n_after + 1) / n >= {min_jaccard}D"
    probes, members = (
        df.join(second_skills, "set_id").where(prefix_filter)
        for df in (prefixes, remaining)
    )
    members = materialize(members.toDF(*(f"other_{name}" for name in members.columns)))

    keys = ["other_skill", "other_second", "other_n", "other_n_after"]
    sole_employer = "if(count(other_owner) = count(*) AND min(other_owner) = max(other_owner), min(other_owner), NULL)"
    blocks = members.groupBy(keys).agg(
        F.expr(f"{sole_employer} AS block_owner"),
        F.expr("min(other_set_id) AS first_id"),
    )
    max_overlap = "(least(n_after, other_n_after) + 1)"
    upper_bound = f"named_struct('jaccard', {max_overlap} / (n + other_n - {max_overlap}), 'id', ~first_id)"
    candidate_blocks = (
        probes.withColumnsRenamed({"skill": "other_skill", "second": "other_second"})
        .join(blocks, keys[:2])
        .where(_is_wide("n") | _is_wide("other_n"))
        .where(
            f"{upper_bound}.jaccard >= {min_jaccard}D AND ({upper_bound} < floor OR owner = block_owner) IS NOT TRUE"
        )
    )
    return salted_join(candidate_blocks, members, keys, ["set_id"])


def _score_set_pairs(
    pairs: DataFrame, sets: DataFrame, min_jaccard: float
) -> DataFrame:
    """Return the `jaccard` similarity and the other set's offers for each pair of sets that reaches `min_jaccard`."""
    size_filtered = pairs.where(
        f"least(n, other_n) / greatest(n, other_n) >= {min_jaccard}D"
    )
    others = sets.selectExpr(
        "set_id AS other_set_id", "skills AS other_skills", "leaders"
    )
    pairs = (
        size_filtered.select("set_id", "other_set_id")
        .distinct()
        .join(sets.drop("leaders"), "set_id")
    )
    overlap = F.size(F.array_intersect("skills", "other_skills"))
    with_overlap = with_computed(pairs.join(others, "other_set_id"), "shared", overlap)
    scored = with_overlap.withColumn(
        "jaccard", F.expr("shared / (size(skills) + size(other_skills) - shared)")
    )
    return scored.where(F.col("jaccard") >= min_jaccard).select(
        "set_id", "jaccard", F.inline("leaders")
    )


def _is_wide(size_col: str) -> Column:
    return F.col(size_col) > MAX_SUBSET_SKILLS


def _collect_top_candidates(
    candidates: DataFrame, key: str, order: Sequence[str | Column], top: int
) -> DataFrame:
    """Collect up to 2 * `top` offers per key as `leaders`, so the best `top` remain if any one employer is excluded."""
    employer_key = [
        "other_employer_id",
        F.when(F.col("other_employer_id").isNull(), F.col("other_id")),
    ]
    capped = top_per_key(candidates, [key, *employer_key], order, top)
    candidate = F.struct(*(name for name in candidates.columns if name != key))
    return (
        top_per_key(capped, [key], order, 2 * top)
        .groupBy(key)
        .agg(F.collect_list(candidate).alias("leaders"))
    )
