"""Find which single skill would qualify a seeker for the most additional offers.

A seeker lacks at most one of an offer's skills if and only if its skill set, or that set minus one skill, is a subset
of the seeker's skills. Offer counts are therefore aggregated by those few sets, and each distinct profile looks up its
own subsets. Offers are joined directly only to the rare profiles that have too many subsets.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlake.functions.text import normalize_skills
from offerlake.operators.clues import as_vectors, rank_missing_skills
from offerlake.operators.skew import lookup_join, salted_join, semi_join
from offerlake.operators.subsets import with_subsets
from offerlake.operators.versions import top_per_key
from offerlake.session import get_fan_out_partitions
from offerlake.workspace import (
    materialize_in_bounded_tasks,
    materialize,
    materialize_all,
)

# Profiles with more skills than this are joined on each offer's two rarest skills instead of their own subsets.
MAX_SUBSET_SKILLS = 10


def suggest_skills_to_learn(
    seekers: DataFrame, offers: DataFrame, n_suggestions: int = 3
) -> DataFrame:
    """Return each seeker's top skills to learn, ranked by `n_unlocked` and then by name.

    A skill unlocks an offer if the offer requires several skills and it is the only one the seeker lacks.
    `n_qualified` counts the offers the seeker already qualifies for. Offers without skills are ignored, and seekers
    for whom no skill unlocks an offer are omitted.
    """
    seekers = seekers.select(
        "seeker_id", normalize_skills(F.col("skills")).alias("has")
    ).where("size(has) > 0")
    profiles, demands = materialize_all(
        seekers.groupBy("has").agg(F.min("seeker_id").alias("profile")),
        offers.groupBy(normalize_skills(F.col("skills")).alias("needs")).agg(
            F.count("*").alias("n_offers")
        ),
    )
    n_offer_subsets = demands.agg(F.sum(F.size("needs") + 1)).first()[0] or 0
    n_rows = n_offer_subsets + with_subsets(profiles, "has", MAX_SUBSET_SKILLS).count()
    reachable = materialize_in_bounded_tasks(
        n_rows,
        partial(_count_reachable_by_subsets, top=n_suggestions),
        profiles,
        demands,
    )
    wide_profiles = profiles.where(F.size("has") > MAX_SUBSET_SKILLS)
    if not wide_profiles.isEmpty():
        reachable = reachable.unionByName(
            _count_reachable_by_rare_skills(wide_profiles, demands)
        )
    totals = reachable.groupBy("profile", "skill").agg(
        F.sum("n_offers").alias("n_unlocked")
    )

    # Offers the profile already qualifies for have a null skill. That row sorts first, so the top-N filter keeps it.
    is_qualified = F.col("skill").isNull()
    profile_window = Window.partitionBy("profile")
    top_skills = top_per_key(
        totals,
        ["profile"],
        [~is_qualified, F.desc("n_unlocked"), "skill"],
        n_suggestions + 1,
    )
    n_qualified = F.sum(F.when(is_qualified, F.col("n_unlocked")).otherwise(0)).over(
        profile_window
    )
    rank_no = F.expr("rank_no - int(n_qualified > 0)")
    ranked = top_skills.withColumn("n_qualified", n_qualified).withColumn(
        "rank_no", rank_no
    )
    suggestions = ranked.where(F.col("rank_no").between(1, n_suggestions)).join(
        profiles, "profile"
    )
    return lookup_join(seekers, materialize(suggestions), ["has"]).select(
        "seeker_id", "rank_no", "skill", "n_unlocked", "n_qualified"
    )


def _count_reachable_by_subsets(
    profiles: DataFrame, demands: DataFrame, top: int
) -> DataFrame:
    """Return partial `n_offers` counts by narrow `profile` and sole missing `skill` (null if none is missing).

    A common skill appears in very many profiles and co-occurs in offers with almost every other skill. Counts are
    therefore summed over a profile's subsets within a task, which emits only the profile's `top` skills.
    """
    n_partitions = get_fan_out_partitions(profiles.sparkSession)
    profile_subsets = with_subsets(
        profiles.repartition(n_partitions, "profile"), "has", MAX_SUBSET_SKILLS
    )
    subsets_by_profile, distinct_subsets = materialize_all(
        profile_subsets.groupBy("profile", F.col("has").alias("skills")).agg(
            F.collect_list("subset").alias("clues")
        ),
        profile_subsets.select("subset").distinct(),
    )
    offer_subsets = with_subsets(
        demands.repartition(n_partitions, "needs"), "needs", MAX_SUBSET_SKILLS + 1
    )
    # The mask's lowest unset bit gives the index of the omitted skill.
    omitted_skill = "get(needs, bit_count(mask & ~(mask + 1))) AS skill"
    near_complete = offer_subsets.where("subset_size >= size(needs) - 1").selectExpr(
        "subset", omitted_skill, "n_offers AS weight"
    )
    offer_counts = materialize(
        semi_join(near_complete, distinct_subsets, ["subset"])
    ).withColumnRenamed("subset", "clue")

    vectors = as_vectors(offer_counts.where("skill IS NOT NULL"))
    missing_skills = rank_missing_skills(
        subsets_by_profile.withColumn("share", F.lit(1.0)), "profile", vectors, top
    )
    qualified = (
        profile_subsets.selectExpr("profile", "subset AS clue")
        .join(offer_counts.where("skill IS NULL"), "clue")
        .drop("clue")
    )
    return missing_skills.unionByName(qualified).selectExpr(
        "profile", "skill", "bigint(rint(weight)) AS n_offers"
    )


def _count_reachable_by_rare_skills(
    profiles: DataFrame, demands: DataFrame
) -> DataFrame:
    """Return all partial `n_offers` counts by `profile` and sole missing `skill` (or null), for profiles of any size.

    Joining on each offer's two rarest skills is enough: a profile that lacks at most one skill has one of the two.
    """
    profile_skills = profiles.select("profile", "has", F.explode("has").alias("item"))
    requirements = demands.select(F.sha2(F.to_json("needs"), 256).alias("demand"), "*")
    required_skills = requirements.select("demand", F.explode("needs").alias("item"))
    with_frequency = lookup_join(
        required_skills, profile_skills.groupBy("item").count(), ["item"], "left"
    )
    rarest = top_per_key(with_frequency, ["demand"], ["count", "item"], 2).groupBy(
        "demand"
    )
    signatures = requirements.join(
        rarest.agg(F.sort_array(F.collect_list("item")).alias("items")), "demand"
    )
    candidates = salted_join(
        signatures.withColumn("item", F.explode("items")),
        profile_skills,
        ["item"],
        ["demand"],
    )
    reachable = candidates.withColumn("lacking", F.array_except("needs", "has")).where(
        "size(lacking) <= 1"
    )
    # A profile with both skills joins to the offer twice, so keep only the first match.
    deduplicated = reachable.withColumn("skill", F.get("lacking", 0)).where(
        "items[0] IN (item, skill)"
    )
    return deduplicated.select("profile", "skill", "n_offers")
