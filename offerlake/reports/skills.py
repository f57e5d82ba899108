"""Skill demand and co-occurrence reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlake.functions.dates import week_start
from offerlake.functions.text import normalize_skills
from offerlake.operators.pairs import count_pairs, chunk_baskets
from offerlake.operators.skew import lookup_join
from offerlake.workspace import materialize


def skill_demand_weekly(offers: DataFrame) -> DataFrame:
    """Compute the offer count, offer share, rank and week-over-week change per week and skill."""
    # Append a null sentinel to each offer's skills, so the same aggregation also yields the weekly offer total.
    offer_skills = offers.dropna(subset="created_at").select(
        week_start(F.col("created_at")).alias("week_start"),
        F.explode(F.array_append(normalize_skills(F.col("skills")), None)).alias(
            "skill"
        ),
    )
    skill_counts = materialize(
        offer_skills.groupBy("week_start", "skill").agg(F.count("*").alias("n_offers"))
    )

    # Rank each week's distinct counts, which keeps window partitions small regardless of the number of skills.
    rank_window = Window.partitionBy("week_start").orderBy(F.desc("n_offers"))
    rank_lookup = (
        skill_counts.groupBy("week_start", "n_offers")
        .agg(F.count("skill").alias("n_skills"))
        .withColumn("n_ahead", F.sum("n_skills").over(rank_window) - F.col("n_skills"))
        .withColumn("n_week", F.max("n_offers").over(rank_window))
    )
    prev_week_window = (
        Window.partitionBy("skill")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    trend = skill_counts.dropna().withColumn(
        "n_before", F.coalesce(F.sum("n_offers").over(prev_week_window), F.lit(0))
    )
    return lookup_join(trend, rank_lookup, ["week_start", "n_offers"]).selectExpr(
        "week_start",
        "skill",
        "n_offers",
        "n_offers / n_week AS offer_share",
        "int(n_ahead + 1) AS rank_no",
        "n_offers - n_before AS delta",
    )


def skill_pairs(offers: DataFrame, min_offers: int = 3) -> DataFrame:
    """Return co-occurring skill pairs with their `lift`: observed frequency relative to that expected by chance."""
    skill_sets = offers.groupBy(normalize_skills(F.col("skills")).alias("items")).agg(
        F.count("*").alias("weight")
    )
    baskets = materialize(skill_sets).where("size(items) > 0")
    n_offers = baskets.agg(F.sum("weight").cast("double")).scalar()
    pairs = count_pairs(chunk_baskets(baskets), min_offers).withColumnsRenamed(
        {"item_a": "skill_a", "item_b": "skill_b"}
    )
    return pairs.withColumn(
        "lift",
        F.col("n_both") * n_offers / (F.col("n_a").cast("double") * F.col("n_b")),
    )
