"""Rank frequent phrases by lift: their observed frequency relative to that expected if their parts were independent."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.llm.phrases import FrequentPhrases
from offerlake.operators.skew import lookup_join
from offerlake.operators.versions import top_per_key
from offerlake.session import get_fan_out_partitions

# The score for a lift of 1, where a phrase's parts co-occur exactly as often as expected by chance.
SCORE_SCALE = 1_000


def score_collocations(
    frequent: FrequentPhrases, absorbed_percent: int = 100
) -> DataFrame:
    """Score frequent phrases of two or more words, returning `lang`, `phrase`, `a`, `l`, `r`, `n` and `score`.

    A phrase occurs `a` times among the `n` words of its language. For each two-way split, the parts occur `l` and `r`
    times and the score is floor(`SCORE_SCALE` * a * n / (l * r)), computed exactly. The lowest-scoring split is used,
    with ties going to the first. A phrase is dropped if a single longer frequent phrase accounts for at least
    `absorbed_percent` percent of its occurrences.
    """
    counts = frequent.counts
    phrases = counts.selectExpr(
        "lang", "phrase", "count AS a", "size(split(phrase, ' ')) AS size"
    ).where("size > 1")
    splits = _drop_subsumed_phrases(phrases, absorbed_percent).withColumn(
        "cut", F.expr("explode(sequence(1, size - 1))")
    )
    for count_col, n_words in (("l", "cut"), ("r", "cut - size")):
        # Every part of a frequent phrase is frequent, so the join drops no splits. Common words skew the join key.
        part_counts = counts.selectExpr(
            "lang", "phrase AS part", f"count AS {count_col}"
        )
        splits = lookup_join(
            splits.withColumn("part", _prefix_or_suffix(n_words)),
            part_counts,
            ["lang", "part"],
        )
    splits = lookup_join(
        splits, frequent.totals.withColumnRenamed("n_words", "n"), ["lang"]
    )
    score = F.expr(
        f"(CAST(a AS DECIMAL(19)) * n * {SCORE_SCALE}) DIV (CAST(l AS DECIMAL(19)) * r) AS score"
    )
    min_scores = splits.groupBy("lang", "phrase", "a", "n").agg(
        F.min(F.struct(score, "cut", "l", "r")).alias("cut")
    )
    return min_scores.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def top_collocations(scored: DataFrame, limit: int) -> DataFrame:
    """Return the top `limit` phrases per language with a 1-based `rank`, by `score`, then `a`, then UTF-8 bytes."""
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # Spark applies a large rank limit only after the shuffle, so first rank each language within salted buckets.
    salt = F.pmod(F.hash("phrase"), F.lit(get_fan_out_partitions(scored.sparkSession)))
    candidates = top_per_key(scored, ["lang", salt], order, limit, "rank")
    return top_per_key(candidates, ["lang"], order, limit, "rank").withColumn(
        "rank", F.col("rank").cast("bigint")
    )


def _drop_subsumed_phrases(phrases: DataFrame, percent: int) -> DataFrame:
    """Drop phrases for which a single longer phrase accounts for at least `percent` percent of the occurrences.

    A phrase is never more frequent than its parts, so only phrases that are one word longer need to be checked.
    """
    subphrase = F.explode(
        F.array(_prefix_or_suffix("size - 1"), _prefix_or_suffix("1 - size"))
    ).alias("phrase")
    by_subphrase = (
        phrases.where("size > 2")
        .select("lang", subphrase, "a")
        .groupBy("lang", "phrase")
    )
    joined = phrases.join(
        by_subphrase.agg(F.max("a").alias("held")), ["lang", "phrase"], "left"
    )
    return joined.where(
        F.col("held").isNull() | (100 * F.col("held") < percent * F.col("a"))
    ).drop("held")


def _prefix_or_suffix(n_words: str) -> Column:
    """Return the first `n_words` words of `phrase`, or the last if the SQL expression `n_words` is negative."""
    return F.expr(f"substring_index(phrase, ' ', {n_words})")
