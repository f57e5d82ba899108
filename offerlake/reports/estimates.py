"""Metrics computed from compact, mergeable summaries, for dashboards that cover long periods."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.functions.dates import MICROS_PER_SECOND, epoch_micros, week_start
from offerlake.functions.text import title_words
from offerlake.sources.raw_zone import DAY_PARTITION_COLUMNS
from offerlake.workspace import materialize

# A theta sketch retains 2**14 hashes: it is exact up to that many offers, with a standard error of 0.8% above that.
HLL_LG_CONFIG_K = 14

# The rank error of an approximate quantile is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 2_000


def daily_offer_sketches(versions: DataFrame) -> DataFrame:
    """Build a mergeable, bounded-size theta `sketch` of the offer ids received per source and day."""
    return versions.groupBy(
        "source", F.col("received_at").cast("date").alias("dt")
    ).agg(F.theta_sketch_agg("offer_id", HLL_LG_CONFIG_K).alias("sketch"))


def approx_distinct_offers(sketches: DataFrame, days: int = 28) -> DataFrame:
    """Estimate distinct offer counts from daily sketches, per day and over a trailing window of `days` days.

    A merged sketch depends only on the set of ids, so duplicates and additional versions do not affect the estimates.
    """
    expanded_sketches = sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    )
    same_day_sketch = F.when(F.col("age") == 0, F.col("sketch"))
    estimates = (
        F.theta_sketch_estimate(F.theta_union_agg(sketch, HLL_LG_CONFIG_K)).alias(
            f"offers_{window_days}d"
        )
        for window_days, sketch in ((1, same_day_sketch), (days, F.col("sketch")))
    )
    rolling_counts = expanded_sketches.groupBy(
        "source", F.date_add("dt", "age").alias("dt")
    ).agg(*estimates, F.min("age").alias("age"))
    return rolling_counts.where("age = 0").select(
        *DAY_PARTITION_COLUMNS, "offers_1d", f"offers_{days}d"
    )


def approx_arrival_delay(versions: DataFrame) -> DataFrame:
    """Estimate percentiles of the delay in seconds from `updated_at` to `received_at`, per source and week."""
    records = versions.select(
        "record_id", "source", "updated_at", "received_at"
    ).distinct()
    delay_seconds = (
        epoch_micros(F.col("received_at")) - epoch_micros(F.col("updated_at"))
    ) / MICROS_PER_SECOND
    percentiles = (50, 90, 99)
    weekly_stats = records.groupBy(
        "source", week_start(F.col("received_at")).alias("week_start")
    ).agg(
        F.count("*").alias("n_records"),
        F.percentile_approx(
            delay_seconds, [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    quantile_cols = (
        F.col("quantiles")[i].alias(f"p{pct}_s") for i, pct in enumerate(percentiles)
    )
    return weekly_stats.select("source", "week_start", "n_records", *quantile_cols)


def frequent_title_words(
    offers: DataFrame, terms: DataFrame, min_percent: float = 1.0
) -> DataFrame:
    """Return the words found in at least `min_percent` percent of offer titles, flagging those already `watched`.

    The counts are exact: with partial aggregation before the shuffle, they cost no more than a sketch would.
    """
    # Append a null sentinel to each offer's words, so the same aggregation also yields the total offer count.
    offer_words = offers.select(
        F.explode(F.array_append(title_words(F.col("title")), None)).alias("word")
    )
    word_counts = materialize(
        offer_words.groupBy("word").agg(F.count("*").alias("n_offers"))
    )
    frequent_words = word_counts.dropna().where(
        F.col("n_offers") * 100
        >= min_percent * word_counts.agg(F.max("n_offers")).scalar()
    )
    watched_words = terms.select(
        F.lower("term").alias("word"), F.lit(True).alias("watched")
    ).distinct()
    return frequent_words.join(watched_words, "word", "left").fillna(False, ["watched"])
