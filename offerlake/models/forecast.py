"""Forecast the daily number of new offers per sector."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.functions.text import fill_unknown
from offerlake.models.training import report_scores
from offerlake.sources.lake import Lake
from offerlake.workspace import materialize

NAME = "volume"

# Lookback window for estimating market volume. The median over these weeks is robust to holidays and one-off spikes.
RECENT_WEEKS = 5

# Half-life of the exponential decay applied to daily counts when computing a sector's market share.
SHARE_HALF_LIFE_DAYS = 42


def forecast_offer_volume(
    offers: DataFrame,
    employers: DataFrame,
    lake: Lake,
    history_until: date,
    days: int = 14,
) -> DataFrame:
    """Return forecast and actual counts of new offers per sector for the `days` days after `history_until`.

    Daily counts for a single sector are too sparse to show a pattern, so the forecast is the market-wide median for
    the weekday multiplied by the sector's share. Its total absolute error is reported to the lake, along with that of
    a baseline that always predicts the sector's mean.
    """
    counts = materialize(_daily_counts(offers, employers))
    end_date = F.lit(history_until)
    history = counts.where(F.col("dt") <= end_date).withColumn(
        "age", F.datediff(end_date, "dt")
    )

    weighted_count = F.sum(
        F.col("n_offers") * F.pow(F.lit(0.5), F.col("age") / SHARE_HALF_LIFE_DAYS)
    )
    sector_stats = history.groupBy("sector").agg(
        F.try_divide(weighted_count, history.agg(weighted_count).scalar()).alias(
            "share"
        ),
        (F.sum("n_offers") / history.agg(F.max("age") + 1).scalar()).alias(
            "n_baseline"
        ),
    )
    horizon = sector_stats.withColumn(
        "ahead", F.explode(F.sequence(F.lit(1), F.lit(days)))
    )
    forecast = materialize(
        horizon.withColumn("dt", F.date_add(end_date, "ahead"))
        .withColumn("weekday", F.weekday("dt"))
        .join(_median_volume_by_weekday(history, history_until), "weekday", "left")
        .join(counts, ["sector", "dt"], "left")
        .selectExpr(
            "sector",
            "dt",
            "coalesce(n_offers, 0) AS n_actual",
            "coalesce(share * n_market, n_baseline) AS n_forecast",
            "n_baseline",
        )
    )
    error, baseline_error = (
        F.sum(F.abs(F.col("n_actual") - F.col(name)))
        for name in ("n_forecast", "n_baseline")
    )
    report_scores(lake, NAME, forecast, error=error, baseline_error=baseline_error)
    return forecast.drop("n_baseline")


def _daily_counts(offers: DataFrame, employers: DataFrame) -> DataFrame:
    # Pre-aggregate to one row per employer and day so that the largest agency does not skew the join.
    dated_offers = offers.withColumn("dt", F.col("created_at").cast("date")).dropna(
        subset="dt"
    )
    counts = dated_offers.groupBy("employer_id", "dt").count()
    grouped = counts.join(employers, "employer_id", "left").groupBy(
        fill_unknown(F.col("sector")).alias("sector"), "dt"
    )
    return grouped.agg(F.sum("count").alias("n_offers"))


def _median_volume_by_weekday(history: DataFrame, history_until: date) -> DataFrame:
    """Return the median market-wide offer count per weekday over recent weeks, counting days without offers as zero."""
    max_age = 7 * RECENT_WEEKS - 1
    zeros = history.agg(F.max("age").alias("age")).selectExpr(
        f"explode(sequence(0, least(age, {max_age})))", "0"
    )
    recent = (
        history.where(F.col("age") <= max_age).select("age", "n_offers").union(zeros)
    )
    daily_totals = recent.groupBy("age").agg(F.sum("n_offers").alias("n_offers"))
    weekday = F.weekday(F.date_sub(F.lit(history_until), "age")).alias("weekday")
    return daily_totals.groupBy(weekday).agg(F.median("n_offers").alias("n_market"))
