"""Offer volume reports by day, location, employer, contract type and remote policy."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlake.functions.dates import month_start
from offerlake.functions.offers import office_town_codes
from offerlake.functions.text import fill_unknown, trim_to_null
from offerlake.operators.days import fill_calendar
from offerlake.operators.skew import lookup_join
from offerlake.operators.versions import top_per_key

_PLACE_LEVELS_EXPR = """stack(4,
    'town', country_code, region_name, town_code,
    'region', country_code, region_name, NULL,
    'country', country_code, NULL, NULL,
    'all', NULL, NULL, NULL) AS (place_level, country_code, region_name, town_code)"""


def offer_volume_daily(offers: DataFrame) -> DataFrame:
    """Count new offers and employers per source and day, gap-filled, with a 7-day moving average and running total."""
    daily_counts = (
        offers.dropna(subset="created_at")
        .groupBy("source", F.col("created_at").cast("date").alias("dt"))
        .agg(
            F.count("*").alias("n_offers"),
            F.count_distinct("employer_id").alias("n_employers"),
        )
    )
    source_window = Window.partitionBy("source").orderBy("dt")
    return fill_calendar(
        daily_counts, ["source"], ["n_offers", "n_employers"]
    ).withColumns(
        {
            "avg_7d": F.avg("n_offers").over(
                source_window.rowsBetween(-6, Window.currentRow)
            ),
            "running_total": F.sum("n_offers").over(source_window),
        }
    )


def offers_by_place(offers: DataFrame, towns: DataFrame) -> DataFrame:
    """Count offers and employers per town, region and country, and overall. An offer counts once per location."""
    offices = offers.select(
        "offer_id", "employer_id", F.explode(office_town_codes()).alias("town_code")
    )
    regions = towns.select(
        "town_code",
        "country_code",
        fill_unknown(F.col("region_name")).alias("region_name"),
    )
    offer_locations = lookup_join(offices, regions, ["town_code"]).selectExpr(
        "offer_id", "employer_id", _PLACE_LEVELS_EXPR
    )
    return (
        offer_locations.distinct()
        .groupBy("place_level", "country_code", "region_name", "town_code")
        .agg(
            F.count("*").alias("n_offers"),
            F.count_distinct("employer_id").alias("n_employers"),
        )
    )


def top_employers_by_sector(
    offers: DataFrame, employers: DataFrame, top: int = 10
) -> DataFrame:
    """Return the `top` employers by new offer count per sector and month, with their share of offers."""
    # Pre-aggregate to one row per employer and month, so high-volume agencies do not become hot keys in the join.
    employer_counts = (
        offers.dropna(subset=["created_at", "employer_id"])
        .groupBy("employer_id", month_start(F.col("created_at")).alias("month_start"))
        .agg(F.count("*").alias("n_offers"))
        .join(employers, "employer_id")
        .withColumn("sector", fill_unknown(F.col("sector")))
    )
    group_cols = ["sector", "month_start"]
    totals = employer_counts.groupBy(group_cols).agg(
        F.sum("n_offers").alias("n_market")
    )
    top_employers = top_per_key(
        employer_counts, group_cols, [F.desc("n_offers"), "employer_id"], top
    )
    return top_employers.join(totals, group_cols).selectExpr(
        *group_cols,
        "rank_no",
        "employer_id",
        "employer_name",
        "n_offers",
        "n_offers / n_market AS offer_share"
    )


def contract_remote_cube(offers: DataFrame) -> DataFrame:
    """Compute totals for every combination of source, contract type and remote policy; null means all values."""
    dimensions = ["source", "contract_type", "remote"]
    normalized_offers = offers.withColumns(
        {
            "contract_type": fill_unknown(
                F.upper(trim_to_null(F.col("contract_type")))
            ),
            "remote": fill_unknown(F.lower(trim_to_null(F.col("remote")))),
        }
    )
    # The cube expands its input eightfold, so pre-aggregate to one row per dimension combination and employer.
    partial_aggs = normalized_offers.groupBy(*dimensions, "employer_id").agg(
        F.count("*").alias("n_offers"),
        F.sum("experience_years").alias("years"),
        F.count("experience_years").alias("n_stated"),
    )
    return partial_aggs.cube(dimensions).agg(
        F.sum("n_offers").alias("n_offers"),
        F.count_distinct("employer_id").alias("n_employers"),
        F.try_divide(F.sum("years"), F.sum("n_stated")).alias("avg_experience"),
    )
