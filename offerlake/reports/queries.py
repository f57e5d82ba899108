"""Entry points that run the reports on the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from offerlake.reports import estimates, market, pay, skills, terms, volume
from offerlake.sources.lake import Lake
from offerlake.sources.tables import load_current_offers, load_table, load_tables

EXAMPLE_LAST_DAY = date(2024, 3, 3)


def offer_volume_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new offers per source and day."""
    return volume.offer_volume_daily(load_current_offers(spark, data_dir))


def open_offers_daily(
    spark: SparkSession, data_dir: str, last_day: date = EXAMPLE_LAST_DAY
) -> DataFrame:
    """Count end-of-day open offers, entries and exits per region and day."""
    return market.open_offers_daily(
        *load_tables(spark, data_dir, "offers", "closures", "towns"), last_day
    )


def offers_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count offers and employers by town, region and country."""
    return volume.offers_by_place(
        load_current_offers(spark, data_dir), load_table(spark, data_dir, "towns")
    )


def top_employers_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten employers by offer count per sector and month."""
    employers = load_table(spark, data_dir, "employers")
    return volume.top_employers_by_sector(
        load_current_offers(spark, data_dir), employers
    )


def contract_remote_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dashboard totals by source, contract type and remote policy."""
    return volume.contract_remote_cube(load_current_offers(spark, data_dir))


def skill_demand_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly demand for each skill."""
    return skills.skill_demand_weekly(load_current_offers(spark, data_dir))


def skill_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of skills that co-occur in offers."""
    return skills.skill_pairs(load_current_offers(spark, data_dir))


def salary_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles of yearly pay by occupation and contract type."""
    return pay.salary_benchmarks(load_current_offers(spark, data_dir))


def tag_offers_by_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag offers with the watched terms they mention."""
    return terms.tag_offers_by_term(
        load_current_offers(spark, data_dir), load_table(spark, data_dir, "watch_terms")
    )


def run_stored_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate each feed's daily search on stored offers, for every watched term and day."""
    return terms.run_stored_searches(
        load_current_offers(spark, data_dir), load_table(spark, data_dir, "watch_terms")
    )


def approx_distinct_offers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a sketch per source and day, then estimate the distinct offers received over 1 and 28 days."""
    sketches = estimates.daily_offer_sketches(load_table(spark, data_dir, "offers"))
    return estimates.approx_distinct_offers(
        Lake(spark, output_dir).table("offer_sketches").publish(sketches)
    )


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay percentiles for offer versions."""
    return estimates.approx_arrival_delay(load_table(spark, data_dir, "offers"))


def approx_frequent_title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent words in offer titles, as candidates for new keywords."""
    watch_terms = load_table(spark, data_dir, "watch_terms")
    return estimates.frequent_title_words(
        load_current_offers(spark, data_dir), watch_terms
    )
