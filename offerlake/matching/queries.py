"""Entry points that run the matching jobs on the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from offerlake.matching import (
    learning,
    lifetimes,
    posts,
    recommend,
    search,
    similar,
    survival,
)
from offerlake.sources.lake import Lake
from offerlake.sources.tables import load_current_offers, load_table, load_tables

EXAMPLE_CUT_OFF = date(2024, 3, 4)


def match_cross_source_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each offer from the paged feed to the same posting in the range feed."""
    return posts.match_cross_source_offers(load_current_offers(spark, data_dir))


def cluster_duplicate_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate offers, mapping each offer to the vacancy it advertises."""
    return posts.cluster_duplicate_offers(load_current_offers(spark, data_dir))


def vacancy_lifetimes(
    spark: SparkSession, data_dir: str, cut_off: date = EXAMPLE_CUT_OFF
) -> DataFrame:
    """Compute each vacancy's time online and repost count as of the start of the `cut_off` date."""
    return lifetimes.vacancy_lifetimes(
        *load_tables(spark, data_dir, "offers", "closures"), cut_off
    )


def closure_survival_curves(
    spark: SparkSession, data_dir: str, cut_off: date = EXAMPLE_CUT_OFF
) -> DataFrame:
    """Estimate the share of vacancies still open, by sector and number of days online."""
    offers = load_current_offers(spark, data_dir)
    employers = load_table(spark, data_dir, "employers")
    return survival.survival_curves(
        vacancy_lifetimes(spark, data_dir, cut_off), offers, employers
    )


def similar_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each offer, find up to five offers from other employers with similar skills."""
    return similar.similar_offers(load_current_offers(spark, data_dir))


def recommend_offers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the ten best-matching offers within each seeker's search radius."""
    seekers, towns = load_tables(spark, data_dir, "seekers", "towns")
    recommendations = recommend.recommend_offers(
        seekers, load_current_offers(spark, data_dir), towns
    )
    return Lake(spark, output_dir).table("recommendations").publish(recommendations)


def suggest_skills_to_learn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the three missing skills that would each fully qualify a seeker for the most additional offers."""
    seekers = load_table(spark, data_dir, "seekers")
    return learning.suggest_skills_to_learn(
        seekers, load_current_offers(spark, data_dir)
    )


def search_offers_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most relevant offers for each seeker's free-text query (`wish`)."""
    return search.search_offers_ranked(
        load_table(spark, data_dir, "seekers"), load_current_offers(spark, data_dir)
    )
