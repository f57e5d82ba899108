"""Warehouse jobs. Each reads its tables from `data_dir` and writes to the lake at `output_dir`, or to a new lake."""

from pyspark.sql import DataFrame, SparkSession

from offerlake.ingestion.queries import restore_raw_zone
from offerlake.operators.versions import current_offers
from offerlake.sources.lake import Lake
from offerlake.sources.tables import load_table, load_tables
from offerlake.warehouse import evolving, history, quality, star, upsert


def upsert_current_offers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each monthly delivery into the current offers table."""
    table = upsert.current_offers_table(Lake(spark, output_dir))
    merged = upsert.merge_monthly_deliveries(
        table, load_table(spark, data_dir, "offers")
    )
    return merged.select(
        "offer_id", "record_id", "updated_at", "title", "inserted_in", "n_updates"
    )


def offer_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the SCD2 history of each offer's title, contract type and salary."""
    intervals = history.offer_history(load_table(spark, data_dir, "offers"))
    return Lake(spark, output_dir).table("offer_history").publish(intervals)


def offer_quality_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the data quality checks on current offers."""
    versions, employers, towns = load_tables(
        spark, data_dir, "offers", "employers", "towns"
    )
    return quality.offer_quality_checks(
        current_offers(versions), employers, towns, Lake(spark, output_dir)
    )


def build_offer_star(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the star schema, and return the facts with their dimension labels."""
    versions, employers, towns = load_tables(
        spark, data_dir, "offers", "employers", "towns"
    )
    facts = star.build_offer_star(
        current_offers(versions), employers, towns, Lake(spark, output_dir)
    )
    return facts.select(
        "offer_id",
        "source",
        "dt",
        "employer_name",
        "sector",
        "town_code",
        "region_name",
        "yearly_pay",
    )


def load_evolving_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore the raw zone, load it month by month into a typed table per source, and describe those tables."""
    return evolving.load_evolving_warehouse(
        restore_raw_zone(spark, data_dir, output_dir)
    )
