"""Entry points that run the staging jobs on the tables in a data directory.

Jobs that read daily files first restore the raw zone from its table, in the lake at `output_dir` or in a new one.
"""

from pyspark.sql import DataFrame, SparkSession

from offerlake.ingestion.landing import ingest
from offerlake.ingestion.queries import replay_feeds, restore_raw_zone
from offerlake.protocol import PAGED, RANGE
from offerlake.sources.lake import Lake
from offerlake.sources.tables import load_table, spread
from offerlake.staging import (
    archive,
    catalogue,
    employers,
    loading,
    profiling,
    salaries,
    validation,
)


def quarantine_raw_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the raw zone into valid and rejected lines, and return the rejected ones with their reasons."""
    return validation.quarantine_raw_lines(
        restore_raw_zone(spark, data_dir, output_dir)
    )


def load_range_offers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the range feed's daily files into its typed table."""
    return loading.load_offers(
        restore_raw_zone(spark, data_dir, output_dir, RANGE), loading.RANGE_OFFERS
    )


def load_paged_offers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the paged feed's daily files into its typed table."""
    return loading.load_offers(
        restore_raw_zone(spark, data_dir, output_dir, PAGED), loading.PAGED_OFFERS
    )


def compact_raw_zone(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the daily files into monthly archives and return input and output statistics."""
    return archive.compact_raw_zone(restore_raw_zone(spark, data_dir, output_dir))


def centralise_offers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a unified catalogue of the offers from both feeds."""
    return (
        Lake(spark, output_dir)
        .table("catalogue")
        .publish(catalogue.centralise_offers(_load_raw_lines(spark, data_dir)))
    )


def refresh_catalogue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the catalogue from the restored raw zone, ingest all searches, and return the catalogue changes."""
    lake = restore_raw_zone(spark, data_dir, output_dir)
    live_catalogue = catalogue.LiveCatalogue(lake)
    live_catalogue.refresh()
    ingest(*replay_feeds(spark, data_dir), lake)
    return live_catalogue.refresh()


def build_employer_directory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a unified employer directory from the `employers` table and the feeds, and link every offer to it."""
    offers = catalogue.centralise_offers(_load_raw_lines(spark, data_dir))
    return employers.build_directory(
        load_table(spark, data_dir, "employers"), offers, Lake(spark, output_dir)
    )


def profile_json_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every JSON path in the raw zone with its types, frequency, and first and last seen dates."""
    return profiling.profile_json_paths(_load_raw_lines(spark, data_dir))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the days on which a feed's common fields were added, were removed or changed type."""
    return profiling.schema_drift(_load_raw_lines(spark, data_dir))


def parse_salary_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the range feed's salary labels into yearly amounts."""
    return salaries.parse_salary_labels(_load_raw_lines(spark, data_dir))


def _load_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(load_table(spark, data_dir, "raw_lines"))
