"""Validation of raw lines. Invalid lines are quarantined with a rejection reason."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.functions.json_values import ANY_OBJECT, as_string, value_at
from offerlake.functions.text import is_blank
from offerlake.operators.documents import with_document
from offerlake.sources.lake import Lake
from offerlake.sources.partitioned import PartitionedTable
from offerlake.sources.raw_zone import DAY_PARTITION_COLUMNS
from offerlake.workspace import run_concurrently, materialize


class ReconciliationError(RuntimeError):
    """Raised when a daily partition's valid and rejected line counts do not add up to its input count."""


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add the parsed `document`, its id as `offer_ref`, and a rejection `reason` that is null for valid lines."""
    offer_id = value_at(F.col("document"), "$.id")
    reason = (
        F.when(F.col("offer_ref") != "", F.lit(None))
        .when(is_blank(F.col("payload")), "blank")
        .when(F.col("document").isNull(), "invalid_json")
        .when(value_at(F.col("document"), "$", ANY_OBJECT).isNull(), "not_object")
        .when(offer_id.isNull() | F.is_variant_null(offer_id), "no_id")
        .otherwise("bad_id")
    )
    return (
        with_document(lines, "payload")
        .withColumn("offer_ref", as_string(offer_id))
        .withColumn("reason", reason)
    )


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that are JSON objects with a non-empty string id, adding `document` and `offer_ref`."""
    return validate_lines(lines).where(F.col("offer_ref") != "").drop("reason")


def quarantine_table(lake: Lake) -> PartitionedTable:
    """Return the table that stores rejected raw lines unchanged, partitioned by source and day."""
    return lake.partitioned_table(
        "quarantine",
        "reason string, payload string, source string, dt date",
        DAY_PARTITION_COLUMNS,
    )


def quarantine_raw_lines(lake: Lake, since: date = date.min) -> DataFrame:
    """Split raw lines from `since` onwards into the `clean` zone and the `quarantine` table, and return the latter.

    Raises `ReconciliationError` if the written and input line counts differ for any source and day.
    """
    days = lake.raw.days(since)
    clean_zone = lake.zone("clean")
    lines = lake.raw.read(days)
    validated = materialize(
        validate_lines(lines).select(*DAY_PARTITION_COLUMNS, "reason", "payload")
    )
    is_valid = F.col("reason").isNull()
    _, quarantine = run_concurrently(
        lake.spark,
        lambda: clean_zone.replace_days(validated.where(is_valid), emptied=days),
        lambda: quarantine_table(lake).reload_partitions(
            validated.where(~is_valid), [day.partition for day in days]
        ),
    )
    written = (
        clean_zone.read()
        .select(*DAY_PARTITION_COLUMNS)
        .union(quarantine.select(*DAY_PARTITION_COLUMNS))
        .where(F.col("dt") >= since.isoformat())
    )
    count_deltas = lines.select(*DAY_PARTITION_COLUMNS, F.lit(1).alias("lines")).union(
        written.withColumn("lines", F.lit(-1))
    )
    mismatches = (
        count_deltas.groupBy(*DAY_PARTITION_COLUMNS)
        .agg(F.sum("lines").alias("lines_lost"))
        .where("lines_lost != 0")
    )
    if examples := mismatches.take(5):
        raise ReconciliationError(
            f"Lines were lost or doubled, for example on {examples}"
        )
    return quarantine.select(*DAY_PARTITION_COLUMNS, "reason", "payload")
