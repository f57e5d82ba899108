"""Upsert deliveries of offer versions into the current offers table."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.functions.dates import month_start
from offerlake.operators.versions import VERSION_ORDER, current_offers
from offerlake.sources.lake import Lake
from offerlake.sources.stored import KeyedTable
from offerlake.sources.tables import SCHEMAS
from offerlake.workspace import materialize


def current_offers_table(lake: Lake) -> KeyedTable:
    """Return the table of each offer's latest version, with its first delivery date and update count."""
    return lake.keyed_table(
        "current_offers",
        f"{SCHEMAS['offers']}, inserted_in date, n_updates int",
        ["offer_id"],
    )


def merge_delivery(table: KeyedTable, versions: DataFrame, delivery_date: date) -> None:
    """Upsert a delivery: insert new offers and update existing offers that have a newer version.

    Only changed rows are written, in a single commit. Late-arriving older versions are ignored, and the merge is
    idempotent.
    """
    version = F.struct(*VERSION_ORDER)
    existing = table.read().select(
        "offer_id", version.alias("stored_version"), "inserted_in", "n_updates"
    )
    candidates = current_offers(versions).join(existing, "offer_id", "left")
    changes = candidates.where(
        F.col("stored_version").isNull() | (version > F.col("stored_version"))
    )
    audit_columns = {
        "inserted_in": F.coalesce("inserted_in", F.lit(delivery_date)),
        "n_updates": F.coalesce(F.col("n_updates") + 1, F.lit(0)),
    }
    table.append(changes.withColumns(audit_columns))


def merge_monthly_deliveries(table: KeyedTable, versions: DataFrame) -> DataFrame:
    """Upsert the versions received in each calendar month as one delivery, oldest first, and return the table."""
    deliveries = materialize(
        versions.withColumn("month", month_start(F.col("received_at"))),
        partition_by="month",
    )
    for (month,) in sorted(deliveries.select("month").distinct().collect()):
        merge_delivery(table, deliveries.where(F.col("month") == month), month)
    return table.read()
