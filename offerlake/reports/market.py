"""End-of-day market snapshots, reconstructed from offer versions and closure events."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlake.functions.offers import office_town_codes
from offerlake.operators.skew import lookup_join

UNKNOWN = "unknown"

_REGION_COLUMNS = ("country_code", "region_name")


def open_offers_daily(
    versions: DataFrame, closures: DataFrame, towns: DataFrame, last_day: date
) -> DataFrame:
    """Count end-of-day open offers, entries and exits per region and day, up to `last_day`.

    An offer is open from a version until the next closure event, in every region where that version has an office.
    Open counts are a running sum of deltas, so the cost per offer does not depend on how long it stays open. Days on
    which a region has no open offers and no changes are omitted.
    """
    states = _with_regions(_build_daily_states(versions, closures, last_day), towns)
    # An offer has at most one state per day, so window partitions stay small regardless of the number of versions.
    prev_regions = F.coalesce(
        F.lag("regions").over(Window.partitionBy("offer_id").orderBy("dt")), F.array()
    )
    changes = states.withColumn("before", prev_regions).selectExpr(
        "dt",
        "stack(2, true, array_except(regions, before), false, array_except(before, regions)) AS (entered, moved)",
    )
    deltas = changes.select("dt", "entered", F.inline("moved")).groupBy(
        *_REGION_COLUMNS, "dt"
    )
    deltas = deltas.agg(
        F.count_if("entered").alias("n_entered"),
        F.count_if(~F.col("entered")).alias("n_left"),
    )

    region_window = Window.partitionBy(*_REGION_COLUMNS).orderBy("dt")
    n_open = F.sum(F.col("n_entered") - F.col("n_left")).over(region_window)
    valid_to = F.when(n_open == 0, F.col("dt")).otherwise(
        F.coalesce(F.lead("dt").over(region_window) - 1, F.lit(last_day))
    )
    snapshots = deltas.withColumns({"n_open": n_open, "until": valid_to}).selectExpr(
        "*", "explode(sequence(dt, until)) AS day"
    )
    count_exprs = (
        f"if(day = dt, {name}, 0) AS {name}" for name in ("n_entered", "n_left")
    )
    return snapshots.selectExpr(*_REGION_COLUMNS, "day AS dt", "n_open", *count_exprs)


def _build_daily_states(
    versions: DataFrame, closures: DataFrame, last_day: date
) -> DataFrame:
    """Return each offer's end-of-day `town_codes` (null if closed) for every day on which it has an event."""
    version_events = versions.select(
        "offer_id", "updated_at", F.lit(False), "record_id", office_town_codes()
    )
    events = version_events.union(
        closures.selectExpr("offer_id", "closed_at", "true", "closure_id", "NULL")
    )
    events = events.toDF(
        "offer_id", "time", "closes", "number", "town_codes"
    ).withColumn("dt", F.to_date("time"))
    # On a timestamp tie, a closure takes precedence over a version.
    latest_town_codes = F.max_by("town_codes", F.struct("time", "closes", "number"))
    return (
        events.where(F.col("dt") <= last_day)
        .groupBy("offer_id", "dt")
        .agg(latest_town_codes.alias("town_codes"))
    )


def _with_regions(states: DataFrame, towns: DataFrame) -> DataFrame:
    """Replace `town_codes` with the set of `regions`: `UNKNOWN` if no town matches, empty if the offer is closed."""
    offices = states.selectExpr(
        "*",
        "town_codes IS NOT NULL AS is_open",
        "explode_outer(town_codes) AS town_code",
    )
    region = F.struct(
        *(F.coalesce(name, F.lit(UNKNOWN)).alias(name) for name in _REGION_COLUMNS)
    ).alias("region")
    office_regions = lookup_join(
        offices, towns.select("town_code", region), ["town_code"], "left"
    )
    matched_regions = F.collect_set("region")
    fallback_regions = F.array(
        F.struct(*(F.lit(UNKNOWN).alias(name) for name in _REGION_COLUMNS))
    )
    regions = F.when(
        F.bool_or("is_open") & (F.size(matched_regions) == 0), fallback_regions
    ).otherwise(matched_regions)
    return office_regions.groupBy("offer_id", "dt").agg(regions.alias("regions"))
