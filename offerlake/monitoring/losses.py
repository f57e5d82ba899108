"""Detection of late-arriving offers missed by the daily run, and of anomalies in daily ingestion volume."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlake.functions.dates import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    epoch_micros,
    day_start_epoch,
)
from offerlake.operators.days import fill_calendar
from offerlake.operators.versions import earliest_per_key
from offerlake.sources.raw_zone import DAY_PARTITION_COLUMNS

_MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND

# Each day is compared with the same weekday in the previous four weeks.
_BASELINE_LAGS = (7, 14, 21, 28)


def late_offer_loss(versions: DataFrame, run_hour: int = 6) -> DataFrame:
    """Per source and creation date, count the offers that arrived after the run for that date.

    Each run ingests only the previous day, so these offers are missed. `lookback_days` is the number of extra days of
    lookback that later runs would need to capture them all.
    """
    first_seen = earliest_per_key(versions, ["offer_id"], ["received_at", "record_id"])
    offers = first_seen.withColumn("dt", F.col("created_at").cast("date")).where(
        F.col("dt").isNotNull()
    )
    run_at_micros = (
        day_start_epoch(F.col("dt")) + SECONDS_PER_DAY + run_hour * 3600
    ) * MICROS_PER_SECOND
    daily_stats = (
        offers.withColumn(
            "late_by",
            F.greatest(epoch_micros(F.col("received_at")) - run_at_micros, F.lit(0)),
        )
        .groupBy(*DAY_PARTITION_COLUMNS)
        .agg(
            F.count("*").alias("n_offers"),
            F.count_if(F.col("late_by") > 0).alias("n_missed"),
            F.max("late_by").alias("latest"),
        )
    )
    return daily_stats.selectExpr(
        *DAY_PARTITION_COLUMNS,
        "n_offers",
        "n_missed",
        "n_missed / n_offers AS missed_share",
        f"int((latest + {_MICROS_PER_DAY - 1}) DIV {_MICROS_PER_DAY}) AS lookback_days",
    )


def landing_volume_alerts(lines: DataFrame) -> DataFrame:
    """Flag each day's raw zone volume as `missing`, `low`, `high` or `ok` against the median of previous weeks."""
    daily_counts = fill_calendar(
        lines.groupBy(*DAY_PARTITION_COLUMNS).agg(F.count("*").alias("n_lines")),
        ["source"],
        ["n_lines"],
    )
    window = Window.partitionBy("source").orderBy("dt")
    lagged_counts = F.array(
        *(F.lag("n_lines", lag).over(window) for lag in _BASELINE_LAGS)
    )
    median = "(get(weeks, int((size(weeks) - 1) DIV 2)) + get(weeks, int(size(weeks) DIV 2))) / 2"
    flag = """CASE
        WHEN n_lines = 0 THEN 'missing'
        WHEN baseline > 0 AND n_lines < baseline / 2 THEN 'low'
        WHEN baseline > 0 AND n_lines > baseline * 2 THEN 'high'
        ELSE 'ok' END"""
    with_history = daily_counts.withColumn(
        "weeks", F.sort_array(F.array_compact(lagged_counts))
    )
    return with_history.selectExpr(
        *DAY_PARTITION_COLUMNS, "n_lines", f"{median} AS baseline"
    ).withColumn("flag", F.expr(flag))
