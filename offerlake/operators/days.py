"""Ingestion dates, raw zone object names, and gap filling for daily time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlake.functions.dates import day_start_epoch, day_end_epoch, previous_day

# Raw zone object name for a given source and date.
OBJECT_NAME_TEMPLATE = "%s/offres_%s.json"


def with_search_day(searches: DataFrame, run_time_col: str = "run_at") -> DataFrame:
    """Add `dt`, the UTC day before the run time."""
    return searches.withColumn("dt", previous_day(F.col(run_time_col)))


def with_day_bounds(df: DataFrame) -> DataFrame:
    """Add the first and last second of `dt` in the formats the feeds expect: ISO strings and epoch seconds."""
    day = F.col("dt")
    return df.withColumns(
        {
            "min_creation_date": F.concat(day.cast("string"), F.lit("T00:00:00Z")),
            "max_creation_date": F.concat(day.cast("string"), F.lit("T23:59:59Z")),
            "min_epoch": day_start_epoch(day),
            "max_epoch": day_end_epoch(day),
        }
    )


def with_day_window(searches: DataFrame, run_time_col: str = "run_at") -> DataFrame:
    """Add the day before the run time, and its bounds."""
    return with_day_bounds(with_search_day(searches, run_time_col))


def with_landing_key(df: DataFrame) -> DataFrame:
    """Add `object_name`, the raw zone object name for the row's source and date."""
    return df.withColumn(
        "object_name",
        F.format_string(OBJECT_NAME_TEMPLATE, "source", F.col("dt").cast("string")),
    )


def fill_calendar(
    daily_df: DataFrame, keys: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Fill in missing dates between each key's first and last `dt`, with `count_cols` set to zero.

    `daily_df` has one row per key and day, so each window partition is bounded by the number of days.
    """
    next_date = F.lead("dt").over(Window.partitionBy(*keys).orderBy("dt"))
    ranges_df = daily_df.withColumn(
        "_until", F.coalesce(F.date_sub(next_date, 1), "dt")
    ).withColumnRenamed("dt", "_from")
    dates_df = ranges_df.withColumn(
        "dt", F.explode(F.sequence(F.unix_date("_from"), F.unix_date("_until")))
    )
    is_original = F.col("dt") == F.unix_date("_from")
    filled_counts = (
        F.when(is_original, F.col(name)).otherwise(0).alias(name) for name in count_cols
    )
    return dates_df.select(
        *keys, F.date_from_unix_date("dt").alias("dt"), *filled_counts
    )
