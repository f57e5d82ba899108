"""Compact the raw zone's daily files into a columnar archive partitioned by source and month."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.functions.dates import month_start
from offerlake.functions.text import is_blank
from offerlake.sources.lake import Lake

MONTH_PARTITION_COLUMNS = ("source", "month_start")


def compact_raw_zone(lake: Lake, since: date = date.min) -> DataFrame:
    """Compact raw data from the month of `since` onward into `archive`, dropping blank lines and same-day duplicates.

    The daily files are unchanged, and reruns overwrite each month idempotently. Returns the number of lines read
    and the number of lines and bytes archived per source and month.
    """
    lines_df = lake.raw.read(lake.raw.days(since.replace(day=1))).withColumn(
        "month_start", month_start(F.col("dt"))
    )
    archive = lake.partitioned_table(
        "archive",
        "dt date, payload string, source string, month_start date",
        MONTH_PARTITION_COLUMNS,
    )
    deduped_df = lines_df.where(~is_blank(F.col("payload"))).distinct()
    # Rebalancing writes a small month as a single file and splits a large one across tasks.
    archive.replace_partitions(
        deduped_df.hint("rebalance", *MONTH_PARTITION_COLUMNS).sortWithinPartitions(
            *MONTH_PARTITION_COLUMNS, "dt"
        )
    )
    input_stats_df = lines_df.groupBy(*MONTH_PARTITION_COLUMNS).agg(
        F.count_distinct("dt").cast("int").alias("n_days"),
        F.count("*").alias("lines_in"),
    )
    output_stats_df = (
        archive.read()
        .groupBy(*MONTH_PARTITION_COLUMNS)
        .agg(
            F.count("*").alias("lines_out"),
            F.sum(F.octet_length("payload")).alias("bytes_out"),
        )
    )
    return input_stats_df.join(
        output_stats_df, list(MONTH_PARTITION_COLUMNS), "left"
    ).fillna(0, ["lines_out", "bytes_out"])
