"""Per-day line counts and summaries for a raw zone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.operators.documents import with_offer_ref
from offerlake.sources.raw_zone import DAY_PARTITION_COLUMNS, line_sort_key


def count_lines_per_day(lines: DataFrame, count_column: str) -> DataFrame:
    """Return the line count of each day partition in a column named `count_column`."""
    return lines.groupBy(*DAY_PARTITION_COLUMNS).agg(F.count("*").alias(count_column))


def count_lines_and_refs_per_day(lines: DataFrame, count_column: str) -> DataFrame:
    """Return the same counts as `count_lines_per_day`, plus the number of distinct offer ids as `n_refs`."""
    return (
        with_offer_ref(lines)
        .groupBy(*DAY_PARTITION_COLUMNS)
        .agg(
            F.count("*").alias(count_column), F.expr("count(DISTINCT offer_ref) n_refs")
        )
    )


def summarize_day_boundaries(positioned_lines: DataFrame) -> DataFrame:
    """Aggregate `RawZone.read_placed` output to each day's `n_lines` and its `first_ref` and `last_ref` offer ids."""
    lines_by_day = positioned_lines.withColumn("order", line_sort_key()).groupBy(
        *DAY_PARTITION_COLUMNS
    )
    summary = lines_by_day.agg(
        F.count("*").alias("n_lines"),
        F.min_by("payload", "order").alias("first"),
        F.max_by("payload", "order").alias("last"),
    )
    for boundary in ("first", "last"):
        summary = with_offer_ref(
            summary.withColumnRenamed(boundary, "payload")
        ).withColumnRenamed("offer_ref", f"{boundary}_ref")
        summary = summary.drop("payload")
    return summary
