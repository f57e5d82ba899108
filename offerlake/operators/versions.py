"""Top-N selection and deduplication per key, such as finding the current version of an offer."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sort columns for offer versions; higher values mean a more recent version.
VERSION_ORDER = ("updated_at", "record_id")


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str | Column],
    order: Sequence[str | Column],
    limit: int,
    rank: str = "rank_no",
) -> DataFrame:
    """Return the first `limit` rows for each key, numbered from 1 in the column `rank`.

    Safe for hot keys: Spark applies the limit within each input partition before the shuffle (a partial
    `WindowGroupLimit`), so at most `limit` rows per key are shuffled from each partition.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn(rank, F.row_number().over(window)).where(
        F.col(rank) <= limit
    )


def earliest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Return the first row for each key when sorted by `order`."""
    return top_per_key(rows, keys, order, 1, "_rank").drop("_rank")


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row for each key when sorted by `order`."""
    return earliest_per_key(rows, keys, [F.desc(name) for name in order])


def current_offers(versions: DataFrame) -> DataFrame:
    """Return the latest version of each offer from the version log. Unused columns are pruned from the scan."""
    return latest_per_key(versions, ["offer_id"], VERSION_ORDER)
