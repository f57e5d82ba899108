"""Offer history as validity intervals: a type 2 slowly changing dimension (SCD2)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.operators.ordered import OrderedGroups, max_aggregate, lowest, total
from offerlake.operators.versions import latest_per_key

TRACKED_COLUMNS = ("title", "contract_type", "salary_min", "salary_max")


def offer_history(
    versions: DataFrame, tracked_columns: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Return one row per interval during which an offer's `tracked_columns` were unchanged.

    An interval runs from `valid_from` up to `valid_to`, which is the start of the next interval or null. Versions with
    the same timestamp are deduplicated by highest `record_id`. The result does not depend on arrival order.
    """
    states = latest_per_key(versions, ["offer_id", "updated_at"], ["record_id"]).select(
        "offer_id", "updated_at", F.struct(*tracked_columns).alias("state")
    )
    timeline = OrderedGroups.of(states, ["offer_id"], ["updated_at"])
    changes = timeline.fold(
        earlier={"previous": max_aggregate(F.struct("updated_at", "state"))}
    ).where(~F.col("state").eqNullSafe(F.col("previous.state")))
    intervals = changes.fold(
        earlier={"n_earlier": total(F.lit(1))},
        later={"valid_to": lowest(F.col("updated_at"))},
    )
    return intervals.rows.selectExpr(
        "offer_id",
        "int(n_earlier + 1) AS version_no",
        "updated_at AS valid_from",
        "valid_to",
        "state.*",
    )
