"""Flatten repaired conversations back into one row per turn, ready to be stored or formatted for training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.operators.ordered import OrderedGroups, total
from offerlake.workspace import materialize


def unnest_repaired_turns(repaired: DataFrame) -> DataFrame:
    """Unnest the output of `repair_conversations` into rows of `conv_id`, `turn`, `role` and `text`.

    Turns are renumbered consecutively from 0. Each also has the `edit` that produced it and its `old_turn`, which is
    null for inserted turns. Fully deleted conversations and empty input produce no rows. Only multi-segment
    conversations are shuffled, and their segments remain distributed across tasks.
    """
    group_key = F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("chat")
    segments = materialize(
        repaired.select("conv_id", "segment", "is_whole", "turns", group_key)
    )
    unsplit_df = segments.where("is_whole").selectExpr(
        "conv_id", "turns", "0L AS first_turn"
    )
    ordered_groups = OrderedGroups.of(
        segments.where("NOT is_whole"), ["chat"], ["segment"]
    )
    split_df = ordered_groups.fold(
        earlier={"first_turn": total(F.size("turns"))}
    ).rows.select(unsplit_df.columns)
    turns = unsplit_df.union(split_df).select(
        "conv_id", "first_turn", F.posexplode("turns").alias("place", "said")
    )
    return turns.selectExpr(
        "conv_id",
        "first_turn + place AS turn",
        "said.role",
        "said.text",
        "said.edit",
        "said.turn AS old_turn",
    )
