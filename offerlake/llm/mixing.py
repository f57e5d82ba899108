"""Mix sources to target weights using capped water-filling.

A word budget is allocated to sources by weight. A source whose allocation would exceed `max_epochs` times its size is
capped, and the excess is redistributed by weight until no source exceeds its cap. A source allocated 1.4 epochs
contributes every document once, plus a second copy of the documents in the first 40% of its words in a seeded order.

The plan has one row per source and stays distributed. Each document's copy count is computed independently from the
plan, so no source is ever collected, whatever its size.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlake.llm.columns import join_lookup, unique_column_name
from offerlake.llm.tasks import sanitize_text
from offerlake.operators.ordered import OrderedGroups, total
from offerlake.operators.skew import lookup_join
from offerlake.workspace import materialize

# Adds a `weight` column to a DataFrame with one row per `source`.
WeightFunction = Callable[[DataFrame], DataFrame]

_WORD = r"[^\x20\x09-\x0D]+"

# Each source is aggregated into 2^12 hash-range slices, so only the slice containing its sampling cutoff is sorted.
_SLICE_BITS = 12


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Assign weights by source name. A None key matches the null source."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        weight_exprs = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources_df.withColumn(
            "weight", F.coalesce(*weight_exprs, F.lit(float(default)))
        )

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to sources sorted by code point, nulls last."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        keyed_df = sources_df.withColumns(
            {"corpus": F.lit(0), "unnamed": F.col("source").isNull()}
        )
        ranked = OrderedGroups.of(keyed_df, ["corpus"], ["unnamed", "source"]).fold(
            earlier={"place": total(F.lit(1))}
        )
        weight = F.get(
            F.lit([float(weight) for weight in weights]),
            (F.col("place") % len(weights)).cast("int"),
        )
        return ranked.rows.select(*sources_df.columns, weight.alias("weight"))

    return add_weights


def word_count(text_col: str = "text") -> Column:
    """Count the words in the full text, returning 0 for null."""
    return F.regexp_count(sanitize_text(text_col), F.lit(_WORD)).cast("bigint")


def plan_mix(
    docs_df: DataFrame,
    weight_fn: WeightFunction,
    budget: float,
    max_epochs: float,
    seed: int = 0,
    sized_by: str | None = None,
) -> DataFrame:
    """Compute each document's copy count for a mix of `budget` times the corpus word count.

    Adds `size` (words in `text`; 0 if null), the source's `source_size` and `target`, `copies`, and `taken` (sampled
    words). A source's sampled words are within half a document of its target, and no document has more copies than
    `max_epochs` rounded up. The result is deterministic given the rows and `seed`.

    `sized_by` names a column of precomputed sizes, such as token counts; if set, the text is not read. A null or
    negative size counts as 0.

    Null is treated as its own source. A source with no words or no positive weight contributes nothing. If the caps
    cannot fill the budget, every source stops at its cap. Rows with the same source and `doc_id`, including null, get
    the same copy count and are treated as one document. Texts are never truncated, and empty input returns no rows.
    Other columns pass through; any that shares a name with an added column is overwritten.
    """
    if budget < 0 or max_epochs < 0:
        raise ValueError("The budget and the number of epochs must not be negative.")
    size = (
        word_count()
        if sized_by is None
        else F.greatest(F.col(sized_by).cast("bigint"), F.lit(0))
    )
    sample_hash = F.xxhash64(F.lit(seed), "doc_id")
    source_key = F.coalesce(
        F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")
    )

    sizes_df = materialize(
        docs_df.select(
            "source",
            source_key.alias("key"),
            sample_hash.alias("draw"),
            size.alias("size"),
        )
    )
    sources_df = materialize(
        weight_fn(
            sizes_df.groupBy("source", "key").agg(F.sum("size").alias("source_size"))
        )
    )
    targets_df = _allocate_source_targets(sources_df, budget, max_epochs)
    plan_df = materialize(
        targets_df.join(_find_sampling_cutoffs(sizes_df, targets_df), "key", "left")
    )

    joined_df, plan_col = join_lookup(docs_df, source_key, plan_df, F.col("key"))
    source_plan = F.col(plan_col)
    copies = source_plan["whole_epochs"] + F.when(
        sample_hash <= source_plan["last_draw"], 1
    ).otherwise(0)
    new_columns = {
        "size": size,
        "source_size": source_plan["source_size"],
        "target": source_plan["target"],
        "copies": copies,
    }
    return (
        joined_df.withColumns(new_columns)
        .withColumn("taken", F.col("size") * F.col("copies"))
        .drop(plan_col)
    )


def repeat_documents(planned_df: DataFrame) -> DataFrame:
    """Build the mix by repeating each row of the `plan_mix` output `copies` times."""
    copy_col = unique_column_name(planned_df, "copy")
    return planned_df.withColumn(
        copy_col, F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    ).drop(copy_col)


def _allocate_source_targets(
    sources_df: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Compute each source's `target`, split into `whole_epochs` and a `remainder` in words."""
    weight = F.greatest(F.nanvl("weight", F.lit(0.0)), F.lit(0.0))
    size = F.col("source_size")
    cap = size * float(max_epochs)
    # The water level is in words per unit of weight. Raise it until an iteration caps no additional sources.
    level, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * level > cap
        n_capped, total_words, capped_words, uncapped_weight = sources_df.agg(
            F.count_if(is_capped),
            F.sum(size),
            F.sum(F.when(is_capped, size)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            break
        level = max(
            level,
            (budget * total_words - max_epochs * (capped_words or 0)) / uncapped_weight,
        )
        prev_n_capped = n_capped
    target = F.least(weight * level, cap)
    whole_epochs = F.coalesce(F.floor(F.try_divide(target, size)), F.lit(0))
    target_columns = {
        "target": target,
        "whole_epochs": whole_epochs,
        "remainder": target - whole_epochs * size,
    }
    return sources_df.withColumns(target_columns).select(
        "key", "source_size", *target_columns
    )


def _find_sampling_cutoffs(sizes_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """For each source with a remainder, find the highest sampling hash (`draw`) that gets an extra copy."""
    sliced_df = sizes_df.withColumn("slice", F.shiftright("draw", 64 - _SLICE_BITS))
    slice_totals_df = (
        sliced_df.groupBy("key", "slice")
        .agg(F.sum("size").alias("words"))
        .join(targets_df, "key")
    )
    remaining_words = F.col("remainder") - _exclusive_cumsum("words", "slice")
    cutoff_totals_df = slice_totals_df.withColumn("wanted", remaining_words).where(
        "wanted > 0 AND wanted <= words"
    )
    cutoff_slices_df = materialize(cutoff_totals_df.select("key", "slice", "wanted"))

    grouped_by_hash = lookup_join(
        sliced_df, cutoff_slices_df, ["key", "slice"]
    ).groupBy("key", "wanted", "draw")
    is_sampled = _exclusive_cumsum("words", "draw") + F.col("words") / 2 < F.col(
        "wanted"
    )
    flagged_df = grouped_by_hash.agg(F.sum("size").alias("words")).withColumn(
        "is_taken", is_sampled
    )
    cutoff_hash = F.coalesce(
        F.max(F.when(F.col("is_taken"), F.col("draw"))),
        F.try_subtract(F.min("draw"), F.lit(1)),
    )
    return flagged_df.groupBy("key").agg(cutoff_hash.alias("last_draw"))


def _exclusive_cumsum(value_col: str, order: str) -> Column:
    return F.sum(value_col).over(Window.partitionBy("key").orderBy(order)) - F.col(
        value_col
    )
