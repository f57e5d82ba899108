"""Quality filtering with adaptive thresholds per language and source.

Signal distributions vary: German words are longer than English ones, and code has more symbols than news. Rules
therefore have no fixed cutoffs. Each signal gets a quantile sketch per language and source, its quartiles define
interquartile range (IQR) outlier fences, and the fences are joined back to evaluate each document.

    sketches = sketch_quality(docs)        # small; persist it and union it with the sketches of later batches
    filtered = drop_low_quality(docs, fit_thresholds(sketches))
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.llm.columns import join_lookup, unique_column_name
from offerlake.llm.quality_signals import text_counts
from offerlake.llm.quantile_sketch import build_sketches, sketch_quantiles
from offerlake.workspace import materialize

GROUP_COLUMNS = ("lang", "source")

# The document length signal. It is sketched but has no fences of its own.
_LENGTH_COLUMN = "n_words"
_QUARTILES = {"lower": 0.25, "median": 0.5, "upper": 0.75}


@dataclass(frozen=True)
class QualityRule:
    """Flags high outliers of `count` / `per`, a ratio of `text_counts` fields, and also low ones if `two_sided`.

    `min_spread` is a floor on the IQR. Without it, a signal that is mostly 0 would reject every nonzero value.
    """

    name: str
    count: str
    per: str
    min_spread: float
    two_sided: bool = False

    def signal(self, counts: Column) -> Column:
        """Return the rule's ratio for a text, or null if the denominator is zero."""
        return F.try_divide(counts[self.count], counts[self.per])


RULES = (
    QualityRule(
        "word_length", "word_chars", "n_words", min_spread=0.25, two_sided=True
    ),
    QualityRule("symbols", "n_symbols", "n_words", min_spread=0.025),
    QualityRule("marks", "n_marks", "word_chars", min_spread=0.04),
    QualityRule("capitals", "n_capitals", "word_chars", min_spread=0.04),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", min_spread=0.1),
    QualityRule("repeated_words", "n_repeat_words", "n_words", min_spread=0.05),
)


@dataclass(frozen=True)
class QualityPolicy:
    """Quality filter settings. Fences lie `reach` times the IQR beyond the quartiles.

    A group with fewer than `min_documents` falls back to the language-level sketch, then to the corpus-level one. The
    base check precedes all rules and fails texts with fewer than `min_words` words or more than `max_repeat_percent`
    percent repeated words.
    """

    rules: Sequence[QualityRule] = RULES
    reach: float = 3.0
    min_documents: int = 50
    min_words: int = 10
    max_repeat_percent: int = 20

    def fails_base(self, counts: Column) -> Column:
        """Return whether a text is too short or too repetitive for its signals to be meaningful."""
        n_words = counts["n_words"]
        return (n_words < self.min_words) | (
            100 * counts["n_repeat_words"] > self.max_repeat_percent * n_words
        )


def assess_quality(
    docs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Evaluate every row against thresholds fitted on all rows. Each `text` is read once in full and never shuffled.

    Returns `doc_id`, `lang`, `source`, the `text_counts` fields, `base_failed`, `kept`, and `broken_rules` for texts
    that pass the base check. Null or empty texts fail that check. A null language or source forms its own group.
    Duplicate rows are all counted and preserved, and fences are inclusive. Empty input returns no rows.
    Other columns are ignored.
    """
    counts_df = materialize(
        docs.select("doc_id", *GROUP_COLUMNS, text_counts().alias("counts"))
    )
    joined, limits_col = _with_thresholds(
        counts_df, fit_thresholds(_build_signal_sketches(counts_df, policy), policy)
    )
    base_failed = policy.fails_base(F.col("counts"))
    violated = _violated_rules(F.col("counts"), F.col(limits_col), policy)
    results = {
        "base_failed": base_failed,
        "kept": ~base_failed & (F.size(violated) == 0),
        "broken_rules": violated,
    }
    return joined.select(
        "doc_id",
        *GROUP_COLUMNS,
        "counts.*",
        *(column.alias(name) for name, column in results.items()),
    )


def sketch_quality(
    docs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Build a quantile sketch per `lang`, `source` and `signal` from all full texts that pass the base check."""
    return _build_signal_sketches(
        docs.select(*GROUP_COLUMNS, text_counts().alias("counts")), policy
    )


def fit_thresholds(
    sketches: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Compute the median word count (`usual_words`) and per-rule `fences` for each `lang` and `source`.

    `fitted_on` records the level used: source, language or corpus. A corpus with fewer than `policy.min_documents`
    documents in total gets no thresholds.
    """
    sketches = materialize(sketches)
    levels = {
        "source": [*GROUP_COLUMNS, "signal"],
        "language": ["lang", "signal"],
        "corpus": ["signal"],
    }
    fitted = sketches.select(levels["source"]).distinct()
    for level, keys in levels.items():
        eligible = sketch_quantiles(sketches, keys, _QUARTILES).where(
            F.col("n_values") >= policy.min_documents
        )
        # A struct join key is null-safe: null fields compare equal.
        join_key = F.struct(*keys).alias("key")
        quartiles = F.struct(*_QUARTILES, F.lit(level).alias("fitted_on"))
        fitted = fitted.select("*", join_key).join(
            eligible.select(join_key, quartiles.alias(f"of_{level}")), "key", "left"
        )
        fitted = fitted.drop("key")
    finest_quartiles = F.inline(
        F.array_compact(F.array(F.coalesce(*(f"of_{level}" for level in levels))))
    )
    min_spreads = F.create_map(
        *(F.lit(item) for rule in policy.rules for item in (rule.name, rule.min_spread))
    )
    margin = policy.reach * F.greatest(
        F.col("upper") - F.col("lower"), min_spreads[F.col("signal")]
    )
    fence = F.struct("signal", F.struct("lower", "upper", margin.alias("margin")))
    is_length = F.col("signal") == _LENGTH_COLUMN
    grouped = fitted.select(*GROUP_COLUMNS, "signal", finest_quartiles).groupBy(
        *GROUP_COLUMNS
    )
    return grouped.agg(
        F.max(F.when(is_length, F.col("fitted_on"))).alias("fitted_on"),
        F.max(F.when(is_length, F.col("median"))).alias("usual_words"),
        F.map_from_entries(F.collect_list(F.when(~is_length, fence))).alias("fences"),
    )


def drop_low_quality(
    docs: DataFrame, thresholds: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Filter to the rows that pass the base check and every rule, leaving all columns unchanged.

    Rows whose language and source have no match in `thresholds` only need to pass the base check.
    """
    joined, limits_col = _with_thresholds(docs, thresholds)
    counts_col = unique_column_name(joined, "counts")
    counts = F.col(counts_col)
    passes_checks = ~policy.fails_base(counts) & (
        F.size(_violated_rules(counts, F.col(limits_col), policy)) == 0
    )
    return (
        joined.withColumn(counts_col, text_counts())
        .where(passes_checks)
        .drop(counts_col, limits_col)
    )


def _build_signal_sketches(counts_df: DataFrame, policy: QualityPolicy) -> DataFrame:
    counts = F.col("counts")
    exprs = {_LENGTH_COLUMN: counts["n_words"]} | {
        rule.name: rule.signal(counts) for rule in policy.rules
    }
    signals = F.create_map(
        *(item for name, expr in exprs.items() for item in (F.lit(name), expr))
    )
    values = counts_df.where(~policy.fails_base(counts)).select(
        *GROUP_COLUMNS, F.explode(signals).alias("signal", "value")
    )
    return build_sketches(values, [*GROUP_COLUMNS, "signal"], "value")


def _with_thresholds(df: DataFrame, thresholds: DataFrame) -> tuple[DataFrame, str]:
    # Materialize the thresholds so that the broadcast size check sees their actual size.
    return join_lookup(
        df, F.struct(*GROUP_COLUMNS), materialize(thresholds), F.struct(*GROUP_COLUMNS)
    )


def _violated_rules(counts: Column, limits: Column, policy: QualityPolicy) -> Column:
    # Ratios over few words have higher variance, so widen the margins for texts shorter than the median.
    margin_scale = F.sqrt(
        F.greatest(F.try_divide(limits["usual_words"], counts["n_words"]), F.lit(1))
    )

    def is_violated(rule: QualityRule) -> Column:
        signal = rule.signal(counts)
        fence = limits["fences"][rule.name]
        above = signal - fence["upper"]
        below = fence["lower"] - signal
        return (
            F.greatest(above, below) if rule.two_sided else above
        ) > margin_scale * fence["margin"]

    passes_base = ~policy.fails_base(counts)
    return F.array_compact(
        F.array(
            *(
                F.when(passes_base & is_violated(rule), rule.name)
                for rule in policy.rules
            )
        )
    )
