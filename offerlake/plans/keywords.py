"""Search keyword selection: pairwise overlap and greedy maximum coverage of offers."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from offerlake.operators.pages import offer_refs, with_content
from offerlake.operators.pairs import count_pairs, collect_basket_chunks
from offerlake.operators.skew import lookup_join
from offerlake.sources.tables import create_small_table, spread
from offerlake.workspace import materialize

OFFER_KEY = ("source", "offer_ref")
COVER_SCHEMA = "pick_no int, keyword string, n_new bigint, n_covered bigint"

# Number of top-ranked keywords evaluated per pass, each encoded as one bit of a 64-bit pattern.
_CANDIDATES = 62

# Fallback candidate count whose bit patterns always fit in the collected histogram, which is capped at 2**16 rows.
_SAFE_CANDIDATES = 16


def extract_keyword_hits(searches: DataFrame, responses: DataFrame) -> DataFrame:
    """Pair each `keyword` with the offers (`source`, `offer_ref`) in its responses. May contain duplicates."""
    pages_df = with_content(spread(responses)).select(
        "search_id", "source", offer_refs().alias("refs")
    )
    joined_df = pages_df.join(searches.select("search_id", "keyword"), "search_id")
    return joined_df.select(
        "keyword", "source", F.explode_outer("refs").alias("offer_ref")
    ).dropna()


def keyword_overlap(hits_df: DataFrame) -> DataFrame:
    """Return individual and shared offer counts and Jaccard similarity for each keyword pair with a common offer."""
    return count_pairs(collect_basket_chunks(hits_df, OFFER_KEY, "keyword")).selectExpr(
        "item_a AS keyword_a",
        "item_b AS keyword_b",
        "n_a",
        "n_b",
        "n_both AS n_shared",
        "n_both / (n_a + n_b - n_both) AS jaccard",
    )


@dataclass(frozen=True)
class _MarginalGain:
    keyword: str
    n_new: int

    def rank(self) -> tuple[int, str]:
        return -self.n_new, self.keyword


def keyword_cover(hits_df: DataFrame, picks: int = 20) -> DataFrame:
    """Repeatedly select the keyword that matches the most uncovered offers, breaking ties by ascending keyword.

    The result matches the standard greedy algorithm, but each pass over the data can select several keywords. A pass
    builds a bounded histogram of uncovered offers by which top-ranked keywords match them. Keywords are selected from
    it as long as they outrank the best non-candidate, whose marginal gain cannot have increased.
    """
    uncovered_df = materialize(hits_df.distinct())
    selected: list[_MarginalGain] = []
    while len(selected) < picks:
        ranking = (
            uncovered_df.groupBy("keyword")
            .count()
            .orderBy(F.desc("count"), "keyword")
            .take(_CANDIDATES + 1)
        )
        if not ranking:
            break
        new_picks = _resolve_greedy_picks(
            uncovered_df,
            [_MarginalGain(*row) for row in ranking],
            picks - len(selected),
        )
        selected += new_picks
        if len(selected) < picks:
            covered_df = uncovered_df.where(
                F.col("keyword").isin([pick.keyword for pick in new_picks])
            )
            uncovered_df = materialize(
                lookup_join(
                    uncovered_df,
                    covered_df.select(*OFFER_KEY).distinct(),
                    OFFER_KEY,
                    "anti",
                )
            )
    cumulative_coverage = np.cumsum([pick.n_new for pick in selected])
    rows = [
        (i + 1, pick.keyword, pick.n_new, int(cumulative_coverage[i]))
        for i, pick in enumerate(selected)
    ]
    return create_small_table(hits_df.sparkSession, rows, COVER_SCHEMA)


def _resolve_greedy_picks(
    uncovered_df: DataFrame, ranking: list[_MarginalGain], max_picks: int
) -> list[_MarginalGain]:
    for num_candidates in (_CANDIDATES, _SAFE_CANDIDATES):
        candidates, non_candidates = ranking[:num_candidates], ranking[num_candidates:]
        histogram = _count_patterns(uncovered_df, [gain.keyword for gain in candidates])
        if len(histogram) < 2**_SAFE_CANDIDATES:
            break
    patterns, counts = np.array(histogram, dtype=np.int64).T
    hit_matrix = (patterns[:, None] >> np.arange(len(candidates))) & 1
    selected: list[_MarginalGain] = []
    while len(selected) < max_picks:
        gains = (
            _MarginalGain(candidate.keyword, int(n_new))
            for candidate, n_new in zip(candidates, counts @ hit_matrix)
        )
        best_index, best = min(enumerate(gains), key=lambda entry: entry[1].rank())
        if best.n_new == 0 or (
            non_candidates and non_candidates[0].rank() < best.rank()
        ):
            break
        selected.append(best)
        counts = counts * (1 - hit_matrix[:, best_index])
    return selected


def _count_patterns(uncovered_df: DataFrame, keywords: list[str]) -> list[Row]:
    position = F.array_position(F.lit(keywords), F.col("keyword"))
    candidate_hits_df = uncovered_df.withColumn("position", position).where(
        "position > 0"
    )
    patterns_df = candidate_hits_df.groupBy(*OFFER_KEY).agg(
        F.expr("bit_or(shiftleft(1L, int(position) - 1))").alias("pattern")
    )
    return patterns_df.groupBy("pattern").count().take(2**_SAFE_CANDIDATES)
