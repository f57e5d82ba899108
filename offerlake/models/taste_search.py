"""Exact top-k offer search for seekers with any number of weighted skills.

Offers are sharded by town, and again under a wildcard town. Each seeker's own town is searched first, and the k-th best
score becomes the pruning threshold for the global search. Seeker rows hold only their own skills and their features
(`clues`): the weights for all other skills are computed inside the task.

Each shard is searched by branch and bound. A seeker's skills are traversed in descending weight order, splitting the
offers by whether they require each skill. An offer with n unmatched skills can gain at most the next n weights, so only
subsets whose upper bound reaches the threshold are split further and scored.
"""

import math
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.matching.overlaps import select_top_offers, newest_first
from offerlake.operators.cells import (
    BitmapIndex,
    assign_cells,
    assign_shards,
    cogroup_by_key,
)
from offerlake.operators.clues import (
    FeatureVectors,
    replicate_vectors_to_cells,
    with_load,
)
from offerlake.operators.skew import lookup_join
from offerlake.operators.versions import top_per_key
from offerlake.workspace import materialize, materialize_all

# Approximate total number of skills per shard of offers. Does not affect results.
SKILLS_PER_PART = 2_000_000

# Branching stops after this many skills or this many subsets. Any unpruned subsets are then scored exhaustively.
_MAX_TRAVERSED_SKILLS = 24
_MAX_PARTS = 1_000

# Round scores so that floating-point summation order cannot affect ties.
_ROUND_DIGITS = 9

# Lower thresholds by more than the rounding error, since a newer offer with an equal score displaces the k-th result.
_SCORE_TOLERANCE = 10.0 ** (1 - _ROUND_DIGITS)

# Wildcard town for the global search: every offer is also indexed under it, and every seeker searches it.
_ANY_TOWN = "*"


def rank_by_preference(
    preferences: DataFrame,
    offers: DataFrame,
    home_boost: float,
    top: int,
    vectors: DataFrame | None = None,
) -> DataFrame:
    """Return each seeker's `top` offers, scored as the sum of their weights for the offer's skills / sqrt(skill count).

    `preferences` has `seeker_id`, `town_code`, and the set `skills` with their positive `weights`. `offers` has
    `offer_id`, `created_at` and the sets `towns` and `skills`. If `vectors` is given, any other skill's weight is its
    total over the seeker's `clues`, multiplied by their `share`. Scores in the seeker's town are multiplied by
    `home_boost`, which must be at least 1. Results are ranked by `select_top_offers`.
    """
    if vectors is None:
        preferences = preferences.withColumns(
            {"clues": F.array().cast("array<string>"), "share": F.lit(0.0)}
        )
    preferences = preferences.selectExpr(
        "seeker_id", "town_code AS town", "skills", "weights", "clues", "share"
    )
    town = F.explode(F.array_union("towns", F.array(F.lit(_ANY_TOWN)))).alias("town")
    town_offers = offers.where("size(skills) > 0").select(
        "offer_id", "created_at", "skills", town
    )
    preferences, town_offers = materialize_all(
        with_load(preferences, "seeker_id", vectors),
        # Offers with the same town and skills always tie, so keep only the newest. The hash makes the sort cheap.
        top_per_key(
            town_offers,
            [F.hash("town", "skills"), "town", "skills"],
            newest_first(),
            top,
        ).drop("rank_no"),
    )
    is_global = F.col("town") == _ANY_TOWN
    local_matches = _search_town_shards(
        preferences.withColumn("floor", F.lit(0.0)),
        town_offers.where(~is_global),
        vectors,
        home_boost,
        top,
    )
    local_top = materialize(select_top_offers(local_matches, top))

    thresholds = local_top.where(F.col("rank_no") == top).select(
        "seeker_id", (F.col("score") - _SCORE_TOLERANCE).alias("floor")
    )
    global_queries = (
        preferences.join(thresholds, "seeker_id", "left")
        .fillna({"floor": 0.0})
        .withColumn("town", F.lit(_ANY_TOWN))
    )
    global_matches = _search_town_shards(
        materialize(global_queries), town_offers.where(is_global), vectors, 1.0, top
    )
    return select_top_offers(global_matches.unionByName(local_top.drop("rank_no")), top)


def _search_town_shards(
    seekers: DataFrame,
    town_offers: DataFrame,
    vectors: DataFrame | None,
    boost: float,
    top: int,
) -> DataFrame:
    """Return each seeker's top matches from every shard of their `town`."""
    sharded_offers, shards = assign_shards(
        town_offers, "town", F.size("skills") / SKILLS_PER_PART, "skills"
    )
    if vectors is None:
        # Without feature vectors, only shards containing one of the seeker's own skills can match.
        shard_skills = sharded_offers.selectExpr(
            "town", "shard", "explode(skills) AS skill"
        ).distinct()
        matched_shards = seekers.selectExpr(
            "seeker_id", "town", "explode(skills) AS skill"
        ).join(shard_skills, ["town", "skill"])
        queries = materialize(
            seekers.join(
                matched_shards.select("seeker_id", "shard").distinct(), "seeker_id"
            )
        )
    else:
        queries = (
            lookup_join(seekers, shards, ["town"])
            .withColumn("shard", F.explode("shards"))
            .drop("shards")
        )
    cells = assign_cells(
        queries.withColumn("clue", F.lit(None).cast("string")),
        sharded_offers,
        "seeker_id",
    )
    if vectors is not None:
        cell_vectors = replicate_vectors_to_cells(cells.visitors, vectors)
        cells = cells._replace(
            visitors=cells.visitors.unionByName(cell_vectors, allowMissingColumns=True)
        )
    schema = sharded_offers.selectExpr(
        "offer_id", "created_at", "bigint(NULL) AS seeker_id", "double(NULL) AS score"
    ).schema
    return cells.search(
        lambda block, offers: _search_shard(block, offers, boost, top), schema
    )


def _search_shard(
    block: pa.Table, offers: pa.Table, boost: float, top: int
) -> pa.Table:
    """Return each seeker's `top` offers in their `town` from one shard. `block` rows with a `clue` are feature vectors."""
    offers = offers.sort_by(
        [("town", "ascending"), ("created_at", "descending"), ("offer_id", "ascending")]
    )
    vectors = FeatureVectors(
        block.filter(block["clue"].is_valid()),
        pc.list_flatten(offers["skills"]).unique(),
    )
    skill_indices = pc.index_in(
        pc.list_flatten(offers["skills"]), vectors.skills
    ).to_numpy()
    sizes = pc.list_value_length(offers["skills"]).to_numpy()
    offsets = np.cumsum(sizes) - sizes
    seeker_ids, rows, scores = [], [], []
    for seekers, town_offers, start in cogroup_by_key(
        block.filter(block["clue"].is_null()), offers, "town"
    ):
        town_sizes = sizes[start : start + len(town_offers)]
        groups = []
        for size in np.unique(town_sizes):
            group_rows = start + np.flatnonzero(town_sizes == size)
            groups.append(
                _OfferGroup(
                    group_rows,
                    skill_indices[offsets[group_rows, None] + np.arange(size)],
                    boost,
                )
            )
        for seeker, weights in vectors.sums(seekers):
            for score, row in _best_first_search(groups, weights, seeker["floor"], top):
                seeker_ids.append(seeker["seeker_id"])
                rows.append(row)
                scores.append(score)
    matches = offers.select(["offer_id", "created_at"]).take(pa.array(rows, pa.int64()))
    matches = matches.append_column("seeker_id", pa.array(seeker_ids, pa.int64()))
    return matches.append_column("score", pa.array(scores, pa.float64()))


class _OfferGroup:
    """Offers in one town with the same skill count, stored as row indices and each offer's skill indices."""

    def __init__(self, rows: np.ndarray, skill_indices: np.ndarray, boost: float):
        self._rows, self._asked = rows, skill_indices
        self.size = skill_indices.shape[1]
        self.scale = boost / math.sqrt(self.size)
        self.asking = BitmapIndex(
            pa.array(skill_indices.ravel()),
            np.arange(len(rows)).repeat(self.size),
            len(rows),
        )

    def leaders(
        self, subset: int, weights: np.ndarray, floor: float, top: int
    ) -> list[tuple[float, int]]:
        """Return (negated score, row) for the subset's `top` offers scoring at least `floor`. Earlier rows win ties."""
        members = np.array(self.asking.rows(subset))
        scores = self.scale * weights[self._asked[members]].sum(axis=1)
        meets_threshold = scores >= floor
        neg_scores = -scores[meets_threshold].round(_ROUND_DIGITS)
        top_indices = neg_scores.argsort(kind="stable")[:top]
        return list(
            zip(
                neg_scores[top_indices].tolist(),
                self._rows[members[meets_threshold][top_indices]].tolist(),
            )
        )


def _best_first_search(
    groups: list[_OfferGroup], weights: np.ndarray, floor: float, top: int
) -> list[tuple[float, int]]:
    """Return (score, row) for the `top` offers with a positive score of at least `floor`.

    The subset with the highest upper bound is expanded first.
    """
    max_depth = min(_MAX_TRAVERSED_SKILLS, len(weights))
    skill_order = np.argpartition(weights, -max_depth)[-max_depth:]
    skill_order = skill_order[np.argsort(-weights[skill_order])]
    # Pad with the last traversed weight, which is an upper bound for all remaining skills.
    prefix_sums = [
        0.0,
        *weights[skill_order]
        .take(np.arange(max_depth + groups[-1].size), mode="clip")
        .cumsum()
        .tolist(),
    ]
    skill_order, floor, results, n_subsets = (
        skill_order.tolist(),
        max(floor, math.ulp(0)),
        [],
        len(groups),
    )
    heap = sorted(
        (
            -group.scale * prefix_sums[group.size],
            index,
            group,
            group.asking.every_row,
            0,
            group.size,
            0.0,
        )
        for index, group in enumerate(groups)
    )
    while heap and -heap[0][0] >= floor:
        _, _, group, subset, depth, n_unmatched, weight = heappop(heap)
        while subset and n_unmatched and depth < max_depth and n_subsets < _MAX_PARTS:
            matched = subset & group.asking[skill_order[depth]]
            depth += 1
            upper_bound = group.scale * (
                weight + (prefix_sums[depth + n_unmatched] - prefix_sums[depth])
            )
            if upper_bound >= floor and matched != subset:
                heappush(
                    heap,
                    (
                        -upper_bound,
                        n_subsets,
                        group,
                        subset ^ matched if matched else subset,
                        depth,
                        n_unmatched,
                        weight,
                    ),
                )
                n_subsets += 1
            subset = matched
            n_unmatched = n_unmatched - 1
            weight = weight + (prefix_sums[depth] - prefix_sums[depth - 1])
        if subset:
            results = sorted(results + group.leaders(subset, weights, floor, top))[:top]
            floor = (
                max(floor, -results[-1][0] - _SCORE_TOLERANCE)
                if len(results) == top
                else floor
            )
    return [(-neg_score, row) for neg_score, row in results]
