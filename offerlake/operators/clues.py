"""Per-entity skill weights, computed by summing the sparse vectors of each entity's features (`clues`).

A common feature has a weight for almost every skill, so a join would produce entities x skills rows. Instead, entities
are partitioned into blocks, each block receives one copy of every vector it needs, and the sums stay local to its task.

Each entity has the arrays `skills` and `clues`, and a `share` that scales every feature's contribution.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.operators.cells import CELL_KEY, CellTables
from offerlake.operators.skew import lookup_join
from offerlake.session import get_parallelism
from offerlake.workspace import materialize

# Approximate limits per block: total skills and features across its entities, and total weights across its vectors.
ITEMS_PER_BLOCK = 500_000
WEIGHTS_PER_BLOCK = 8_000_000

# Round sums so that floating-point summation order cannot affect ties.
_ROUND_DIGITS = 12


def as_vectors(weights: DataFrame) -> DataFrame:
    """Aggregate (`clue`, `skill`, positive `weight`) rows into one row per feature, with `skills` and `weights`."""
    entries = F.collect_list(
        F.struct("skill", F.col("weight").cast("double").alias("weight"))
    ).alias("entries")
    columns = (
        "entries.skill AS skills",
        "entries.weight AS weights",
        "size(entries) AS n_weights",
    )
    return materialize(
        weights.groupBy("clue").agg(entries).selectExpr("clue", *columns)
    )


def with_load(entities: DataFrame, key: str, vectors: DataFrame | None) -> DataFrame:
    """Add `load`, each entity's fraction of block capacity. Vector sizes are ignored if all vectors fit in one block."""
    entity_loads = entities.withColumn(
        "load", (F.size("skills") + F.size("clues") + 1) / ITEMS_PER_BLOCK
    )
    if (
        vectors is None
        or (vectors.agg(F.sum("n_weights")).first()[0] or 0) <= WEIGHTS_PER_BLOCK
    ):
        return entity_loads
    vector_sizes = lookup_join(
        entities.selectExpr(key, "explode(clues) AS clue"),
        vectors.select("clue", "n_weights"),
        ["clue"],
    )
    with_sizes = entity_loads.join(
        vector_sizes.groupBy(key).agg(F.sum("n_weights").alias("n_weights")),
        key,
        "left",
    )
    return with_sizes.withColumn(
        "load", F.greatest("load", F.col("n_weights") / WEIGHTS_PER_BLOCK)
    ).drop("n_weights")


def replicate_vectors_to_cells(entities: DataFrame, vectors: DataFrame) -> DataFrame:
    """Replicate each feature vector once to every cell containing an entity with that feature."""
    cell_features = entities.selectExpr(*CELL_KEY, "explode(clues) AS clue").distinct()
    # Force a sort-merge join: vectors are much larger in memory than on disk, so they must not be broadcast.
    return cell_features.join(vectors.drop("n_weights").hint("merge"), "clue")


def rank_missing_skills(
    entities: DataFrame, key: str, vectors: DataFrame, top: int
) -> DataFrame:
    """Return each entity's `top` missing skills as (`key`, `skill`, `weight`) rows, ranked by weight and then name."""
    entities = materialize(
        with_load(entities.select(key, "skills", "clues", "share"), key, vectors)
    )
    n_blocks = max(
        math.ceil(entities.agg(F.sum("load")).first()[0] or 0),
        get_parallelism(entities.sparkSession),
    )
    cell_entities = entities.withColumns(
        dict.fromkeys(CELL_KEY, F.pmod(F.xxhash64(key), F.lit(n_blocks)))
    )
    schema = entities.selectExpr(
        key, "string(NULL) AS skill", "double(NULL) AS weight"
    ).schema
    cells = CellTables(
        cell_entities, replicate_vectors_to_cells(cell_entities, vectors), n_blocks
    )
    return cells.search(
        lambda block, cell_vectors: _rank_missing_in_cell(
            block, key, cell_vectors, top
        ),
        schema,
    )


class FeatureVectors:
    """One cell's feature vectors, projected onto the given `skills`. Weights for other skills are ignored."""

    def __init__(self, vectors: pa.Table, skills: pa.Array):
        self.skills = skills
        self._numbers = {skill: index for index, skill in enumerate(skills.to_pylist())}
        indices = (
            pc.index_in(pc.list_flatten(vectors["skills"]), skills)
            .fill_null(len(skills))
            .to_numpy()
        )
        weights = pc.list_flatten(vectors["weights"]).to_numpy()
        ends = np.cumsum(pc.list_value_length(vectors["skills"]).to_numpy())
        self._vectors = dict(
            zip(
                vectors["clue"].to_pylist(),
                zip(np.split(indices, ends), np.split(weights, ends)),
            )
        )

    def sums(self, entities: pa.Table) -> Iterator[tuple[dict, np.ndarray]]:
        """Yield each entity with its dense skill weight vector. Its own skills use its `weights`, or zero if absent."""
        unknown_index = len(self.skills)
        for entity in entities.to_pylist():
            if vectors := [
                self._vectors[feature]
                for feature in entity["clues"]
                if feature in self._vectors
            ]:
                sums = np.round(
                    np.bincount(*map(np.concatenate, zip(*vectors)), unknown_index + 1)
                    * entity["share"],
                    _ROUND_DIGITS,
                )
            else:
                sums = np.zeros(unknown_index + 1)
            sums[
                [self._numbers.get(skill, unknown_index) for skill in entity["skills"]]
            ] = entity.get("weights", 0)
            yield entity, sums[:unknown_index]


def _rank_missing_in_cell(
    entities: pa.Table, key: str, vectors: pa.Table, top: int
) -> pa.Table:
    skills = pc.list_flatten(vectors["skills"]).unique().sort()
    rows, skill_indices, weights = [], [], []
    for row, (_, sums) in enumerate(FeatureVectors(vectors, skills).sums(entities)):
        top_indices = np.flatnonzero(sums)
        if len(top_indices) > top:
            top_indices = top_indices[
                sums[top_indices] >= np.partition(sums[top_indices], -top)[-top]
            ]
        top_indices = top_indices[np.argsort(-sums[top_indices], kind="stable")[:top]]
        rows += [row] * len(top_indices)
        skill_indices += top_indices.tolist()
        weights += sums[top_indices].tolist()
    rows = pa.array(rows, pa.int64())
    skill_indices = pa.array(skill_indices, pa.int64())
    return pa.table(
        {
            key: entities[key].take(rows),
            "skill": skills.take(skill_indices),
            "weight": pa.array(weights, "double"),
        }
    )
