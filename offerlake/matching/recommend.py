"""Recommend the offers within each seeker's search radius that best match their skills."""

from collections.abc import Iterator
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.functions.geo import KM_PER_DEGREE, distance_km
from offerlake.functions.offers import office_town_codes
from offerlake.functions.text import normalize_skills
from offerlake.matching.overlaps import (
    MAX_SUBSET_SKILLS,
    find_top_wide_overlaps,
    newest_first,
)
from offerlake.operators.cells import (
    BitmapIndex,
    assign_cells,
    assign_shards,
    cogroup_by_key,
)
from offerlake.operators.skew import lookup_join, salted_join
from offerlake.operators.versions import top_per_key
from offerlake.session import get_fan_out_partitions
from offerlake.workspace import (
    materialize_in_bounded_tasks,
    materialize,
    materialize_all,
)

DEFAULT_RADIUS_KM = 30

# Height of a latitude band, in degrees. Towns are compared only with those in nearby bands.
_BAND_DEGREES = 0.25

# Side length of a grid cell, in degrees. Offers are sharded by grid cell.
_GRID_CELL_DEGREES = 1.0

# Approximate number of offices per shard, and of skills and towns per seeker block. Neither affects the results.
OFFICES_PER_SHARD = 200_000
ITEMS_PER_BLOCK = 1_000_000

_AREA_KEY = ["town_code", "radius_km"]
_NEWEST_FIRST = [("created_at", "descending"), ("offer_id", "ascending")]


def recommend_offers(
    seekers: DataFrame, offers: DataFrame, towns: DataFrame, top: int = 10
) -> DataFrame:
    """Return each seeker's `top` offers within their radius, ranked by Jaccard similarity of skills, then recency.

    The result is exact. Each seeker is matched against the offer shards near their town. For a given number of shared
    skills, offers with the fewest other skills score highest, so only `top` candidates per overlap size are needed.
    """
    radius = F.coalesce("radius_km", F.lit(DEFAULT_RADIUS_KM)).alias("radius_km")
    profiles = seekers.select(
        "seeker_id", "town_code", radius, normalize_skills(F.col("skills")).alias("own")
    )
    skills = normalize_skills(F.col("skills")).alias("skills")
    offer_features = offers.select(
        "offer_id", "created_at", office_town_codes().alias("towns"), skills
    )
    nearby_towns = find_towns_within_radius(
        profiles.select(_AREA_KEY).distinct(), towns
    )
    profiles, offer_features, nearby_towns = materialize_all(
        profiles, offer_features, nearby_towns
    )
    profiles = profiles.withColumn("n_own", F.size("own"))
    candidates = _match_by_grid_cell(profiles, offer_features, nearby_towns, towns, top)
    skill_counts = profiles.select(F.size("own").alias("width")).union(
        offer_features.select(F.size("skills"))
    )
    if not skill_counts.where(F.col("width") > MAX_SUBSET_SKILLS).isEmpty():
        candidates = candidates.union(
            _match_by_subset_expansion(profiles, offer_features, nearby_towns, top)
        )
    candidates = materialize(candidates)
    return materialize_in_bounded_tasks(
        candidates.count(), lambda df: _rank_candidates(df, top), candidates
    )


def _rank_candidates(candidates: DataFrame, top: int) -> DataFrame:
    candidates = candidates.repartition(
        get_fan_out_partitions(candidates.sparkSession), "seeker_id"
    )
    # Deduplicate the pairs: an offer can match once per grid cell in which it has an office.
    pairs = candidates.groupBy("seeker_id", "offer_id", "created_at")
    deduplicated = pairs.agg(
        F.max("score").alias("score"), F.min("distance_km").alias("distance_km")
    )
    ranked = top_per_key(
        deduplicated, ["seeker_id"], [F.desc("score"), *newest_first()], top
    )
    return ranked.select("seeker_id", "rank_no", "offer_id", "score", "distance_km")


def find_towns_within_radius(areas: DataFrame, towns: DataFrame) -> DataFrame:
    """For each `town_code` and `radius_km`, return every `town` within that radius, with its `distance_km`."""
    coords = towns.select("town_code", "latitude", "longitude").dropna()
    latitude = F.degrees(F.asin(F.sin(F.radians("latitude"))))
    # The distance along a meridian is a lower bound on the true distance; the margin covers rounding error.
    delta = F.least(F.col("radius_km") / KM_PER_DEGREE, F.lit(180.0)) + 1e-6
    bands = F.sequence(
        F.floor((latitude - delta) / _BAND_DEGREES),
        F.floor((latitude + delta) / _BAND_DEGREES),
    )
    origins = (
        areas.where("radius_km >= 0")
        .join(coords, "town_code")
        .withColumn("band", F.explode(bands))
    )
    targets = coords.select("*", F.floor(latitude / _BAND_DEGREES)).toDF(
        "town", "to_latitude", "to_longitude", "band"
    )
    distance = distance_km(
        *map(F.col, ("latitude", "longitude", "to_latitude", "to_longitude"))
    )
    pairs = origins.join(targets, "band").select(
        "town_code", "radius_km", "town", distance.alias("distance_km")
    )
    return pairs.where("distance_km <= radius_km")


def _match_by_grid_cell(
    profiles: DataFrame,
    offers: DataFrame,
    nearby_towns: DataFrame,
    towns: DataFrame,
    top: int,
) -> DataFrame:
    """Return each seeker's `top` matches per nearby shard, for pairs where neither side exceeds `MAX_SUBSET_SKILLS`."""
    grid_key = F.xxhash64(
        *(
            F.floor(F.col(name) / _GRID_CELL_DEGREES)
            for name in ("latitude", "longitude")
        )
    )
    grid = towns.select(F.col("town_code").alias("town"), grid_key.alias("square"))
    offices = offers.where(F.size("skills").between(1, MAX_SUBSET_SKILLS)).withColumn(
        "town", F.explode("towns")
    )
    offices = lookup_join(offices.drop("towns"), grid, ["town"])
    sharded_offices, shards = assign_shards(
        offices, "square", F.lit(1 / OFFICES_PER_SHARD), "offer_id"
    )

    nearby = F.collect_list(F.struct("town", "distance_km")).alias("near")
    areas = materialize(
        nearby_towns.join(grid, "town")
        .groupBy(*_AREA_KEY, "square")
        .agg(nearby)
        .join(shards, "square")
    )
    seeker_areas = lookup_join(
        profiles.where(F.col("n_own").between(1, MAX_SUBSET_SKILLS)), areas, _AREA_KEY
    )
    cols = (
        "seeker_id",
        "own",
        "square",
        "near.town AS towns",
        "near.distance_km AS distances",
    )
    load = f"(n_own + size(near)) / {ITEMS_PER_BLOCK} AS load"
    cells = assign_cells(
        seeker_areas.selectExpr(*cols, load, "explode(shards) AS shard"),
        sharded_offices,
        "seeker_id",
    )
    metric_cols = ("double(NULL) AS distance_km", "double(NULL) AS score")
    output_schema = offers.selectExpr(
        "bigint(NULL) AS seeker_id", "offer_id", "created_at", *metric_cols
    ).schema
    return cells.search(
        lambda seekers, shard: _search_shard(seekers, shard, top), output_schema
    )


def _search_shard(seekers: pa.Table, offices: pa.Table, top: int) -> pa.Table:
    offices = offices.append_column("n_skills", pc.list_value_length(offices["skills"]))
    offices = offices.sort_by(
        [("square", "ascending"), ("n_skills", "ascending"), *_NEWEST_FIRST]
    )
    seeker_ids = []
    row_indices = []
    distances = []
    scores = []
    for cell_seekers, cell_offices, offset in cogroup_by_key(
        seekers, offices, "square"
    ):
        index = _GridCellIndex(cell_offices)
        for seeker in cell_seekers.to_pylist():
            town_distances = dict(zip(seeker["towns"], seeker["distances"]))
            for row_idx, distance, score in index.best(
                seeker["own"], town_distances, top
            ):
                seeker_ids.append(seeker["seeker_id"])
                row_indices.append(offset + row_idx)
                distances.append(distance)
                scores.append(score)
    matches = offices.select(["offer_id", "created_at"]).take(
        pa.array(row_indices, "int64")
    )
    cols = [
        pa.array(seeker_ids, "int64"),
        *matches.columns,
        pa.array(distances, "double"),
        pa.array(scores, "double"),
    ]
    return pa.table(
        cols, names=["seeker_id", *matches.column_names, "distance_km", "score"]
    )


class _GridCellIndex:
    """Bitmap index of offers by town and skill. `offices` must be sorted by skill count, then newest offer first."""

    def __init__(self, offices: pa.Table):
        ids = offices["offer_id"].to_numpy()
        is_first = np.append(True, ids[1:] != ids[:-1])
        offers = offices.filter(is_first)
        self._starts = [*np.flatnonzero(is_first).tolist(), len(ids)]
        self._towns = offices["town"].to_numpy().tolist()
        self._n_skills = offers["n_skills"].to_numpy().tolist()
        self._ages = np.argsort(
            pc.sort_indices(offers, _NEWEST_FIRST).to_numpy()
        ).tolist()
        self._in_town = BitmapIndex(
            offices["town"], np.cumsum(is_first) - 1, len(offers)
        )
        offer_indices = np.arange(len(offers)).repeat(self._n_skills)
        self._asking = BitmapIndex(
            pc.list_flatten(offers["skills"]), offer_indices, len(offers)
        )

    def best(
        self, skills: list[str], distances: dict[str, float], top: int
    ) -> Iterator[tuple[int, float, float]]:
        """Yield (office row index, distance, score) for the `top` offers in the towns listed in `distances`."""
        # bitmaps[k] holds the offers within the radius that share at least k skills with the seeker.
        bitmaps = [reduce(or_, (self._in_town[town] for town in distances))]
        for skill in skills:
            *level_updates, new_level = (
                bitmap & self._asking[skill] for bitmap in bitmaps
            )
            bitmaps[1:] = map(or_, bitmaps[1:], level_updates)
            if new_level:
                bitmaps.append(new_level)
        ranked, seen = [], 0
        for overlap in range(len(bitmaps) - 1, 0, -1):
            if len(ranked) == top and overlap / len(skills) < -ranked[-1][0]:
                break
            for idx in self._asking.rows(bitmaps[overlap] ^ seen, top):
                ranked.append(
                    (
                        -overlap / (len(skills) + self._n_skills[idx] - overlap),
                        self._ages[idx],
                        idx,
                    )
                )
            ranked = sorted(ranked)[:top]
            seen = bitmaps[overlap]
        for neg_score, _, idx in ranked:
            start, end = self._starts[idx : idx + 2]
            yield start, min(
                distances[town] for town in self._towns[start:end] if town in distances
            ), -neg_score


def _match_by_subset_expansion(
    profiles: DataFrame, offers: DataFrame, nearby_towns: DataFrame, top: int
) -> DataFrame:
    """Return each seeker's `top` matches among pairs where either side has too many skills to enumerate subsets."""
    seeker_towns = salted_join(profiles, nearby_towns, _AREA_KEY, ["seeker_id"])
    weighted = seeker_towns.selectExpr(
        "*",
        "n_own AS scale",
        "map_from_arrays(own, array_repeat(1D, n_own)) AS weights",
    )
    ranked = find_top_wide_overlaps(
        weighted,
        offers,
        lambda overlap, n_offer, n_own: overlap / (n_own + n_offer - overlap),
        top,
    )
    offices = ranked.join(
        offers.selectExpr("offer_id", "explode(towns) AS town"), "offer_id"
    )
    pairs = offices.join(seeker_towns, ["seeker_id", "town"]).groupBy(
        "seeker_id", "offer_id", "created_at"
    )
    return pairs.agg(F.min("distance_km"), F.max("score"))
