"""Link similar 64-bit fingerprints by multi-index hashing (Norouzi et al., "Fast Search in Hamming Space", 2012).

By the pigeonhole principle, two fingerprints within a small Hamming distance are within a much smaller one in at least
one segment. Each segment's table is therefore probed with the values in a small Hamming ball around the fingerprint's
own value, and every candidate is verified against the full distance.

Each table is partitioned into cells by the leading bits of its segment, and skewed cells are split into blocks of
bounded size. Spark enumerates the ball over the leading bits by pairing blocks of neighboring cells. A task enumerates
the rest of the ball for each block pair, and returns only a spanning forest of the matches.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.llm.arrays import concat_ranges, slice_by_size
from offerlake.operators.components import merge_roots
from offerlake.operators.skew import lookup_join
from offerlake.session import get_fan_out_partitions, register_pickle_by_value
from offerlake.workspace import materialize

BLOCK_ROWS = 8_192

# Approximate cost of one table lookup, relative to verifying one candidate.
_LOOKUP_COST = 4
_MATCH_BATCH_SIZE = 1 << 20
_MAX_SEGMENTS = 16


@dataclass(frozen=True)
class Segment:
    """`width` fingerprint bits starting at bit `shift`, searched within `radius`. The top `cell_bits` select a cell."""

    shift: int
    width: int
    radius: int
    cell_bits: int

    @property
    def inner_bits(self) -> int:
        """The number of bits searched within a cell."""
        return self.width - self.cell_bits

    def cell(self, fingerprint_col: str) -> Column:
        """Extract the cell ID from a fingerprint column."""
        return F.shiftrightunsigned(
            fingerprint_col, self.shift + self.inner_bits
        ).bitwiseAND(2**self.cell_bits - 1)

    def inner(self, fingerprints: np.ndarray) -> np.ndarray:
        """Extract the segment bits below the cell bits."""
        return (fingerprints >> self.shift) & (2**self.inner_bits - 1)


def hamming_links(
    fingerprints: DataFrame,
    max_distance: int,
    n_segments: int | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return edges that connect all `node`s whose distinct `fingerprint`s differ in at most `max_distance` bits.

    The connected components do not depend on `n_segments`. It defaults to the cheapest segment count that leaves a
    nonzero search radius, which requires at most `max_distance` segments.
    """
    register_pickle_by_value()
    n_rows = fingerprints.count()
    cell_bits = math.ceil(math.log2(max(1, 2 * n_rows / block_rows)))
    segments = choose_segments(n_rows, max_distance, cell_bits, n_segments)

    def link_block_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment_index, radius, left, right in zip(*batch.columns):
                segment = segments[segment_index.as_py()]
                yield _spanning_links(
                    left.values, right.values, segment, radius.as_py(), max_distance
                )

    pairs = _candidate_block_pairs(
        _blocks(fingerprints, segments, block_rows), segments
    )
    return pairs.mapInArrow(link_block_pairs, "node bigint, other bigint")


def choose_segments(
    n_rows: int, max_distance: int, cell_bits: int, n_segments: int | None = None
) -> list[Segment]:
    """Choose the segments that `hamming_links` uses to search `n_rows` fingerprints."""
    counts = (
        [n_segments]
        if n_segments
        else range(2, min(max(max_distance, 2), _MAX_SEGMENTS) + 1)
    )
    choices = (_build_segments(count, max_distance, cell_bits) for count in counts)
    return min(choices, key=lambda choice: _estimate_search_cost(choice, n_rows))


def _build_segments(count: int, max_distance: int, cell_bits: int) -> list[Segment]:
    """Build segments with sum(radius + 1) > `max_distance`, so that no pair within that distance is missed."""
    boundaries = [64 * i // count for i in range(count + 1)]
    radii = [(max_distance - i) // count for i in range(count)]
    spans = zip(boundaries, np.diff(boundaries).tolist(), radii)
    return [
        Segment(shift, width, radius, min(cell_bits, width))
        for shift, width, radius in spans
        if radius >= 0
    ]


def _estimate_search_cost(segments: list[Segment], n_rows: int) -> float:
    """Estimate the cost per fingerprint: its lookups plus the false positives they return."""
    return sum(
        math.comb(segment.width, distance) * (_LOOKUP_COST + n_rows / 2**segment.width)
        for segment in segments
        for distance in range(segment.radius + 1)
    )


def _hamming_ball_masks(n_bits: int, radius: int) -> list[int]:
    """Return all XOR masks that flip at most `radius` of the lowest `n_bits` bits."""
    flips = (
        flipped
        for distance in range(radius + 1)
        for flipped in combinations(range(n_bits), distance)
    )
    return [sum(1 << bit for bit in flipped) for flipped in flips]


def _blocks(
    fingerprints: DataFrame, segments: list[Segment], block_rows: int
) -> DataFrame:
    """Build the index tables: one row per `segment`, `cell` and `block`, with up to about `block_rows` `members`."""
    cells = F.posexplode(
        F.array(*(segment.cell("fingerprint") for segment in segments))
    ).alias("segment", "cell")
    with_cells = fingerprints.select("fingerprint", "node", cells)
    block_counts = with_cells.groupBy("segment", "cell").agg(
        F.ceil(F.count("*") / block_rows).alias("n_blocks")
    )
    joined = lookup_join(
        with_cells,
        materialize(block_counts.where("n_blocks > 1")),
        ["segment", "cell"],
        "left",
    )
    blocks = joined.groupBy(
        "segment",
        "cell",
        F.expr("pmod(xxhash64(fingerprint), coalesce(n_blocks, 1)) AS block"),
    )
    return materialize(
        blocks.agg(F.collect_list(F.struct("fingerprint", "node")).alias("members"))
    )


def _candidate_block_pairs(blocks: DataFrame, segments: list[Segment]) -> DataFrame:
    """Return each unordered block pair whose cells are within the segment's radius, with the remaining `radius`."""
    masks = F.array(
        *(
            F.lit(_hamming_ball_masks(segment.cell_bits, segment.radius)).cast(
                "array<bigint>"
            )
            for segment in segments
        )
    )
    radius = F.get(
        F.lit([segment.radius for segment in segments]), "segment"
    ) - F.bit_count("flipped")
    left_keys = ["segment", "cell", "block"]
    right_keys = ["segment", "other_cell", "other_block"]
    key_pairs = (
        blocks.select(*left_keys, F.explode(F.get(masks, "segment")).alias("flipped"))
        .select(
            *left_keys, F.expr("cell ^ flipped AS other_cell"), radius.alias("radius")
        )
        .join(blocks.select(*left_keys).toDF(*right_keys), ["segment", "other_cell"])
        .where("cell < other_cell OR cell = other_cell AND block <= other_block")
    )
    # Pair blocks by key before joining their members, so no task ever holds an entire skewed cell.
    with_members = key_pairs.join(blocks.hint("merge"), left_keys).repartition(
        get_fan_out_partitions(blocks.sparkSession), *right_keys
    )
    right_blocks = blocks.toDF(*right_keys, "other_members").hint("merge")
    return with_members.join(right_blocks, right_keys).select(
        "segment", "radius", "members", "other_members"
    )


def _spanning_links(
    left: pa.Array, right: pa.Array, segment: Segment, radius: int, limit: int
) -> pa.RecordBatch:
    members = pa.concat_arrays([left, right])
    fingerprints = members.field("fingerprint").to_numpy().view(np.uint64)
    nodes, node_indices = np.unique(
        members.field("node").to_numpy(), return_inverse=True
    )
    values = segment.inner(fingerprints)
    probe_order = np.argsort(values[: len(left)])
    table_order = len(left) + np.argsort(values[len(left) :])
    probe_values = values[probe_order]
    table_values = values[table_order]
    table_fingerprints = fingerprints[table_order]

    roots = np.arange(len(nodes))
    for mask in _hamming_ball_masks(segment.inner_bits, radius):
        starts, ends = (
            np.searchsorted(table_values, probe_values ^ mask, side)
            for side in ("left", "right")
        )
        counts = ends - starts
        for chunk in slice_by_size(counts, _MATCH_BATCH_SIZE):
            probes = np.repeat(probe_order[chunk], counts[chunk])
            candidates = concat_ranges(starts[chunk], counts[chunk])
            matches = np.flatnonzero(
                np.bitwise_count(fingerprints[probes] ^ table_fingerprints[candidates])
                <= limit
            )
            roots = merge_roots(
                roots,
                node_indices[
                    np.stack([probes[matches], table_order[candidates[matches]]])
                ],
            )
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch({"node": nodes[non_roots], "other": nodes[roots[non_roots]]})
