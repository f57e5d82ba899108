"""Tests for SimHash grouping against brute-force pairwise fingerprint comparison."""

import random
from collections import Counter

import pytest
import xxhash

from offerlake.llm.hamming import choose_segments, hamming_links
from offerlake.llm.queries import simhash_groups
from offerlake.llm.simhash import drop_near_duplicates, near_duplicate_groups
from offerlake.sources.tables import create_small_table
from tests.llm.support import random_text, split_words
from tests.support import read_rows


def fingerprint(text: str | None) -> int:
    words = split_words(text)
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return {node: min(component) for node, component in components.items()}


def pairs_within_distance(hashes: dict, max_distance: int):
    return (
        (a, b)
        for a in hashes
        for b in hashes
        if a < b and (hashes[a] ^ hashes[b]).bit_count() <= max_distance
    )


def test_job_assigns_fingerprint_and_group_to_every_document(spark, any_corpus):
    hashes = {
        row["doc_id"]: fingerprint(row["text"])
        for row in read_rows(any_corpus, "documents")
    }
    components = reference_components(hashes, pairs_within_distance(hashes, 4))
    expected = [
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in hashes.items()
    ]
    assert sorted(simhash_groups(spark, any_corpus).collect()) == sorted(expected)


@pytest.mark.parametrize(
    "distance, n_segments, block_rows",
    [(4, 2, 300), (4, 3, 60), (4, None, 60), (7, 4, 10_000)],
)
def test_components_match_brute_force_across_segment_counts_with_skew(
    spark, distance, n_segments, block_rows
):
    rng = random.Random(3)
    values = {0, 2**63, 2**64 - 1}
    # Generate random walks with steps near the maximum Hamming distance, plus a dense cluster around zero.
    for current, n_steps in [
        *((rng.getrandbits(64), 10) for _ in range(35)),
        *[(0, 1)] * 200,
    ]:
        for _ in range(n_steps):
            current ^= sum(
                1 << bit
                for bit in rng.sample(
                    range(64), rng.randint(distance - 1, distance + 1)
                )
            )
            values.add(current)
    hashes = dict(enumerate(sorted(values)))
    signed_rows = [
        ((value + 2**63) % 2**64 - 2**63, node) for node, value in hashes.items()
    ]
    fingerprints_df = create_small_table(
        spark, signed_rows, "fingerprint bigint, node bigint"
    )
    edges_df = hamming_links(fingerprints_df, distance, n_segments, block_rows)
    assert reference_components(hashes, edges_df.collect()) == reference_components(
        hashes, pairs_within_distance(hashes, distance)
    )


@pytest.mark.parametrize("n_rows", [0, 1_000, 10**6, 10**11])
def test_segments_search_hamming_ball_for_any_row_count(n_rows):
    radii = [
        segment.radius
        for segment in choose_segments(n_rows, max_distance=4, cell_bits=4)
    ]
    assert max(radii) >= 1 and sum(radii) + len(radii) > 4


def test_dense_near_duplicate_cluster_has_bounded_edge_count(spark):
    rows = [
        (1 << high_bit | 1 << low_bit, 64 * high_bit + low_bit)
        for high_bit in range(63)
        for low_bit in range(high_bit)
    ]
    edges = hamming_links(
        create_small_table(spark, rows, "fingerprint bigint, node bigint"), 4
    ).collect()
    assert len(edges) <= 5 * len(rows)
    assert (
        len(set(reference_components([node for _, node in rows], edges).values())) == 1
    )


def test_deduplication_handles_duplicate_ids_null_ids_and_conflicting_columns(
    spark, as_if_large
):
    rng = random.Random(4)
    long_text = random_text(rng, 3_000)
    short_text = random_text(rng, 30)
    other_text = random_text(rng, 30)
    rows = [
        (doc_id, long_text.upper() if doc_id % 2 else f"{long_text} end")
        for doc_id in range(10, 40)
    ]
    rows += [
        (1, short_text),
        (1, short_text),
        (2, other_text),
        (3, other_text),
        (3, "something else"),
        (4, "something else"),
    ]
    rows += [(None, short_text), (5, None), (6, " ")]
    docs_df = create_small_table(spark, rows, "doc_id int, text string").selectExpr(
        "*", "'x' AS fingerprint", "'y' AS found_0"
    )
    component_sizes = Counter(
        row.component_id for row in near_duplicate_groups(docs_df).collect()
    )
    assert component_sizes == {10: 30, 1: 2, 2: 4, None: 1, 5: 2}
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == dict.fromkeys(
        [10, 1, 2, None, 5], 1
    )
