"""Near-duplicate detection with SimHash fingerprints (Charikar, "Similarity Estimation Techniques", 2002).

Texts are scanned once. All later stages operate on distinct fingerprints, so any number of exact duplicates collapses
to a single row and no text is shuffled.
"""

from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.llm.arrays import (
    flatten_bytes,
    build_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    split_words,
)
from offerlake.llm.columns import join_lookup, unique_column_name
from offerlake.llm.hamming import hamming_links
from offerlake.llm.tasks import apply_text_udf
from offerlake.operators.components import connected_components
from offerlake.operators.skew import lookup_join
from offerlake.operators.versions import top_per_key
from offerlake.workspace import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42


def near_duplicate_groups(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return each row's `doc_id`, signed 64-bit `fingerprint` and `component_id` (the minimum id in its group).

    Groups are the connected components of fingerprints within Hamming distance `max_distance`. A null text or a text
    with no words has fingerprint 0, which is matched like any other. Duplicate rows are preserved. Rows that share an
    id count as one document, so their groups are merged. A row with a null id gets a null group and adds no edges.
    Long texts are not truncated, and empty input returns no rows. Other columns are ignored.
    """
    fingerprint = apply_text_udf(
        lambda texts: pa.array(compute_fingerprints(texts, shingle_size)),
        "bigint",
        "text",
    )
    fingerprints = materialize(
        docs.select(F.col("doc_id").cast("bigint"), fingerprint.alias("fingerprint"))
    )
    with_ids = fingerprints.where(F.col("doc_id").isNotNull())
    nodes = materialize(
        with_ids.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )

    edges = materialize(
        hamming_links(nodes, max_distance).union(_build_id_edges(with_ids, nodes))
    )
    components = connected_components(edges)
    groups = nodes.join(components, "node", "left").selectExpr(
        "fingerprint", "coalesce(component, node) AS lowest"
    )
    grouped = lookup_join(fingerprints, materialize(groups), ["fingerprint"], "left")
    return grouped.selectExpr(
        "doc_id", "fingerprint", "if(doc_id IS NULL, NULL, lowest) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep the row with the lowest `doc_id` in each group, unchanged. Rows with a null id are always kept.

    Ties on `doc_id` are broken by `text` in ascending order.
    """
    groups = near_duplicate_groups(docs, shingle_size, max_distance).where(
        F.col("doc_id").isNotNull()
    )
    id_stats = groups.groupBy("doc_id").agg(
        F.expr("min(component_id) = doc_id AS stays"), F.count("*").alias("n_rows")
    )
    duplicate_ids = materialize(
        id_stats.where("NOT stays OR n_rows > 1").select("doc_id", "stays")
    )

    joined, lookup_col = join_lookup(
        docs, F.col("doc_id").cast("bigint"), duplicate_ids, F.col("doc_id")
    )
    deduplicated = joined.where(F.col(lookup_col).isNull())
    if not duplicate_ids.where("stays").isEmpty():
        deduplicated = deduplicated.union(
            _deduplicate_by_id(joined.where(F.col(lookup_col)["stays"]))
        )
    return deduplicated.drop(lookup_col)


def compute_fingerprints(texts: pa.Array, shingle_size: int) -> np.ndarray:
    """Compute the SimHash of each text by a strict bitwise majority vote over the XXH64 hashes of its shingles.

    Shingles are space-joined word n-grams with ASCII letters lowercased, and every occurrence is counted. A text with
    fewer than `shingle_size` words forms a single shingle.
    """
    words, word_offsets = split_words(pc.ascii_lower(texts))
    joined_bytes = flatten_bytes(
        pc.binary_join(build_list_array(words, np.array([0, len(words)])), " ")
    )[0].tobytes()
    word_starts = lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)

    n_words = np.diff(word_offsets)
    n_shingles = np.maximum(n_words - shingle_size + 1, n_words > 0)
    shingle_offsets = lengths_to_offsets(n_shingles)
    shingle_starts = concat_ranges(word_offsets[:-1], n_shingles)
    shingle_ends = (
        shingle_starts
        + np.minimum(n_words, shingle_size)[parent_indices(shingle_offsets)]
    )
    spans = map(
        slice,
        memoryview(word_starts[shingle_starts]),
        memoryview(word_starts[shingle_ends] - 1),
    )
    digests = map(
        xxhash.xxh64_intdigest, map(joined_bytes.__getitem__, spans), repeat(HASH_SEED)
    )
    hashes = (
        np.fromiter(digests, "<u8", shingle_offsets[-1]).view(np.uint8).reshape(-1, 8)
    )

    bit_counts = np.zeros((len(texts), 64), np.uint32)
    for row, (start, stop) in enumerate(pairwise(shingle_offsets.tolist())):
        np.unpackbits(hashes[start:stop]).reshape(-1, 64).sum(
            axis=0, dtype=np.uint32, out=bit_counts[row]
        )
    return np.packbits(bit_counts > n_shingles[:, None] // 2).view("<i8")


def _build_id_edges(fingerprints: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build edges from each `doc_id` with multiple fingerprints to the nodes of those fingerprints."""
    id_stats = fingerprints.groupBy("doc_id").agg(
        F.expr("min(fingerprint) < max(fingerprint) AS varies")
    )
    multi_fingerprint_docs = fingerprints.join(
        id_stats.where("varies"), "doc_id", "left_semi"
    )
    return multi_fingerprint_docs.join(nodes, "fingerprint").select("doc_id", "node")


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    rank_col = unique_column_name(df, "place")
    return top_per_key(df, ["doc_id"], ["text"], 1, rank_col).drop(rank_col)
