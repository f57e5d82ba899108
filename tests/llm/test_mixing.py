"""Test source mixing against a reference water-filling implementation."""

from collections import Counter
from itertools import cycle

import pytest

from offerlake.llm.mixing import named_weights, plan_mix, repeat_documents
from offerlake.llm.queries import source_mix
from offerlake.sources.tables import create_small_table
from tests.llm.support import split_words
from tests.support import read_rows

DOCUMENTS_SCHEMA = "doc_id bigint, source string, text string"


def water_fill(sizes: dict, weights: dict, budget: float, max_epochs: float) -> dict:
    targets, remaining = {}, budget * sum(sizes.values())
    while unallocated := {
        source: weight for source, weight in weights.items() if source not in targets
    }:
        shares = {
            source: remaining * weight / sum(unallocated.values())
            for source, weight in unallocated.items()
        }
        capped = {
            source: max_epochs * sizes[source]
            for source in unallocated
            if shares[source] > max_epochs * sizes[source]
        }
        targets |= capped or shares
        remaining -= sum(capped.values())
    return targets


def test_source_mix_meets_targets_within_half_a_document(spark, any_corpus):
    docs = {
        row["doc_id"]: (row["source"], len(split_words(row["text"])))
        for row in read_rows(any_corpus, "documents")
    }
    sources = sorted(
        {source for source, _ in docs.values()},
        key=lambda source: (source is None, source),
    )
    sizes = {
        source: sum(size for doc_source, size in docs.values() if doc_source == source)
        for source in sources
    }
    targets = water_fill(sizes, dict(zip(sources, cycle([5, 2, 1]))), 1.5, 2)

    rows = source_mix(spark, any_corpus).collect()
    assert (
        len(rows) == len(docs)
        and {row.doc_id: (row.source, row.size) for row in rows} == docs
    )
    assert all(
        row.copies in (0, 1, 2) and row.taken == row.copies * row.size for row in rows
    )
    for source in sources:
        source_rows = [row for row in rows if row.source == source]
        assert all(
            (row.source_size, row.target)
            == (sizes[source], pytest.approx(targets[source]))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - targets[source])
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )


def test_epoch_caps_cascade_and_sample_depends_only_on_seed(spark, as_if_large):
    sources = ["hot"] * 9_000 + ["middle"] * 800 + ["small"] * 100 + ["unwanted"] * 100
    docs_df = create_small_table(
        spark,
        [(doc_id, source, "a b") for doc_id, source in enumerate(sources)],
        DOCUMENTS_SCHEMA,
    )
    weights = named_weights({"hot": 10, "middle": 4, "small": 10})

    def collect_plan(df, seed):
        return sorted(
            plan_mix(df, weights, 0.9, 2, seed)
            .select("doc_id", "source", "target", "copies")
            .collect()
        )

    baseline = collect_plan(docs_df, 1)
    targets = {row.source: round(row.target) for row in baseline}
    assert targets == {"hot": 14_400, "middle": 3_200, "small": 400, "unwanted": 0}
    assert Counter(row.copies for row in baseline if row.source == "hot") == {
        1: 7_200,
        0: 1_800,
    }
    assert (
        collect_plan(docs_df.repartition(7), 1) == baseline != collect_plan(docs_df, 2)
    )


def test_handles_budget_above_caps_edge_case_rows_and_column_collisions(spark):
    rows = [(1, None, "a b"), (1, None, "a b"), (None, "x", "c"), (2, "silent", None)]
    colliding_columns = ("'old' AS Size", "1 AS key_0", "2 AS found_0", "3 AS copy_0")
    docs_df = create_small_table(spark, rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", *colliding_columns
    )
    plan_df = plan_mix(
        docs_df, named_weights({None: 3}, default=1), budget=10, max_epochs=3
    )
    assert Counter(
        plan_df.select(
            "doc_id", "size", "target", "copies", "key_0", "found_0"
        ).collect()
    ) == {
        (1, 2, 12.0, 3, 1, 2): 2,
        (None, 1, 3.0, 3, 1, 2): 1,
        (2, 0, 0.0, 0, 1, 2): 1,
    }
    assert Counter(repeat_documents(plan_df).select("doc_id", "copy_0").collect()) == {
        (1, 3): 6,
        (None, 3): 3,
    }


def test_plan_from_precomputed_sizes_matches_plan_from_text(spark):
    sizes = [(doc_id, "ab"[doc_id % 2], doc_id % 7) for doc_id in range(200)] + [
        (200, "a", None),
        (201, "b", -3),
    ]
    texts_df = create_small_table(
        spark, [(*keys, "w " * (size or 0)) for *keys, size in sizes], DOCUMENTS_SCHEMA
    )
    sizes_df = create_small_table(
        spark, sizes, "doc_id bigint, source string, size int"
    )
    mix_args = (named_weights({"a": 3, "b": 1}), 1.2, 2)
    text_plan_df = plan_mix(texts_df, *mix_args).drop("text")
    size_plan_df = plan_mix(sizes_df, *mix_args, sized_by="size").select(
        text_plan_df.columns
    )
    assert sorted(size_plan_df.collect()) == sorted(text_plan_df.collect())
