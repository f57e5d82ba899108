"""Test the generic operators against brute-force results and check their physical plans."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from offerlake.functions.text import contains_keyword, words
from offerlake.operators import queries
from offerlake.operators.components import connected_components
from offerlake.operators.documents import with_document
from offerlake.operators.ordered import OrderedGroups, max_aggregate, lowest, total
from offerlake.operators.pairs import count_pairs, collect_basket_chunks, chunk_baskets
from offerlake.operators.skew import lookup_join, semi_join
from offerlake.sources.tables import load_current_offers, create_small_table
from tests.support import scratch_tables


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def max_partition_share(df) -> float:
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_contains_keyword_matches_literal_whole_words_ignoring_case(spark):
    matches = [("DATA/IA", "data"), ("big_data", "data"), ("été", "ÉTÉ")]
    matches += [("(C++)", "c++"), ("a\\E.b", "a\\E.b"), ("🚀x", "x")]
    non_matches = [
        ("database", "data"),
        ("data2", "data"),
        ("édata", "data"),
        ("𝒳data", "data"),
    ]
    non_matches += [("ete", "été"), ("axb", "a.b")]
    non_matches += [(None, "data"), (" ", ""), ("data²", "data")]
    cases_df = create_small_table(
        spark, matches + non_matches, "text string, keyword string"
    )
    assert [
        row[0]
        for row in cases_df.select(
            contains_keyword(F.col("text"), F.col("keyword"))
        ).collect()
    ] == ([True] * len(matches) + [False] * len(non_matches))


def test_words_splits_text_into_alphanumeric_tokens(spark):
    [tokens] = spark.range(1).select(words(F.lit("L'Été_2024 İzmir 数据 éx"))).first()
    assert tokens == ["l", "été", "2024", "izmir", "数据", "e", "x"]


def test_running_aggregates_are_exact_and_split_hot_key_across_partitions(
    spark, as_if_large
):
    rng = random.Random(1)
    keys = [rng.choice([0, 0, 0, rng.randrange(500)]) for _ in range(800)]
    rows = [
        (key, position, rng.choice([None, rng.randrange(99)]))
        for position, key in enumerate(keys)
    ]
    value_col = F.col("value")
    groups = OrderedGroups.of(
        create_small_table(spark, rows, "key int, at int, value int"), ["key"], ["at"]
    )
    result_df = groups.fold(
        earlier={"sum": total(value_col), "max": max_aggregate(value_col)},
        later={"min": lowest(value_col)},
    ).rows

    expected = []
    for key, position, current_value in rows:
        preceding = [
            value
            for other_key, other_pos, value in rows
            if other_key == key and other_pos < position and value is not None
        ]
        following = [
            value
            for other_key, other_pos, value in rows
            if other_key == key and other_pos > position and value is not None
        ]
        expected.append(
            (
                key,
                position,
                current_value,
                sum(preceding),
                max(preceding, default=None),
                min(following, default=None),
            )
        )
    assert sorted(result_df.collect()) == sorted(expected)
    assert (
        max_partition_share(
            result_df.withColumn("task", F.spark_partition_id()).where("key = 0")
        )
        < 0.8
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_regular_join(spark, as_if_large, how):
    key_expr = "CASE id % 4 WHEN 0 THEN 2 WHEN 1 THEN NULL WHEN 2 THEN 3 ELSE id DIV 4 END AS key"
    df = spark.range(300).selectExpr("id", key_expr)
    lookup_df = spark.range(0, 100, 2).selectExpr("id AS key", "-id AS value")
    expected = df.join(lookup_df, "key", how).collect()
    assert Counter(lookup_join(df, lookup_df, ["key"], how).collect()) == Counter(
        expected
    )


def test_lookup_join_avoids_skew_without_writing_scratch_tables(spark, as_if_large):
    skewed_df = spark.range(4000).selectExpr("if(id % 4 = 0, id, 1) AS key")
    tables_before = scratch_tables(spark)
    assert (
        max_partition_share(
            lookup_join(skewed_df, spark.range(4000).toDF("key"), ["key"])
        )
        < 0.4
    )
    assert scratch_tables(spark) == tables_before


@pytest.mark.parametrize("bloom_words", [2, 1024])
def test_semi_join_is_exact_regardless_of_bloom_filter_saturation(
    spark, as_if_large, monkeypatch, bloom_words
):
    monkeypatch.setattr("offerlake.operators.skew.BLOOM_WORDS", bloom_words)
    df = spark.range(3000).selectExpr("id", "nullif(id DIV 2, 7) AS key")
    keys_df = spark.range(0, 1500, 7).selectExpr("int(nullif(id, 14)) AS key")
    assert sorted(semi_join(df, keys_df, ["key"]).select("id").collect()) == [
        (row_id,)
        for row_id in range(3000)
        if row_id // 2 % 7 == 0 and row_id // 2 not in (7, 14)
    ]


@pytest.mark.parametrize("tasks", [1, 9])
def test_connected_components_handles_long_chains_with_unordered_ids(spark, tasks):
    nodes = random.Random(2).sample(range(-100, 400), 150)
    chains = [nodes[:100], nodes[100:]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])] + [(900, 900)]
    components = connected_components(
        create_small_table(spark, edges, "a bigint, b bigint").repartition(tasks)
    ).collect()
    assert sorted(components) == sorted(
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    )


@pytest.mark.parametrize("gathered", [False, True])
def test_count_pairs_handles_basket_spanning_multiple_chunks(spark, gathered):
    rows = [(list(range(150)), 2), ([3, 140], 1), ([3], 5), ([], 1)]
    baskets_df = create_small_table(spark, rows, "items array<int>, weight int")
    items_df = baskets_df.selectExpr(
        "size(items) AS kind",
        "explode(sequence(1, weight)) AS copy",
        "explode(items) item",
    )
    chunks_df = (
        collect_basket_chunks(items_df, ["kind", "copy"], "item")
        if gathered
        else chunk_baskets(baskets_df)
    )
    assert max(len(chunk["items"]) for chunk in chunks_df.collect()) < 70
    pairs = count_pairs(chunks_df).collect()
    assert sorted(row[:2] for row in pairs) == list(combinations(range(150), 2))
    assert (3, 140, 3, 8, 3) in pairs


def test_current_offers_partially_deduplicates_before_shuffle_and_prunes_columns(
    spark, small_dir
):
    plan = get_executed_plan(load_current_offers(spark, small_dir).select("title"))
    assert "Partial" in plan.partition("Exchange")[2]
    assert "description" not in plan


@pytest.mark.parametrize(
    "query", [queries.filter_created_day, queries.filter_published_epoch]
)
def test_time_filters_are_pushed_down(spark, small_dir, query):
    assert (
        "GreaterThanOrEqual"
        in get_executed_plan(query(spark, small_dir)).partition("PushedFilters")[2]
    )


@pytest.mark.parametrize(
    "query", [queries.classify_pages, queries.unnest_pages, queries.null_empty_objects]
)
def test_json_is_parsed_once_without_python_udfs(spark, small_dir, query):
    plan = get_executed_plan(query(spark, small_dir))
    assert plan.count("parseJson") == get_executed_plan(
        with_document(spark.read.text(small_dir), "value")
    ).count("parseJson")
    assert "Python" not in plan
