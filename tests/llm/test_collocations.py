"""Test phrase mining against brute-force n-gram counts, and collocation scores against SQL and hand-computed cases."""

import random
import re
from collections import Counter

import pytest

from offerlake.llm.collocations import score_collocations, top_collocations
from offerlake.llm.phrases import (
    PHRASES_SCHEMA,
    FrequentPhrases,
    ShardingConfig,
    mine_phrases,
)
from offerlake.llm.queries import phrase_collocations
from offerlake.sources.tables import create_small_table
from tests.llm.support import EDGE_CASE_TEXTS, random_text, run_statement
from tests.support import assert_same_rows, collect_rows


def reference_ngram_counts(rows: list[tuple], max_words: int) -> Counter:
    counts = Counter()
    for text, lang in rows:
        for clause in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", clause)
            ngrams = (
                words[i : i + n]
                for n in range(1, max_words + 1)
                for i in range(len(words) - n + 1)
            )
            counts.update(
                ("und" if lang is None else lang, " ".join(ngram)) for ngram in ngrams
            )
    return counts


def collect_scores(
    spark, counts: dict[str, int], n_words: int, **options
) -> dict[str, tuple]:
    counts_df = create_small_table(
        spark, [("en", *entry) for entry in counts.items()], PHRASES_SCHEMA
    )
    frequent = FrequentPhrases(
        counts_df,
        create_small_table(spark, [("en", n_words)], "lang string, n_words bigint"),
    )
    return {
        row.phrase: (row.l, row.r, row.score)
        for row in score_collocations(frequent, **options).collect()
    }


def test_collocations_match_sql(spark, any_corpus):
    assert_same_rows(
        collect_rows(phrase_collocations(spark, any_corpus)),
        run_statement(any_corpus, "phrase_collocations"),
    )


@pytest.mark.parametrize(
    ("min_count", "max_words", "sharding"),
    [
        (9, 5, ShardingConfig()),
        (20, 5, ShardingConfig(shard_bytes=30_000, min_shards=3, max_listed=4)),
        (1, 2, ShardingConfig()),
    ],
    ids=["standard", "split and crowded shards", "everything"],
)
def test_frequent_phrase_counts_match_brute_force(
    spark, min_count, max_words, sharding
):
    rng = random.Random(3)
    separators = [" "] * 20 + [*".,;:!?\n\x0b\x0c\r\t", " \t ", ". "]
    texts = [
        "".join(
            word + rng.choice(separators)
            for word in random_text(rng, 150, "Ka ka lÉ").split()
        )
        for _ in range(150)
    ]
    # Add a skewed bigram that makes up a third of the corpus, and a phrase that is rare in every shard.
    texts += [
        *EDGE_CASE_TEXTS * 9,
        *["of of " * 500] * 12,
        *["spread thinly over all shards"] * 20,
    ]
    langs = ["en", "en", None, "und", "", "a b"]
    rows = [
        (text, rng.choice(langs) if len(text or "") > 30 else "en") for text in texts
    ]
    docs_df = create_small_table(spark, rows, "text string, lang string").selectExpr(
        "*", "1 AS bucket", "2 AS count"
    )
    frequent = mine_phrases(docs_df.repartition(7), min_count, max_words, sharding)

    counts = reference_ngram_counts(rows, max_words)
    totals = Counter()
    for (lang, phrase), count in counts.items():
        totals[lang] += count * (" " not in phrase)
    expected = [
        (*phrase, count) for phrase, count in counts.items() if count >= min_count
    ]
    assert sorted(map(tuple, frequent.counts.collect())) == sorted(expected)
    assert dict(frequent.totals.collect()) == totals


def test_uses_first_lowest_scoring_split(spark, as_if_large):
    counts = {"a": 1_000, "b": 500, "c": 501, "a b": 400, "b c": 200, "a b c": 100}
    # The trigram's splits tie only after flooring; before that, the second scores lower (5.49 vs. 5.5).
    expected = {"a b": (1_000, 500, 8), "b c": (500, 501, 8), "a b c": (1_000, 200, 5)}
    assert collect_scores(spark, counts, 11) == expected


def test_scores_are_exact_when_products_exceed_int64(spark):
    left_count = 10**13 + 7
    right_count = 3 * 10**13 + 1
    phrase_count = 10**13 - 1
    n_words = 10**15 + 3
    scores = collect_scores(
        spark, {"x": left_count, "y": right_count, "x y": phrase_count}, n_words
    )
    assert scores == {
        "x y": (
            left_count,
            right_count,
            1_000 * phrase_count * n_words // (left_count * right_count),
        )
    }


def test_excludes_phrases_subsumed_by_longer_phrases(spark):
    counts = dict.fromkeys(
        [*"abcd", "b c", "c d", "a b c", "b c d", "a b c d"], 100
    ) | {"a": 120, "b": 120, "a b": 120}
    assert set(collect_scores(spark, counts, 1_000)) == {"a b", "a b c d"}
    assert set(collect_scores(spark, counts, 1_000, absorbed_percent=80)) == {"a b c d"}


def test_ties_are_ranked_by_count_and_then_by_utf8_bytes(spark):
    phrases = [
        ("low", 9, 1),
        ("🚀", 5, 2),
        ("\N{FULLWIDTH LATIN SMALL LETTER Z}", 5, 2),
        ("z", 6, 2),
    ]
    scored_df = create_small_table(
        spark, phrases, "phrase string, a bigint, score bigint"
    ).selectExpr("*", "'en' AS lang")
    ranked = {
        row["rank"]: row.phrase for row in top_collocations(scored_df, 3).collect()
    }
    assert ranked == {1: "z", 2: "\N{FULLWIDTH LATIN SMALL LETTER Z}", 3: "🚀"}
