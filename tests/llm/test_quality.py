"""Tests for quality rules: counts against SQL, sketches against exact quantiles, and per-group thresholds."""

import math
import random
from statistics import mean

import pytest

from offerlake.llm.quality import (
    QualityPolicy,
    assess_quality,
    drop_low_quality,
    fit_thresholds,
    sketch_quality,
)
from offerlake.llm.quality_signals import text_counts
from offerlake.llm.quantile_sketch import (
    RELATIVE_ERROR,
    build_sketches,
    merge_sketches,
    sketch_quantiles,
)
from offerlake.llm.queries import quality_verdicts
from offerlake.sources.tables import create_small_table
from tests.llm.support import EDGE_CASE_TEXTS, random_text, run_statement
from tests.support import assert_same_rows, read_rows, collect_rows

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"


def code(dice: random.Random) -> str:
    """Generate code-like text in which about half of the words end with a symbol."""
    return " ".join(
        word + dice.choice(["", "#", "", "<"])
        for word in random_text(dice, 150).split()
    )


def long_words(dice: random.Random) -> str:
    return random_text(dice, 150, "schaft keiten ungen lichen verein sprach")


def documents(spark, *groups: tuple):
    """Build a documents DataFrame from (row count, text generator, language, source) tuples."""
    rng = random.Random(1)
    rows = [
        (make_text(rng), lang, source)
        for n_rows, make_text, lang, source in groups
        for _ in range(n_rows)
    ]
    return create_small_table(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], DOCUMENTS_SCHEMA
    )


def plain(dice: random.Random) -> str:
    return random_text(dice, 150)


def test_counts_match_sql(spark, any_corpus):
    verdicts_df = quality_verdicts(spark, any_corpus)
    rows = collect_rows(verdicts_df)
    assert not any(
        row["kept"] and row["base_failed"] or row["kept"] is None for row in rows
    )
    counts = [{name: row[name] for name in verdicts_df.columns[:-2]} for row in rows]
    assert_same_rows(counts, run_statement(any_corpus, "quality_counts"))


def test_text_counts_match_hand_computed_values(spark):
    text = "a b c d e\n \n \na b c d e\nÉté #1 <B>\r\nÉté #1 <B>"
    (counts,) = (
        create_small_table(spark, [(text,)], "text string")
        .select(text_counts())
        .first()
    )
    expected = {
        "n_words": 16,
        "word_chars": 26,
        "n_symbols": 6,
        "n_dup_lines": 1,
        "n_repeat_words": 10,
    }
    assert counts.asDict() == expected | {"n_lines": 4, "n_capitals": 2, "n_marks": 2}


def test_sketches_are_accurate_and_merge_without_loss(spark):
    rng = random.Random(0)
    values = [0.0] * 300 + [rng.lognormvariate(0, 9) for _ in range(1_700)]
    rows = [
        (None, rng.randrange(7), value)
        for value in (*values, None, math.nan, math.inf, -1.0)
    ]
    df = create_small_table(spark, rows, "key string, part int, value double")
    sketches_df = build_sketches(df, ["key", "part"], "value")
    assert_same_rows(
        collect_rows(merge_sketches(sketches_df, ["key"])),
        collect_rows(build_sketches(df, ["key"], "value")),
    )

    quantiles = {f"q{decile}": decile / 10 for decile in range(11)}
    estimates = sketch_quantiles(sketches_df, ["key"], quantiles).first()
    exact = [
        sorted(values)[math.floor(quantile * (len(values) - 1))]
        for quantile in quantiles.values()
    ]
    assert estimates.n_values == len(values)
    assert [estimates[name] for name in quantiles] == pytest.approx(
        exact, rel=RELATIVE_ERROR, abs=0
    )


def test_thresholds_are_fitted_per_language_and_source(spark, as_if_large):
    docs_df = documents(
        spark,
        (1, code, "en", "news"),
        (1, long_words, "en", "news"),
        (1, plain, None, None),
        (1, plain, None, "tiny"),
        (60, plain, "en", "news"),
        (60, code, "en", "code"),
        (60, long_words, None, None),
        (2, long_words, None, "tiny"),
    )
    rejected = {
        row.doc_id: row.broken_rules
        for row in assess_quality(docs_df).where("NOT kept").collect()
    }
    assert rejected == {
        0: ["symbols"],
        1: ["word_length"],
        2: ["word_length"],
        3: ["word_length"],
    }


def test_thresholds_from_batch_sketches_match_full_corpus(spark):
    docs_df = documents(
        spark,
        (60, plain, "en", "news"),
        (5, plain, "en", "blog"),
        (5, plain, "fr", "news"),
    )
    sketches_df = sketch_quality(docs_df.where("doc_id < 20")).union(
        sketch_quality(docs_df.where("doc_id >= 20"))
    )
    merged = {
        (row.lang, row.source): row for row in fit_thresholds(sketches_df).collect()
    }
    assert merged == {
        (row.lang, row.source): row
        for row in fit_thresholds(sketch_quality(docs_df)).collect()
    }
    fitted_on = {group: row.fitted_on for group, row in merged.items()}
    assert fitted_on == {
        ("en", "news"): "source",
        ("en", "blog"): "language",
        ("fr", "news"): "corpus",
    }


def test_filtering_preserves_duplicate_rows_and_conflicting_columns(spark):
    rng = random.Random(2)
    thresholds_df = fit_thresholds(
        sketch_quality(documents(spark, (60, plain, "en", "news")))
    )
    clean = (0, random_text(rng, 40_000), "en", "news")
    unknown_source = (1, code(rng), "en", "never seen")
    low_quality = [(2, text, "en", "news") for text in (code(rng), *EDGE_CASE_TEXTS)]
    docs_df = create_small_table(
        spark, [clean, clean, unknown_source, *low_quality], DOCUMENTS_SCHEMA
    )
    docs_df = docs_df.selectExpr(
        "*", "1 AS counts_0", "2 AS counts", "3 AS found_0", "4 AS kept", "5 AS n_words"
    )
    valid_df = drop_low_quality(docs_df, thresholds_df)
    assert valid_df.columns == docs_df.columns
    assert sorted(map(tuple, valid_df.collect())) == [
        (*row, 1, 2, 3, 4, 5) for row in (clean, clean, unknown_source)
    ]
    assert assess_quality(docs_df).where("kept AND doc_id = 0").count() == 2


def test_corpus_below_min_documents_uses_only_base_check(spark):
    docs_df = documents(spark, (5, plain, "en", "news"), (1, code, "en", "news"))
    assert assess_quality(docs_df).where("kept").count() == 6
    assert (
        assess_quality(docs_df, QualityPolicy(min_documents=5)).where("kept").count()
        == 5
    )


def test_verdicts_agree_with_held_out_labels(spark, medium_dir):
    verdicts = {
        row.doc_id: row for row in quality_verdicts(spark, medium_dir).collect()
    }
    eligible_labels = [
        row
        for row in read_rows(medium_dir, "labels")
        if not verdicts[row["doc_id"]].base_failed
    ]
    assert (
        mean(
            verdicts[row["doc_id"]].kept
            for row in eligible_labels
            if row["quality"] == 1
        )
        > 0.99
    )
    assert (
        mean(
            verdicts[row["doc_id"]].kept
            for row in eligible_labels
            if row["quality"] == 0
        )
        < 0.1
    )
