"""Test language model token counts, normalisation and training."""

import math
import random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from offerlake.llm import language_model
from offerlake.llm.language_model import (
    ModelConfig,
    score_documents,
    train_language_model,
)
from offerlake.llm.log_bilinear import LogBilinear, NoiseContrastiveTrainer, Normaliser
from offerlake.llm.queries import language_model_scores
from offerlake.llm.word_tree import EncodedWords, WordTree
from offerlake.sources.tables import create_small_table
from tests.llm.support import random_text, run_statement, split_words
from tests.support import assert_same_rows, collect_rows

DOCUMENTS_SCHEMA = "doc_id bigint, text string"


def test_counts_match_sql_and_every_document_is_scored(spark, any_corpus):
    rows = collect_rows(language_model_scores(spark, any_corpus))
    assert all(-math.inf < row.pop("score") < 0 for row in rows)
    assert_same_rows(rows, run_statement(any_corpus, "unigram_scores"))


def test_model_beats_unigram_baseline_on_held_out_documents(spark, medium_dir):
    held_out = language_model_scores(spark, medium_dir).where("held_out").collect()
    assert sum(row.score - row.base_score for row in held_out) > 0.1 * sum(
        row.n_tokens for row in held_out
    )


def test_learns_second_order_dependency_and_probabilities_sum_to_one():
    rng, tree = np.random.default_rng(0), WordTree()
    words = tree.place(pa.array(list("abcdefghijkl")))
    prev2, prev1 = rng.integers(0, 12, (2, 100_000))
    trainer = NoiseContrastiveTrainer(
        LogBilinear.untrained(tree, 15, seed=0), seed=(0,)
    )
    for _ in range(3):
        trainer.learn(words, np.stack([(prev2 + 1) % 12, prev1, prev2], axis=1))
    all_trigrams = np.indices((12, 12, 12)).reshape(3, -1).T
    normaliser = Normaliser(
        trainer.model, 1e12 * np.bincount(words.leaves, minlength=tree.n_leaves)
    )
    probs = (
        np.exp(normaliser.log_lifts(words, all_trigrams).sum(axis=1)).reshape(
            12, 12, 12
        )
        / 12
    )
    assert probs.sum(axis=0) == pytest.approx(np.ones((12, 12)), rel=1e-4)
    assert probs[4, :, 3].min() > 0.9


def test_scores_match_reference_softmax_with_joined_counts_and_edge_case_rows(
    spark, as_if_large
):
    rng = random.Random(5)
    tree = WordTree(fanouts=(3, 4, 5), max_blocks=7, extra_rows=11)
    train_texts = [random_text(rng, 50) for _ in range(40)] + [None]
    model = train_language_model(
        create_small_table(spark, list(enumerate(train_texts)), DOCUMENTS_SCHEMA),
        ModelConfig(tree, local_counts=12),
    )
    counts = dict(model.counts.collect())
    assert len(model.local) <= 12 < len(counts)

    vectors, biases, position_weights = model.network.parts()
    masses = np.zeros(tree.fanouts)
    np.add.at(
        masses.ravel(),
        tree.place(pa.array(counts.keys())).leaves,
        [count + 1 for count in counts.values()],
    )

    def compute_token_prob(token: str, context: list[str]) -> float:
        (leaf, *_), (_, *context_rows) = tree.place(pa.array([token, *context]))
        predicted = vectors[context_rows].sum(axis=1).ravel() @ position_weights
        path_prob, node, subtree_masses = 1.0, 0, masses
        for level, child in enumerate(np.unravel_index(leaf, tree.fanouts)):
            prior = subtree_masses.reshape(len(subtree_masses), -1).sum(axis=1) + (
                level == 0
            )
            rows = tree.first_child_rows(level, np.array([node])) + np.arange(
                len(prior)
            )
            weights = prior * np.exp(vectors[rows] @ predicted + biases[rows])
            if token not in counts:
                return weights[child] / weights.sum() / prior[child]
            path_prob *= (
                weights[child]
                / weights.sum()
                * subtree_masses[child].sum()
                / prior[child]
            )
            node = node * len(prior) + child
            subtree_masses = subtree_masses[child]
        return path_prob * (counts[token] + 1) / subtree_masses

    def compute_log_likelihood(text: str | None) -> float:
        tokens = ["", "", *split_words(text), ""]
        return sum(
            math.log10(compute_token_prob(token, [prev1, prev2]))
            for prev2, prev1, token in zip(tokens, tokens[1:], tokens[2:])
        )

    rows = [
        (1, train_texts[0]),
        (1, train_texts[0]),
        (1, "Unseen KA ka"),
        (None, None),
        (None, ""),
        (2, train_texts[1]),
    ]
    scored_df = score_documents(
        create_small_table(spark, rows, DOCUMENTS_SCHEMA).selectExpr(
            "*", "0 AS token", "0 AS count"
        ),
        model,
    )
    expected = sorted(compute_log_likelihood(text) for _, text in rows)
    assert sorted(row.score for row in scored_df.collect()) == pytest.approx(
        expected, rel=1e-5
    )

    oov_tokens = [f"{i}x" for i in range(99)]
    oov_per_branch = dict(
        zip(tree.place(pa.array(oov_tokens)).rows[:, 0], oov_tokens)
    ).values()
    assert sum(
        compute_token_prob(token, ["ka", "lo"]) for token in (*counts, *oov_per_branch)
    ) == pytest.approx(1)


def test_word_embeddings_rarely_collide_in_fixed_size_table():
    tree = WordTree()
    rows = tree.place(
        pc.binary_join_element_wise(
            "word", pa.array(range(3_000_000)).cast("string"), ""
        )
    ).rows
    codes = np.ravel_multi_index(rows.T, rows.max(axis=0) + 1)
    assert len(np.unique(codes[:3_000])) == 3_000 and len(
        np.unique_counts(codes).values
    ) > 0.97 * len(codes)
    assert rows.max() < tree.n_rows < 100_000


def test_context_distinguishes_frequent_words_in_same_spelling_class(spark):
    train_texts = [
        f"{bigram} n{i}"
        for i in range(4_000)
        for bigram in ("red stable", "blue station")
    ]
    model = train_language_model(
        create_small_table(spark, list(enumerate(train_texts)), DOCUMENTS_SCHEMA)
    )
    texts = ["red stable", "red station", "blue station", "blue stable"]
    scored = sorted(
        score_documents(
            create_small_table(spark, list(enumerate(texts)), DOCUMENTS_SCHEMA), model
        ).collect()
    )
    assert min(
        scored[0].score - scored[1].score, scored[2].score - scored[3].score
    ) > math.log10(2)


def test_trained_weights_are_independent_of_partitioning(spark, monkeypatch):
    rng = random.Random(7)
    docs_df = create_small_table(
        spark,
        [(doc_id, random_text(rng, 30)) for doc_id in range(200)],
        DOCUMENTS_SCHEMA,
    )
    expected = train_language_model(docs_df.coalesce(1)).network.table
    monkeypatch.setattr(language_model, "COPIES_AT_ONCE", 3)
    np.testing.assert_allclose(
        train_language_model(docs_df.repartition(7)).network.table, expected, atol=1e-4
    )


@pytest.mark.parametrize("spread", [0.3, 3.0])
def test_probabilities_sum_to_one_over_many_leaves_regardless_of_logit_scale(spread):
    rng = np.random.default_rng(1)
    tree = WordTree(fanouts=(20, 25, 10), max_blocks=64)
    model = LogBilinear.untrained(tree, 15, seed=0)
    masses = rng.permutation(1e12 / np.arange(1, 5_001))
    model.table[:] = rng.normal(0, spread, model.table.shape)
    words = EncodedWords(
        np.arange(tree.n_leaves), rng.integers(0, tree.n_rows, (tree.n_leaves, 1))
    )
    for context in rng.integers(0, tree.n_leaves, (3, 2)):
        log_lifts = Normaliser(model, masses).log_lifts(
            words, np.array([(leaf, *context) for leaf in words.leaves])
        )
        assert np.exp(log_lifts.sum(axis=1)) @ masses / masses.sum() == pytest.approx(
            1, rel=1e-3
        )


def test_model_trained_on_empty_corpus_returns_finite_scores(spark):
    model = train_language_model(create_small_table(spark, [], DOCUMENTS_SCHEMA))
    [row] = score_documents(
        create_small_table(spark, [(1, "a b")], DOCUMENTS_SCHEMA), model
    ).collect()
    assert row[:4] == (1, 3, 0, 0.0) and -math.inf < row.score < 0
