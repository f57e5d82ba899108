"""Tests for the toxicity classifier on held-out texts. All insults in this file are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from offerlake.llm import toxicity
from offerlake.llm.queries import toxicity_scores
from offerlake.llm.subword_bag import (
    BUCKET_BITS,
    NEUTRAL_WORDS,
    NGRAM_LENGTHS,
    NgramBags,
    SubwordClassifier,
    TrainingConfig,
)
from offerlake.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from offerlake.sources.tables import create_small_table
from tests.llm.support import EDGE_CASE_TEXTS, random_text, write_corpus
from tests.support import read_rows

RNG = random.Random(1)
TEXTS = [
    random_text(RNG, 40) + " grubblewort snarfhead" * (doc_id % 4 == 0)
    for doc_id in range(200)
]
LABELS = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)]


def table(spark, texts):
    return create_small_table(
        spark, list(enumerate(texts)), "doc_id bigint, text string"
    )


def fit(spark, labels=LABELS, **bounds):
    return fit_toxicity(
        table(spark, TEXTS),
        create_small_table(spark, labels, "doc_id bigint, toxic int"),
        **bounds,
    )


def collect_scores(spark, model, texts) -> list[float]:
    return [
        row.score
        for row in sorted(score_toxicity(table(spark, texts), model).collect())
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit(spark, [*LABELS, *LABELS[:9], (None, 1), (3, None), (5, 7), (999, 1)])


def ngram_buckets(text: str) -> list[int]:
    buckets = []
    for word in (f"<{word}>" for word in text.lower().split()):
        for ngram in (
            word[start : start + size]
            for size in NGRAM_LENGTHS
            for start in range(len(word) - size + 1)
        ):
            hash_value = 0
            for character in ngram:
                hash_value = (hash_value + ord(character)) * 0x9E3779B97F4A7C15 % 2**64
            buckets.append(hash_value >> (64 - BUCKET_BITS))
    return buckets


def reference_softmax(model: SubwordClassifier, text: str) -> np.ndarray:
    vectors = dict(zip(model.buckets.tolist(), model.vectors))
    vector_sum = sum(
        (vectors.get(bucket, 0) for bucket in ngram_buckets(text)),
        np.zeros(len(model.weights)),
    )
    exp_logits = np.exp(
        vector_sum / (len(text.split()) + NEUTRAL_WORDS) @ model.weights + model.bias
    )
    return exp_logits / exp_logits.sum()


def test_scores_match_softmax_of_mean_ngram_vector(spark, model):
    texts = [*TEXTS[:6], "", "Grublewort été 🚀"]
    assert collect_scores(spark, model, texts) == pytest.approx(
        [reference_softmax(model, text)[1] for text in texts], rel=1e-4
    )


def test_gradients_match_finite_differences_of_unregularised_loss():
    texts = ["ab ab c", "c dé", ""]
    labels = np.array([1, 0, 0])
    rng = np.random.default_rng(0)
    bags = NgramBags(pa.array(texts))
    buckets = np.unique(ngram_buckets(" ".join(texts)))
    model = SubwordClassifier(
        buckets, *(rng.normal(size=shape) for shape in [(len(buckets), 3), (3, 2), 2])
    )
    gradients = model.gradients(bags.matrix(buckets), labels)
    for params, gradient in zip((model.vectors, model.weights, model.bias), gradients):
        for index in np.ndindex(params.shape):
            losses = []
            for step in (1e-6, -1e-6):
                params[index] += step
                losses.append(
                    -np.mean(
                        [
                            np.log(reference_softmax(model, text)[y])
                            for text, y in zip(texts, labels)
                        ]
                    )
                )
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 1e-6, abs=1e-5
            )
    bucket_errors = bags.sums_by_bucket(model.errors(bags.matrix(buckets), labels))[
        buckets
    ]
    assert np.outer(bucket_errors, model.weights @ [-1, 1]) == pytest.approx(
        gradients[0], abs=1e-6
    )


def test_single_occurrence_ngrams_are_learned_without_lasso_penalty():
    texts = ["grubblewort", "kalomi sute", "vira"]
    model = SubwordClassifier.fit(
        pa.array(texts), np.array([1, 0, 0]), TrainingConfig(steps=5, sparsity=0)
    )
    assert sorted(model.buckets) == sorted(ngram_buckets(" ".join(texts)))
    assert np.linalg.norm(model.vectors, axis=1).all()


def test_flags_unseen_misspellings_but_not_clean_texts(spark, model):
    clean = [random_text(RNG, 30) for _ in range(20)]
    misspelt = [f"{clean[0]} GRUBBBLEWORT! snarfheadz", "you grublewort, snarf-head"]
    assert [
        score >= 0.5 for score in collect_scores(spark, model, clean + misspelt)
    ] == [False] * 20 + [True] * 2


def test_long_text_is_scored_without_truncation(spark, model):
    prefix = random_text(RNG, 200_000)
    clean_score, toxic_score = collect_scores(
        spark, model, [prefix, prefix + " grubblewort" * 20_000]
    )
    assert clean_score < 0.5 < toxic_score


def test_handles_edge_case_texts_duplicate_rows_and_conflicting_columns(spark, model):
    scores = collect_scores(spark, model, EDGE_CASE_TEXTS)
    assert scores[0] == scores[1] == scores[2] and all(
        0 <= score < 0.5 for score in scores
    )
    docs_df = create_small_table(
        spark, [("x", TEXTS[0]), ("y", None), ("y", None)], "score string, text string"
    )
    assert [row.score > 0.5 for row in score_toxicity(docs_df, model).collect()] == [
        True,
        False,
        False,
    ]
    assert drop_toxic(docs_df, model).collect() == [("y", None)] * 2
    assert drop_toxic(docs_df.limit(0), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)]])
def test_predicts_non_toxic_without_positive_examples(spark, labels):
    [score] = set(collect_scores(spark, fit(spark, labels), TEXTS[:4]))
    assert score < 0.5


@pytest.mark.parametrize(
    "bounds, most", [({"rows_per_class": 7}, 7), ({"bytes_per_class": 1_000}, 5)]
)
def test_training_sample_respects_per_class_limits(spark, monkeypatch, bounds, most):
    monkeypatch.setattr(
        toxicity.SubwordClassifier,
        "fit",
        lambda texts, labels, _: (texts.tolist(), labels.tolist()),
    )
    texts, labels = fit(spark, **bounds)
    assert set(texts) <= set(TEXTS)
    assert all(most - 1 <= labels.count(label) <= most for label in (0, 1))


def test_predicts_held_out_labels_without_leakage(spark, medium_dir, tmp_path):
    rows = sorted(toxicity_scores(spark, medium_dir).collect())
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    labels = {
        label["doc_id"]: label["toxic"] for label in read_rows(medium_dir, "labels")
    }
    for label, min_recall in ((0, 0.97), (1, 0.6)):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions)

    held_out_ids = {row.doc_id for row in rows if row.held_out}
    flipped_labels = [
        {"doc_id": doc_id, "toxic": toxic ^ (doc_id in held_out_ids)}
        for doc_id, toxic in labels.items()
    ]
    corpus_dir = write_corpus(
        tmp_path, documents=read_rows(medium_dir, "documents"), labels=flipped_labels
    )
    assert sorted(toxicity_scores(spark, corpus_dir).collect()) == rows


def test_job_scores_every_document(spark, any_corpus):
    rows = toxicity_scores(spark, any_corpus).collect()
    assert sorted(row.doc_id for row in rows) == sorted(
        row["doc_id"] for row in read_rows(any_corpus, "documents")
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
