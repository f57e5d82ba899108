"""Corpus directory fixtures: one with edge-case rows and one with empty tables."""

import math
import random

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, random_text, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    rng = random.Random(0)
    # The credential is a dummy test value.
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        random_text(rng, 60_000),
        "password = 'made-up-value'",
    ]
    texts += [random_text(rng, rng.randint(1, 200)) for _ in range(60)]
    sources = ["b", "a", "a", None, "B", "\N{FULLWIDTH LATIN SMALL LETTER Z}", "🚀", ""]
    vectors = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(90)]
    vectors[:7] = [
        [0.0] * 6,
        None,
        [None] * 6,
        [math.nan] * 6,
        [math.inf] * 6,
        vectors[20],
        vectors[20],
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=[
            {
                "doc_id": 7 * i - 50,
                "text": text,
                "source": rng.choice(sources),
                "n_chars": len(text or ""),
            }
            for i, text in reversed(list(enumerate(texts)))
        ],
        labels=[
            {"doc_id": 7 * i - 50, "toxic": rng.choice([0, 0, 0, 1, None])}
            for i in range(90)
        ],
        embeddings=[
            {"vec_id": i - 20, "embedding": vector} for i, vector in enumerate(vectors)
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(params=["small_dir", "odd_corpus", "empty_corpus"])
def any_corpus(request):
    return request.getfixturevalue(request.param)
