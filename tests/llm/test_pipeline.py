"""Test the corpus pipeline stages on synthetic documents. The toxic terms and credentials are dummy test values."""

import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from offerlake.llm.corpus import BYTE_TOKENIZER
from offerlake.llm.piece_cache import resolve_tokenizer_path
from offerlake.sources.tables import create_small_table
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    random_text,
    write_corpus,
)


def test_output_token_ids_reflect_all_stages(spark, tmp_path):
    rng = random.Random(6)
    texts = {
        doc_id: random_text(rng, 60) + " grubblewort snarfhead" * (doc_id % 5 == 0)
        for doc_id in range(150)
    }
    texts |= {
        201: texts[1],
        202: texts[2].upper(),
        203: f"{random_text(rng, 60)} api_key=made-up-value",
    }
    documents = [
        {"doc_id": doc_id, "text": text, "source": f"s{doc_id % 2}"}
        for doc_id, text in texts.items()
    ]
    labels = [
        {"doc_id": doc_id, "toxic": int(doc_id % 5 == 0)} for doc_id in range(120)
    ]
    rows = corpus_pipeline.run(
        spark, write_corpus(tmp_path, documents=documents, labels=labels)
    ).collect()

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))
    clean_texts = {doc_id: texts[doc_id] for doc_id in range(150) if doc_id % 5}
    assert {
        row.doc_id: tokenizer.decode(row.token_ids) for row in rows
    } == clean_texts | {203: texts[203].replace("api_key=made-up-value", "[REDACTED]")}
    assert all(
        row.decodes_to_text and row.n_tokens == len(row.token_ids) for row in rows
    )
    assert {
        copies
        for doc_id, copies in Counter(row.doc_id for row in rows).items()
        if doc_id % 2 == 0
    } == {2}


def test_empty_corpus_produces_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()


def test_pipeline_handles_edge_case_corpus(spark, odd_corpus):
    rows = corpus_pipeline.run(spark, odd_corpus).collect()
    assert rows and all(row.decodes_to_text for row in rows)
    assert max(Counter(row.doc_id for row in rows).values()) <= 2


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_preserves_columns(
    spark, empty_corpus, name, stage
):
    texts = [
        *EDGE_CASE_TEXTS,
        f"{random_text(random.Random(0), 300_000)} &{'amp;' * 400}",
    ]
    rows = [(doc_id, text, "en", "s", None) for doc_id, text in enumerate(texts)] + [
        (None,) * 5
    ]
    colliding_columns = (
        "score",
        "fingerprint",
        "secrets",
        "size",
        "copies",
        "document",
        "original_0",
        "token_ids",
    )
    docs_df = create_small_table(spark, rows * 2, DOCUMENTS_SCHEMA).selectExpr(
        "*", *(f"'kept' AS {column}" for column in colliding_columns)
    )
    result_df = stage(spark, docs_df, empty_corpus)
    if name == "bpe_encoding":
        assert [row.decodes_to_text for row in result_df.collect()] == [True] * 2 * len(
            rows
        )
    else:
        assert result_df.columns == docs_df.columns
        output_rows = set(result_df.collect())
        assert (
            output_rows <= set(docs_df.collect()) and len(output_rows) >= len(rows) - 2
        )


def test_redacts_encoded_secret_when_prefix_resembles_compression_header(
    spark, empty_corpus
):
    docs_df = create_small_table(
        spark,
        [(1, "x^2 is a square password%26#61;made-up-value", "en", "s", 44)],
        DOCUMENTS_SCHEMA,
    )
    assert (
        corpus_pipeline.hide_secrets(spark, docs_df, empty_corpus).first().text
        == "x^2 is a square [REDACTED]"
    )


def test_redaction_updates_n_chars(spark, empty_corpus):
    docs_df = create_small_table(
        spark, [(1, "a token=made-up-value", "en", "s", 21)], DOCUMENTS_SCHEMA
    )
    assert corpus_pipeline.hide_secrets(spark, docs_df, empty_corpus).collect() == [
        (1, "a [REDACTED]", "en", "s", 12)
    ]
