"""Pipeline that turns raw documents into a tokenised training mix.

The stages filter toxic documents, remove near-duplicates, redact secrets, resample sources to their target weights,
and encode the result. Each stage's output is materialized as Parquet and read by the next.

No stage truncates text, and empty input produces empty output. All but the last stage preserve their input columns,
including any whose names collide with an operator's internal columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.llm import corpus
from offerlake.llm.bpe import round_trip_documents
from offerlake.llm.columns import unique_column_name
from offerlake.llm.mixing import repeat_documents
from offerlake.llm.piece_cache import resolve_tokenizer_path
from offerlake.llm.secrets import redact_secrets
from offerlake.llm.simhash import drop_near_duplicates
from offerlake.llm.toxicity import drop_toxic
from offerlake.workspace import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labels in `sf_dir`.

    Null or empty text is treated as having no informative words, and long text is scored in full. Duplicate rows are
    kept or dropped together. Nothing is dropped if there are no toxic labels or no rows. All columns are preserved.
    """
    return drop_toxic(
        corpus.repartition_if_small(docs), corpus.train_toxicity_model(docs, sf_dir)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping a single row with the lowest id in each SimHash group.

    All texts without words, including nulls, form one group. Long text is hashed over all of its shingles. Empty input
    produces empty output. All columns are preserved.
    """
    return drop_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact plaintext and encoded secrets, and recompute `n_chars` where the text changed.

    All rows are kept, including duplicates. Null, empty and secret-free text of any length is unchanged. Empty input
    produces empty output. All other columns are preserved.
    """
    original_col = unique_column_name(docs, "original")
    redacted = redact_secrets(
        corpus.repartition_if_small(docs).withColumn(original_col, F.col("text"))
    )
    n_chars = F.when(F.col("text") != F.col(original_col), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted.withColumn("n_chars", n_chars).drop(original_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents for the training mix, emitting zero, one or two copies of each with its original id.

    Null or empty text has zero weight, and long text is not truncated. Null is treated as a separate source, and
    duplicate rows get the same number of copies. Empty input produces empty output. All columns are preserved.
    """
    mix_plan = corpus.plan_training_mix(
        docs.select("doc_id", "source", "text", F.struct("*").alias("document"))
    )
    return repeat_documents(mix_plan).select("document.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's BPE token ids and whether they decode back to its text.

    Null text is treated as empty and has no tokens, and long text is not truncated. Duplicate rows are kept, and empty
    input produces empty output. Input columns other than `doc_id` and `source` are dropped.
    """
    return round_trip_documents(
        corpus.repartition_if_small(docs), resolve_tokenizer_path(corpus.BYTE_TOKENIZER)
    ).selectExpr(
        "doc_id",
        "source",
        "bigint(size(coded.token_ids)) AS n_tokens",
        "coded.token_ids",
        "coded.decoded = coalesce(text, '') AS decodes_to_text",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("secret_scan", hide_secrets),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all `STAGES` to the documents in `sf_dir`."""
    docs = corpus.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
