"""Score documents for toxicity with a subword-bag classifier trained on a bounded sample of labelled documents."""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.llm.subword_bag import SubwordClassifier, TrainingConfig
from offerlake.llm.tasks import BroadcastModel, apply_text_udf, sanitize_text
from offerlake.workspace import materialize

THRESHOLD = 0.5

_CLASSES = (0, 1)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 2_000,
    bytes_per_class: int = 8 * 1024 * 1024,
    config: TrainingConfig = TrainingConfig(),
) -> SubwordClassifier:
    """Train a classifier to predict `labels.toxic` from document `text` alone, joining on `doc_id`.

    Documents are sampled by hash. To bound training memory, each class is capped at `rows_per_class` untruncated texts
    and `bytes_per_class` bytes in total. Labels other than 0 and 1 and rows with a null id are ignored.
    Texts are deduplicated per label. If either class has no examples, all texts get the same score.
    """
    matched_labels = labels.select("doc_id", F.col("toxic").cast("int")).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = _limit_per_class(
        matched_labels.distinct(),
        F.xxhash64("doc_id", F.lit(config.seed)),
        rows_per_class,
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    sample = materialize(
        texts.select("toxic", sanitize_text("text").alias("text")).distinct()
    )

    sample = sample.withColumns(
        {"draw": F.xxhash64("text", "toxic"), "n_bytes": F.octet_length("text")}
    )
    sizes = _limit_per_class(
        sample.drop("text"), F.col("draw"), rows_per_class
    ).collect()
    remaining_bytes = dict.fromkeys(_CLASSES, bytes_per_class)
    selected_hashes = []
    for toxic, row_hash, n_bytes in sorted(sizes):
        if n_bytes <= remaining_bytes[toxic]:
            remaining_bytes[toxic] -= n_bytes
            selected_hashes.append(str(row_hash))
    examples = (
        sample.where(f"draw IN ({', '.join(selected_hashes) or 'NULL'})")
        .toArrow()
        .sort_by("draw")
    )
    texts = examples["text"].combine_chunks().cast(pa.string())
    toxic = examples["toxic"].to_numpy().astype(np.int64)
    return SubwordClassifier.fit(texts, toxic, config)


def score_toxicity(
    docs: DataFrame,
    model: SubwordClassifier,
    text_col: str = "text",
    output_col: str = "score",
) -> DataFrame:
    """Add a column with the probability that each full text is toxic, without a shuffle.

    Null and empty texts score like a text with no informative words. Equal texts get equal scores, duplicate rows are
    kept, and empty input gives empty output. Other columns pass through; an existing `output_col` is overwritten.
    """
    return docs.withColumn(output_col, _toxicity_score(docs, model, text_col))


def drop_toxic(
    docs: DataFrame, model: SubwordClassifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose `text` scores below `threshold`, unchanged."""
    return docs.where(_toxicity_score(docs, model, "text") < threshold)


def _toxicity_score(docs: DataFrame, model: SubwordClassifier, text_col: str) -> Column:
    broadcast_model = BroadcastModel(docs.sparkSession, model)
    return apply_text_udf(
        lambda texts: pa.array(broadcast_model.value.probabilities(texts)),
        "double",
        text_col,
    )


def _limit_per_class(df: DataFrame, order: Column, limit: int) -> DataFrame:
    class_samples = (
        df.where(F.col("toxic") == label).orderBy(order).limit(limit)
        for label in _CLASSES
    )
    return reduce(DataFrame.unionByName, class_samples)
