"""Corpus table access and settings shared by the jobs and the pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.llm.mixing import cyclic_weights, plan_mix
from offerlake.llm.subword_bag import SubwordClassifier
from offerlake.llm.toxicity import fit_toxicity
from offerlake.session import apply_defaults
from offerlake.sources.tables import spread

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2

# Spark's minimum input split size. Scanning a smaller table would leave cores idle.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`: `documents`, `labels`, `embeddings` or `conversations`."""
    apply_defaults(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repartition_if_small(docs: DataFrame) -> DataFrame:
    """Repartition a table across all cores if it is too small for its scan to be split."""
    return spread(docs, _MIN_SPLIT_BYTES)


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document belongs to `fold`, based on the CRC-32 of its `doc_id` cast to a string."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == fold


def is_toxicity_holdout() -> Column:
    """Return whether a document is in the 20% holdout set used to evaluate the classifier."""
    return in_fold(0, 5)


def train_toxicity_model(docs: DataFrame, data_dir: str) -> SubwordClassifier:
    """Train the toxicity classifier on the labeled `docs`, excluding the holdout set."""
    return fit_toxicity(
        docs,
        read_table(docs.sparkSession, data_dir, "labels").where(~is_toxicity_holdout()),
    )


def plan_training_mix(docs: DataFrame, sized_by: str | None = None) -> DataFrame:
    """Plan the training mix with the default source weights, budget and epoch limit."""
    return plan_mix(
        docs, cyclic_weights(SOURCE_WEIGHTS), MIX_BUDGET, MAX_EPOCHS, sized_by=sized_by
    )
