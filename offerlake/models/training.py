"""Shared training utilities: tokenization, the time-based split, and storage of models and metrics in the lake."""

import uuid
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.functions.text import normalize_skills, words
from offerlake.sources.lake import Lake
from offerlake.sources.stored import StoredTable
from offerlake.sources.tables import create_small_table

SKILL_TAG = "skill"

# Added to every row so that no feature vector is empty.
BIAS_TOKEN = "*"

# All tokens are hashed into this many features, which bounds a model's size without a vocabulary.
NUM_HASHED_FEATURES = 2**15

# Effectively disables the iteration limit, so the solver's convergence tolerance ends training.
UNLIMITED_ITERATIONS = 2**31 - 1


def tag_tokens(tag: str, values: Column) -> Column:
    """Format values as `<tag>:<value>` tokens, so a word in a title and in a description are separate features."""
    return F.transform(values, lambda value: F.concat_ws(":", F.lit(tag), value))


def word_tokens(tag: str, text_col: str) -> Column:
    """Return the distinct words of a text column as tagged tokens."""
    return tag_tokens(tag, F.array_distinct(words(F.col(text_col), min_length=2)))


def skill_tokens() -> Column:
    """Return the distinct skills as tagged tokens."""
    return tag_tokens(SKILL_TAG, normalize_skills(F.col("skills")))


def text_tokens() -> Column:
    """Tokenize an offer's title, skills and description. Null inputs are treated as empty."""
    description = words(F.col("description"), min_length=2)
    return F.concat(
        word_tokens("title", "title"),
        skill_tokens(),
        description,
        F.array(F.lit(BIAS_TOKEN)),
    )


def build_vectorizer(output_col: str = "features") -> HashingTF:
    """Build the first pipeline stage, which hashes `tokens` into a sparse binary vector. No token is dropped."""
    return HashingTF(
        inputCol="tokens",
        outputCol=output_col,
        numFeatures=NUM_HASHED_FEATURES,
        binary=True,
    )


def created_before(cutoff: date) -> Column:
    """Return whether an offer was created before `cutoff`. False if `created_at` is null."""
    return F.coalesce(
        F.col("created_at") < F.lit(cutoff).cast("timestamp_ntz"), F.lit(False)
    )


def save_model(lake: Lake, name: str, model: PipelineModel) -> None:
    """Save a model to a new version directory, and only then update the pointer that `load_model` reads."""
    version = f"models/{name}/{uuid.uuid4().hex}"
    model.save(lake.path(version))
    _current_version_table(lake, name).publish(
        create_small_table(lake.spark, [(version,)], "version string")
    )


def load_model(lake: Lake, name: str) -> PipelineModel:
    """Load the latest saved version of the named model. The model expects a `tokens` column."""
    return PipelineModel.load(
        lake.path(_current_version_table(lake, name).read().first().version)
    )


def scores_table(lake: Lake, name: str) -> StoredTable:
    """Return the table of a model's evaluation metrics on held-out data."""
    return lake.table(f"models/{name}/scores")


def report_scores(
    lake: Lake, name: str, held_out: DataFrame, **metrics: Column
) -> None:
    """Aggregate `metrics` over the held-out rows and publish them to the model's scores table."""
    columns = (metric.alias(metric_name) for metric_name, metric in metrics.items())
    scores_table(lake, name).publish(
        held_out.agg(F.count("*").alias("n_held_out"), *columns)
    )


def _current_version_table(lake: Lake, name: str) -> StoredTable:
    return lake.table(f"models/{name}/current")
