"""Entry points that train and apply the models on the tables in a data directory.

Output is written to the lake at `output_dir`, or by default to a new lake in the shared workspace.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from offerlake.models import forecast, occupation, recommender, salary, themes
from offerlake.sources.lake import Lake
from offerlake.sources.tables import load_current_offers, load_table, load_tables

EXAMPLE_TRAIN_BEFORE = date(2024, 2, 12)
EXAMPLE_HISTORY_UNTIL = date(2024, 2, 18)


def classify_occupation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_before: date = EXAMPLE_TRAIN_BEFORE,
) -> DataFrame:
    """Predict the occupation code of every offer outside the training set."""
    return occupation.classify_occupation(
        load_current_offers(spark, data_dir), Lake(spark, output_dir), train_before
    )


def predict_salary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_before: date = EXAMPLE_TRAIN_BEFORE,
) -> DataFrame:
    """Predict the annual salary of every offer outside the training set."""
    tables = load_current_offers(spark, data_dir), *load_tables(
        spark, data_dir, "employers", "towns"
    )
    return salary.predict_salary(*tables, Lake(spark, output_dir), train_before)


def forecast_offer_volume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    history_until: date = EXAMPLE_HISTORY_UNTIL,
) -> DataFrame:
    """Forecast two weeks of new offers per sector."""
    tables = load_current_offers(spark, data_dir), load_table(
        spark, data_dir, "employers"
    )
    return forecast.forecast_offer_volume(
        *tables, Lake(spark, output_dir), history_until
    )


def cluster_offer_themes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster the offers into twenty themes."""
    return themes.cluster_offer_themes(
        load_current_offers(spark, data_dir), Lake(spark, output_dir)
    )


def learn_seeker_recommender(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer each seeker's preferences and publish their top ten offers."""
    tables = load_table(spark, data_dir, "seekers"), load_current_offers(
        spark, data_dir
    )
    return recommender.learn_seeker_recommender(*tables, Lake(spark, output_dir))
