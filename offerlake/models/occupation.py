"""Train an occupation code classifier on offers from the labelled feed."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.models.training import (
    created_before,
    report_scores,
    save_model,
    text_tokens,
    build_vectorizer,
)
from offerlake.sources.lake import Lake
from offerlake.workspace import run_concurrently, materialize

NAME = "occupation"


def train_classifier(train_df: DataFrame) -> PipelineModel:
    """Fit a complement naive Bayes classifier that predicts `occupation_code` from `tokens`.

    The algorithm is non-iterative, does not favour majority classes, and tolerates label noise.
    """
    vectorizer = build_vectorizer()
    label_indexer = StringIndexer(inputCol="occupation_code", outputCol="label").fit(
        train_df
    )
    classifier = NaiveBayes(modelType="complement").fit(
        vectorizer.transform(label_indexer.transform(train_df))
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_code", labels=label_indexer.labels
    )
    return PipelineModel([vectorizer, classifier, label_decoder])


def classify_occupation(offers: DataFrame, lake: Lake, train_before: date) -> DataFrame:
    """Train on labelled offers created before `train_before` and return a `predicted_code` for all other offers.

    Later labelled offers are held out, and the accuracy on them is reported to the lake.
    """
    is_train = F.col("occupation_code").isNotNull() & created_before(train_before)
    features = materialize(
        offers.select(
            "offer_id",
            "occupation_code",
            is_train.alias("is_example"),
            text_tokens().alias("tokens"),
        )
    )
    train_df = features.where("is_example")
    inference_df = features.where("NOT is_example")
    if train_df.isEmpty():
        return inference_df.selectExpr(
            "offer_id", "occupation_code", "string(NULL) AS predicted_code"
        )
    model = train_classifier(train_df)

    def predict_and_evaluate() -> DataFrame:
        predictions = materialize(
            model.transform(inference_df).select(
                "offer_id", "occupation_code", "predicted_code"
            )
        )
        accuracy = F.expr("avg(int(predicted_code = occupation_code))")
        report_scores(
            lake, NAME, predictions.dropna(subset="occupation_code"), accuracy=accuracy
        )
        return predictions

    return run_concurrently(
        lake.spark, predict_and_evaluate, lambda: save_model(lake, NAME, model)
    )[0]
