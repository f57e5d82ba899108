"""Salary prediction for offers with no stated pay."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.functions.offers import yearly_pay
from offerlake.models.training import (
    UNLIMITED_ITERATIONS,
    created_before,
    report_scores,
    save_model,
    skill_tokens,
    build_vectorizer,
    word_tokens,
)
from offerlake.sources.lake import Lake
from offerlake.workspace import run_concurrently, materialize

NAME = "salary"

# L2 regularization strength, equivalent to this many extra training examples in which a token has no effect.
RIDGE_PENALTY = 5.0

# Pay stated for the wrong period is off by orders of magnitude, so log pay is clipped to this many standard deviations.
OUTLIER_DEVIATIONS = 3


def with_pay_tokens(
    offers: DataFrame, employers: DataFrame, towns: DataFrame
) -> DataFrame:
    """Add the feature `tokens` for the salary model. None of them are derived from the salary columns."""
    located = offers.withColumn(
        "town_code", F.get(F.array_compact("offices.town_code"), 0)
    )
    located = located.join(
        towns.select("town_code", "region_name"), "town_code", "left"
    )
    enriched = located.join(
        employers.select("employer_id", "sector", "headcount"), "employer_id", "left"
    )
    features = {
        "contract": F.upper(F.trim("contract_type")),
        "remote": F.lower(F.trim("remote")),
        "years": F.col("experience_years"),
        "occupation": F.col("occupation_code"),
        "region": F.col("region_name"),
        "sector": F.col("sector"),
        "size": F.floor(F.log10("headcount")),
    }
    feature_tokens = F.array(
        *(
            F.concat_ws(":", F.lit(tag), value.cast("string"))
            for tag, value in features.items()
        )
    )
    return enriched.withColumn(
        "tokens",
        F.concat(feature_tokens, word_tokens("title", "title"), skill_tokens()),
    )


def train_regression(train_df: DataFrame) -> PipelineModel:
    """Fit a ridge regression of `label` on all `tokens`, using L-BFGS with distributed gradient aggregation."""
    # Rescale the penalty: Spark divides it by the label's standard deviation and uses the mean loss, not the sum.
    penalty = train_df.agg(
        RIDGE_PENALTY * F.stddev_pop("label") / F.count("*")
    ).first()[0]
    regression = LinearRegression(
        solver="l-bfgs",
        maxIter=UNLIMITED_ITERATIONS,
        regParam=penalty,
        standardization=False,
    )
    return Pipeline(stages=[build_vectorizer(), regression]).fit(train_df)


def predict_salary(
    offers: DataFrame,
    employers: DataFrame,
    towns: DataFrame,
    lake: Lake,
    train_before: date,
) -> DataFrame:
    """Train on offers with stated pay created before `train_before`, and return `predicted_pay` for all other offers.

    The target is log yearly pay, since seniority, region and contract type have multiplicative effects. Mean absolute
    error on the held-out offers with stated pay is reported alongside a baseline that always predicts the median.
    """
    is_train = yearly_pay().isNotNull() & created_before(train_before)
    dataset = materialize(
        with_pay_tokens(offers, employers, towns).select(
            "offer_id",
            "tokens",
            yearly_pay().alias("stated_pay"),
            is_train.alias("is_example"),
        )
    )
    train_df = dataset.where("is_example")
    inference_df = dataset.where("NOT is_example")
    log_pay = F.log("stated_pay")
    mean, stddev, median = train_df.agg(
        F.avg(log_pay), F.stddev_pop(log_pay), F.percentile_approx("stated_pay", 0.5)
    ).first()
    if mean is None:
        return inference_df.selectExpr(
            "offer_id", "stated_pay", "double(NULL) AS predicted_pay"
        )

    def clip_outliers(value: Column) -> Column:
        margin = OUTLIER_DEVIATIONS * stddev
        return F.least(F.greatest(value, F.lit(mean - margin)), F.lit(mean + margin))

    model = train_regression(train_df.withColumn("label", clip_outliers(log_pay)))

    def predict_and_evaluate() -> DataFrame:
        pay = F.exp(clip_outliers(F.col("prediction"))).alias("predicted_pay")
        predictions = materialize(
            model.transform(inference_df).select("offer_id", "stated_pay", pay)
        )
        estimates = (F.col("predicted_pay"), median)
        mae, baseline_mae = (
            F.avg(F.abs(F.col("stated_pay") - estimate)) for estimate in estimates
        )
        report_scores(
            lake, NAME, predictions.dropna(), error=mae, baseline_error=baseline_mae
        )
        return predictions

    return run_concurrently(
        lake.spark, predict_and_evaluate, lambda: save_model(lake, NAME, model)
    )[0]
