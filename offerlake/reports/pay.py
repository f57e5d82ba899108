"""Salary benchmarks for job offers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.functions.offers import yearly_pay
from offerlake.functions.text import fill_unknown
from offerlake.operators.ordered import rank_values, value_at_position


def salary_benchmarks(offers: DataFrame) -> DataFrame:
    """Compute exact quartiles of yearly pay per occupation and contract type, for offers that specify pay.

    Spark's exact `percentile` buffers a group's values in a single task's memory, so this uses distributed ranking.
    """
    group_cols = ["occupation_code", "contract_type"]
    salaries = offers.select(
        fill_unknown(F.col("occupation_code")).alias("occupation_code"),
        fill_unknown(F.upper(F.trim("contract_type"))).alias("contract_type"),
        yearly_pay().alias("pay"),
    )
    quartiles = (
        _interpolate_percentile("pay", pct).alias(f"p{pct}") for pct in (25, 50, 75)
    )
    ranked_salaries = rank_values(salaries, group_cols, "pay")
    return (
        ranked_salaries.groupBy(*group_cols, "n_values")
        .agg(*quartiles)
        .withColumnRenamed("n_values", "n_offers")
    )


def _interpolate_percentile(value_col: str, percentile: int) -> Column:
    position = (F.col("n_values") - 1) * (percentile / 100)
    lower, upper = (
        value_at_position(value_col, round_fn(position))
        for round_fn in (F.floor, F.ceil)
    )
    return lower + (upper - lower) * (position - F.floor(position))
