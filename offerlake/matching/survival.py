"""Estimate vacancy survival curves by sector.

Averaging only closed vacancies underestimates lifetimes, since long-lived ones are still open. The Kaplan-Meier
estimator ("Nonparametric Estimation from Incomplete Observations", 1958) treats open vacancies as right-censored.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlake.functions.text import fill_unknown


def survival_curves(
    lifetimes: DataFrame, offers: DataFrame, employers: DataFrame
) -> DataFrame:
    """Estimate the share of each sector's vacancies still open after each whole number of `days` online.

    `lifetimes` is the output of `vacancy_lifetimes`, and `offers` holds the current offers. Each sector has one row per
    day on which a vacancy closed or was censored (last seen open). `n_at_risk` counts the vacancies that reached that
    day, and `std_error` uses Greenwood's formula. Vacancies with no known employer or sector fall under `unknown`.
    """
    vacancy_employers = offers.selectExpr("offer_id AS vacancy_id", "employer_id")
    # Pre-aggregate to one row per employer and day so that the largest agency does not skew the next join.
    by_employer = (
        lifetimes.join(vacancy_employers, "vacancy_id")
        .groupBy("employer_id", F.floor("days_online").alias("days"))
        .agg(F.count("*").alias("n_left"), F.count("ended_at").alias("n_closed"))
    )
    by_sector = (
        by_employer.join(employers, "employer_id", "left")
        .groupBy(fill_unknown(F.col("sector")).alias("sector"), "days")
        .agg(F.sum("n_left").alias("n_left"), F.sum("n_closed").alias("n_closed"))
    )

    # Window partitions stay small: a sector has at most one row per day of history.
    asc_window, desc_window = (
        Window.partitionBy("sector").orderBy(direction("days"))
        for direction in (F.asc, F.desc)
    )
    risk_table = by_sector.withColumn("n_at_risk", F.sum("n_left").over(desc_window))
    share_open = F.product(F.expr("1 - n_closed / n_at_risk")).over(asc_window)
    variance = F.sum(
        F.expr("coalesce(try_divide(n_closed / n_at_risk, n_at_risk - n_closed), 0)")
    ).over(asc_window)
    return risk_table.select(
        "sector",
        "days",
        "n_at_risk",
        "n_closed",
        F.expr("n_left - n_closed AS n_censored"),
        share_open.alias("share_open"),
        (share_open * F.sqrt(variance)).alias("std_error"),
    )
