"""Data quality checks on current offers: required values, accepted codes, ranges and foreign keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.functions.dates import is_plausible_epoch
from offerlake.functions.offers import office_town_codes
from offerlake.functions.text import trim_to_null
from offerlake.operators.skew import lookup_join
from offerlake.sources.lake import Lake
from offerlake.workspace import materialize

CONTRACT_TYPES = ("CDI", "CDD", "MIS", "STAGE", "ALTERNANCE", "FREELANCE")

EMPLOYER_UNKNOWN = "employer_unknown"
TOWN_UNKNOWN = "town_unknown"


def row_checks() -> dict[str, Column]:
    """Return the failure condition of each row-level check, by name. A null result does not count as a failure."""
    return {
        "title_missing": trim_to_null(F.col("title")).isNull(),
        "created_missing": F.col("created_at").isNull(),
        "epoch_invalid": ~is_plausible_epoch(F.col("published_at_timestamp")),
        "contract_unknown": ~F.col("contract_type").isin(*CONTRACT_TYPES),
        "salary_invalid": F.expr(
            "salary_min <= 0 OR salary_max <= 0 OR salary_min > salary_max"
        ),
    }


def offer_quality_checks(
    offers: DataFrame, employers: DataFrame, towns: DataFrame, lake: Lake
) -> DataFrame:
    """Publish the offers that fail each check to `quality_failures`, and return counts per source and check."""
    checks = row_checks()
    failed_checks = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    checked_offers = materialize(
        offers.select(
            "source",
            "offer_id",
            "employer_id",
            office_town_codes().alias("towns"),
            failed_checks.alias("failed"),
        )
    )
    offices = checked_offers.select(
        "source", "offer_id", F.explode("towns").alias("town_code")
    )
    failures = lake.table("quality_failures").publish(
        checked_offers.select(
            "source", "offer_id", F.explode("failed").alias("check_name")
        )
        .union(
            _find_orphan_rows(
                checked_offers, employers, "employer_id", EMPLOYER_UNKNOWN
            )
        )
        .union(_find_orphan_rows(offices, towns, "town_code", TOWN_UNKNOWN).distinct())
    )
    check_names = F.lit([*checks, EMPLOYER_UNKNOWN, TOWN_UNKNOWN])
    offer_counts = (
        checked_offers.groupBy("source")
        .agg(F.count("*").alias("n_offers"))
        .withColumn("check_name", F.explode(check_names))
    )
    failure_counts = failures.groupBy("source", "check_name").agg(
        F.count("*").alias("n_failed")
    )
    return offer_counts.join(failure_counts, ["source", "check_name"], "left").fillna(
        0, ["n_failed"]
    )


def _find_orphan_rows(
    df: DataFrame, reference_df: DataFrame, join_key: str, check_name: str
) -> DataFrame:
    orphans = lookup_join(
        df.select("source", "offer_id", join_key).dropna(),
        reference_df.select(join_key),
        [join_key],
        "left_anti",
    )
    return orphans.select("source", "offer_id", F.lit(check_name).alias("check_name"))
