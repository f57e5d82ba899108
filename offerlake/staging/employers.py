"""Build a deduplicated employer directory from the employers table and offers, which reference employers only by name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.functions.text import trim_to_null
from offerlake.protocol import SOURCES
from offerlake.sources.lake import Lake
from offerlake.workspace import run_concurrently, materialize


def name_key() -> Column:
    """Normalise `employer_name` into a join key: lowercased and trimmed, with spaces collapsed, or null if blank.

    Accents, punctuation and legal forms are preserved because they may distinguish employers.
    """
    return trim_to_null(F.regexp_replace(F.lower("employer_name"), " +", " "))


def build_directory(
    employers_df: DataFrame, offers_df: DataFrame, lake: Lake
) -> DataFrame:
    """Publish `employer_directory`, with one row per normalised name in `employers_df` or the catalogue's `offers_df`.

    The lowest id for each name is canonical. `employer_ids` maps every id to that `canonical_id`, and
    `catalogue_employers` links each offer to the id for its employer name, or null if unmatched.
    """
    employers_df = employers_df.withColumn("name_key", name_key())
    offers_df = materialize(offers_df.withColumn("name_key", name_key()))
    offer_counts = {
        f"n_{source}_offers": F.count_if(F.col("source") == source)
        for source in SOURCES
    }
    activity_df = offers_df.groupBy("name_key").agg(
        *(count.alias(name) for name, count in offer_counts.items()),
        F.min("first_dt").alias("first_dt"),
        F.max("last_dt").alias("last_dt"),
    )
    names_df = (
        _aggregate_by_name(employers_df)
        .join(activity_df, "name_key", "full")
        .dropna(subset="name_key")
    )
    directory_df = lake.table("employer_directory").publish(
        names_df.fillna(0, ["n_ids", *offer_counts])
    )

    resolved_df = employers_df.join(
        directory_df.selectExpr("name_key", "employer_id AS lowest_id"),
        "name_key",
        "left",
    )
    id_mapping_df = resolved_df.selectExpr(
        "employer_id", "coalesce(lowest_id, employer_id) AS canonical_id"
    )
    linked_offers_df = offers_df.join(
        directory_df.select("name_key", "employer_id"), "name_key", "left"
    )
    run_concurrently(
        lake.spark,
        lambda: lake.table("employer_ids").publish(id_mapping_df),
        lambda: lake.table("catalogue_employers").publish(
            linked_offers_df.select(*offers_df.columns, "employer_id")
        ),
    )
    return directory_df


def _aggregate_by_name(employers_df: DataFrame) -> DataFrame:
    """Return the lowest id, id count and most frequent sector per name. Sector ties are broken alphabetically."""
    sector_counts_df = employers_df.groupBy("name_key", "sector").agg(
        F.expr("min(employer_id) AS id"), F.expr("count(*) AS n")
    )
    return sector_counts_df.groupBy("name_key").agg(
        F.min("id").alias("employer_id"),
        F.sum("n").alias("n_ids"),
        F.expr(
            "min_by(sector, struct(-n, sector)) FILTER (WHERE sector IS NOT NULL) AS sector"
        ),
    )
