"""Compute how long each vacancy stays online across all its postings, and how often it is reposted."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.functions.dates import MICROS_PER_SECOND, SECONDS_PER_DAY, epoch_micros
from offerlake.matching.posts import cluster_duplicate_offers
from offerlake.operators.ordered import OrderedGroups, max_aggregate
from offerlake.operators.skew import lookup_join
from offerlake.operators.versions import VERSION_ORDER, current_offers
from offerlake.workspace import materialize


def vacancy_lifetimes(
    versions: DataFrame, closures: DataFrame, cutoff_date: date
) -> DataFrame:
    """Return each vacancy's offer count, first posting time, end time, `days_online` and `n_reposts`.

    A vacancy is online while at least one of its offers is, so overlaps count once and gaps are excluded. An open
    offer counts until the start of `cutoff_date` and leaves `ended_at` null. A repost is an offer that starts
    after another one from the same source.
    """
    vacancies = cluster_duplicate_offers(current_offers(versions)).select(
        "offer_id", "vacancy_id"
    )
    effective_end = F.coalesce(
        "closed_at", F.greatest("started_at", F.lit(cutoff_date).cast("timestamp_ntz"))
    )
    interval_cols = {
        "start": epoch_micros(F.col("started_at")),
        "end": epoch_micros(effective_end),
    }
    offers = materialize(
        offer_spans(versions, closures)
        .join(vacancies, "offer_id")
        .withColumns(interval_cols)
    )

    timelines = OrderedGroups.of(offers, ["vacancy_id"], ["start", "offer_id"])
    uncovered_micros = F.greatest(
        F.col("end") - F.greatest("start", "covered_until"), F.lit(0)
    )
    lifetimes = (
        timelines.fold(earlier={"covered_until": max_aggregate(F.col("end"))})
        .rows.groupBy("vacancy_id")
        .agg(
            F.count("*").alias("n_offers"),
            F.min("started_at").alias("first_posted_at"),
            F.when(F.count("closed_at") == F.count("*"), F.max("closed_at")).alias(
                "ended_at"
            ),
            (F.sum(uncovered_micros) / (SECONDS_PER_DAY * MICROS_PER_SECOND)).alias(
                "days_online"
            ),
        )
    )
    start_counts = offers.groupBy("vacancy_id", "source", "start").count()
    reposts = start_counts.groupBy("vacancy_id", "source").agg(
        F.expr("sum(count) - min_by(count, start) AS n_later")
    )
    return lifetimes.join(
        reposts.groupBy("vacancy_id").agg(F.sum("n_later").alias("n_reposts")),
        "vacancy_id",
    )


def offer_spans(versions: DataFrame, closures: DataFrame) -> DataFrame:
    """Return each offer's `source`, `started_at` and `closed_at` (null while the offer is open).

    An offer without a creation time starts at its first version. Closures dated before the start or before the latest
    version are ignored, since a new version reopens the offer.
    """
    latest = F.max_by(F.struct("source", "created_at"), F.struct(*VERSION_ORDER))
    offers = versions.groupBy("offer_id").agg(
        latest["source"].alias("source"),
        F.coalesce(latest["created_at"], F.min("updated_at")).alias("started_at"),
        F.max("updated_at").alias("updated_at"),
    )
    offers = materialize(offers)
    valid_closures = lookup_join(closures, offers, ["offer_id"]).where(
        "closed_at >= greatest(started_at, updated_at)"
    )
    first_closures = valid_closures.groupBy("offer_id").agg(
        F.min("closed_at").alias("closed_at")
    )
    return offers.drop("updated_at").join(first_closures, "offer_id", "left")
