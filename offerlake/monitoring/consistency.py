"""Consistency checks on feed responses: across pages, across reruns, and against the request filters.

Each job reduces response bodies to a few counts or ids map-side, so bodies are never shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.functions.dates import SECONDS_PER_DAY, parse_utc
from offerlake.functions.json_values import as_string, is_integer
from offerlake.operators.days import with_search_day
from offerlake.operators.ordered import OrderedGroups, max_aggregate
from offerlake.operators.pages import (
    OK,
    classify_pages,
    get_latest_responses,
    offer_list,
    offer_refs,
    with_content,
)
from offerlake.operators.skew import semi_join_with_pushdown
from offerlake.protocol import DEFAULT_COUNTRY, PAGED, RANGE
from offerlake.sources.raw_zone import DAY_PARTITION_COLUMNS
from offerlake.sources.tables import spread
from offerlake.workspace import materialize

_CALL_COLUMNS = ("response_id", "search_id", "page_no")


def pagination_drift(responses: DataFrame) -> DataFrame:
    """For each search with at least two successful pages, flag whether its results changed during pagination.

    Drift appears as a changing total or an offer repeated across pages, and means that other offers were skipped.
    """
    calls = classify_pages(spread(responses)).select(
        *_CALL_COLUMNS, "outcome", "n_offers", "total", offer_refs().alias("refs")
    )
    pages = materialize(get_latest_responses(calls).where(F.col("outcome") == OK))
    search_stats = pages.groupBy("search_id").agg(
        F.count("*").cast("int").alias("n_pages"),
        F.sum("n_offers").alias("n_offers"),
        F.min("total").alias("min_total"),
        F.max("total").alias("max_total"),
    )
    ref_counts = (
        pages.select("search_id", F.explode("refs").alias("offer_ref"))
        .groupBy("search_id", "offer_ref")
        .count()
        .groupBy("search_id")
        .agg(
            F.count("*").alias("n_refs"),
            F.count_if(F.col("count") > 1).alias("n_repeated"),
        )
    )
    multi_page = (
        search_stats.where("n_pages > 1")
        .join(ref_counts, "search_id", "left")
        .fillna(0, ["n_refs", "n_repeated"])
    )
    return multi_page.selectExpr(
        "*", "n_repeated > 0 OR coalesce(min_total < max_total, false) AS drifted"
    )


def rerun_diff(searches: DataFrame, responses: DataFrame) -> DataFrame:
    """List the offers `added` or `removed` in each rerun of a search, compared with the previous run."""
    order_by = ["run_at", "search_id"]
    runs = OrderedGroups.of(
        with_search_day(searches), [*DAY_PARTITION_COLUMNS, "keyword"], order_by
    )
    reruns = runs.fold(
        earlier={"previous": max_aggregate(F.struct(*order_by))}
    ).rows.where(F.col("previous").isNotNull())
    # A search appears in at most two comparisons: once as the later run and once as the earlier run.
    compared_runs = materialize(
        reruns.selectExpr(
            "search_id AS rerun_id",
            "previous.search_id AS previous_search_id",
            "stack(2, search_id, true, previous.search_id, false) AS (search_id, is_later)",
        )
    )
    calls = with_content(
        spread(semi_join_with_pushdown(responses, compared_runs, "search_id"))
    )
    pages = get_latest_responses(
        calls.select(*_CALL_COLUMNS, offer_refs().alias("refs"))
    ).join(compared_runs, "search_id")
    ref_presence = (
        pages.select(
            "rerun_id",
            "previous_search_id",
            "is_later",
            F.explode("refs").alias("offer_ref"),
        )
        .groupBy("rerun_id", "previous_search_id", "offer_ref")
        .agg(
            F.bool_or("is_later").alias("in_later"),
            F.bool_or(~F.col("is_later")).alias("in_earlier"),
        )
    )
    return ref_presence.where("in_later != in_earlier").selectExpr(
        "rerun_id AS search_id",
        "offer_ref",
        "previous_search_id",
        "if(in_later, 'added', 'removed') AS difference",
    )


def check_server_filters(
    searches: DataFrame, responses: DataFrame, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Per source and day, count returned offers that have no timestamp or fall outside the requested day or country."""
    calls = with_content(spread(responses)).select(
        *_CALL_COLUMNS, _extract_filter_fields(country).alias("facts")
    )
    pages = get_latest_responses(calls).join(
        with_search_day(searches).select("search_id", *DAY_PARTITION_COLUMNS),
        "search_id",
    )
    offers = pages.select(*DAY_PARTITION_COLUMNS, F.inline("facts"))
    return offers.groupBy(*DAY_PARTITION_COLUMNS).agg(
        F.count("*").alias("n_offers"),
        F.count_if(F.col("day_no").isNull()).alias("n_undated"),
        F.count_if(F.col("day_no") != F.unix_date("dt")).alias("n_off_day"),
        F.when(F.col("source") == PAGED, F.count("*") - F.count_if("in_country")).alias(
            "n_off_country"
        ),
    )


def _extract_filter_fields(country: str) -> Column:
    """For each offer on a page, extract its date as days since the epoch and whether it has an office in `country`."""

    def parse_range_offer(offer: Column) -> Column:
        epoch_day = F.unix_date(
            parse_utc(as_string(offer["dateCreation"])).cast("date")
        ).cast("bigint")
        return F.struct(
            epoch_day.alias("day_no"), F.lit(None).cast("boolean").alias("in_country")
        )

    def parse_paged_offer(offer: Column) -> Column:
        epoch_seconds = offer["published_at_timestamp"]
        epoch_day = F.when(
            is_integer(epoch_seconds),
            F.floor(epoch_seconds.try_cast("double") / SECONDS_PER_DAY),
        )
        in_country = F.exists(
            offer["offices"],
            lambda office: as_string(office["country_code"]) == country,
        )
        return F.struct(epoch_day.alias("day_no"), in_country.alias("in_country"))

    paged_schema = "struct<published_at_timestamp: variant, offices: array<struct<country_code: variant>>>"
    range_fields = F.transform(
        offer_list("struct<dateCreation: variant>"), parse_range_offer
    )
    paged_fields = F.transform(offer_list(paged_schema), parse_paged_offer)
    return F.when(F.col("source") == RANGE, range_fields).otherwise(paged_fields)
