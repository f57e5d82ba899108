"""Fetch all result pages for a batch of searches from a feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.operators.pages import OK, classify_pages, offer_payloads
from offerlake.plans.paging import plan_pages, with_latest_responses
from offerlake.sources.feeds import Feed
from offerlake.sources.tables import spread
from offerlake.workspace import materialize


def fetch_calls(searches: DataFrame, feed: Feed) -> DataFrame:
    """Fetch the searches, then parse and materialize the responses with `parse_calls`."""
    return parse_calls(feed.fetch(searches))


def parse_calls(responses: DataFrame) -> DataFrame:
    """Classify each call, extract its offers into `payloads` as JSON strings, and materialize the result.

    This is the only pass over the response bodies and needs no shuffle. The audit then reads only the narrow columns.
    """
    calls = classify_pages(spread(responses)).withColumn(
        "payloads", F.when(F.col("outcome") == OK, offer_payloads())
    )
    return materialize(calls.drop("body", "document", "content_range"))


def scan_feed(searches: DataFrame, feed: Feed) -> DataFrame:
    """Return every expected page of the searches, with the outcome and `payloads` of its latest call."""
    calls = fetch_calls(searches, feed)
    return with_latest_responses(plan_pages(searches, calls), calls)
