"""The feed interface used by ingestion, and an implementation that replays recorded calls."""

from typing import Protocol

from pyspark.sql import DataFrame

from offerlake.operators.skew import semi_join, semi_join_with_pushdown


class Feed(Protocol):
    """Fetches responses for a whole table of searches at a time."""

    def fetch(self, searches: DataFrame) -> DataFrame:
        """Return the calls for the searches' pages as `responses` rows. Calls that no search requested are ignored."""

    def fetch_pages(self, pages: DataFrame) -> DataFrame:
        """Return the calls for only the given planned pages as `responses` rows."""


class RecordedFeed:
    """Serves responses from a table of recorded calls, so history can be re-ingested without the live feeds."""

    def __init__(self, responses: DataFrame):
        self.responses = responses

    def fetch(self, searches: DataFrame) -> DataFrame:
        """Return the recorded calls for the searches. Other calls are filtered out before their bodies are parsed."""
        return semi_join_with_pushdown(self.responses, searches, "search_id")

    def fetch_pages(self, pages: DataFrame) -> DataFrame:
        """Return the recorded calls for the given pages."""
        return semi_join(self.responses, pages, ["search_id", "page_no"])
