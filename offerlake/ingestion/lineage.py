"""Row-level lineage from raw zone lines to the searches that produced them.

Lines contain only the offer payload, but each day partition is ordered by search id and ingestion records each
search's line count. A running total of those counts gives each search's offset, and the manifest index gives each
line's position. Lineage can therefore be derived from the lake alone, even after the recorded calls are deleted.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.ingestion.landing import (
    read_landed_searches,
    explode_line_numbers,
    with_line_offsets,
)
from offerlake.operators.documents import with_offer_ref
from offerlake.sources.lake import Lake
from offerlake.sources.raw_zone import DAY_PARTITION_COLUMNS


def trace_lines(lake: Lake, since: date = date.min) -> DataFrame:
    """Map each current line (`line_no`, `offer_ref`) from `since` onward to its originating `search_id` and `keyword`.

    `result_no` is the line's 1-based position in the search results. All three lineage columns are null for days not
    written by ingestion. Payloads are reduced to offer ids during the scan, and large searches are split across tasks.
    """
    days = lake.raw.days(since)
    lines = with_offer_ref(lake.raw.read_numbered(days)).drop("payload")
    line_origins = explode_line_numbers(
        with_line_offsets(read_landed_searches(lake, days))
    )
    lineage = lines.join(line_origins, [*DAY_PARTITION_COLUMNS, "line_no"], "left")
    return lineage.selectExpr(
        *lines.columns, "search_id", "keyword", "line_no - lines_before AS result_no"
    )


def read_keyword(lake: Lake, object_name: str, keyword: str) -> DataFrame:
    """Read a day's numbered lines for one search keyword (exact match), opening only the files that contain them."""
    days = lake.raw.resolve(object_name)
    # A day partition contains at most one run per keyword.
    search = (
        with_line_offsets(read_landed_searches(lake, days))
        .where(F.col("keyword") == keyword)
        .first()
    )
    first_line, n_lines = (
        (search.lines_before + 1, search.n_fetched) if search else (1, 0)
    )
    return lake.raw.read_stretch(days, range(first_line, first_line + n_lines))
