"""Audit search completeness by comparing what was fetched with the total that the feed advertised."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlake.operators.pages import (
    EMPTY,
    MALFORMED,
    OK,
    UNRECORDED,
    get_latest_responses,
)
from offerlake.plans.paging import (
    ALL_PAGES,
    PAGES_PER_BLOCK,
    PAGE_KEY,
    SEARCH_COLUMNS,
    classify_calls,
    first_pages,
    number_pages,
    plan_searches,
)

# The `ending` value for a search whose planned pages all succeeded.
DONE = "done"

# Values of the `verdict` column.
COMPLETE = "complete"
CUT_SHORT = "cut_short"
VOIDED = "voided"

AUDIT_SCHEMA = (
    "search_id bigint, source string, keyword string, run_at timestamp_ntz, dt date, pages_planned int,"
    " pages_kept int, ending string, n_fetched bigint, advertised bigint, missing bigint, verdict string"
)

_VERDICT = f"""CASE
    WHEN ending = '{MALFORMED}' THEN '{VOIDED}'
    WHEN ending NOT IN ('{DONE}', '{EMPTY}') OR advertised > n_fetched THEN '{CUT_SHORT}'
    ELSE '{COMPLETE}' END"""


def audit_searches(searches: DataFrame, calls: DataFrame) -> DataFrame:
    """Aggregate each search's classified `calls` up to its first non-OK page. The result follows `AUDIT_SCHEMA`.

    `ending` is the outcome of that page, or `done`. The `verdict` is `voided` if the page was malformed, `complete`
    if pagination ended normally with nothing `missing`, and otherwise `cut_short`.

    Aggregation runs in two stages, by block and then by search, so no task holds all pages of a large search.
    """
    page_ranges = _to_page_ranges(
        plan_searches(get_latest_responses(calls.where("page_no >= 0")))
    )
    blocks = _merge_reachable_ranges(
        page_ranges.withColumn(
            "origin", F.expr(f"page_no DIV {PAGES_PER_BLOCK} * {PAGES_PER_BLOCK}")
        )
    )
    search_totals = _merge_reachable_ranges(blocks.withColumn("origin", F.lit(0)))
    audited = first_pages(searches).join(
        search_totals.drop("page_no"), "search_id", "left"
    )
    return audited.fillna(
        {"last_page": 0, "pages_kept": 0, "n_fetched": 0, "ending": UNRECORDED}
    ).selectExpr(
        *SEARCH_COLUMNS,
        "last_page + 1 AS pages_planned",
        "int(pages_kept) AS pages_kept",
        "ending",
        "n_fetched",
        "advertised",
        "try_subtract(advertised, n_fetched) AS missing",
        f"{_VERDICT} AS verdict",
    )


def audit_fetch(searches: DataFrame, responses: DataFrame) -> DataFrame:
    """Audit searches from their recorded calls without extracting offers."""
    return audit_searches(searches, classify_calls(responses))


def keep_page_prefix(responses: DataFrame, audit: DataFrame) -> DataFrame:
    """Filter responses to the first `pages_kept` pages of each search in `audit`, and add the search's date `dt`."""
    valid_pages = number_pages(
        audit.selectExpr("search_id", "dt", "pages_kept - 1 AS last_kept"),
        ALL_PAGES,
        "last_kept",
    )
    # Force a sort-merge join: the optimizer estimates only one row per search and might broadcast the pages.
    return responses.join(valid_pages.drop("last_kept").hint("merge"), PAGE_KEY)


def _to_page_ranges(responses: DataFrame) -> DataFrame:
    """Convert pages to ranges for `_merge_reachable_ranges`. Page 0 also adds a `done` sentinel after the last page."""
    page_row = f"page_no, int(outcome = '{OK}'), n_offers, nullif(outcome, '{OK}')"
    sentinel_row = f"if(page_no = 0, last_page + 1, NULL), 0, 0, '{DONE}'"
    page_ranges = responses.selectExpr(
        "search_id",
        "if(page_no = 0, last_page, NULL) AS last_page",
        "if(page_no = 0, total, NULL) AS advertised",
        f"stack(2, {page_row}, {sentinel_row}) AS (page_no, pages_kept, n_fetched, ending)",
    )
    return page_ranges.dropna(subset="page_no")


def _merge_reachable_ranges(page_ranges: DataFrame) -> DataFrame:
    """Merge the page ranges that are reachable from page `origin` into a single range.

    A range starts at `page_no`, covers `pages_kept` successful pages, and has an `ending` if pagination stops there.
    It is reachable if the preceding ranges leave no gap and have no `ending`.
    """
    window = Window.partitionBy("search_id", "origin").orderBy(
        "page_no", F.expr(f"ending <=> '{DONE}'").desc()
    )
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    running_totals = {
        "n_before": F.sum("pages_kept").over(preceding),
        "stops": F.count("ending").over(preceding),
    }
    reachable = page_ranges.withColumns(running_totals).where(
        "origin + coalesce(n_before, 0) = page_no AND stops = 0"
    )
    merged = reachable.groupBy("search_id", "origin").agg(
        *(F.sum(name).alias(name) for name in ("pages_kept", "n_fetched")),
        *(F.max(name).alias(name) for name in ("ending", "last_page", "advertised")),
    )
    return merged.withColumnRenamed("origin", "page_no")
