"""Plan the pages to fetch for each search and build their HTTP requests.

The first page of a search is always requested, and its response alone determines the remaining pages.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.operators.days import with_day_bounds, with_search_day
from offerlake.operators.pages import (
    OK,
    UNRECORDED,
    classify_pages,
    get_latest_responses,
)
from offerlake.protocol import (
    DEFAULT_COUNTRY,
    DEFAULT_INDEX,
    PAGED_PAGE_SIZE,
    RANGE,
    RANGE_MAX_OFFSET,
    RANGE_PAGE_SIZE,
)
from offerlake.session import get_fan_out_partitions
from offerlake.sources.tables import spread

SEARCH_COLUMNS = ("search_id", "source", "keyword", "run_at", "dt")
PAGE_KEY = ["search_id", "page_no"]

ALL_PAGES = range(2**31 - 1)
FIRST_PAGE = ALL_PAGES[:1]
LATER_PAGES = ALL_PAGES[1:]

FIRST_ROW_RANGE = f"0-{RANGE_PAGE_SIZE - 1}"

# Pages are generated in blocks of this size, so a search with many pages is distributed across tasks.
PAGES_PER_BLOCK = 1024

# Maps each range feed query parameter to its source column.
RANGE_PARAMETERS = {
    "motsCles": "keyword",
    "minCreationDate": "min_creation_date",
    "maxCreationDate": "max_creation_date",
    "range": "row_range",
}

# Paged feed parameter template. Placeholders: keyword, page size, page number, min and max epoch second, country.
PAGED_PARAMETERS = (
    "query=%s&hitsPerPage=%s&page=%s"
    "&filters=published_at_timestamp>=%s AND published_at_timestamp<=%s AND offices.country_code:%s"
)


def first_pages(searches: DataFrame) -> DataFrame:
    """Return page 0 of each search, with its search date and, for the range feed, its `row_range`."""
    row_range = F.when(F.col("source") == RANGE, FIRST_ROW_RANGE)
    return with_search_day(searches).select(
        *SEARCH_COLUMNS, F.lit(0).alias("page_no"), row_range.alias("row_range")
    )


def with_last_page(first_responses: DataFrame) -> DataFrame:
    """Add `last_page` to classified first pages, derived from their reported totals and defaulting to 0.

    For the range feed, another page is requested as long as the previous one starts below the total. The final
    request therefore starts past the reported end, which picks up offers added during pagination.
    """
    # A total that overflows 64 bits is null and is treated as unbounded.
    remaining_rows = "coalesce(total_rows, 9223372036854775807) - first_row"
    last_page = f"""CASE
        WHEN outcome IS DISTINCT FROM '{OK}' THEN 0
        WHEN source != '{RANGE}' THEN greatest(n_pages, 1) - 1
        WHEN {remaining_rows} > 0 THEN ({remaining_rows} - 1) DIV {RANGE_PAGE_SIZE} + 1
        ELSE 0 END"""
    return first_responses.withColumn(
        "last_page", F.expr(f"int(least({last_page}, {ALL_PAGES[-1]}))")
    )


def cap_offsets(plans: DataFrame, max_offset: int = RANGE_MAX_OFFSET) -> DataFrame:
    """Cap `last_page` for the range feed, so pagination stops after the first page starting beyond `max_offset`."""
    max_page = f"greatest(floor(({max_offset} - first_row) / {RANGE_PAGE_SIZE}) + 1, 0)"
    return plans.withColumn(
        "last_page",
        F.expr(f"if(source = '{RANGE}', int(least(last_page, {max_page})), last_page)"),
    )


def plan_searches(first_responses: DataFrame) -> DataFrame:
    """Add the `last_page` to request to classified first pages, with the offset limit applied."""
    return cap_offsets(with_last_page(first_responses))


def number_pages(
    df: DataFrame,
    page_numbers: range,
    last_page_expr: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Explode each row into one row per `page_no` in `page_numbers`, up to the SQL expression `last_page_expr`.

    Page numbers are generated in blocks to keep arrays small. If `num_partitions` is set, the blocks are
    repartitioned before being exploded.
    """
    start = page_numbers[0]
    end = f"bigint(least({last_page_expr}, {page_numbers[-1]}))"
    block_start = F.expr(f"explode(sequence({start}L, {end}, {PAGES_PER_BLOCK}))")
    blocks = df.where(f"{last_page_expr} >= {start}").withColumn("at", block_start)
    if num_partitions:
        blocks = blocks.repartition(num_partitions, "search_id", "at")
    page_no = F.expr(
        f"explode(sequence(int(at), int(least(at + {PAGES_PER_BLOCK - 1}, {end}))))"
    )
    return blocks.withColumn("page_no", page_no).drop("at")


def expand_pages(plans: DataFrame, page_numbers: range = LATER_PAGES) -> DataFrame:
    """Return one row per page in `page_numbers` up to `last_page`, with its `row_range`."""
    pages = number_pages(
        plans, page_numbers, "last_page", get_fan_out_partitions(plans.sparkSession)
    )
    # Later pages are offset from the bounds the server returned for the first page, even if it was a partial page.
    bounds = ", ".join(
        f"try_add({bound}, page_no * {RANGE_PAGE_SIZE}L)"
        for bound in ("first_row", "last_row")
    )
    row_range = f"if(page_no = 0, '{FIRST_ROW_RANGE}', concat_ws('-', {bounds}))"
    row_range = f"if(source = '{RANGE}', {row_range}, NULL) AS row_range"
    return pages.selectExpr(*SEARCH_COLUMNS, "page_no", row_range, "last_page")


def union_pages(*page_dfs: DataFrame) -> DataFrame:
    """Union page DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, page_dfs)


def classify_calls(responses: DataFrame) -> DataFrame:
    """Classify recorded calls and drop the payload columns, which planning does not need."""
    return classify_pages(spread(responses)).drop("body", "document", "content_range")


def with_latest_responses(pages: DataFrame, calls: DataFrame) -> DataFrame:
    """Left join each page to its latest classified call. Unmatched pages get the outcome `unrecorded`."""
    latest_responses = get_latest_responses(calls).drop("source")
    return pages.join(latest_responses, PAGE_KEY, "left").fillna(
        {"outcome": UNRECORDED, "n_offers": 0}
    )


def first_pages_with_responses(searches: DataFrame, calls: DataFrame) -> DataFrame:
    """Return the first page of each search, joined to its latest response in the classified `calls`."""
    return with_latest_responses(first_pages(searches), calls.where("page_no = 0"))


def plan_pages(searches: DataFrame, calls: DataFrame) -> DataFrame:
    """Return all pages to request for each search, based on the classified `calls` for its first page."""
    return expand_pages(
        plan_searches(first_pages_with_responses(searches, calls)), ALL_PAGES
    )


def build_requests(
    pages: DataFrame, country: str = DEFAULT_COUNTRY, index: str = DEFAULT_INDEX
) -> DataFrame:
    """Add the HTTP request for each page, pushing the keyword, date and country filters down to the server.

    The range feed uses a GET with the `query` map. The paged feed uses a POST whose `request_body` wraps the
    parameter string `params`.
    """
    is_range = F.col("source") == RANGE
    query = F.create_map(
        *(
            part
            for name, column in RANGE_PARAMETERS.items()
            for part in (F.lit(name), F.col(column))
        )
    )
    param_values = (
        F.url_encode("keyword"),
        F.lit(PAGED_PAGE_SIZE),
        "page_no",
        "min_epoch",
        "max_epoch",
        F.lit(country),
    )
    body = F.struct(
        F.array(F.struct(F.lit(index).alias("indexName"), "params")).alias("requests")
    )
    requests = with_day_bounds(pages).withColumns(
        {
            "method": F.when(is_range, "GET").otherwise("POST"),
            "query": F.when(is_range, query),
            "params": F.when(
                ~is_range, F.format_string(PAGED_PARAMETERS, *param_values)
            ),
        }
    )
    return requests.withColumn("request_body", F.when(~is_range, F.to_json(body)))
