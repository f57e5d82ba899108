"""Response parsing for both feeds: page validation, pagination metadata and offer extraction.

The input has the columns `source`, `page_no`, `status`, `content_range` and `body`. Parsing uses only narrow
transformations, so bodies are reduced to what a job needs before any shuffle. Larger expressions are cached, since
building each of their nodes takes several JVM calls.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.functions.json_text import (
    MAX_STRING_BYTES,
    extract_lossless,
    has_only_short_numbers,
    let,
)
from offerlake.functions.json_values import (
    ANY_OBJECT,
    MEMBERS,
    as_string,
    integer_at,
    is_abridged,
    value_at,
)
from offerlake.operators.documents import with_document
from offerlake.operators.versions import latest_per_key
from offerlake.protocol import RANGE

OK = "ok"
EMPTY = "empty"
HTTP_ERROR = "http_error"
MALFORMED = "malformed"
HEADERLESS = "headerless"
UNRECORDED = "unrecorded"

NO_CONTENT = 204
UNAUTHORIZED = 401
TOO_MANY_REQUESTS = 429

# First row, last row and total in the range feed's Content-Range header.
CONTENT_RANGE_PATTERN = r"(\d+)-(\d+)/(\d+)"

# JSON paths to the offers in each feed's response body. For the paged feed, results after the first are ignored.
RANGE_OFFERS_PATH = "$.resultats"
PAGED_RESULT_PATH = "$.results[0]"
PAGED_OFFERS_PATH = "$.results[0].hits"

_UNLIMITED_STRING_OPTIONS = {"maxStringLen": str(2**31 - 1)}


def call_failed() -> Column:
    """Return whether a call timed out or received an HTTP error. Never null."""
    return F.expr("status IS NULL OR status >= 400")


def deduplicate_calls(responses: DataFrame) -> DataFrame:
    """Deduplicate recorded calls by `response_id`."""
    return latest_per_key(responses, ["response_id"], ["response_id"])


def get_latest_responses(responses: DataFrame) -> DataFrame:
    """Return the latest response for each page, even if it failed and an earlier one succeeded."""
    return latest_per_key(responses, ["search_id", "page_no"], ["response_id"])


def with_content_range(responses: DataFrame) -> DataFrame:
    """Add `first_row`, `last_row` and `total_rows` from the Content-Range header; null if missing or malformed."""
    range_exprs = (
        f"try_cast(nullif(regexp_extract(content_range, r'{CONTENT_RANGE_PATTERN}', {group}), '') AS BIGINT) AS {name}"
        for group, name in enumerate(("first_row", "last_row", "total_rows"), start=1)
    )
    return responses.selectExpr("*", *range_exprs)


def classify_pages(responses: DataFrame) -> DataFrame:
    """Classify each response. Adds the parsed `document`, the columns of `with_content_range`, and:

    - `outcome`: `ok`; `http_error`; `empty` for a valid page without offers; `malformed` for an unparseable body or
      a first page missing its counts; `headerless` for a subsequent range page without a Content-Range header.
    - `n_offers`: the number of offers on an `ok` page, else 0.
    - `total` and `n_pages`: the total offer count and (paged feed only) page count reported by an `ok` page.
    """
    n_listed, n_pages, total = _page_count_columns()
    parsed_df = with_content_range(with_document(responses, "body")).select(
        "*", n_listed, n_pages, total
    )
    return parsed_df.withColumn("outcome", _classify_outcome()).selectExpr(
        "* EXCEPT (n_listed, total, n_pages)",
        f"if(outcome = '{OK}', n_listed, 0) AS n_offers",
        f"if(outcome = '{OK}', total, NULL) AS total",
        f"if(outcome = '{OK}', n_pages, NULL) AS n_pages",
    )


def with_content(responses: DataFrame) -> DataFrame:
    """Add the parsed body as `document`; null if the call failed or the range feed returned 204 No Content."""
    has_content = ~call_failed() & ~(_is_range_feed() & (F.col("status") == NO_CONTENT))
    content_df = responses.withColumn("_content", F.when(has_content, F.col("body")))
    return with_document(content_df, "_content").drop("_content")


@cache
def offer_list(element_type: str = "variant") -> Column:
    """Return the array of offers in a response's `document`, or null if there is no such array.

    If `element_type` is a struct, only its fields are read, and non-object elements become null.
    """
    paths = (RANGE_OFFERS_PATH, PAGED_OFFERS_PATH)
    return _by_feed(
        *(value_at(F.col("document"), path, f"array<{element_type}>") for path in paths)
    )


@cache
def offer_refs() -> Column:
    """Return the distinct string ids in `offer_list`."""
    ids = F.transform(offer_list("struct<id: variant>").getField("id"), as_string)
    return F.array_except(ids, F.expr("array(null)"))


@cache
def offer_payloads() -> Column:
    """Return the elements of `offer_list` as single-line JSON strings, preserving key order.

    VARIANT sorts keys, so the text is extracted from the raw body. A slower lossless fallback handles the rare
    bodies whose numbers, nesting depth or long tokens the fast path cannot preserve.
    """
    body = F.col("body")
    use_fast_path = has_only_short_numbers(body) & ~is_abridged(F.col("document"))
    texts = F.when(use_fast_path, _element_texts(body)).otherwise(
        extract_lossless(body, _element_texts)
    )
    all_objects = F.forall(offer_list(ANY_OBJECT), F.isnotnull)
    return let(
        F.when(F.col("document").isNotNull(), texts),
        lambda texts: F.when(all_objects, texts).otherwise(
            F.zip_with(offer_list(), texts, _as_json_text)
        ),
    )


def unnest_pages(responses: DataFrame) -> DataFrame:
    """Explode successful responses to one row per offer: zero-based `pos`, `offer_ref`, `n_fields` and `payload`."""
    pages_df = with_content(responses).withColumns(
        {"fields": offer_list(MEMBERS), "payload": offer_payloads()}
    )
    metadata_cols = [name for name in responses.columns if name != "body"]
    offers_df = pages_df.select(
        *metadata_cols,
        F.posexplode(F.arrays_zip("fields", "payload")).alias("pos", "offer"),
    )
    fields = F.col("offer.fields")
    n_fields = F.array_size(F.map_keys(fields))
    offer_ref = as_string(fields["id"])
    return offers_df.select(
        *metadata_cols,
        "pos",
        offer_ref.alias("offer_ref"),
        n_fields.alias("n_fields"),
        "offer.payload",
    )


@cache
def _page_count_columns() -> tuple[Column, Column, Column]:
    n_pages, n_hits = (
        integer_at(F.col("document"), f"{PAGED_RESULT_PATH}.{name}")
        for name in ("nbPages", "nbHits")
    )
    return (
        F.coalesce(F.array_size(offer_list(ANY_OBJECT)), F.lit(0)).alias("n_listed"),
        F.when(~_is_range_feed(), n_pages).alias("n_pages"),
        _by_feed(F.col("total_rows"), n_hits).alias("total"),
    )


@cache
def _classify_outcome() -> Column:
    result = _by_feed(
        *(
            value_at(F.col("document"), path, ANY_OBJECT)
            for path in ("$", PAGED_RESULT_PATH)
        )
    )
    header = F.coalesce("content_range", F.lit(""))
    has_counts = _by_feed(
        header.rlike(CONTENT_RANGE_PATTERN), F.col("n_pages").isNotNull()
    )
    return (
        F.when(call_failed(), HTTP_ERROR)
        .when(_is_range_feed() & (F.col("status") == NO_CONTENT), EMPTY)
        .when(result.isNull(), MALFORMED)
        .when(F.col("n_listed") == 0, EMPTY)
        .when((F.col("page_no") == 0) & ~has_counts, MALFORMED)
        .when(_is_range_feed() & (header == ""), HEADERLESS)
        .otherwise(OK)
    )


def _element_texts(body: Column) -> Column:
    range_texts = F.from_json(
        body, "resultats array<string>", _UNLIMITED_STRING_OPTIONS
    ).getField("resultats")
    results = F.from_json(
        body, "results array<struct<hits: array<string>>>", _UNLIMITED_STRING_OPTIONS
    ).getField("results")
    # Schema-based parsing fails if a later result has a different structure; fall back to the slower JSON path lookup.
    paged_texts = F.coalesce(
        F.get(results, 0).getField("hits"),
        F.from_json(F.get_json_object(body, PAGED_OFFERS_PATH), "array<string>"),
    )
    return _by_feed(range_texts, paged_texts)


def _as_json_text(offer: Column, text: Column) -> Column:
    # When read as a string, JSON null becomes SQL null, and a JSON string is unquoted unless it was too long to parse.
    is_verbatim = is_abridged(F.col("document")) & (
        F.octet_length(text) > MAX_STRING_BYTES
    )
    return F.when(
        text.isNotNull() & (as_string(offer).isNull() | is_verbatim), text
    ).otherwise(F.to_json(offer))


def _is_range_feed() -> Column:
    return F.expr(f"source = '{RANGE}'")


def _by_feed(range_expr: Column, paged_expr: Column) -> Column:
    return F.when(_is_range_feed(), range_expr).otherwise(paged_expr)
