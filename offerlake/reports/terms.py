"""Match watched terms against offer text in bulk."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.functions.dates import epoch_day
from offerlake.functions.offers import has_office_in
from offerlake.functions.text import fold_case, keyword_pattern, normalize_skills, words
from offerlake.operators.filters import SEARCHED_TEXTS
from offerlake.operators.skew import fits_broadcast, salted_join
from offerlake.protocol import (
    DEFAULT_COUNTRY,
    PAGED,
    PAGED_PAGE_SIZE,
    RANGE,
    RANGE_PAGE_SIZE,
)

# Above this word count, deduplicating a text's words is cheaper than processing every occurrence.
_LONG_TEXT_THRESHOLD = 200


def find_terms(offers: DataFrame, terms: DataFrame) -> DataFrame:
    """Return one row per offer and `term` with a whole-word match, with `in_title` and `in_description` flags.

    Texts are tokenized once and joined to each term on its longest word, so the cost does not grow with the number
    of terms. Only terms that contain more than that word, such as `big data` or `c++`, then need a regex match.
    """
    anchors = _build_term_anchors(terms)
    passthrough_cols = [name for name in offers.columns if name not in SEARCHED_TEXTS]
    texts = offers.selectExpr(
        *passthrough_cols,
        "stack(2, true, title, false, description) AS (is_title, text)",
    )
    tokenized = texts.withColumn("words", F.array_append(words(F.col("text")), ""))
    postings = tokenized.selectExpr(
        "*",
        f"explode(if(size(words) > {_LONG_TEXT_THRESHOLD}, array_distinct(words), words)) AS word",
    )
    if fits_broadcast(anchors):
        candidates = postings.join(F.broadcast(anchors), "word")
    else:
        text_key = ["offer_id", "is_title"]
        candidates = salted_join(
            postings.select(*text_key, "word"), anchors, ["word"], text_key
        ).join(texts, text_key)
    matches = candidates.groupBy(*passthrough_cols, "term").agg(
        F.expr(
            "bool_or(is_title AND (pattern IS NULL OR text RLIKE pattern)) AS in_title"
        ),
        F.expr(
            "bool_or(NOT is_title AND (pattern IS NULL OR text RLIKE pattern)) AS in_description"
        ),
    )
    return matches.where("in_title OR in_description")


def tag_offers_by_term(offers: DataFrame, terms: DataFrame) -> DataFrame:
    """Tag offers with the terms they mention; `in_skills` flags terms that are also listed as a skill."""
    matches = find_terms(
        offers.select(
            "offer_id",
            *SEARCHED_TEXTS,
            normalize_skills(F.col("skills")).alias("skills"),
        ),
        terms,
    )
    in_skills = F.array_contains("skills", F.lower("term")).alias("in_skills")
    return matches.select("offer_id", "term", "in_title", "in_description", in_skills)


def run_stored_searches(
    offers: DataFrame, terms: DataFrame, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Count the offers and pages that each feed's daily search would return per term and day."""
    source = F.col("source")
    search_day = F.when(source == RANGE, F.col("created_at").cast("date")).when(
        (source == PAGED) & has_office_in(country),
        epoch_day(F.col("published_at_timestamp")),
    )
    searchable_offers = offers.select(
        "offer_id", "source", search_day.alias("dt"), *SEARCHED_TEXTS
    ).dropna(subset="dt")
    match_counts = (
        find_terms(searchable_offers, terms)
        .groupBy("term", "source", "dt")
        .agg(F.count("*").alias("n_offers"))
    )
    page_size = F.when(source == RANGE, RANGE_PAGE_SIZE).otherwise(PAGED_PAGE_SIZE)
    return match_counts.withColumn("n_pages", F.ceil(F.col("n_offers") / page_size))


def _build_term_anchors(terms: DataFrame) -> DataFrame:
    """Return each term with its longest `word` as a join key, and a regex `pattern` if it contains more than that."""
    term = F.col("term")
    longest_word = F.array_max(
        F.transform(
            words(term), lambda word: F.struct(F.length(word), word.alias("word"))
        )
    )
    # Terms with no letters or digits join on the empty string, which is appended to every text's words.
    anchors = terms.where(term != "").select(
        "term", F.coalesce(longest_word["word"], F.lit("")).alias("word")
    )
    return anchors.withColumn(
        "pattern", F.when(F.col("word") != fold_case(term), keyword_pattern(term))
    )
