"""Tokenization, keyword matching and skill normalization for free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"

_WORD_CHARACTERS = r"\p{L}\p{N}"

# Java lookbehinds operate on whole code points only if the pattern itself contains a character above U+FFFF.
_SUPPLEMENTARY_LETTER = "\U00010000"


def fold_case(text: Column) -> Column:
    """Lowercase text. The dotted capital I is replaced first, since its lowercase form would split a word in two."""
    return F.lower(F.replace(text, F.lit("İ"), F.lit("i")))


def words(text: Column, min_length: int = 1) -> Column:
    """Tokenize text into lowercase runs of Unicode letters and digits, keeping duplicates. Null yields no tokens."""
    word_pattern = F.lit(f"[{_WORD_CHARACTERS}]{{{min_length},}}")
    return F.regexp_extract_all(fold_case(F.coalesce(text, F.lit(""))), word_pattern, 0)


def title_words(title: Column) -> Column:
    """Return a title's sorted, distinct words, excluding single characters from tags such as `(H/F)`."""
    return F.sort_array(F.array_distinct(words(title, min_length=2)))


def keyword_pattern(keyword: Column) -> Column:
    """Build a case-insensitive regex that matches a literal keyword with no adjacent letter or digit.

    The pattern matches the keyword first and then applies a lookbehind, which is about twice as fast as testing for a
    word boundary at every position.
    """
    escaped = F.regexp_replace(keyword, f"[^{_WORD_CHARACTERS}]", r"\\$0")
    return F.format_string(
        f"(?iu)%1$s(?<![{_WORD_CHARACTERS}{_SUPPLEMENTARY_LETTER}]%1$s)(?![{_WORD_CHARACTERS}])",
        escaped,
    )


def contains_keyword(text: Column, keyword: Column) -> Column:
    """Check whether the text contains a non-empty keyword as a whole word. Never returns null."""
    return F.coalesce(
        (keyword != "") & F.rlike(text, keyword_pattern(keyword)), F.lit(False)
    )


def normalize_skills(skills: Column) -> Column:
    """Trim, lowercase, deduplicate and sort skills, dropping null and empty ones. A null array becomes empty."""
    normalized = F.transform(
        F.coalesce(skills, F.array()), lambda skill: F.lower(F.trim(skill))
    )
    return F.sort_array(F.array_except(normalized, F.expr("array('', null)")))


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces and tabs."""
    return F.ltrim(line, F.lit(" \t")) == ""


def trim_to_null(text: Column) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def fill_unknown(text: Column) -> Column:
    """Replace null with `UNKNOWN`, the label that reports use for missing values."""
    return F.coalesce(text, F.lit(UNKNOWN))
