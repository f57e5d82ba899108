"""Strict, schemaless JSON parsing, evaluated once per row."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.functions.json_values import (
    empty_objects_as_null,
    is_valid_document,
    to_json_line,
    parse_document,
    string_at,
)
from offerlake.session import apply_defaults


def with_computed(df: DataFrame, output_col: str, expression: Column) -> DataFrame:
    """Add an expensive column, ensuring it is evaluated only once per row.

    The optimizer would inline a plain projection into every downstream filter and lambda that uses it. A generator
    acts as an optimization barrier, and exploding a single-element array adds no rows.
    """
    return df.select("*", F.explode(F.array(expression)).alias(output_col))


def with_document(df: DataFrame, text: str, output_col: str = "document") -> DataFrame:
    """Parse the column `text` for `value_at` and related accessors; null unless it is exactly one valid JSON value."""
    apply_defaults(df.sparkSession)
    parsed, document = _build_parse_columns(text)
    return with_computed(df.select("*", parsed), output_col, document).drop("_sealed")


def with_offer_ref(lines: DataFrame) -> DataFrame:
    """Add `offer_ref`: the top-level id in the line's `payload` if that is a string, else null."""
    offer_ref = string_at(F.col("_document"), "$.id")
    return (
        with_document(lines, "payload", "_document")
        .withColumn("offer_ref", offer_ref)
        .drop("_document")
    )


def null_empty_objects(lines: DataFrame) -> DataFrame:
    """Add `cleaned`, the payload with empty objects replaced by null, and the replacement count `n_replaced`.

    Invalid JSON payloads pass through unchanged, with a null count.
    """
    payload = F.col("payload")
    is_valid = F.col("_document").isNotNull()
    cleaned = F.when(
        is_valid & payload.rlike(r"\{\s*\}"), empty_objects_as_null(payload)
    ).otherwise(payload)
    return (
        with_computed(with_document(lines, "payload", "_document"), "cleaned", cleaned)
        .withColumn(
            "n_replaced",
            F.when(
                is_valid,
                _count_opening_braces("payload") - _count_opening_braces("cleaned"),
            ),
        )
        .drop("_document")
    )


def to_json_lines(df: DataFrame, columns: list[str]) -> DataFrame:
    """Add `payload`, the given columns serialized as single-line JSON."""
    return df.withColumn("payload", to_json_line(*columns))


@cache
def _build_parse_columns(text: str) -> tuple[Column, Column]:
    parsed = F.col("_sealed")
    return parse_document(F.col(text)).alias("_sealed"), F.when(
        is_valid_document(parsed, F.col(text)), parsed
    )


def _count_opening_braces(text: str) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit("{")))
