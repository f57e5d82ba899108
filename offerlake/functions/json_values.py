"""Typed accessors for schemaless JSON stored as VARIANT, and transformations of JSON text.

Spark's casts are lenient: they coerce the number 7 to "7" and the string "7" to 7. These accessors are strict and
return null on a JSON type mismatch, so that a type change in a feed never goes unnoticed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from offerlake.functions.json_text import abridge_json

# Types that match only JSON objects: the first reads no members, the second reads all of them.
ANY_OBJECT = "struct<>"
MEMBERS = "map<string, variant>"

# Matches from the end of the previous match through the next empty object, skipping string literals.
_UP_TO_EMPTY_OBJECT = r'\G((?:[^"{]+|"[^"\\]*(?:\\.[^"\\]*)*+"|\{(?!\s*\}))*+)\{\s*\}'


def parse_document(text: Column) -> Column:
    """Parse JSON text into a document. Validate it with `is_valid_document` and read it with `value_at`.

    Spark's parser ignores trailing content after the first value. To detect it, a document is an array of the parsed
    value followed by the text's hash: the hash is the second element only if the text was exactly one value.

    The parser also rejects very deep nesting and oversized tokens. Such text is still validated in full, but its
    document is abridged (see `is_abridged`).
    """
    checksum = F.xxhash64(text).cast("string")
    full_document, abridged_document = (
        F.try_parse_json(
            F.concat(F.lit("["), value, F.lit(","), checksum, F.lit(suffix))
        )
        for value, suffix in ((text, "]"), (abridge_json(text), ",true]"))
    )
    return F.coalesce(full_document, abridged_document)


def is_valid_document(document: Column, text: Column) -> Column:
    """Check that a document's source text is exactly one valid JSON value."""
    return F.try_variant_get(document, "$[1]", "bigint") == F.xxhash64(text)


def is_abridged(document: Column) -> Column:
    """Check whether a document contains `abridge_json` placeholders for values that Spark cannot parse."""
    return F.try_variant_get(document, "$[2]", "boolean").isNotNull()


def value_at(document: Column, path: str, as_type: str = "variant") -> Column:
    """Return the value at a path such as `$.offices[0]`, or null if it is missing or cannot be cast to `as_type`."""
    return F.try_variant_get(document, f"$[0]{path.removeprefix('$')}", as_type)


def as_string(value: Column) -> Column:
    """Decode a JSON string."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def as_integer(value: Column) -> Column:
    """Cast a JSON number to bigint if it has no fraction or exponent and fits in 64 bits."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def is_integer(value: Column) -> Column:
    """Check whether a value is a JSON integer, including one that overflows 64 bits."""
    return F.schema_of_variant(value).rlike(r"^(BIGINT|DECIMAL\((19|[23]\d),0\))$")


def as_number(value: Column) -> Column:
    """Cast any JSON number to double."""
    return F.when(json_type(value) == "number", value.try_cast("double"))


def string_at(document: Column, path: str) -> Column:
    """Return the JSON string at a path."""
    return as_string(value_at(document, path))


def integer_at(document: Column, path: str) -> Column:
    """Return the JSON integer at a path."""
    return as_integer(value_at(document, path))


def strings_at(document: Column, path: str, field: str) -> Column:
    """Extract the string `field` (null if missing) from each array element at a path, or null if there is no array."""
    elements = value_at(document, path, f"array<struct<{field}: variant>>")
    return F.transform(elements.getField(field), as_string)


def json_type(value: Column) -> Column:
    """Return `object`, `array`, `string`, `number`, `boolean` or `null`, or SQL null for a missing value."""
    type_names = F.expr(
        "map('STRING', 'string', 'OBJECT', 'object', 'ARRAY', 'array', 'VOID', 'null', 'BOOLEAN', 'boolean',"
        " 'BIGINT', 'number', 'DECIMAL', 'number', 'DOUBLE', 'number')"
    )
    return type_names[F.regexp_extract(F.schema_of_variant(value), "[A-Z]+", 0)]


def empty_objects_as_null(text: Column) -> Column:
    """Replace empty objects at any depth of valid JSON text with `null`, leaving all other characters unchanged.

    Warehouses cannot infer a type for `{}`. The replacement does not cascade: `{"a":{}}` becomes `{"a":null}`.
    """
    return F.regexp_replace(text, _UP_TO_EMPTY_OBJECT, "$1null")


def to_json_line(*columns: str) -> Column:
    """Serialize the columns as one JSON line, in the given order, with explicit nulls and unescaped accents."""
    options = {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    }
    return F.to_json(F.struct(*columns), options)
