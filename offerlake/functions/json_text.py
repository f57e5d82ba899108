"""Workarounds for the limits of Spark's JSON parsers.

The parsers reject nesting beyond 1,000 levels and oversized numbers, keys and strings, and they round decimals to
64-bit floats when re-serializing. These expressions replace such values with placeholders and restore them afterwards.
Guard them with a condition so that they run only on the rare rows that need them.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Deeply nested JSON is split into layers of this many levels, each of which Spark can parse.
LAYER_DEPTH = 256

# Maximum token sizes that Spark's parsers are guaranteed to accept.
MAX_NUMBER_BYTES = 1_000
MAX_KEY_BYTES = 50_000
MAX_STRING_BYTES = 20_000_000

_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NUMBER = r"[\d-][\d.eE+-]*+"
_UP_TO_BRACKET = rf'\G(?:[^"\[\]{{}}]++|{_STRING})*+[\[\]{{}}]'
_UP_TO_NUMBER = rf'\G((?:[^"\d-]++|{_STRING})*+)({_NUMBER})'
# Integers are copied verbatim, and up to 15 digits round-trip through a 64-bit float without loss.
_ONLY_SHORT_NUMBERS = (
    rf'\A(?:[^"\d]++|{_STRING}|(?:\d++|[\d.]{{1,16}}+)(?![\d.eE]))*+\z'
)
# Matches a string, a number, the text between them, or the remainder starting at an unterminated quote.
_TOKEN = rf'(?s){_STRING}|{_NUMBER}|[^"\d-]++|.++'
# Strings and numbers as defined by RFC 8259.
_VALID_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_VALID_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive expression once, no matter how often `body` references it."""
    return F.transform(F.array(value), body)[0]


def abridge_json(text: Column) -> Column:
    """Return abridged JSON that Spark can parse if and only if `text` is valid, or null if nothing needs abridging.

    Values nested below the first layer become `[]`, oversized numbers become the nearest 64-bit float, and oversized
    keys and strings become placeholders containing their SHA-256. Invalid values are left unchanged.
    """

    def prune(shortened_text: Column) -> Column:
        return F.coalesce(
            _prune_deep_nesting(shortened_text),
            F.when(shortened_text != text, shortened_text),
        )

    shortened = let(
        _tokens(text),
        lambda tokens: _replace_oversized_tokens(tokens, _token_placeholder),
    )
    return F.when(F.octet_length(text) > 2 * LAYER_DEPTH, let(shortened, prune))


def has_only_short_numbers(text: Column) -> Column:
    """Check that every number in valid JSON text can be parsed and re-serialized without losing precision."""
    return text.rlike(_ONLY_SHORT_NUMBERS)


def extract_lossless(text: Column, extract: Callable[[Column], Column]) -> Column:
    """Apply `extract` to valid JSON, preserving the original numbers, deeply nested values and oversized tokens.

    `extract` sees each of those as a marker-delimited placeholder string, which parsers leave unchanged.
    """
    # The markers include the text's hash, so they cannot collide with its content.
    deep_marker, number_marker, long_marker = (
        F.format_string(f"<{kind} %x>", F.xxhash64(text))
        for kind in ("deep", "number", "long")
    )

    def mask_segment(segment: Column) -> Column:
        is_shallow = segment["layer"] == 0
        next_is_deep = segment["next_layer"] > 0
        numbers_masked = F.regexp_replace(
            segment["text"],
            _UP_TO_NUMBER,
            F.format_string('$1"%1$s$2%1$s"', number_marker),
        )
        digits = F.hex(F.regexp_replace(segment["text"], rf"({_STRING})|\s++", "$1"))
        prefix = F.when(next_is_deep, F.concat(F.lit('"'), deep_marker))
        suffix = F.when(~next_is_deep, F.concat(deep_marker, F.lit('"')))
        return F.when(is_shallow, F.concat_ws("", numbers_masked, prefix)).otherwise(
            F.concat_ws("", digits, suffix)
        )

    def extract_fragments(tokens: Column) -> Column:
        def restore(fragment: Column) -> Column:
            with_deep_values = _restore_placeholders(
                F.regexp_replace(fragment, _marker_pattern(number_marker), ""),
                deep_marker,
                _from_hex,
            )
            return _restore_placeholders(
                with_deep_values,
                long_marker,
                lambda index: F.get(tokens, index.cast("int")),
            )

        shortened = _replace_oversized_tokens(
            tokens,
            lambda _, index: F.format_string('"%1$s%2$d%1$s"', long_marker, index),
        )
        masked = F.array_join(
            F.transform(let(shortened, _split_by_layer), mask_segment), ""
        )
        return F.transform(let(masked, extract), restore)

    return let(_tokens(text), extract_fragments)


def _tokens(text: Column) -> Column:
    """Split the text into chunks that concatenate to the original, with each oversized token in its own chunk."""
    may_be_oversized = (F.octet_length(text) > MAX_KEY_BYTES) | text.rlike(
        rf"[\d-][\d.eE+-]{{{MAX_NUMBER_BYTES}}}"
    )
    return F.when(
        may_be_oversized, F.regexp_extract_all(text, F.lit(_TOKEN), 0)
    ).otherwise(F.array(text))


def _replace_oversized_tokens(
    tokens: Column, make_placeholder: Callable[[Column, Column], Column]
) -> Column:
    """Concatenate the tokens, replacing each valid but oversized one with `make_placeholder(token, index)`."""

    def replace_token(token: Column, index: Column) -> Column:
        is_key = F.get(tokens, index + 1).rlike(r"\A\s*+:")
        size = F.octet_length(token)
        limit = (
            F.when(~token.startswith('"'), MAX_NUMBER_BYTES)
            .when(is_key, MAX_KEY_BYTES)
            .otherwise(MAX_STRING_BYTES)
        )
        is_oversized = (
            (size > MAX_NUMBER_BYTES)
            & (size > limit)
            & token.rlike(rf"\A(?:{_VALID_STRING}|{_VALID_NUMBER})\z")
        )
        return F.when(is_oversized, make_placeholder(token, index)).otherwise(token)

    return F.array_join(F.transform(tokens, replace_token), "")


def _token_placeholder(token: Column, _: Column) -> Column:
    """Return a short placeholder of the same JSON type. Keys share one if and only if they are equal once unescaped."""
    digest = F.sha2(F.coalesce(F.try_parse_json(token).cast("string"), token), 256)
    nearest_double = F.replace(
        F.format_string("%.17e", token.try_cast("double")),
        F.lit("Infinity"),
        F.lit("1e999"),
    )
    return F.when(
        token.startswith('"'), F.format_string('"<long text, SHA-256 %s>"', digest)
    ).otherwise(nearest_double)


def _prune_deep_nesting(text: Column) -> Column:
    """Replace values nested below the first layer with `[]`. Return null if there are none or any is invalid."""

    def extract_first_layer(segments: Column) -> Column:
        deep_layers = F.array_except(segments["layer"], F.array(F.lit(0)))
        all_valid = F.forall(
            deep_layers,
            lambda layer: _is_valid_value_list(_layer_text(segments, layer)),
        )
        return F.when(
            (F.size(deep_layers) > 0) & all_valid, _layer_text(segments, F.lit(0))
        )

    return let(_split_by_layer(text), extract_first_layer)


def _marker_pattern(marker: Column) -> Column:
    return F.format_string('"?%s"?', marker)


def _restore_placeholders(
    text: Column, marker: Column, decode: Callable[[Column], Column]
) -> Column:
    """Replace each placeholder delimited by `marker` with the result of applying `decode` to its content."""
    parts = F.split(text, _marker_pattern(marker))
    restored = F.transform(
        parts, lambda part, index: F.when(index % 2 == 0, part).otherwise(decode(part))
    )
    return F.array_join(restored, "")


def _from_hex(digits: Column) -> Column:
    return F.unhex(digits).cast("string")


def _split_by_layer(text: Column) -> Column:
    """Split the text at layer boundaries into segments with the fields `text`, `layer` and `next_layer`."""

    def scan_bracket(state: Column, chunk: Column) -> Column:
        is_opening = (chunk.endswith("[") | chunk.endswith("{")).cast("int")
        depth = state["depth"] + 2 * is_opening - 1
        offset = state["at"] + F.octet_length(chunk)
        boundary = F.struct(
            (offset - is_opening).alias("at"),
            F.floor(depth / LAYER_DEPTH).alias("layer"),
        )
        boundaries = F.when(
            (depth + 1 - is_opening) % LAYER_DEPTH == 0,
            F.array_append(state["cuts"], boundary),
        ).otherwise(state["cuts"])
        return F.struct(
            depth.alias("depth"), offset.alias("at"), boundaries.alias("cuts")
        )

    def slice_segment(start: Column, end: Column) -> Column:
        length = F.coalesce(end["at"], F.octet_length(text)) - start["at"]
        segment = F.substring(text.cast("binary"), start["at"] + 1, length).cast(
            "string"
        )
        return F.struct(
            segment.alias("text"),
            start["layer"].alias("layer"),
            end["layer"].alias("next_layer"),
        )

    return F.aggregate(
        F.regexp_extract_all(text, F.lit(_UP_TO_BRACKET), 0),
        F.expr(
            "named_struct('depth', 0, 'at', 0, 'cuts', array(named_struct('at', 0, 'layer', 0L)))"
        ),
        scan_bracket,
        lambda state: F.zip_with(
            state["cuts"],
            F.slice(state["cuts"], 2, F.size(state["cuts"])),
            slice_segment,
        ),
    )


def _layer_text(segments: Column, layer: Column) -> Column:
    """Concatenate a layer's values, replacing deeper ones with `[]`. Each non-root value gets a trailing comma."""

    def append_suffix(segment: Column) -> Column:
        next_layer = segment["next_layer"]
        return F.concat(
            segment["text"],
            F.when(next_layer > layer, "[]")
            .when(next_layer < layer, ",")
            .otherwise(""),
        )

    return F.array_join(
        F.transform(
            F.filter(segments, lambda segment: segment["layer"] == layer), append_suffix
        ),
        "",
    )


def _is_valid_value_list(values: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), values, F.lit("0]"))).isNotNull()
