"""Detect and redact credentials, including those inside nested encodings.

Every layer that `layers.decode_layers` yields is scanned with the same patterns, and each match is mapped back to its
character span in the original document.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.llm.layers import decode_layers
from offerlake.llm.tasks import apply_text_udf

# Patterns by kind: a value assigned to a sensitive key name, a cloud access key id, and a long hexadecimal string.
PATTERNS = {
    "assign": re.compile(
        r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        re.IGNORECASE | re.ASCII,
    ),
    "access": re.compile(r"AKIA[A-Z0-9]{12,}"),
    "hex": re.compile(r"[0-9a-f]{32,}"),
}
MIN_ASSIGNED_CHARS = 8

# Marks a span too large or too deeply nested to decode, such as a decompression bomb. It may still contain secrets.
OPAQUE = "opaque"
KINDS = (*PATTERNS, OPAQUE)

# Per-document decompression limit: a fixed number of characters plus a multiple of the document's length.
MAX_DECODED_CHARS = 32 * 1024 * 1024
_MAX_DECODE_RATIO = 32

PLACEHOLDER = "[REDACTED]"

_FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, encodings: array<string>>>"
)


class Finding(NamedTuple):
    """A match at code point offsets [start, end) of a document. `encodings` is empty for a plaintext match."""

    kind: str
    start: int
    end: int
    encodings: list[str]


def scan_secrets(
    docs: DataFrame,
    text_col: str = "text",
    output_col: str = "secrets",
    max_decoded: int = MAX_DECODED_CHARS,
) -> DataFrame:
    """Scan each full text and add a column of `Finding`s, sorted by start and then `KINDS` order, without a shuffle.

    Within a layer, matches of one kind are leftmost and non-overlapping; different kinds may overlap. An assignment's
    span includes the key name. Null or empty texts have no findings, duplicate rows are preserved, and empty input
    returns no rows. Other columns pass through; an existing `output_col` is overwritten.
    """

    def scan(texts: pa.Array) -> pa.Array:
        fields = zip(
            Finding._fields,
            (pa.string(), pa.int64(), pa.int64(), pa.list_(pa.string())),
        )
        return pa.array(
            [find_secrets(text, max_decoded) for text in texts.to_pylist()],
            pa.list_(pa.struct(fields)),
        )

    return docs.withColumn(output_col, apply_text_udf(scan, _FINDINGS_SCHEMA, text_col))


def redact_secrets(
    docs: DataFrame, text_col: str = "text", max_decoded: int = MAX_DECODED_CHARS
) -> DataFrame:
    """Replace every span that `scan_secrets` finds with `PLACEHOLDER`, merging overlapping or adjacent spans.

    All rows and other columns are preserved, and null texts remain null.
    """

    def redact(texts: pa.Array) -> pa.Array:
        # Return null for texts without findings to avoid serializing them back to the JVM.
        return pa.array(
            [
                _redact_text(text, find_secrets(text, max_decoded))
                for text in texts.to_pylist()
            ],
            pa.string(),
        )

    return docs.withColumn(
        text_col, F.coalesce(apply_text_udf(redact, "string", text_col), text_col)
    )


def find_secrets(text: str, max_decoded: int = MAX_DECODED_CHARS) -> list[Finding]:
    """Return the findings in one text, deduplicated across layers by keeping the shallowest match."""
    findings: dict[tuple[int, int, int], Finding] = {}
    for layer, is_decoded in decode_layers(
        text, max_decoded + _MAX_DECODE_RATIO * len(text)
    ):
        for kind, span in (
            _iter_matches(layer.text)
            if is_decoded
            else [(OPAQUE, (0, len(layer.text)))]
        ):
            (start, end), encodings = layer.locate(*span)
            findings.setdefault(
                (start, KINDS.index(kind), end), Finding(kind, start, end, encodings)
            )
    return [findings[key] for key in sorted(findings)]


def _iter_matches(text: str) -> Iterator[tuple[str, tuple[int, int]]]:
    for kind, pattern in PATTERNS.items():
        if kind != "assign":
            yield from ((kind, match.span()) for match in pattern.finditer(text))
        elif "=" in text or ":" in text:
            yield from (
                (kind, m.span())
                for m in pattern.finditer(text)
                if len(m["value"]) >= MIN_ASSIGNED_CHARS
            )


def _redact_text(text: str, findings: list[Finding]) -> str | None:
    parts, cursor = [], 0
    for finding in findings:
        if finding.start > cursor or not parts:
            parts += [text[cursor : finding.start], PLACEHOLDER]
        cursor = max(cursor, finding.end)
    return "".join([*parts, text[cursor:]]) if parts else None
