"""Recursively decode content embedded in text: URL and Unicode escapes, base64 and compressed streams.

Decoded bytes are stored as one character per byte, so every layer is a string. A layer contains only the segment of
its parent that decoding changes, so the plain text around an encoded segment adds no overhead and is never lost.
"""

import binascii
import bz2
import html
import io
import lzma
import re
import unicodedata
import zlib
from array import array
from bisect import bisect_right
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import blake2b
from itertools import chain
from typing import NamedTuple

import zstandard

Span = tuple[int, int]

# Base64-encoded length of the shortest secret (14 characters).
_MIN_BASE64_LENGTH = 19

# Escapes nested deeper than this are not decoded, because every layer rescans its entire segment.
MAX_DEPTH = 256

# An escape whose leading character was repeatedly escaped the same way (e.g. %252541) is decoded in one step.
_URL_ESCAPE = re.compile(r"%(?:25)*(?:([0-9A-Fa-f]{2})|u([0-9A-Fa-f]{4}))")
_UNICODE_ESCAPE = re.compile(
    r"""\\(?:x[0-9A-Fa-f]{2}|u[0-9A-Fa-f]{4}|U000[0-9A-Fa-f]{5}|["'/\\nrt])"""
)
_CHARACTER_REFERENCE = re.compile(
    r"&(?:amp;)*((?:#[0-9]{1,7}|#[Xx][0-9A-Fa-f]{1,6}|[a-z]{2,8});)"
)
_CONTROL_CHARACTERS = str.maketrans("nrt", "\n\r\t")
# UTF-8 sequences in decoded bytes that may encode a confusable character.
_UTF8_SEQUENCE = re.compile(r"\xc2[\xa0\xad]|[\xe2\xe3\xef][\x80-\xbf]{2}")
# No-break and ideographic spaces, full-width ASCII, and zero-width characters.
_CONFUSABLE_CHARACTER = re.compile(
    r"[\xa0\u3000\uff01-\uff5e\xad\u200b-\u200d\u2060\ufeff]"
)
_ESCAPES = (
    _URL_ESCAPE,
    _UNICODE_ESCAPE,
    _CHARACTER_REFERENCE,
    _UTF8_SEQUENCE,
    _CONFUSABLE_CHARACTER,
)
_ESCAPE_START = re.compile(rf"[%\\&\xc2\xe2\xe3\xef{_CONFUSABLE_CHARACTER.pattern[1:]}")
_ESCAPED_WORD = re.compile(r".[!-~]*")

# Safe split points: a character that no secret, escape or base64 run contains, or the gap between two plain words.
_SAFE_BOUNDARY = re.compile(
    r"[\t!$()*,<>?@\[\]^`{|}~\u0100-\U0010ffff]|\s[\w.]{1,59}\s(?=\w)", re.ASCII
)
# Minimum distance from a split point to any escape, so escaped compressed data (partly printable) is not split.
_MARGIN = 64

# A run continues across a line break after a full-length line, as in MIME messages and PEM files.
_BASE64_RUN = re.compile(
    rf"[\w+/-]{{{_MIN_BASE64_LENGTH},}}(?:(?<=[\w+/-]{{60}})\r?\n[\w+/-]+)*", re.ASCII
)
_LINE_BREAK = re.compile(r"\r?\n")
_URL_SAFE_ALPHABET = str.maketrans("-_", "+/")

# Magic bytes of gzip, zlib, bzip2, xz and Zstandard streams.
_COMPRESSION_MAGIC = re.compile(
    r"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]|BZh[1-9]1AY|\xfd7zXZ\x00|\x28\xb5\x2f\xfd"
)
_BYTES = re.compile(r"[\x00-\xff]+")
# A stream that is too large to decompress is assumed to end where plain text resumes.
_PLAIN_TEXT = re.compile(
    r"(?<![\s!-~])\s*+(?:[!-~]++\s++){8}|[^\x00-\xff]|\Z", re.ASCII
)
_DECOMPRESSION_ERRORS = (
    zlib.error,
    OSError,
    EOFError,
    lzma.LZMAError,
    zstandard.ZstdError,
)
_MAX_DICTIONARY_BYTES = 128 * 1024 * 1024
_READ_BYTES = 256


@dataclass(frozen=True)
class Layer:
    """Text decoded from `parent` using `encoding`. `to_parent` maps a span of it to the source span in the parent."""

    text: str
    encoding: str = ""
    parent: "Layer | None" = None
    to_parent: Callable[[int, int], Span] | None = None
    depth: int = 0

    def inner(
        self,
        text: str,
        encoding: str,
        start: int,
        to_segment: Callable[[int, int], Span],
    ) -> "Layer":
        """Create a child layer decoded from the segment at `start`. `to_segment` maps its spans into that segment."""
        return Layer(
            text,
            encoding,
            self,
            lambda *span: tuple(start + offset for offset in to_segment(*span)),
            self.depth + 1,
        )

    def locate(self, start: int, end: int) -> tuple[Span, list[str]]:
        """Return the document span for a span of this layer, and the chain of encodings, outermost first."""
        layer, encodings = self, []
        while layer.parent is not None:
            start, end = layer.to_parent(start, end)
            encodings.append(layer.encoding)
            layer = layer.parent
        return (start, end), encodings[::-1]


class _DecompressedStream(NamedTuple):
    """The result of decompressing `length` bytes. `is_sound` is false if the stream is corrupt or truncated."""

    encoding: str
    content: bytes
    length: int
    is_sound: bool


def decode_layers(
    text: str, max_decompressed_size: int
) -> Iterator[tuple[Layer, bool]]:
    """Yield the text and all nested layers breadth-first, until decoding produces nothing new.

    Layers are deduplicated by content and location, which breaks cycles and avoids decoding a layer twice.
    Each is paired with a flag indicating whether it is decoded further. The flag is false only for compressed streams
    that would exceed the budget of `max_decompressed_size` characters, and for words still escaped at `MAX_DEPTH`.
    """
    queue, seen, budget = deque([Layer(text)]), set(), max_decompressed_size
    while queue:
        layer = queue.popleft()
        yield layer, True
        decompressed_layers, boundaries = [], [0]
        for start, stream in _decompress_streams(layer.text, lambda: budget):
            # Any span of the decompressed content maps to the entire compressed stream.
            child = layer.inner(
                stream.content.decode("latin-1"),
                stream.encoding,
                start,
                _full_span_mapper(stream.length),
            )
            boundaries += [start, start + stream.length] if stream.is_sound else []
            if len(child.text) <= budget:
                budget -= len(child.text)
                decompressed_layers.append(child)
            else:
                # Halving bounds the work caused by decompression bombs while leaving budget for other streams.
                budget //= 2
                yield child, False
        uncompressed_spans = zip(boundaries[::2], [*boundaries[1::2], len(layer.text)])
        unescaped_layers = (
            child
            for span in uncompressed_spans
            for child in _decode_escapes(layer, *span)
        )
        if layer.depth >= MAX_DEPTH:
            yield from ((word, False) for word in _escaped_words(layer))
            unescaped_layers = ()
        for child in chain(
            unescaped_layers, _decode_base64(layer), decompressed_layers
        ):
            digest = blake2b(
                child.text.encode(errors="surrogatepass"), digest_size=16
            ).digest()
            if (
                child.text
                and (dedup_key := (digest, child.locate(0, len(child.text))[0]))
                not in seen
            ):
                seen.add(dedup_key)
                queue.append(child)


def _decode_escapes(layer: Layer, start: int, end: int) -> Iterator[Layer]:
    """Yield each escaped segment with its first applicable escape type decoded. Deeper layers decode the rest."""
    for segment_start, segment_end in _find_escaped_spans(layer.text, start, end):
        segment = layer.text[segment_start:segment_end]
        for encoding, pattern, replace in (
            ("url", _URL_ESCAPE, lambda escape: chr(int(escape[1] or escape[2], 16))),
            ("unicode", _UNICODE_ESCAPE, lambda escape: _unescape_character(escape[0])),
            (
                "unicode",
                _CHARACTER_REFERENCE,
                lambda escape: html.unescape(f"&{escape[1]}"),
            ),
            (
                "unicode",
                _UTF8_SEQUENCE,
                lambda sequence: sequence[0].encode("latin-1").decode(errors="replace"),
            ),
            (
                "unicode",
                _CONFUSABLE_CHARACTER,
                lambda character: _normalize_character(character[0]),
            ),
        ):
            text, to_segment = _substitute(segment, pattern, replace)
            if text != segment:
                yield layer.inner(text, encoding, segment_start, to_segment)
                break


def _find_escaped_spans(text: str, start: int, end: int) -> Iterator[Span]:
    """Yield the spans around escapes in `text[start:end]`, widened so that no later match can cross a boundary."""
    while escape := _next_escape(text, start, end):
        span_start, lookback = None, 2 * _MARGIN
        while span_start is None:
            search_start = max(escape.start() - lookback, start)
            boundaries = (
                boundary.end()
                for boundary in _SAFE_BOUNDARY.finditer(
                    text, search_start, escape.start() - _MARGIN
                )
            )
            span_start = max(
                boundaries, default=start if search_start == start else None
            )
            lookback = 2 * lookback
        while escape:
            boundary = _SAFE_BOUNDARY.search(text, escape.end() + _MARGIN, end)
            start = boundary.end() if boundary else end
            escape = boundary and _next_escape(
                text, start - _MARGIN, min(start + _MARGIN, end)
            )
        yield span_start, start


def _next_escape(text: str, start: int, end: int) -> re.Match | None:
    """Return the first escape that begins in `text[start:end]`, or None."""
    matches = (
        pattern.match(text, prefix.start())
        for prefix in _ESCAPE_START.finditer(text, start, end)
        for pattern in _ESCAPES
    )
    return next(filter(None, matches), None)


def _escaped_words(layer: Layer) -> Iterator[Layer]:
    position = 0
    while escape := _next_escape(layer.text, position, len(layer.text)):
        word = _ESCAPED_WORD.match(layer.text, escape.start())
        yield layer.inner(
            word[0], "escapes", word.start(), _full_span_mapper(len(word[0]))
        )
        position = word.end()


def _full_span_mapper(length: int) -> Callable[[int, int], Span]:
    return lambda *_: (0, length)


def _unescape_character(escape: str) -> str:
    return (
        chr(int(escape[2:], 16))
        if escape[2:]
        else escape[1].translate(_CONTROL_CHARACTERS)
    )


def _normalize_character(character: str) -> str:
    return (
        ""
        if unicodedata.category(character) == "Cf"
        else unicodedata.normalize("NFKC", character)
    )


def _substitute(
    text: str, pattern: re.Pattern, replace: Callable[[re.Match], str]
) -> tuple[str, Callable]:
    """Replace every match, and return the new text with a function that maps its spans back to the original."""
    new_starts, new_ends, old_starts, old_ends = (array("i", [0]) for _ in range(4))

    def replace_and_record(match: re.Match) -> str:
        replacement = replace(match)
        new_starts.append(new_ends[-1] + match.start() - old_ends[-1])
        new_ends.append(new_starts[-1] + len(replacement))
        old_starts.append(match.start())
        old_ends.append(match.end())
        return replacement

    def get_source_span(position: int) -> Span:
        edit_index = bisect_right(new_starts, position) - 1
        if position < new_ends[edit_index]:
            return old_starts[edit_index], old_ends[edit_index]
        source_position = old_ends[edit_index] + position - new_ends[edit_index]
        return source_position, source_position + 1

    return pattern.sub(replace_and_record, text), lambda start, end: (
        get_source_span(start)[0],
        get_source_span(end - 1)[1],
    )


def _decode_base64(layer: Layer) -> Iterator[Layer]:
    for match in _BASE64_RUN.finditer(layer.text):
        encoded, to_run = _substitute(
            match[0].translate(_URL_SAFE_ALPHABET), _LINE_BREAK, lambda _: ""
        )
        # The payload may directly follow other letters, so try all four alignments.
        for offset in range(4):
            payload_end = len(encoded) - ((len(encoded) - offset) % 4 == 1)
            text = binascii.a2b_base64(encoded[offset:payload_end] + "==").decode(
                "latin-1"
            )
            # Bytes that look random may still contain a secret once their own layers are decoded.
            yield layer.inner(
                text, "base64", match.start(), _base64_span_mapper(offset, to_run)
            )


def _base64_span_mapper(
    offset: int, to_run: Callable[[int, int], Span]
) -> Callable[[int, int], Span]:
    return lambda start, end: to_run(
        offset + 4 * start // 3, offset + (4 * end + 2) // 3
    )


def _decompress_streams(
    text: str, get_budget: Callable[[], int]
) -> Iterator[tuple[int, _DecompressedStream]]:
    position = 0
    while magic := _COMPRESSION_MAGIC.search(text, position):
        stream = _inflate(text, magic.start(), get_budget())
        yield magic.start(), stream
        position = magic.start() + (stream.length if stream.is_sound else 1)


def _inflate(text: str, start: int, max_bytes: int) -> _DecompressedStream:
    """Decompress the stream at `start`, stopping at corrupt data or once the output exceeds `max_bytes`."""
    encoding, decompressor = {
        "\x1f": lambda: ("gzip", zlib.decompressobj(16 + zlib.MAX_WBITS)),
        "x": lambda: ("zlib", zlib.decompressobj()),
        "B": lambda: ("bzip2", bz2.BZ2Decompressor()),
        "\xfd": lambda: ("xz", lzma.LZMADecompressor(memlimit=_MAX_DICTIONARY_BYTES)),
        "(": lambda: ("zstd", zstandard.ZstdDecompressor().decompressobj()),
    }[text[start]]()
    content, position = io.BytesIO(), start
    while (
        not decompressor.eof
        and content.tell() <= max_bytes
        and (chunk := _BYTES.match(text, position, position + _READ_BYTES))
    ):
        # Zstandard accepts no output limit, but a chunk this small expands to a few megabytes at most.
        limit_args = () if encoding == "zstd" else (max_bytes + 1 - content.tell(),)
        try:
            content.write(
                decompressor.decompress(chunk[0].encode("latin-1"), *limit_args)
            )
        except _DECOMPRESSION_ERRORS:
            break
        position = chunk.end()
    is_too_large = content.tell() > max_bytes
    if is_too_large and not decompressor.eof:
        position = _PLAIN_TEXT.search(text, position).start()
    return _DecompressedStream(
        encoding,
        content.getvalue(),
        position - start - len(decompressor.unused_data),
        decompressor.eof or is_too_large,
    )
