"""Tests for secret scanning. All credentials in this file are fake."""

import base64
import bz2
import gzip
import html
import json
import lzma
import random
import re
import zlib
from hashlib import sha256
from urllib.parse import quote, unquote

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from offerlake.llm import layers
from offerlake.llm.queries import secret_spans
from offerlake.llm.secrets import find_secrets, redact_secrets, scan_secrets
from offerlake.sources.tables import create_small_table
from tests.llm.support import random_text
from tests.support import read_rows

SECRET = "password=made-up-value"

ENCODERS = {
    "url": lambda data: quote(data, safe="").replace("a", "%61").encode(),
    "unicode": lambda data: b"".join(b"\\u%04x" % byte for byte in data),
    "base64": base64.b64encode,
    "gzip": gzip.compress,
    "zlib": zlib.compress,
    "bzip2": bz2.compress,
    "xz": lzma.compress,
    "zstd": lambda data: zstandard.compress(b"pass word=made -up-value " + data),
}

FRAGMENTS = [
    *"token TOKEN api_key ſecret AKIA ABCDEF123456 0123456789abcdef = : ' \" %3d %25 🚀 x".split(),
    " ",
    "\n",
]


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text)
        if len(match[2]) >= 8
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 16
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=20).map("".join)
)
def test_plaintext_findings_match_reference_and_spans_are_in_bounds(text):
    findings = find_secrets(text)
    assert [
        finding[:3] for finding in findings if not finding.encodings
    ] == reference_spans(text)
    assert all(0 <= finding.start < finding.end <= len(text) for finding in findings)


@pytest.mark.parametrize(
    "path",
    [
        "url",
        "unicode",
        "base64",
        "url url",
        "unicode base64 url",
        *(f"base64 {name}" for name in ("gzip", "zlib", "bzip2", "xz", "zstd")),
        "unicode base64 gzip base64 zlib",
        " ".join(["base64"] * 12),
    ],
)
def test_nested_encodings_are_decoded_and_mapped_to_source_offsets(path):
    blob = SECRET.encode()
    for encoding in reversed(path.split()):
        blob = ENCODERS[encoding](blob)
    prefix = "🚀 some words, "
    longest = max(
        find_secrets(f"{prefix}{blob.decode()} more words"),
        key=lambda finding: finding.end - finding.start,
    )
    assert (longest.kind, longest.start) == ("assign", len(prefix))
    assert (
        longest.encodings == path.split()[: len(longest.encodings)]
        and longest.encodings
    )
    assert 0.75 * len(blob) < longest.end - longest.start <= len(blob)


def test_span_covers_only_the_encoded_secret():
    encoded = (
        "path/x"
        + base64.encodebytes(b" " * 99 + SECRET.encode() + b"  " + b" " * 99).decode()
    )
    [finding] = find_secrets(encoded)
    assert (
        base64.b64decode(encoded[finding.start : finding.end] + "==").decode() == SECRET
    )

    text = "a &amp; b tok\N{ZERO WIDTH SPACE}en&#61;\N{FULLWIDTH DIGIT ONE}2345678 c"
    [finding] = find_secrets(text)
    assert (text[: finding.start], text[finding.end :]) == ("a &amp; b ", " c")

    [finding] = find_secrets(quoted := quote(text))
    assert (quoted[: finding.start], quoted[finding.end :]) == (
        quote("a &amp; b "),
        quote(" c"),
    )


# Fake credentials, obfuscated so that they contain no long run of printable ASCII.
@pytest.mark.parametrize(
    "disguised",
    [
        "pass\N{ZERO WIDTH SPACE}word=hunter22",
        "\N{SOFT HYPHEN}".join(SECRET),
        "token\N{NO-BREAK SPACE}=\N{IDEOGRAPHIC SPACE}made-up-1",
        "".join(chr(ord(character) + 0xFEE0) for character in SECRET),
    ],
)
@pytest.mark.parametrize("depth", [1, 2])
def test_detects_unicode_obfuscated_secrets_inside_base64(disguised, depth):
    blob = disguised
    for _ in range(depth):
        blob = base64.b64encode(blob.encode()).decode().rstrip("=")
    expected = ("assign", 2, 2 + len(blob), ["base64"] * depth + ["unicode"] * 2)
    assert find_secrets(f"x {blob} y") == [expected]


def plainly_decoded(text: str) -> set[str]:
    """Return the text and all variants produced by recursively unescaping it in full, one escape type at a time."""
    unescaped = re.sub(r"\\u([0-9a-f]{4})", lambda match: chr(int(match[1], 16)), text)
    variants = {
        unquote(text, "latin-1"),
        unescaped,
        re.sub(r"&#?\w+;", lambda match: html.unescape(match[0]), text),
    }
    return {text}.union(*map(plainly_decoded, variants - {text}))


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.integers(),
    st.lists(st.sampled_from(["%{:02x}", "\\u{:04x}", "&#{};"]), max_size=3),
    st.booleans(),
)
def test_segment_decoding_detects_secrets_found_by_full_text_decoding(
    seed, escapes, use_base64
):
    rng = random.Random(seed)
    value = "made-up-" + "v" * rng.choice([0, 300])
    secret = (
        "token"
        + " " * rng.choice([0, 1, 200])
        + "="
        + " " * rng.choice([0, 1, 200])
        + value
    )
    for escape in escapes:
        secret = re.sub(
            r"[%&\\=]|(?<=k)e|v$", lambda match: escape.format(ord(match[0])), secret
        )
    prefix = (
        rng.choice(["x^2 ", "BZh91AY ", "100%25 ", ""])
        + random_text(rng, rng.randrange(60))
        + " "
    )
    text = f"{prefix}{secret} {random_text(rng, rng.randrange(60))}"
    assert any(
        layer[:end].endswith(value)
        for layer in plainly_decoded(text)
        for *_, end in reference_spans(layer)
    )
    start, end = len(prefix), len(prefix) + len(secret)
    if use_base64:
        text, start, end = (
            base64.b64encode(text.encode()).decode(),
            4 * start // 3,
            (4 * end + 2) // 3,
        )
    spans = [finding[1:3] for finding in find_secrets(text) if finding.kind == "assign"]
    assert (start, end) in spans and all(
        start <= span_start < span_end <= end for span_start, span_end in spans
    )


@pytest.mark.parametrize(
    "nested", ["&" + "amp;" * 400, "%" + "25" * 6_000, "&" + "#37;26" * 100]
)
def test_deeply_nested_escapes_have_bounded_cost_and_no_false_positives(nested):
    text = f"{random_text(random.Random(0), 200_000)} {nested} the end"
    assert [finding[:3] for finding in find_secrets(text)] == reference_spans(text)
    assert sum(
        len(layer.text) for layer, _ in layers.decode_layers(text, 0)
    ) < 1.2 * len(text)


def test_only_word_exceeding_max_depth_is_flagged_opaque():
    padding, nested = (
        random_text(random.Random(0), 100),
        "&" + "#37;26" * layers.MAX_DEPTH,
    )
    [finding] = find_secrets(f"{padding} {nested} {padding}")
    assert finding[:3] == ("opaque", len(padding) + 1, len(padding) + 1 + len(nested))


def test_detects_secret_spanning_escaped_newline_in_base64():
    [finding] = find_secrets(
        json.dumps(base64.encodebytes(b" " * 50 + SECRET.encode() + b" " * 50).decode())
    )
    assert (finding.kind, finding.encodings) == ("assign", ["unicode", "base64"])


def test_inline_decompression_bomb_span_excludes_trailing_text():
    bomb = gzip.compress(b" " * 20_000_000).decode("latin-1")
    suffix = random_text(random.Random(0), 500)
    [finding] = find_secrets(bomb + suffix, max_decoded=0)
    assert finding[:3] == ("opaque", 0, len(bomb))


def test_decompression_bomb_is_flagged_opaque():
    bomb = base64.b64encode(gzip.compress(b" " * 20_000_000)).decode()
    [finding] = find_secrets(f"x {bomb} y", max_decoded=0)
    assert finding[:3] == ("opaque", 2, 2 + len(bomb.rstrip("=")))


def test_quine_layer_is_decoded_once(monkeypatch):
    quine = layers._DecompressedStream("zlib", b"x\x9c quine", 8, is_sound=True)
    monkeypatch.setattr(layers, "_inflate", lambda text, start, max_bytes: quine)
    assert len(list(layers.decode_layers("x\x9c quine", 10**9))) == 2


def test_benign_encodings_and_corrupt_streams_produce_no_findings():
    benign = [
        quote("a b/c?d=e"),
        base64.b64encode(b"nothing to see here at all").decode(),
        "100%% x^2 &nope; \\u12",
    ]
    corrupt = [
        base64.b64encode(ENCODERS[name](b"x" * 99)[:12] + b"\xff" * 30).decode()
        for name in list(ENCODERS)[3:]
    ]
    assert find_secrets(" ".join(benign + corrupt)) == []


def test_redaction_preserves_rows_and_removes_all_secrets(spark):
    texts = [
        None,
        "",
        "clean",
        *[f"é token: '{'ab' * 20}' and {base64.b64encode(SECRET.encode()).decode()}"]
        * 2,
    ]
    docs_df = create_small_table(
        spark,
        [(text, 1) for text in [*texts, "a " * 500_000 + SECRET]],
        "text string, secrets int",
    )
    redacted_df = redact_secrets(docs_df)
    expected = [
        None,
        "",
        "clean",
        *["é [REDACTED]' and [REDACTED]=="] * 2,
        "a " * 500_000 + "[REDACTED]",
    ]
    assert redacted_df.collect() == [(text, 1) for text in expected]
    assert [row.secrets for row in scan_secrets(redacted_df).collect()] == [[]] * 6


def test_job_reports_counts_and_digest_of_plaintext_secret_spans(spark, any_corpus):
    expected = []
    for row in read_rows(any_corpus, "documents"):
        spans = reference_spans(row["text"] or "")
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        expected.append(
            (
                row["doc_id"],
                *counts,
                sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert sorted(secret_spans(spark, any_corpus).collect()) == sorted(expected)
