"""Tests for strict JSON parsing and replacing empty objects with null. The malformed inputs are synthetic."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from offerlake.functions.json_values import (
    as_integer,
    as_number,
    as_string,
    json_type,
    value_at,
)
from offerlake.operators.documents import null_empty_objects, with_document
from offerlake.operators.queries import to_json_lines
from offerlake.sources.tables import create_small_table
from offerlake.staging.profiling import profile_json_paths
from tests.support import read_rows, collect_rows

TEXTS = st.text(alphabet='{}[]"\\ ,:é 🚀\na', max_size=6)
VALUES = st.recursive(
    st.one_of(
        st.none(),
        st.booleans(),
        st.integers(),
        st.floats(allow_nan=False, allow_infinity=False),
        TEXTS,
    ),
    lambda children: st.one_of(
        st.lists(children, max_size=3), st.dictionaries(TEXTS, children, max_size=3)
    ),
    max_leaves=8,
)

INVALID_JSON = ["", " ", "{", '{"a":1} x', '{"a":1}{}', "1,2", "1]"]
INVALID_JSON += ["[1,]", "{'a':1}", "NaN", "01", '"a\tb"', '"\\x"', "{}//"]
VALID_JSON = [
    "null",
    " {} ",
    "-0",
    '""',
    '{"a":1,"a":2}',
    "1e400",
    '"\\ud83d"',
    "[" * 200 + "]" * 200,
]

VALID_JSON += [
    "[" * depth + '"]",{"a":[1]},[]' + "]" * depth
    for depth in (999, 1_000, 1_023, 1_024, 20_000)
]
INVALID_JSON += [
    "[" * 1_100 + inner + "]" * 1_100
    for inner in ("1,", "{]", '"', "[", "]", "]" * 1_100 + "[" * 1_100)
]
INVALID_JSON += [
    "[" * 1_100 + "]" * 844 + tail + "]" * 255 for tail in ("}", "]1", "][]")
]

LONG_NUMBER, LONG_KEY = "1" * 1_001, "k" * 50_001
VALID_JSON += [
    LONG_NUMBER,
    f"[-0.{LONG_NUMBER}e-{LONG_NUMBER}]",
    f'{{"{LONG_KEY}\\u00e9\\"" : "{LONG_NUMBER}"}}',
]
VALID_JSON += ["[" * 1_100 + f'{{"{LONG_KEY}":{LONG_NUMBER}}}' + "]" * 1_100]
INVALID_JSON += [
    fmt % LONG_NUMBER
    for fmt in ("0%s", "%s.", "+%s", "%s-1", "%s 1", "[%s", '%s"', "[%s,]", "{%s:1}")
]
INVALID_JSON += [
    fmt % LONG_KEY
    for fmt in ('{"%s\\x":1}', '{"%s\t":1}', '{"%s\\u12":1}', '{"%s"\f:1}', '["%s":1]')
]


def lines(spark, payloads):
    return create_small_table(
        spark, list(enumerate(payloads)), "line_id bigint, payload string"
    )


def cleaned(spark, payloads):
    return [
        (row.cleaned, row.n_replaced)
        for row in sorted(null_empty_objects(lines(spark, payloads)).collect())
    ]


def test_parses_only_payloads_with_exactly_one_valid_json_value(spark):
    parsed_df = with_document(
        lines(spark, VALID_JSON + INVALID_JSON), "payload"
    ).dropna(subset="document")
    assert sorted(
        row.payload for row in parsed_df.select("payload").collect()
    ) == sorted(VALID_JSON)


def test_getters_do_not_coerce_types(spark):
    expected = {
        "7": ("number", None, 7, 7.0),
        "7.0": ("number", None, None, 7.0),
        "7e0": ("number", None, None, 7.0),
        "9223372036854775808": ("number", None, None, 2.0**63),
        "7." + "0" * 1_000: ("number", None, None, 7.0),
        "-" + LONG_NUMBER: ("number", None, None, float("-inf")),
        '"7"': ("string", "7", None, None),
        "true": ("boolean", None, None, None),
        "null": ("null", None, None, None),
        "[7]": ("array", None, None, None),
        "{}": ("object", None, None, None),
    }
    columns = (
        getter(value_at(F.col("document"), "$"))
        for getter in (json_type, as_string, as_integer, as_number)
    )
    rows = (
        with_document(lines(spark, expected), "payload")
        .select("payload", *columns)
        .collect()
    )
    assert {row[0]: row[1:] for row in rows} == expected


def test_replaces_only_empty_objects_with_null(spark):
    cases = {
        "{}": ("null", 1),
        '{"a":{"b":{}}}': ('{"a":{"b":null}}', 1),
        '{"a": [{},[],[{ \t}]], "z": 1.50}': ('{"a": [null,[],[null]], "z": 1.50}', 2),
        '{"t":"é \\"{}\\"","{}":{ }}': ('{"t":"é \\"{}\\"","{}":null}', 1),
        '["\\\\",{}]': ('["\\\\",null]', 1),
        '"{}"': ('"{}"', 0),
        '{"a":' * 1_100
        + "{}"
        + "}" * 1_100: ('{"a":' * 1_100 + "null" + "}" * 1_100, 1),
        f'{{"{LONG_KEY}":{{}},"n":{LONG_NUMBER}}}': (
            f'{{"{LONG_KEY}":null,"n":{LONG_NUMBER}}}',
            1,
        ),
        '{"a":{}': ('{"a":{}', None),
        "": ("", None),
    }
    assert cleaned(spark, cases) == list(cases.values())


def test_cleaning_handles_multi_megabyte_lines(spark):
    value = {"text": '\\"{}' * 200_000, "parts": [{"a": {}}] * 50_000}
    [(text, n_replaced)] = cleaned(spark, [json.dumps(value)])
    assert (json.loads(text), n_replaced) == (
        value | {"parts": [{"a": None}] * 50_000},
        50_000,
    )


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(values=st.lists(VALUES, min_size=30, max_size=60), escape=st.booleans())
def test_cleaning_matches_stdlib_parser_and_is_idempotent(spark, values, escape):
    payloads = [json.dumps(value, ensure_ascii=escape) for value in values]
    cleaned_payloads = [text for text, _ in cleaned(spark, payloads)]
    expected = [
        json.loads(text, object_hook=lambda obj: obj or None) for text in payloads
    ]
    assert list(map(json.loads, cleaned_payloads)) == expected
    assert cleaned(spark, cleaned_payloads) == [(text, 0) for text in cleaned_payloads]


def test_offers_round_trip_through_json_lines(spark, awkward_dir):
    expected = {
        row["record_id"]: json.loads(
            json.dumps(row, default=lambda ts: ts.isoformat(timespec="microseconds"))
        )
        for row in read_rows(awkward_dir, "offers")
    }
    encoded = collect_rows(to_json_lines(spark, awkward_dir))
    assert {row["record_id"]: json.loads(row["payload"]) for row in encoded} == expected
    assert not any("\n" in row["payload"] or "\r" in row["payload"] for row in encoded)


def test_profiling_handles_deep_nesting_and_skips_non_objects(spark):
    nested_json = '{"a":' * 300 + "[1,1]" + "}" * 300
    partition_exprs = ("'range' AS source", "DATE '2024-01-01' AS dt")
    df = lines(spark, [nested_json, '{"a":NaN}', "[{}]"]).selectExpr(
        *partition_exprs, "payload"
    )
    profile = {
        row.path: (row.json_type, row.n_values, row.n_lines)
        for row in profile_json_paths(df).collect()
    }
    assert len(profile) == 301
    assert profile["$" + ".a" * 300 + "[]"] == ("number", 2, 1)
