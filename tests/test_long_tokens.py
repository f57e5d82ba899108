"""Tests for synthetic offers whose numbers, keys and strings exceed Spark's JSON parser limits."""

import pytest

from offerlake.ingestion import queries as ingestion
from offerlake.operators import queries as operators
from tests.support import call, search

NUMBER = "9" * 1_001
KEY = 'ké\\"{}' * 12_000
DEEP = "[" * 1_100 + f'{{"{KEY}":{NUMBER}}}' + "]" * 1_100

# Each entry is (JSON text, expected id, expected field count).
ELEMENTS = [
    (f'{{"id":"a","n":{NUMBER},"fraction":-0.{NUMBER}E+7,"none":{{}}}}', "a", 4),
    (f'{{"{KEY}1":1,"{KEY}2":{{}},"{KEY}\\u0031":3,"id":"b"}}', "b", 3),
    (f'{{"id":"c","deep":{DEEP}}}', "c", 2),
    (NUMBER, None, None),
    ('"plain"', None, None),
    ('{"id":"d"}', "d", 1),
]
TEXTS = [text for text, _, _ in ELEMENTS]


def page(
    response_id: int, source: str, elements: list[str], truncate_at: int | None = None
) -> dict:
    elements_json = " ,\n".join(elements)
    bodies = {
        "range": f'{{"{KEY}" : {NUMBER}, "resultats": [{elements_json}]}}',
        "paged": f'{{"results": [{{"{KEY}": 0, "hits": [{elements_json}], "nbHits": {len(elements)}, "nbPages": 1}}]}}',
    }
    return call(
        response_id,
        response_id,
        0,
        source,
        bodies[source][:truncate_at],
        content_range=f"0-149/{len(elements)}",
    )


def test_pages_with_long_tokens_are_valid_unless_truncated(run):
    cases = [
        (source, truncate_at)
        for source in ("range", "paged")
        for truncate_at in (None, -1, 90_000, 30_000)
    ]
    responses = [
        page(i, source, TEXTS, truncate_at)
        for i, (source, truncate_at) in enumerate(cases)
    ]
    expected = [
        ("malformed", 0, None) if truncate_at else ("ok", len(TEXTS), len(TEXTS))
        for _, truncate_at in cases
    ]
    assert [
        row[3:] for row in run(operators.classify_pages, responses=responses)
    ] == expected


def test_unnest_preserves_every_element(run):
    responses = [page(i, source, TEXTS) for i, source in enumerate(["range", "paged"])]
    rows = [
        (text, ref, n_fields)
        for *_, ref, n_fields, text in run(operators.unnest_pages, responses=responses)
    ]
    assert [
        actual == expected for actual, expected in zip(rows, ELEMENTS * 2, strict=True)
    ] == [True] * len(rows)


def test_unnest_preserves_strings_over_twenty_million_characters(run):
    long_string = '"' + "x" * 20_000_001 + '"'
    elements = [f'{{"id":"a","text":{long_string}}}', long_string]
    responses = [page(0, "range", elements[:1]), page(1, "paged", elements[1:])]
    payloads = [row[-1] for row in run(operators.unnest_pages, responses=responses)]
    assert [
        actual == expected for actual, expected in zip(payloads, elements, strict=True)
    ] == [True, True]


@pytest.mark.parametrize("source", ["range", "paged"])
def test_ingests_offers_with_long_tokens_without_data_loss(run, source):
    query = {
        "range": ingestion.ingest_range_feed,
        "paged": ingestion.ingest_paged_feed,
    }[source]
    rows = run(query, searches=[search(1, source)], responses=[page(1, source, TEXTS)])
    expected = [
        text.replace(":{}", ":null") if source == "range" else text for text in TEXTS
    ]
    assert [(line_no, ref) for _, line_no, ref, _ in rows] == [
        (i + 1, row[1]) for i, row in enumerate(ELEMENTS)
    ]
    assert [row[-1] == text for row, text in zip(rows, expected)] == [True] * len(TEXTS)
