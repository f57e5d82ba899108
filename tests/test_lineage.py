"""Tests for the lineage from raw lines to the searches that produced them. The feed responses are synthetic."""

from datetime import date

import pytest

from offerlake.cli import main
from offerlake.ingestion.landing import (
    OnError,
    select_latest_runs,
    fetch,
    ingest,
    stage,
)
from offerlake.ingestion.lineage import read_keyword, trace_lines
from offerlake.sources.lake import Lake
from offerlake.sources.raw_zone import JsonLines
from offerlake.sources.tables import SCHEMAS, create_small_table
from tests.support import paged_call, replay, search

NAME = "paged/offres_2024-01-15.json"
FIRST_RUN = [
    (1, "a", 1, "data", 1),
    (2, "b", 1, "data", 2),
    (3, "c", 1, "data", 3),
    (4, "d", 1, "data", 4),
    (5, "b", 2, "Data", 1),
    (6, "e", 2, "Data", 2),
]


@pytest.fixture
def landed(spark, tmp_path, lake, monkeypatch) -> Lake:
    """Ingest one day for two keywords that both return offer b, writing one file per line, and reopen the lake."""
    monkeypatch.setitem(JsonLines.options, "maxRecordsPerFile", "1")
    calls = [
        paged_call(1, 2, 0, "be"),
        paged_call(2, 1, 1, "cd", n_pages=2),
        paged_call(3, 1, 0, "ab", n_pages=2),
    ]
    ingest(
        *replay(
            spark, tmp_path / "first", [search(2, keyword="Data"), search(1)], calls
        ),
        lake
    )
    return Lake(spark, lake.root)


def collect_lineage(lake: Lake, since: date = date.min) -> list[tuple]:
    return [
        row[2:] for row in trace_lines(lake, since).orderBy("dt", "line_no").collect()
    ]


def test_lineage_is_preserved_after_uncommitted_or_partial_rerun(
    spark, tmp_path, landed
):
    searches = [search(0, keyword="Data"), search(3)]
    calls = [paged_call(4, 0, 0, "x"), paged_call(5, 3, 0, "yz", n_pages=2)]
    rerun = replay(spark, tmp_path / "rerun", searches, calls)
    uncommitted_batch = fetch(*rerun, landed)
    stage(uncommitted_batch.calls, select_latest_runs(uncommitted_batch), landed)
    assert collect_lineage(landed) == FIRST_RUN

    ingest(*rerun, landed, OnError.SKIP)
    assert collect_lineage(landed) == [
        (1, "x", 0, "Data", 1),
        *((line_no + 1, *rest) for line_no, *rest in FIRST_RUN[:4]),
    ]


def test_lines_written_outside_ingestion_have_null_lineage(spark, landed):
    lines = [
        (1, "paged", date(2024, 1, 14), "[]"),
        (2, "paged", date(2024, 1, 15), '{"id":"z"}'),
    ]
    landed.raw.land_ndjson(
        create_small_table(spark, lines, SCHEMAS["raw_lines"]), ["line_id"]
    )
    assert collect_lineage(landed) == [
        (1, None, None, None, None),
        (1, "z", None, None, None),
    ]
    assert collect_lineage(landed, since=date(2024, 1, 16)) == []


def test_read_keyword_prunes_unrelated_files(landed, capsys):
    lines_df = read_keyword(landed, NAME, "Data")
    assert sorted(lines_df.select("line_no", "payload").collect()) == [
        (5, '{"id":"b"}'),
        (6, '{"id":"e"}'),
    ]
    assert len(lines_df.inputFiles()) == 2
    assert read_keyword(landed, NAME, "never").isEmpty()
    assert read_keyword(landed, "range/offres_2024-01-15.json", "data").isEmpty()
    main(["lines", NAME, "--lake", landed.root, "--keyword", "data"])
    assert capsys.readouterr().out.count('{"id":') == 4
