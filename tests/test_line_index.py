"""Tests for assigning line numbers in the raw zone using the manifest line index."""

import json
from datetime import date
from pathlib import Path

import pytest

from offerlake.cli import main
from offerlake.sources import line_index
from offerlake.sources.raw_zone import JsonLines, RawZone
from tests.support import options

NAME = "range/offres_2024-01-15.json"
LINES = [f"\N{BYTE ORDER MARK}{i}" if i % 3 else str(i) for i in range(60)]


@pytest.fixture
def zone(spark, lake, monkeypatch) -> RawZone:
    """Write a daily partition as many files, some starting with a byte order mark, and reopen the raw zone."""
    monkeypatch.setitem(JsonLines.options, "maxRecordsPerFile", "7")
    payload = "if(id % 3 = 0, '', '\N{BYTE ORDER MARK}') || id AS payload"
    lake.raw.land_ndjson(
        spark.range(60).selectExpr(
            "id", "'range' AS source", "DATE '2024-01-15' dt", payload
        ),
        ["id"],
    )
    return RawZone(spark, lake.raw.root)


def collect_numbered_lines(df) -> list[tuple]:
    return sorted((row.line_no, row.payload) for row in df.collect())


def test_lines_are_numbered_in_one_scan_without_a_shuffle(
    spark, zone, as_if_large, monkeypatch
):
    monkeypatch.setattr(
        "offerlake.sources.raw_zone.count_lines",
        lambda _: pytest.fail("Lines were counted again."),
    )
    lines_df = zone.read_numbered()
    plan = lines_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan text") == 1
    assert plan.count("Exchange") == plan.count("BroadcastExchange") == 1
    assert lines_df._jdf.sparkSession().equals(spark._jsparkSession)
    assert collect_numbered_lines(lines_df) == list(enumerate(LINES, start=1))


def test_read_respects_max_partition_bytes_with_skewed_file_sizes(
    spark, lake, monkeypatch
):
    monkeypatch.setitem(JsonLines.options, "maxRecordsPerFile", "1")
    payload = "repeat('x', if(id < 4, 10000, 1)) AS payload"
    lake.raw.land_ndjson(
        spark.range(40).selectExpr(
            "id", "'range' AS source", "DATE '2024-01-15' dt", payload
        ),
        ["id"],
    )
    with options(spark, {"spark.sql.files.maxPartitionBytes": "25000"}):
        lines_df = lake.raw.read_numbered()
    assert collect_numbered_lines(lines_df) == [
        (i + 1, "x" * (10_000 if i < 4 else 1)) for i in range(40)
    ]
    by_task = lines_df.selectExpr(
        "spark_partition_id() AS task", "length(payload) AS n_bytes"
    ).groupBy("task")
    assert max(n_bytes for _, n_bytes in by_task.sum("n_bytes").collect()) <= 25_000


def test_line_numbers_are_unchanged_when_index_exceeds_broadcast_limit(
    zone, monkeypatch
):
    monkeypatch.setattr(line_index, "MAX_BROADCAST_FILES", 1)
    assert collect_numbered_lines(zone.read_numbered()) == list(
        enumerate(LINES, start=1)
    )


def test_read_supports_manifest_without_index(zone):
    (path,) = Path(zone.root, NAME).glob("[0-9]*")
    manifest = json.loads(path.read_text())
    assert sum(file["n_lines"] for file in manifest.pop("files")) == len(LINES)
    path.write_text(json.dumps(manifest))
    path.with_name(f".{path.name}.crc").unlink()
    assert collect_numbered_lines(zone.read_numbered()) == list(
        enumerate(LINES, start=1)
    )


def test_read_fails_on_unindexed_file(zone):
    Path(zone.root, zone.days()[0].folder, "part-99999.txt").write_text("stray\n")
    with pytest.raises(Exception, match="has changed since its lines were counted"):
        zone.read_numbered().collect()


def test_read_page_prunes_files_outside_line_range(zone, lake, capsys):
    page_df = zone.read_page(NAME, 20, 3)
    assert collect_numbered_lines(page_df) == list(enumerate(LINES, start=1))[19:22]
    assert len(page_df.inputFiles()) <= 2
    assert zone.read_page(NAME, 61, 3).isEmpty()
    main(["lines", NAME, "--lake", lake.root, "--first", "58", "--rows", "1"])
    assert "|57|range|2024-01-15|58|" in capsys.readouterr().out.replace(" ", "")


def list_part_files(zone: RawZone) -> list[Path]:
    return sorted(Path(zone.root, zone.days()[0].folder).glob("part-*"))


def corrupt_file(path: Path, content: bytes) -> None:
    """Overwrite a file and delete its CRC sidecar to simulate corruption on storage without built-in checksums."""
    path.write_bytes(content)
    path.with_name(f".{path.name}.crc").unlink(missing_ok=True)


def test_read_fails_on_missing_file(zone):
    list_part_files(zone)[1].unlink()
    with pytest.raises(FileNotFoundError, match="1 of"):
        zone.read_numbered()


def test_verify_reports_exactly_the_files_that_differ_from_manifest(
    zone, lake, as_if_large, capsys
):
    assert zone.verify().isEmpty()
    deleted, emptied, truncated, altered = [
        path for path in list_part_files(zone) if path.read_text().count("\n") == 7
    ][:4]
    deleted.unlink()
    corrupt_file(emptied, b"")
    corrupt_file(
        truncated, b"".join(truncated.read_bytes().splitlines(keepends=True)[:2])
    )
    corrupt_file(altered, altered.read_bytes()[:-2] + b"x\n")
    corrupt_file(unindexed := truncated.with_name("part-99999.txt"), b"stray\n")
    assert {row.name: row[2:] for row in zone.verify().collect()} == {
        deleted.name: ("missing", 7, 0),
        emptied.name: ("missing", 7, 0),
        truncated.name: ("resized", 7, 2),
        altered.name: ("altered", 7, 7),
        unindexed.name: ("stray", 0, 1),
    }
    assert zone.verify(since=date(2024, 1, 16)).isEmpty()
    main(["verify", "--lake", lake.root])
    assert (
        f"|{zone.days()[0].folder}|{altered.name}|altered|"
        in capsys.readouterr().out.replace(" ", "")
    )


def test_verify_reports_all_lines_missing_when_directory_is_deleted(zone):
    partition_dir = list_part_files(zone)[0].parent
    for path in partition_dir.iterdir():
        path.unlink()
    partition_dir.rmdir()
    faults = zone.verify().collect()
    assert {row.fault for row in faults} == {"missing"} and sum(
        row.lines_listed for row in faults
    ) == len(LINES)


def test_read_and_verify_support_index_without_checksums(zone):
    (path,) = Path(zone.root, NAME).glob("[0-9]*")
    manifest = json.loads(path.read_text())
    for file in manifest["files"]:
        del file["checksum"]
    corrupt_file(path, json.dumps(manifest).encode())
    assert zone.verify().isEmpty()
    assert collect_numbered_lines(zone.read_numbered()) == list(
        enumerate(LINES, start=1)
    )
