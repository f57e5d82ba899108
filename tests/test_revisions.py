"""Test diffing and restoring raw partition versions. All lines and offers are synthetic."""

from datetime import date, datetime, timedelta, timezone

import pytest

from offerlake.cli import main
from offerlake.ingestion.landing import ingest, republish
from offerlake.ingestion.lineage import trace_lines
from offerlake.ingestion.retention import expire_publications
from offerlake.ingestion.revisions import diff_publications, restore_shrunken_days
from offerlake.sources.raw_zone import LINE_SCHEMA, RawZone
from offerlake.sources.tables import create_small_table
from tests.support import read_zone_lines, landed_ids, paged_call, replay, search

MONDAY = date(2024, 1, 15)
TUESDAY = date(2024, 1, 16)


def publish(zone: RawZone, days: dict) -> None:
    rows = [
        (payload, "range", day, position)
        for day, payloads in days.items()
        for position, payload in enumerate(payloads)
    ]
    zone.land_ndjson(
        create_small_table(zone.spark, rows, f"{LINE_SCHEMA}, place int"), ["place"]
    )


def test_diff_compares_each_version_with_its_predecessor(lake, as_if_large):
    publish(lake.raw, {MONDAY: "aab", TUESDAY: "z"})
    for lines in ("aab", "aba", "abcc"):
        publish(lake.raw, {MONDAY: lines})
    lake.raw.replace_days(lake.raw.read([]), emptied=lake.raw.days()[:1])

    changes_df = (
        diff_publications(lake.raw)
        .orderBy("publication")
        .select("n_kept", "n_added", "n_removed", "first_change")
    )
    assert changes_df.collect() == [
        (3, 0, 0, None),
        (3, 0, 0, 2),
        (2, 2, 1, 3),
        (0, 0, 4, 1),
    ]
    assert diff_publications(lake.raw, TUESDAY).isEmpty()


def test_restore_targets_only_shrunken_partitions_and_survives_expiration(spark, lake):
    expected_lines = ["\N{ZERO WIDTH NO-BREAK SPACE}{}", "", "é", "é", '{"cut']
    publish(lake.raw, {MONDAY: "abcde", TUESDAY: "abcde"})
    publish(lake.raw, {MONDAY: expected_lines})
    publish(lake.raw, {MONDAY: "abc", TUESDAY: "abcd"})

    report = (
        restore_shrunken_days(lake).select("dt", "lines_before", "restored").collect()
    )
    assert report == [(MONDAY, 3, lake.raw.copies()[1].publication), (TUESDAY, 4, None)]
    assert restore_shrunken_days(lake).dropna(subset="restored").isEmpty()
    assert (
        expire_publications(
            spark, lake.raw.root, datetime.now(timezone.utc), timedelta()
        ).count()
        == 4
    )
    assert read_zone_lines(lake.raw.root) == {
        ("range", str(MONDAY)): expected_lines,
        ("range", str(TUESDAY)): list("abcd"),
    }


def test_restoring_publication_by_name_preserves_search_lineage(
    spark, lake, tmp_path, capsys
):
    ingest(
        *replay(spark, tmp_path / "first", [search(1)], [paged_call(1, 1, 0, "cab")]),
        lake,
    )
    [first_version] = lake.raw.days()
    ingest(
        *replay(spark, tmp_path / "second", [search(2)], [paged_call(2, 2, 0, "wxyz")]),
        lake,
    )
    with pytest.raises(ValueError, match="one copy"):
        republish(lake, lake.raw.copies())

    main(["changes", "--lake", lake.root])
    assert first_version.publication in capsys.readouterr().out
    main(
        [
            "restore",
            "--lake",
            lake.root,
            "--since",
            str(MONDAY),
            "--publication",
            first_version.publication,
        ]
    )
    assert landed_ids(lake) == {str(MONDAY): "cab"}
    lineage = trace_lines(lake).select("line_no", "offer_ref", "search_id").collect()
    assert sorted(lineage) == [(1, "c", 1), (2, "a", 1), (3, "b", 1)]
