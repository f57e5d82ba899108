"""Tests for the offer catalogue, its incremental refresh, and the employer directory."""

import json
from datetime import date

import pytest

from offerlake.sources.raw_zone import RawZone
from offerlake.sources.stored import KeyedTable
from offerlake.sources.tables import SCHEMAS, load_table, create_small_table
from offerlake.staging import queries
from offerlake.staging.catalogue import LiveCatalogue, centralise_offers
from tests.support import raw_lines, write_tables

MONDAY = date(2024, 1, 15)
TUESDAY = date(2024, 1, 16)


def land(lake, day, *offers):
    rows = [
        (i, "paged", day, json.dumps({"id": ref, "name": title}))
        for i, (ref, title) in enumerate(offers)
    ]
    lake.raw.land_ndjson(
        create_small_table(lake.spark, rows, SCHEMAS["raw_lines"]), ["line_id"]
    )


def collect_by_offer(df) -> dict:
    return {row[:2]: row[2:] for row in df.collect()}


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
def test_refresh_matches_full_rebuild_and_returns_changes(spark, request, lake, tables):
    data_dir = request.getfixturevalue(tables)
    changes = collect_by_offer(queries.refresh_catalogue(spark, data_dir, lake.root))
    old = collect_by_offer(centralise_offers(load_table(spark, data_dir, "raw_lines")))
    new = collect_by_offer(
        centralise_offers(
            lake.raw.read_numbered().withColumnRenamed("line_no", "line_id")
        )
    )
    assert collect_by_offer(LiveCatalogue(lake).read()) == new
    assert changes == (
        {key: ("deleted", *row) for key, row in old.items() if key not in new}
        | {
            key: ("updated" if key in old else "inserted", *row)
            for key, row in new.items()
            if row != old.get(key)
        }
    )


def test_refresh_reads_only_changed_partitions_and_recovers_from_failure(
    lake, monkeypatch
):
    catalogue = LiveCatalogue(lake)
    land(lake, MONDAY, ("a", "first"), ("a", "second"), ("same", "kept"))
    land(lake, TUESDAY, ("a", "third"), ("gone", "old"), ("same", "kept"))
    catalogue.refresh()
    land(lake, TUESDAY, ("new", None), ("same", "kept"))

    original_append = KeyedTable.append
    monkeypatch.setattr(
        KeyedTable, "append", lambda table, df: original_append(table, df) and 1 / 0
    )
    with pytest.raises(ZeroDivisionError):
        catalogue.refresh()
    monkeypatch.undo()

    days_read, original_read = [], RawZone.read_placed
    monkeypatch.setattr(
        RawZone,
        "read_placed",
        lambda zone, days: days_read.extend(days) or original_read(zone, days),
    )
    expected = [
        ("a", "updated", MONDAY, 2, "second"),
        ("gone", "deleted", TUESDAY, 1, "old"),
        ("new", "inserted", TUESDAY, 1, None),
    ]
    columns = ("offer_ref", "change_type", "last_dt", "n_lines", "title")
    assert sorted(catalogue.refresh().select(*columns).collect()) == expected
    assert catalogue.refresh().isEmpty()
    assert sorted(catalogue.changes.read().select(*columns).collect()) == expected
    assert [day.dt for day in days_read] == ["2024-01-16"]
    assert sorted(row.offer_ref for row in catalogue.read().collect()) == [
        "a",
        "new",
        "same",
    ]


def test_offer_columns_come_from_latest_record(spark, tmp_path):
    lines = raw_lines(
        ("range", TUESDAY, {"id": "a", "intitule": "earlier that day"}),
        (
            "range",
            TUESDAY,
            {
                "id": "a",
                "intitule": " ",
                "contrat": " cdi ",
                "dateCreation": "1970-01-01T00:01:00Z",
            },
        ),
        ("range", MONDAY, {"id": "a", "intitule": "older", "lieu": {"ville": "Lyon"}}),
        (
            "paged",
            MONDAY,
            {
                "id": "a",
                "name": 7,
                "offices": [{"city": " Nice"}],
                "published_at_timestamp": 10**12,
            },
        ),
        ("paged", MONDAY, {"id": ""}),
    )
    assert collect_by_offer(
        queries.centralise_offers(spark, write_tables(tmp_path, raw_lines=lines))
    ) == {
        ("range", "a"): (MONDAY, TUESDAY, 3, None, None, None, "CDI", 60),
        ("paged", "a"): (MONDAY, MONDAY, 1, None, None, "Nice", None, None),
    }


def test_employer_directory_deduplicates_names_and_links_ids_and_offers(
    spark, tmp_path, lake
):
    employer_rows = [
        (5, " ACME  sa", "b"),
        (3, "Acme SA", "a"),
        (4, "acme sa", None),
        (9, "acme sa", None),
    ]
    employer_rows += [(6, "Acmé SA", None), (7, "  ", "x"), (8, None, "x")]
    employers = [
        dict(zip(("employer_id", "employer_name", "sector"), row))
        for row in employer_rows
    ]
    lines = raw_lines(
        ("range", MONDAY, {"id": "a", "entreprise": {"nom": "acme   SA"}}),
        ("paged", TUESDAY, {"id": "b", "organization": {"name": "Acme SA "}}),
        ("paged", TUESDAY, {"id": "c", "organization": {"name": "Acme\tSA"}}),
        ("paged", TUESDAY, {"id": "d"}),
    )
    data_dir = write_tables(tmp_path, employers=employers, raw_lines=lines)
    assert sorted(
        queries.build_employer_directory(spark, data_dir, lake.root).collect()
    ) == [
        ("acme\tsa", None, 0, None, 0, 1, TUESDAY, TUESDAY),
        ("acme sa", 3, 4, "a", 1, 1, MONDAY, TUESDAY),
        ("acmé sa", 6, 1, None, 0, 0, None, None),
    ]
    assert dict(lake.table("employer_ids").read().collect()) == {
        3: 3,
        4: 3,
        5: 3,
        9: 3,
        6: 6,
        7: 7,
        8: 8,
    }
    links = (
        lake.table("catalogue_employers")
        .read()
        .select("offer_ref", "name_key", "employer_id")
        .collect()
    )
    assert sorted(links) == [
        ("a", "acme sa", 3),
        ("b", "acme sa", 3),
        ("c", "acme\tsa", None),
        ("d", None, None),
    ]
