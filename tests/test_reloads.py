"""Test the output and idempotency of the staging and warehouse jobs."""

from datetime import date

import pytest

from offerlake.sources.raw_zone import JsonLines, RawZone
from offerlake.sources.tables import SCHEMAS, load_table, create_small_table
from offerlake.staging.archive import compact_raw_zone
from offerlake.staging.loading import RANGE_OFFERS, load_offers
from offerlake.staging.validation import (
    ReconciliationError,
    quarantine_raw_lines,
    quarantine_table,
)
from offerlake.warehouse import queries as warehouse
from offerlake.warehouse.star import ReferentialIntegrityError, Dimension
from offerlake.warehouse.upsert import current_offers_table, merge_delivery
from tests.support import read_zone_lines

MONDAY = date(2024, 1, 15)
TUESDAY = date(2024, 1, 16)


def land(lake, *lines):
    rows = [
        (line_id, "range", day, payload) for line_id, (day, payload) in enumerate(lines)
    ]
    lake.raw.land_ndjson(
        create_small_table(lake.spark, rows, SCHEMAS["raw_lines"]), ["line_id"]
    )


def test_reload_overwrites_partition_even_when_result_is_empty(lake):
    land(lake, (MONDAY, '{"id":"a"}'), (TUESDAY, "[]"))
    load_offers(lake, RANGE_OFFERS)
    land(lake, (MONDAY, "{}"), (TUESDAY, '{"id":"b"}'))
    assert load_offers(lake, RANGE_OFFERS).select("dt", "offer_ref").collect() == [
        (TUESDAY, "b")
    ]
    assert quarantine_table(lake).read().select("dt", "reason").collect() == [
        (MONDAY, "no_id")
    ]


def test_incremental_load_leaves_earlier_partitions_unchanged(lake):
    land(lake, (MONDAY, '{"id":"a"}'), (MONDAY, "[]"))
    load_offers(lake, RANGE_OFFERS)
    land(lake, (MONDAY, '{"id":"changed"}'), (TUESDAY, '{"id":"b"}'))
    assert sorted(
        row.offer_ref
        for row in load_offers(lake, RANGE_OFFERS, since=TUESDAY).collect()
    ) == ["a", "b"]
    assert quarantine_raw_lines(lake, since=TUESDAY).select(
        "dt", "reason"
    ).collect() == [(MONDAY, "not_object")]


def test_quarantine_preserves_valid_lines_and_detects_data_loss(lake, monkeypatch):
    land(lake, (MONDAY, '{"id": "a"}'), (MONDAY, " "), (MONDAY, '{"id": "a"}'))
    assert quarantine_raw_lines(lake).collect() == [("range", MONDAY, "blank", " ")]
    assert read_zone_lines(lake.path("clean")) == {
        ("range", "2024-01-15"): ['{"id": "a"}'] * 2
    }

    original_stage = RawZone.stage
    monkeypatch.setattr(
        RawZone,
        "stage",
        lambda zone, lines_df: original_stage(zone, lines_df.distinct()),
    )
    with pytest.raises(ReconciliationError):
        quarantine_raw_lines(lake)


def test_clean_zone_partition_is_cleared_when_no_valid_lines_remain(lake):
    for payload in ('{"id":"a"}', "[]"):
        land(lake, (MONDAY, payload))
        quarantine_raw_lines(lake)
    assert read_zone_lines(lake.path("clean")) == {("range", "2024-01-15"): []}


def test_byte_order_mark_is_preserved_even_at_start_of_file(lake, monkeypatch):
    monkeypatch.setitem(JsonLines.options, "maxRecordsPerFile", "2")
    bom_line = '\N{ZERO WIDTH NO-BREAK SPACE}{"id":"a"}'
    payloads = [
        bom_line,
        bom_line,
        '{"id":"b"}',
        bom_line,
        bom_line[0] + bom_line,
        "",
        bom_line[0],
    ]
    land(lake, *((MONDAY, payload) for payload in payloads), (TUESDAY, '{"id":"c"}'))
    assert read_zone_lines(lake.raw.root)["range", "2024-01-15"] == payloads
    lines = lake.raw.read_numbered().orderBy("dt", "line_no").collect()
    assert [line.payload for line in lines] == [*payloads, '{"id":"c"}']
    assert sorted(
        row.offer_ref for row in load_offers(lake, RANGE_OFFERS).collect()
    ) == ["b", "c"]
    assert quarantine_raw_lines(lake).where("reason = 'invalid_json'").count() == 5


def test_compaction_is_idempotent_and_preserves_daily_files(lake):
    land(lake, (MONDAY, "é"), (MONDAY, "é"), (TUESDAY, "é"), (date(2024, 2, 1), " \t"))
    lines_before = read_zone_lines(lake.raw.root)
    expected = [
        ("range", date(2024, 1, 1), 2, 3, 2, 4),
        ("range", date(2024, 2, 1), 1, 1, 0, 0),
    ]
    assert sorted(compact_raw_zone(lake).collect()) == expected
    assert sorted(compact_raw_zone(lake).collect()) == expected
    assert read_zone_lines(lake.raw.root) == lines_before


def test_merge_delivery_is_idempotent(spark, awkward_dir, lake):
    merged_df = warehouse.upsert_current_offers(spark, awkward_dir, lake.root)
    rows_before = sorted(merged_df.collect())
    table = current_offers_table(lake)
    merge_delivery(table, load_table(spark, awkward_dir, "offers"), date(2030, 1, 1))
    assert sorted(table.read().select(merged_df.columns).collect()) == rows_before


def test_quality_checks_record_failing_offers(spark, awkward_dir, lake):
    summary_df = (
        warehouse.offer_quality_checks(spark, awkward_dir, lake.root)
        .where("n_failed > 0")
        .drop("n_offers")
    )
    failure_counts_df = (
        lake.table("quality_failures")
        .read()
        .distinct()
        .groupBy("source", "check_name")
        .count()
    )
    assert sorted(failure_counts_df.collect()) == sorted(summary_df.collect())


def test_star_schema_build_fails_on_missing_dimension_members(
    spark, awkward_dir, monkeypatch
):
    original_publish = Dimension.publish
    monkeypatch.setattr(
        Dimension,
        "publish",
        lambda self, members_df, lake: original_publish(
            self, members_df.limit(1), lake
        ),
    )
    with pytest.raises(ReferentialIntegrityError):
        warehouse.build_offer_star(spark, awkward_dir)
