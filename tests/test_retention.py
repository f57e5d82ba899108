"""Test expiration of replaced and abandoned partition versions in the raw zone."""

import shutil
from datetime import date, datetime, timedelta, timezone

import pytest

from offerlake.cli import main
from offerlake.ingestion.retention import RETENTION, expire_publications, expired_table
from offerlake.sources.files import Folder
from offerlake.sources.raw_zone import LINE_SCHEMA, RawZone
from offerlake.sources.tables import create_small_table
from tests.support import read_zone_lines

MONDAY = date(2024, 1, 15)


def later(offset: timedelta) -> datetime:
    return datetime.now(timezone.utc) + offset


@pytest.fixture
def zone(spark, lake) -> RawZone:
    """Return a raw zone whose only partition has two published versions and one staged but unpublished version."""

    def create_lines_df(*payloads: str):
        return create_small_table(
            spark, [(payload, "range", MONDAY) for payload in payloads], LINE_SCHEMA
        )

    lake.raw.replace_days(create_lines_df("é", ""))
    lake.raw.replace_days(create_lines_df("current"))
    lake.raw.stage(create_lines_df("lost"))
    return lake.raw


def test_unused_versions_expire_after_retention_period(spark, zone):
    assert expire_publications(
        spark, zone.root, later(RETENTION - timedelta(minutes=30))
    ).isEmpty()
    assert len(zone.unused_folders()) == 2

    expired_df = expire_publications(spark, zone.root, later(RETENTION))
    assert sorted(expired_df.select("reason", "n_lines", "n_bytes").collect()) == [
        ("abandoned", 1, 4),
        ("replaced", 2, 3),
    ]
    assert zone.unused_folders() == []
    assert read_zone_lines(zone.root) == {("range", "2024-01-15"): ["current"]}
    assert expire_publications(spark, zone.root, later(100 * RETENTION)).isEmpty()
    assert zone.read().collect() == [("current", "range", MONDAY)]


def test_expired_versions_are_recorded_before_deletion(spark, zone, monkeypatch):
    def fail_delete(*_):
        raise OSError("The store is down.")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(Folder, "remove_if_made_here", fail_delete)
        expire_publications(spark, zone.root, later(RETENTION))
    assert (
        sorted(row.folder for row in expired_table(zone).read().collect())
        == zone.unused_folders()
    )
    expire_publications(spark, zone.root, later(RETENTION))
    assert (expired_table(zone).read().count(), zone.unused_folders()) == (2, [])


def test_versions_not_created_by_current_run_are_recorded_but_not_deleted(
    spark, zone, tmp_path
):
    external_zone = RawZone(
        spark, str(shutil.copytree(zone.root, tmp_path / "other" / "raw"))
    )
    main(["expire", "--lake", str(tmp_path / "other"), "--retention-hours", "0"])
    assert (
        sorted(row.folder for row in expired_table(external_zone).read().collect())
        == external_zone.unused_folders()
    )
    assert len(external_zone.unused_folders()) == 2
