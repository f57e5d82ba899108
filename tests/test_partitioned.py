"""Test atomic partition replacement, which leaves all existing files in place."""

from pathlib import Path

import pytest

from offerlake.sources.files import Folder
from offerlake.sources.partitioned import PartitionedTable
from offerlake.sources.tables import create_small_table


@pytest.fixture
def table(lake) -> PartitionedTable:
    return lake.partitioned_table(
        "values", "value string, source string, day int", ["source", "day"]
    )


def replace(table: PartitionedTable, *rows: tuple, emptied=()) -> None:
    table.replace_partitions(
        create_small_table(table.spark, rows, table.schema), emptied
    )


def snapshot_files(table: PartitionedTable) -> dict[Path, bytes]:
    return {
        path: path.read_bytes()
        for path in Path(table.root).rglob("*")
        if path.is_file()
    }


def test_replacing_and_clearing_partitions_preserves_reader_snapshot_and_existing_files(
    table,
):
    assert table.read().isEmpty()
    initial_rows = [("emptied", "a", 3), ("kept", "a", 2), ("old", "a", 1)]
    replace(table, *initial_rows)
    snapshot_df = table.read()
    files_before = snapshot_files(table)
    replace(table, ("new", "a", 1), emptied=["source=a/day=1", "source=a/day=3"])
    replace(table)

    assert sorted(table.read().collect()) == [("kept", "a", 2), ("new", "a", 1)]
    assert sorted(snapshot_df.collect()) == initial_rows
    assert files_before.items() <= snapshot_files(table).items()
    assert [folder.partition("/")[2] for folder in table.unused_folders()] == [
        "source=a/day=1",
        "source=a/day=3",
    ]


def test_table_can_be_cleared_and_reloaded(table):
    replace(table, ("old", "a", 1))
    replace(table, emptied=["source=a/day=1"])
    assert table.read().isEmpty() and table.read().schema == table.schema
    replace(table, ("new", "a", 1))
    assert table.read().collect() == [("new", "a", 1)]


def test_write_failure_before_commit_leaves_partitions_unchanged(table, monkeypatch):
    def fail_commit(*_):
        raise OSError("The job is lost.")

    replace(table, ("old", "a", 1))
    with monkeypatch.context() as patched, pytest.raises(OSError, match="lost"):
        patched.setattr(Folder, "touch", fail_commit)
        replace(table, ("abandoned", "a", 1), ("abandoned", "b", 1))
    replace(table, ("later", "a", 2))
    assert sorted(table.read().collect()) == [("later", "a", 2), ("old", "a", 1)]
    assert len(table.unused_folders()) == 2


def test_unversioned_partitions_are_read_until_replaced(spark, table):
    unversioned_df = create_small_table(
        spark, [("plain", "a", day) for day in (1, 2, 3)], table.schema
    )
    unversioned_df.write.parquet(table.root, partitionBy=list(table.partition_by))
    replace(table, ("new", "a", 2), emptied=["source=a/day=3"])
    assert sorted(table.read().collect()) == [("new", "a", 2), ("plain", "a", 1)]


def test_filter_prunes_partitions_across_writes_in_single_scan(table):
    for day in range(3):
        replace(table, ("value", "a", day))
    plan = table.read().where("day = 1")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "PartitionFilters: [isnotnull(day" in plan
