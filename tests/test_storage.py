"""Test the raw zone, stored tables and workspace."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from offerlake.sources import stored
from offerlake.sources.raw_zone import JsonLines, order_by_arrival
from offerlake.sources.tables import SCHEMAS, create_small_table
from offerlake.workspace import materialize, shared_folder
from tests.support import read_zone_lines, options

MONDAY = date(2024, 1, 15)
TUESDAY = date(2024, 1, 16)


def land(lake, *lines):
    rows = [(line_id, *line) for line_id, line in enumerate(lines)]
    lake.raw.land_ndjson(
        create_small_table(lake.spark, rows, SCHEMAS["raw_lines"]), ["line_id"]
    )


def test_landing_overwrites_only_partitions_present_in_input(lake):
    assert lake.raw.read().isEmpty() and lake.raw.read_numbered().isEmpty()
    land(
        lake,
        ("range", MONDAY, "old"),
        ("range", TUESDAY, "a"),
        ("range", TUESDAY, ""),
        ("paged", MONDAY, "é "),
    )
    land(lake, ("range", MONDAY, "new"), ("range", MONDAY, "new"))
    land(lake)
    assert read_zone_lines(lake.raw.root) == {
        ("range", "2024-01-15"): ["new", "new"],
        ("range", "2024-01-16"): ["a", ""],
        ("paged", "2024-01-15"): ["é "],
    }


def test_readers_see_previous_partition_version_until_publish(spark, lake):
    file_name = "range/offres_2024-01-15.json"
    zone = lake.raw
    land(lake, ("range", MONDAY, "old"))
    snapshot_df = zone.read(zone.resolve(file_name))
    lines_df = create_small_table(
        spark,
        [(1, "range", MONDAY, "1"), (2, "range", TUESDAY, "2")],
        SCHEMAS["raw_lines"],
    )
    with pytest.raises(Exception, match="broken"):
        zone.replace_days(
            lines_df.repartition(2).where("line_id = 1 OR raise_error('broken')")
        )
    abandoned_partitions = zone.stage(
        order_by_arrival(lines_df.union(lines_df), ["line_id"])
    )
    assert zone.read().collect() == [("old", "range", MONDAY)]
    assert zone.resolve("range/offres_2024-01-16.json") == []

    zone.publish(zone.stage(order_by_arrival(lines_df, ["line_id"])))
    assert zone.read(zone.resolve(file_name)).collect() == [("1", "range", MONDAY)]
    assert snapshot_df.collect() == [("old", "range", MONDAY)]
    assert zone.unused_folders()[1:] == [
        partition.folder for partition in abandoned_partitions
    ]


def test_unversioned_partitions_from_external_writer_are_read_until_replaced(lake):
    for day in (MONDAY, TUESDAY):
        (folder := Path(lake.raw.root, "source=range", f"dt={day}")).mkdir(parents=True)
        (folder / "lines.json").write_text("plain\n")
    land(lake, ("range", TUESDAY, "new"))
    assert sorted(lake.raw.read_numbered().collect()) == [
        ("new", "range", TUESDAY, 1),
        ("plain", "range", MONDAY, 1),
    ]


def test_large_partition_preserves_line_order_across_tasks_files_and_splits(
    spark, lake, as_if_large, monkeypatch
):
    monkeypatch.setitem(JsonLines.options, "maxRecordsPerFile", "400")
    shuffled_df = (
        spark.range(5000)
        .repartition(7)
        .selectExpr("'range' AS source", "string(id) AS payload", "id")
    )
    lake.raw.land_ndjson(shuffled_df.withColumn("dt", F.lit(MONDAY)), ["id"])

    assert len({path.name[:10] for path in Path(lake.raw.root).rglob("part-*")}) > 1
    assert read_zone_lines(lake.raw.root) == {
        ("range", "2024-01-15"): [str(i) for i in range(5000)]
    }
    with options(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "900",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        numbered_lines = lake.raw.read_numbered().collect()
    assert sorted((row.line_no, int(row.payload)) for row in numbered_lines) == list(
        enumerate(range(5000), start=1)
    )


def test_failed_write_leaves_table_unchanged(spark, lake):
    table = lake.table("numbers", "id bigint")
    snapshot_df = table.publish(spark.range(3))
    with pytest.raises(Exception, match="broken"):
        table.publish(
            spark.range(8).selectExpr("if(id < 7, id, raise_error('broken')) AS id")
        )
    assert table.read().count() == 3
    table.publish(spark.range(5))
    assert (snapshot_df.count(), table.read().count()) == (3, 5)


def test_upserts_are_correct_after_batch_replay_and_compaction(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(stored, "FOLDERS_PER_MERGE", 2)
    table = lake.keyed_table(
        "values", "key int, version int, value string", ["key"], order=["version"]
    )
    batches = [
        [(1, 5, "kept"), (2, 1, "old")],
        [(1, 4, "late")],
        [(2, 2, None)],
        [(3, 1, "tie")],
        [(3, 1, "new")],
    ]
    for batch_id, rows in enumerate(batches):
        table.append_batch(create_small_table(spark, rows, table.schema), batch_id)
        table.append_batch(
            create_small_table(spark, [(9, 9, "replayed")], table.schema), batch_id
        )
    assert sorted(table.read().collect()) == [
        (1, 5, "kept"),
        (2, 2, None),
        (3, 1, "new"),
    ]
    assert len(table.live_folders()) == 2


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
