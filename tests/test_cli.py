"""Tests for the command-line interface."""

import pyarrow.parquet as pq

from offerlake.cli import main
from tests.support import read_zone_lines, paged_call, search, write_tables


def test_daily_and_backfill_land_same_partition_and_load_reads_it(
    spark, tmp_path, capsys
):
    data_dir = write_tables(
        tmp_path, searches=[search(1)], responses=[paged_call(1, 1, 0, "a")]
    )
    main(
        [
            "daily",
            "--replay",
            data_dir,
            "--lake",
            f"{tmp_path}/daily",
            "--run-time",
            "2024-01-16T06:00:00Z",
        ]
    )
    assert "paged/offres_2024-01-15.json" in capsys.readouterr().out
    date_range_args = ["--first-day", "2024-01-15", "--last-day", "2024-01-15"]
    main(
        [
            "backfill",
            "--replay",
            data_dir,
            "--lake",
            f"{tmp_path}/backfill",
            *date_range_args,
        ]
    )
    for lake_name in ("daily", "backfill"):
        assert read_zone_lines(f"{tmp_path}/{lake_name}/raw") == {
            ("paged", "2024-01-15"): ['{"id":"a"}']
        }
    main(["load", "--lake", f"{tmp_path}/daily", "--since", "2024-01-15"])
    assert pq.read_table(f"{tmp_path}/daily/paged_offers")["offer_ref"].to_pylist() == [
        "a"
    ]


def test_query_writes_to_given_lake_and_saves_result(spark, small_dir, tmp_path, lake):
    main(
        [
            "query",
            "centralise_offers",
            "--data",
            small_dir,
            "--lake",
            lake.root,
            "--save",
            f"{tmp_path}/result",
        ]
    )
    assert (
        pq.read_table(f"{tmp_path}/result").num_rows
        == lake.table("catalogue").read().count()
        > 0
    )
