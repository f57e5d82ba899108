"""Tests comparing warehouse schema evolution with inference over the full dataset. Edge cases are synthetic."""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from offerlake.sources.lake import Lake
from offerlake.sources.tables import SCHEMAS, create_small_table
from offerlake.warehouse import inference
from offerlake.warehouse.evolving import EvolvingTable
from offerlake.warehouse.queries import load_evolving_warehouse
from tests.support import raw_lines, read_rows

DECEMBER = date(2023, 12, 9)
JANUARY, FEBRUARY, MARCH = (date(2024, month, 9) for month in (1, 2, 3))


def expected_type(values: list) -> str:
    type_names = {
        dict: "record",
        list: "list",
        str: "string",
        bool: "boolean",
        int: "integer",
        float: "float",
    }
    overflows_int64 = any(
        isinstance(value, int) and not -(2**63) <= value < 2**63 for value in values
    )
    types = {type_names[type(value)] for value in values} | (
        {"float"} if overflows_int64 else set()
    )
    return (
        "float"
        if types == {"integer", "float"}
        else types.pop() if len(types) == 1 else "json"
    )


def expected_nested_columns(
    source: str, path: str, containers: list[tuple]
) -> list[tuple]:
    """Return the expected schema rows for all paths under `path`, given (month, record or list) pairs."""
    samples_by_path, rows = {}, []
    for month, container in containers:
        segments = (
            [f".{key}" for key in container]
            if isinstance(container, dict)
            else ["[]"] * len(container)
        )
        for segment, value in zip(
            segments, container.values() if isinstance(container, dict) else container
        ):
            if value is not None:
                samples_by_path.setdefault(path + segment, []).append((month, value))
    for child_path, samples in samples_by_path.items():
        months = sorted({month for month, _ in samples})
        types = [
            expected_type([value for month, value in samples if month <= cutoff])
            for cutoff in months
        ]
        rows.append(
            (
                source,
                child_path,
                types[-1],
                len(samples),
                months[0],
                months[types.index(types[-1])],
            )
        )
        rows += (
            expected_nested_columns(source, child_path, samples)
            if types[-1] in ("record", "list")
            else []
        )
    return rows


def expected_columns(lines: list[dict]) -> list[tuple]:
    offers = {}
    for line in lines:
        try:
            offer = json.loads(line["payload"], object_hook=lambda obj: obj or None)
        except ValueError:
            continue
        if isinstance(offer, dict):
            offers.setdefault(line["source"], []).append(
                (line["dt"].replace(day=1), offer)
            )
    return sorted(
        row
        for source, samples in offers.items()
        for row in expected_nested_columns(source, "$", samples)
    )


def land(lake: Lake, *lines: tuple) -> None:
    rows = [
        tuple(line.values())
        for line in raw_lines(*(("range", *line) for line in lines))
    ]
    lake.raw.land_ndjson(
        create_small_table(lake.spark, rows, SCHEMAS["raw_lines"]), ["line_id"]
    )


def read_table_rows(table: EvolvingTable) -> list[tuple]:
    return sorted(table.read().select("dt", F.to_json("offer")).collect())


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
def test_evolved_schema_matches_full_dataset_inference(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    actual = sorted(map(tuple, load_evolving_warehouse(spark, data_dir).collect()))
    assert actual == expected_columns(read_rows(data_dir, "raw_lines"))


def test_infers_paths_for_unusual_keys_and_deep_or_wide_records(run, monkeypatch):
    monkeypatch.setattr(inference, "MAX_RECORD_FIELDS", 15)
    lines = raw_lines(
        (
            "range",
            JANUARY,
            {
                "id": "a",
                "": 1,
                "a b`c": True,
                "é": [],
                "void": {"x": None},
                "grid": [[], [None, 1]],
            },
        ),
        (
            "range",
            JANUARY,
            '{"twice":"lost","twice":2,"gone":1,"gone":{},"big":9223372036854775808,"far":1e400}',
        ),
        (
            "range",
            FEBRUARY,
            {
                "ID": 1,
                "é": [{}, "x"],
                "void": {"x": 1.0},
                "wide": {f"k{n}": n for n in range(20)},
            },
        ),
        ("range", MARCH, '{"deep":' + '{"a":[' * 60 + "1" + "]}" * 60 + "}"),
        ("paged", JANUARY, {"only": None}),
    )
    assert run(load_evolving_warehouse, raw_lines=lines) == expected_columns(lines)


def test_type_widening_preserves_existing_rows_and_matches_full_load(
    spark, lake, tmp_path
):
    monthly_batches = [
        [(DECEMBER, {"id": "first"})],
        [
            (JANUARY, {"id": "a", "pay": 7, "place": {"town": "x"}}),
            (JANUARY, "{}"),
            (JANUARY, '{"id": "cut'),
        ],
        [
            (FEBRUARY, {"id": "b", "tags": ["t"]}),
            (FEBRUARY, {"id": "b", "tags": ["t"]}),
        ],
        [(MARCH, {"id": "c", "pay": 7.5, "place": "7"})],
    ]
    table, files = EvolvingTable(lake, "range"), []
    for lines in monthly_batches:
        land(lake, *lines)
        table.load()
        files.append(set(table.read().inputFiles()))
    # Adding a field rewrites no files. Widening a type rewrites only the months that contain the column.
    assert files[0] < files[1] < files[2] and files[2] & files[3] == files[0]
    stored_type = table.read().schema["offer"].dataType.simpleString()
    assert (
        stored_type == "struct<id:string,pay:double,place:variant,tags:array<string>>"
    )
    assert read_table_rows(table)[1] == (
        JANUARY,
        '{"id":"a","pay":7.0,"place":{"town":"x"}}',
    )
    rejected = sorted(table.rejected().collect())
    assert rejected == [
        (JANUARY, '{"id": "cut', "invalid_json"),
        (JANUARY, "{}", "empty_object"),
    ]

    full_load_lake = Lake(spark, str(tmp_path / "other"))
    land(full_load_lake, *(line for lines in monthly_batches for line in lines))
    full_load = EvolvingTable(full_load_lake, "range")
    full_load.load_month("2024-01-01", full_load_lake.raw.days())
    assert (full_load.read().schema, read_table_rows(full_load)) == (
        table.read().schema,
        read_table_rows(table),
    )

    table.load()
    assert set(table.read().inputFiles()) == files[3]
    land(lake, *monthly_batches[2])
    table.load()
    assert read_table_rows(table) == read_table_rows(full_load)
