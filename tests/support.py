"""Test helpers for building input tables and comparing results against DuckDB."""

import json
from collections.abc import Callable
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from offerlake.operators.skew import HOT_KEY_ROWS_OPTION
from offerlake.sources.feeds import RecordedFeed
from offerlake.sources.tables import SCHEMAS, load_tables
from offerlake.sql import load_statement

RUN_AT = datetime(2024, 1, 16, 6)

# Force small tables through the large-input code paths: no broadcast joins, many partitions, and hot keys.
LARGE_INPUT_OPTIONS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    HOT_KEY_ROWS_OPTION: "4",
}


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to `folder` as Parquet. Omitted tables are empty and omitted columns are null."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        columns = schema.replace("timestamp_ntz", "timestamp").replace(
            "array<string>", "string[]"
        )
        columns = (
            columns.replace("array<struct<", "struct(")
            .replace(">>", ")[]")
            .replace(":", "")
        )
        empty_table = (
            duckdb.connect().sql(f"CREATE TABLE t ({columns}); FROM t").to_arrow_table()
        )
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), empty_table.schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> list[dict]:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection.sql(sql).to_arrow_table().to_pylist()


def collect_rows(df) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that columns and rows match, ignoring row order. Floats use a relative tolerance of 1e-9."""

    def sort_key(row: dict) -> str:
        return repr(
            [
                f"{value:.6g}" if isinstance(value, float) else value
                for value in row.values()
            ]
        )

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        floats = {
            col: pytest.approx(value, rel=1e-9)
            for col, value in expected_row.items()
            if isinstance(value, float)
        }
        assert list(actual_row.items()) == list(
            (expected_row | floats).items()
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    df, data_dir: str, statement_name: str, more_columns: bool = False
) -> None:
    """Assert that `df` matches the result of a named SQL statement. Set `more_columns` to ignore extra columns."""
    expected = run_sql(data_dir, load_statement(statement_name))
    assert_same_rows(
        collect_rows(df.select(*expected[0]) if more_columns else df), expected
    )


@contextmanager
def options(spark, settings: dict[str, str]):
    """Temporarily set Spark session options, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def read_zone_lines(zone_root: str) -> dict[tuple[str, str], list[str]]:
    """Read a zone's lines by source and day without Spark, using the latest manifest of each partition."""
    partitions = {}
    for path in sorted(Path(zone_root).glob("*/offres_*.json/[0-9]*")):
        manifest = json.loads(path.read_text())
        parts = sorted(Path(zone_root, manifest["folder"]).glob("part-*"))
        text = "".join(part.read_bytes().decode() for part in parts)
        partitions[manifest["source"], manifest["dt"]] = text.split("\n")[:-1]
    return partitions


def scratch_tables(spark) -> set[Path]:
    """Return the paths of the intermediate tables that the session has written so far."""
    return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("offerlake-*/step-*"))


def max_join_output_rows(spark, action: Callable[[], object]) -> int:
    """Run `action` and return the largest output row count of any join."""
    return max(
        _collect_operator_metrics(spark, action, "Join", "number of output rows"),
        default=0,
    )


def count_shuffled_rows(spark, action: Callable[[], object]) -> int:
    """Run `action` and return the total number of shuffle records written."""
    return sum(
        _collect_operator_metrics(spark, action, "Exchange", "shuffle records written")
    )


def max_shuffle_partitions(spark, action: Callable[[], object]) -> int:
    """Run `action` and return the largest partition count of any shuffle."""
    return max(
        _collect_operator_metrics(spark, action, "Exchange", "number of partitions"),
        default=0,
    )


def _collect_operator_metrics(
    spark, action: Callable[[], object], operator: str, metric_name: str
) -> list[int]:
    store = spark._jsparkSession.sharedState().statusStore()
    as_list = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def list_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return list(
            as_list(store.executionsList(max(store.executionsCount() - 200, 0), 200))
        )

    baseline_id = max(
        (execution.executionId() for execution in list_executions()), default=-1
    )
    action()
    counts = []
    for exec_id in (
        exec_id
        for execution in list_executions()
        if (exec_id := execution.executionId()) > baseline_id
    ):
        values = dict(
            item.split(" -> ")
            for item in store.executionMetrics(exec_id).mkString("|").split("|")
            if item
        )
        nodes = as_list(store.planGraph(exec_id).allNodes())
        for node in (node for node in nodes if operator in node.name()):
            for metric in (
                metric
                for metric in as_list(node.metrics())
                if metric.name() == metric_name
            ):
                counts.append(
                    int(values.get(str(metric.accumulatorId()), "0").replace(",", ""))
                )
    return counts


def search(
    search_id: int,
    source: str = "paged",
    keyword: str = "data",
    run_at: datetime = RUN_AT,
) -> dict:
    return {
        "search_id": search_id,
        "source": source,
        "keyword": keyword,
        "run_at": run_at,
    }


def call(
    response_id: int,
    search_id: int,
    page_no: int,
    source: str,
    body: str | None,
    **overrides,
) -> dict:
    keys = {
        "response_id": response_id,
        "search_id": search_id,
        "source": source,
        "page_no": page_no,
    }
    return keys | {"fetched_at": RUN_AT, "status": 200, "body": body} | overrides


def paged_call(
    response_id: int,
    search_id: int,
    page_no: int,
    ids: str,
    n_pages: int = 1,
    **overrides,
) -> dict:
    """Build a successful paged-feed response with one offer per character of `ids`."""
    result = {
        "hits": [{"id": ref} for ref in ids],
        "nbHits": n_pages * len(ids),
        "nbPages": n_pages,
    }
    return call(
        response_id,
        search_id,
        page_no,
        "paged",
        json.dumps({"results": [result]}),
        **overrides,
    )


def offer(offer_id: int, **overrides) -> dict:
    """Build an offer record. Override `record_id` to create another version of the same offer."""
    keys = {"record_id": offer_id, "offer_id": offer_id, "source": "range"}
    return keys | {"updated_at": RUN_AT, "received_at": RUN_AT} | overrides


def make_offices(*town_codes: str | None) -> list[dict]:
    return [{"country_code": "FR", "town_code": code} for code in town_codes]


def raw_lines(*lines: tuple) -> list[dict]:
    """Build raw line records from (source, day, payload) tuples, serializing non-string payloads as JSON."""
    return [
        {
            "line_id": i,
            "source": source,
            "dt": day,
            "payload": data if isinstance(data, str) else json.dumps(data),
        }
        for i, (source, day, data) in enumerate(lines)
    ]


def replay(spark, folder, searches, responses):
    data_dir = write_tables(folder, searches=searches, responses=responses)
    searches, responses = load_tables(spark, data_dir, "searches", "responses")
    return searches, RecordedFeed(responses)


def landed_ids(lake) -> dict[str, str]:
    partitions = read_zone_lines(lake.raw.root)
    return {
        day: "".join(json.loads(line)["id"] for line in lines)
        for (_, day), lines in partitions.items()
    }
