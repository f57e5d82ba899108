"""A typed, nested table of all the data in a feed, with automatic schema evolution.

Months are loaded one at a time, each into its own folder. Adding a field needs no rewrite, since older files read it
as null. When a field's type widens, only the months since it first appeared are rewritten, using the raw line stored
in each row. The result is therefore the same as loading all months at once.
"""

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from offerlake.functions.json_text import abridge_json
from offerlake.functions.json_values import (
    ANY_OBJECT,
    empty_objects_as_null,
    is_abridged,
    value_at,
)
from offerlake.functions.text import is_blank
from offerlake.operators.documents import with_computed, with_document
from offerlake.sources.files import Folder
from offerlake.sources.lake import Lake
from offerlake.sources.raw_zone import DayFiles
from offerlake.sources.tables import create_small_table
from offerlake.warehouse import inference
from offerlake.warehouse.inference import NULL, Path
from offerlake.workspace import run_concurrently, materialize

COLUMNS_SCHEMA = "source string, path string, column_type string, n_values bigint, added_in date, typed_in date"

_REJECTED_SCHEMA = "dt date, line string, reason string"


class MonthPartition(NamedTuple):
    """The locations of a month's offers and rejected lines, and the raw zone folders they were loaded from."""

    offers: str
    rejected: str
    days: list[str]


@dataclass(frozen=True)
class TableSnapshot:
    """A table version: its partitions in `months`, and each path's `history` of [month, type] changes."""

    number: int
    months: dict[str, MonthPartition]
    history: dict[Path, list[list[str]]]

    @property
    def types(self) -> dict[Path, str]:
        """The current type of each path."""
        return {path: changes[-1][1] for path, changes in self.history.items()}


class EvolvingTable:
    """A table of one source's raw lines, with columns `dt`, the original `line`, and the typed `offer`.

    Empty objects are treated as null, and duplicate keys keep their last value. Integers widen to floats, and any other
    mix of types to VARIANT; strings are never coerced. Any part of a line that Spark's parser cannot handle appears in
    `offer` as the placeholder from `abridge_json`. Each load commits atomically. Concurrent writers are not supported.
    """

    def __init__(self, lake: Lake, source: str):
        self._lake = lake
        self._spark = lake.spark
        self.source = source
        self.root = lake.path(f"evolving/source={source}")
        self._versions = Folder(lake.spark, f"{self.root}/versions")

    def load(self) -> None:
        """Load every raw zone month that is new or has a newly published day, oldest first."""
        for month, days in groupby(
            self._lake.raw.days(source=self.source), lambda day: f"{day.dt[:-2]}01"
        ):
            self.load_month(month, list(days))

    def load_month(self, month: str, days: Sequence[DayFiles]) -> None:
        """Overwrite the partition for `month` (its ISO start date) with `days`, quarantining non-offer lines."""
        previous = self._current()
        folders = [day.folder for day in days]
        if month in previous.months and previous.months[month].days == folders:
            return
        lines = materialize(
            _with_rejection_reason(
                self._lake.raw.read(days).selectExpr("dt", "payload AS line")
            )
        )
        accepted = lines.where("reason IS NULL")
        rejected = lines.where("reason IS NOT NULL").drop("text")
        snapshot = TableSnapshot(
            previous.number + 1,
            dict(previous.months),
            _extend_type_history(previous, month, accepted.select("text")),
        )
        types = inference.build_spark_types(snapshot.types)

        is_compatible = inference.is_additive_change(
            types[1], inference.build_spark_types(previous.types)[1]
        )
        months_to_check = (
            []
            if is_compatible
            else [other for other in previous.months if other != month]
        )
        offers_folder, rejected_folder, *migrated = run_concurrently(
            self._spark,
            lambda: self._write(_parse_offers(accepted, *types), f"offers/{month}"),
            lambda: self._write(rejected, f"rejected/{month}"),
            *(
                partial(self._converted, other, previous.months[other], types)
                for other in months_to_check
            ),
        )
        snapshot.months.update(
            dict(zip(months_to_check, migrated))
            | {month: MonthPartition(offers_folder, rejected_folder, folders)}
        )
        manifest = {
            "months": snapshot.months,
            "history": list(snapshot.history.items()),
        }
        self._versions.put(
            f"{snapshot.number:010d}-{uuid.uuid4().hex}", json.dumps(manifest).encode()
        )

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self._rows(self._current())

    def rejected(self) -> DataFrame:
        """Return the quarantined lines with their `dt` and rejection `reason`."""
        folders = [partition.rejected for partition in self._current().months.values()]
        return self._read(folders, StructType.fromDDL(_REJECTED_SCHEMA))

    def describe(self) -> DataFrame:
        """Return each populated path's type, value count, and the months it was added and last changed type.

        The result follows `COLUMNS_SCHEMA`. Keys may contain dots, so several columns can have the same formatted
        path. These are merged into one row.
        """
        snapshot = self._current()
        offer_with_json_keys = F.col("offer").cast(
            inference.build_spark_types(snapshot.types)[0]
        )
        json_df = self._rows(snapshot).select(
            F.to_json(offer_with_json_keys, {"ignoreNullFields": "false"})
        )
        n_values, changes = {}, {}
        for (path, column_type), count in inference.count_values(json_df).items():
            if column_type != NULL and path in snapshot.history:
                json_path = inference.format_path(path)
                n_values[json_path] = n_values.get(json_path, 0) + count
                changes.setdefault(json_path, []).extend(snapshot.history[path])
        rows = []
        for json_path, count in n_values.items():
            history = reduce(_record_type_change, sorted(changes[json_path]), [])
            (added_in, _), (typed_in, column_type) = history[0], history[-1]
            rows.append(
                (
                    self.source,
                    json_path,
                    column_type,
                    count,
                    *map(date.fromisoformat, (added_in, typed_in)),
                )
            )
        return create_small_table(self._spark, rows, COLUMNS_SCHEMA)

    def _current(self) -> TableSnapshot:
        if not (manifest_names := self._versions.find("[0-9]*")):
            return TableSnapshot(0, {}, {})
        manifest = json.loads(self._versions.get(manifest_names[-1]))
        months = {
            month: MonthPartition(*fields)
            for month, fields in manifest["months"].items()
        }
        history = {tuple(path): changes for path, changes in manifest["history"]}
        return TableSnapshot(int(manifest_names[-1].partition("-")[0]), months, history)

    def _converted(
        self, month: str, partition: MonthPartition, types: tuple[DataType, DataType]
    ) -> MonthPartition:
        df = self._spark.read.parquet(f"{self.root}/{partition.offers}")
        if inference.is_additive_change(types[1], df.schema["offer"].dataType):
            return partition
        reparsed = _parse_offers(
            _with_rejection_reason(df.select("dt", "line")), *types
        )
        return partition._replace(offers=self._write(reparsed, f"offers/{month}"))

    def _rows(self, snapshot: TableSnapshot) -> DataFrame:
        schema = StructType.fromDDL("dt date, line string").add(
            "offer", inference.build_spark_types(snapshot.types)[1]
        )
        return self._read(
            [partition.offers for partition in snapshot.months.values()], schema
        )

    def _read(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        return self._spark.read.schema(schema).parquet(
            *(f"{self.root}/{folder}" for folder in folders)
        )

    def _write(self, df: DataFrame, prefix: str) -> str:
        folder = f"{prefix}-{uuid.uuid4().hex}"
        df.write.parquet(f"{self.root}/{folder}")
        return folder


def load_evolving_warehouse(lake: Lake) -> DataFrame:
    """Incrementally load the table of every source in the raw zone, and describe their columns."""

    def load_source(source: str) -> DataFrame:
        table = EvolvingTable(lake, source)
        table.load()
        return table.describe()

    loaders = (
        partial(load_source, source)
        for source in {day.source for day in lake.raw.days()}
    )
    return reduce(
        DataFrame.union,
        run_concurrently(lake.spark, *loaders),
        create_small_table(lake.spark, [], COLUMNS_SCHEMA),
    )


def _with_rejection_reason(lines: DataFrame) -> DataFrame:
    """Add a rejection `reason` for invalid lines, and for valid ones a Spark-parseable `text` with `{}` as null."""
    line, document = F.col("line"), F.col("document")
    reason = (
        F.when(is_blank(line), "blank")
        .when(document.isNull(), "invalid_json")
        .when(value_at(document, "$", ANY_OBJECT).isNull(), "not_object")
        .when(line.rlike(r"\A\s*+\{\s*+\}"), "empty_object")
    )
    text = F.when(
        F.col("reason").isNull(),
        F.when(is_abridged(document), abridge_json(line)).otherwise(line),
    )
    validated = with_document(lines, "line").withColumn("reason", reason)
    return validated.select(
        "dt", "line", "reason", empty_objects_as_null(text).alias("text")
    )


def _parse_offers(
    accepted: DataFrame, json_type: DataType, storage_type: DataType
) -> DataFrame:
    offer = F.parse_json("text").cast(json_type)
    return with_computed(accepted, "offer", offer).select(
        "dt", "line", F.col("offer").cast(storage_type)
    )


def _extend_type_history(
    snapshot: TableSnapshot, month: str, json_df: DataFrame
) -> dict[Path, list[list[str]]]:
    """Return the type history updated with a month of JSON, excluding paths nested in mixed-type (VARIANT) values."""
    history = dict(snapshot.history)
    for path, column_type in inference.count_values(json_df):
        if column_type != NULL:
            history[path] = _record_type_change(
                history.get(path, []), [month, column_type]
            )
    return {
        path: history[path]
        for path in inference.reachable(
            {path: changes[-1][1] for path, changes in history.items()}
        )
    }


def _record_type_change(
    changes: list[list[str]], sighting: list[str]
) -> list[list[str]]:
    """Return a path's type history, with a new entry if the observed [month, type] pair widens its type."""
    month, observed_type = sighting
    current_type = changes[-1][1] if changes else NULL
    widened_type = inference.widen_type(current_type, observed_type)
    return (
        changes if widened_type == current_type else [*changes, [month, widened_type]]
    )
