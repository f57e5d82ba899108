"""Discovering the schema of the raw zone, and the days on which it changed."""

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlake.functions.json_values import MEMBERS, json_type, value_at
from offerlake.operators.documents import with_document
from offerlake.operators.skew import lookup_join
from offerlake.session import register_pickle_by_value
from offerlake.sources.raw_zone import DAY_PARTITION_COLUMNS
from offerlake.workspace import materialize

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}

_PATH_COUNTS_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "dt": pa.date32(),
        "path": pa.string(),
        "json_type": pa.string(),
        "n_values": pa.int64(),
        "n_lines": pa.int64(),
    }
)


def profile_json_paths(lines: DataFrame) -> DataFrame:
    """List every path and JSON type in the lines that are objects, with how often and on which days it occurs.

    Paths read like `$.offices[].city`. No expression can descend to an unknown depth, so the walk is Python; each
    Arrow batch leaves it already summed up.
    """
    register_pickle_by_value()
    schema = "source string, dt date, path string, json_type string, n_values bigint, n_lines bigint"
    counts = lines.select(*DAY_PARTITION_COLUMNS, "payload").mapInArrow(
        _count_paths, schema
    )
    return counts.groupBy("source", "path", "json_type").agg(
        F.sum("n_values").alias("n_values"),
        F.sum("n_lines").alias("n_lines"),
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
    )


def schema_drift(lines: DataFrame, min_share: float = 0.25) -> DataFrame:
    """Report the common top-level fields that `appeared` or `vanished` since a source's previous day with offers.

    A field and its type are common on a day if at least `min_share` of its objects have them. Nulls count as absent.
    """
    objects = with_document(lines, "payload").withColumn(
        "fields", value_at(F.col("document"), "$", MEMBERS)
    )
    # The extra null entry of every object makes the same pass count the day's objects.
    fields = objects.select(
        *DAY_PARTITION_COLUMNS,
        F.inline(F.expr("array_append(map_entries(fields), null)")),
    )
    counts = materialize(
        fields.groupBy(
            *DAY_PARTITION_COLUMNS,
            F.col("key").alias("field_name"),
            json_type(F.col("value")).alias("json_type"),
        ).count()
    )
    calendar = Window.partitionBy("source").orderBy("dt")
    days = counts.where(F.col("field_name").isNull()).select(
        *DAY_PARTITION_COLUMNS,
        F.col("count").alias("n_objects"),
        F.lag("dt").over(calendar).alias("earlier_dt"),
        F.lead("dt").over(calendar).alias("later_dt"),
    )
    shapes = lookup_join(
        counts.where(F.col("json_type") != "null"), days, DAY_PARTITION_COLUMNS
    )
    sides = shapes.where(F.col("count") >= min_share * F.col("n_objects")).selectExpr(
        "source",
        "field_name",
        "json_type",
        "stack(2, dt, earlier_dt, 'appeared', later_dt, dt, 'vanished') AS (dt, previous_dt, drift)",
    )
    compared = sides.dropna().groupBy(
        *DAY_PARTITION_COLUMNS, "field_name", "json_type", "previous_dt"
    )
    return (
        compared.agg(F.max("drift").alias("drift"), F.count("*").alias("n_days"))
        .where("n_days = 1")
        .drop("n_days")
    )


def _count_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    decoder = json.JSONDecoder(parse_int=float, parse_constant=_reject_json_constant)
    for batch in batches:
        # Most lines of a day have one of a few shapes, so equal shapes are counted before they are taken apart.
        lines = zip(*(column.to_pylist() for column in batch.columns))
        shapes = Counter(
            (source, day, _extract_path_types(decoder, payload))
            for source, day, payload in lines
        )
        n_values, n_lines = Counter(), Counter()
        for (source, day, shape), copies in shapes.items():
            for node, occurrences in Counter(shape).items():
                n_values[source, day, node] += copies * occurrences
                n_lines[source, day, node] += copies
        rows = [
            (
                source,
                day,
                path.encode(errors="replace"),
                _JSON_TYPES[kind],
                count,
                n_lines[source, day, (path, kind)],
            )
            for (source, day, (path, kind)), count in n_values.items()
        ]
        if rows:
            yield pa.record_batch(
                [list(column) for column in zip(*rows)], _PATH_COUNTS_SCHEMA
            )


def _extract_path_types(
    decoder: json.JSONDecoder, payload: str
) -> tuple[tuple[str, type], ...]:
    """The path and type of every value inside a JSON object; nothing for any other text."""
    try:
        root = decoder.decode(payload)
    except (ValueError, RecursionError):
        return ()
    nodes = []
    containers = [("$", root)] if isinstance(root, dict) else []
    for path, container in containers:
        if isinstance(container, dict):
            children = [(f"{path}.{key}", value) for key, value in container.items()]
        else:
            children = [(f"{path}[]", value) for value in container]
        nodes += [(child, type(value)) for child, value in children]
        containers += [
            child for child in children if isinstance(child[1], (dict, list))
        ]
    return tuple(nodes)


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")
