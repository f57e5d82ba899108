"""Schema inference for JSON lines, with type widening as new data arrives."""

import json
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from offerlake.session import register_pickle_by_value

# The sequence of keys leading to a value, where None denotes an array element.
Path = tuple[str | None, ...]

NULL, RECORD, LIST, STRING, BOOLEAN, INTEGER, FLOAT, JSON = (
    "null record list string boolean integer float json".split()
)

# The schema is held on the Spark driver, so input with more distinct paths than this is rejected.
MAX_PATHS = 500_000

# Parquet handles deeper nesting and wider structs poorly. A subtree that exceeds these limits is stored as a single
# VARIANT, but its paths are still typed and counted.
MAX_COLUMN_DEPTH = 20
MAX_RECORD_FIELDS = 1_000

_SCALAR_TYPES = {
    STRING: StringType(),
    BOOLEAN: BooleanType(),
    INTEGER: LongType(),
    FLOAT: DoubleType(),
}
_PYTHON_TYPES = {
    type(None): NULL,
    dict: RECORD,
    list: LIST,
    str: STRING,
    bool: BOOLEAN,
    int: INTEGER,
    float: FLOAT,
}
_COUNTS_SCHEMA = pa.schema(
    {"path": pa.list_(pa.string()), "column_type": pa.string(), "n_values": pa.int64()}
)


def count_values(json_df: DataFrame) -> dict[tuple[Path, str], int]:
    """Count the values by path and type in a column of valid JSON strings.

    Spark expressions cannot recurse to arbitrary depth, so the traversal runs in Python. Each task pre-aggregates its
    output to one row per path and type.
    """
    register_pickle_by_value()
    partial_counts = json_df.mapInArrow(
        _count_partition_values,
        "path array<string>, column_type string, n_values bigint",
    )
    totals = (
        partial_counts.groupBy("path", "column_type")
        .agg(F.sum("n_values"))
        .limit(MAX_PATHS + 1)
        .collect()
    )
    if len(totals) > MAX_PATHS:
        raise ValueError(
            f"The lines have over {MAX_PATHS:,} paths, which no table can give a column each."
        )
    return {
        (tuple(path), column_type): n_values for path, column_type, n_values in totals
    }


def widen_type(first: str, second: str) -> str:
    """Return the narrowest common supertype of two types."""
    types = {first, second} - {NULL} or {NULL}
    return (
        types.pop() if len(types) == 1 else FLOAT if types == {INTEGER, FLOAT} else JSON
    )


def reachable(types: Mapping[Path, str]) -> list[Path]:
    """Return the paths that are not nested inside a mixed-type (`JSON`) value, shortest first."""
    paths, parent_paths = [], {()}
    for path in sorted(types, key=len):
        if path[:-1] in parent_paths:
            paths.append(path)
            if types[path] != JSON:
                parent_paths.add(path)
    return paths


def format_path(path: Path) -> str:
    """Format a path as a string such as `$.offices[].city`."""
    return "$" + "".join("[]" if segment is None else f".{segment}" for segment in path)


def build_spark_types(types: Mapping[Path, str]) -> tuple[DataType, DataType]:
    """Build two Spark types for an offer: one with the JSON keys as field names, and one with sanitized names.

    Both depend only on the contents of `types`, not on the order in which the paths were discovered.
    """
    children: dict[Path, list[Path]] = {}
    for path in reachable(types):
        if types[path] != NULL:
            children.setdefault(path[:-1], []).append(path)

    def build_type(path: Path, sanitize: bool) -> DataType:
        child_paths = children.get(path, [])
        if (
            not 0 < len(child_paths) <= MAX_RECORD_FIELDS
            or len(path) == MAX_COLUMN_DEPTH
        ):
            return _SCALAR_TYPES.get(types.get(path), VariantType())
        if types.get(path) == LIST:
            return ArrayType(build_type(child_paths[0], sanitize))
        keys = sorted(child[-1] for child in child_paths)
        names = _sanitize_column_names(keys) if sanitize else keys
        return StructType(
            [
                StructField(name, build_type((*path, key), sanitize))
                for key, name in zip(keys, names)
            ]
        )

    return build_type((), sanitize=False), build_type((), sanitize=True)


def is_additive_change(new_type: DataType, old_type: DataType) -> bool:
    """Return whether files written with `old_type` can be read as `new_type`."""
    if isinstance(new_type, StructType) and isinstance(old_type, StructType):
        fields = {field.name: field.dataType for field in new_type}
        return all(
            field.name in fields
            and is_additive_change(fields[field.name], field.dataType)
            for field in old_type
        )
    if isinstance(new_type, ArrayType) and isinstance(old_type, ArrayType):
        return is_additive_change(new_type.elementType, old_type.elementType)
    return new_type == old_type


def _sanitize_column_names(keys: list[str]) -> list[str]:
    """Sanitize and add a hash suffix to keys that are unsafe as column names or that collide case-insensitively."""
    lowercase_counts = Counter(key.lower() for key in keys)

    def sanitize_key(key: str) -> str:
        sanitized = re.sub(r"\W", "_", key[:64], flags=re.ASCII)
        is_valid = (
            key
            and sanitized == key
            and lowercase_counts[key.lower()] == 1
            and not re.search(r"__[0-9a-fA-F]{12}$", key)
        )
        return (
            key if is_valid else f"{sanitized}__{sha256(key.encode()).hexdigest()[:12]}"
        )

    return list(map(sanitize_key, keys))


def _count_partition_values(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = Counter()
    for batch in batches:
        for text in batch.column(0).to_pylist():
            counts.update(_iter_path_types(json.loads(text)))
        if len(counts) > MAX_PATHS:
            break
    # Unpaired surrogates cannot be encoded as UTF-8. Replace them with a question mark, as Spark does.
    paths = [
        [segment and segment.encode(errors="replace") for segment in path]
        for path, _ in counts
    ]
    yield pa.record_batch(
        [paths, [column_type for _, column_type in counts], list(counts.values())],
        _COUNTS_SCHEMA,
    )


def _iter_path_types(offer: dict) -> Iterator[tuple[Path, str]]:
    containers = [((), offer)]
    for path, container in containers:
        for segment, value in (
            container.items()
            if isinstance(container, dict)
            else ((None, item) for item in container)
        ):
            column_type = _PYTHON_TYPES[type(value)]
            if column_type in (RECORD, LIST):
                containers.append(((*path, segment), value))
            yield (*path, segment), (
                FLOAT
                if column_type == INTEGER and not -(2**63) <= value < 2**63
                else column_type
            )
