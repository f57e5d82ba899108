"""A line index for folders of text files, used to assign line numbers at scan time.

The functions take scans with the columns `payload`, `folder` and `_metadata`. The index has one entry per file, so it
is no larger than the file listing that the Spark driver holds for the same scan.
"""

import math
import re
from bisect import bisect_right
from collections.abc import Callable, Mapping, Sequence
from dataclasses import astuple, dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.session import apply_defaults, get_parallelism
from offerlake.sources.tables import create_small_table

# An index of up to this many files (about 200 MB) is broadcast. A larger one uses a sort-merge join.
MAX_BROADCAST_FILES = 1_000_000

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_INDEX_SCHEMA = "folder string, name string, first_line bigint, n_lines bigint, n_bytes bigint, marked boolean, checksum bigint"

_FAULT_EXPR = """CASE
    WHEN found IS NULL THEN 'missing'
    WHEN listed IS NULL THEN 'stray'
    WHEN found.n_bytes != listed.n_bytes THEN 'resized'
    WHEN found.n_lines != listed.n_lines OR found.checksum != listed.checksum THEN 'altered' END"""

# These options prevent a scan from splitting a file or packing several files into one partition.
_ONE_PARTITION_PER_FILE = {
    "spark.sql.files.maxPartitionBytes": "256g",
    "spark.sql.files.openCostInBytes": "256g",
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
}

# The low bits of `monotonically_increasing_id()` hold the row's position within its partition.
_ROW_BITS = 33


@dataclass(frozen=True)
class LineFile:
    """Index entry for a file whose lines are numbered from `first_line` within its folder.

    `marked` means that the file starts with a byte order mark (U+FEFF). `checksum` is the sum of the lines' CRC-32s, so
    it is independent of input splits and line order. Older indexes have no checksum.
    """

    name: str
    first_line: int
    n_lines: int
    n_bytes: int
    marked: bool
    checksum: int | None = None

    def overlaps(self, line_numbers: range) -> bool:
        """Return whether the file contains any of the given lines."""
        return max(self.first_line, line_numbers.start) < min(
            self.first_line + self.n_lines, line_numbers.stop
        )


def count_lines(lines: DataFrame) -> dict[str, list[LineFile]]:
    """Build an index that maps each folder to its non-empty files, in write order."""
    index: dict[str, list[LineFile]] = {}
    for file in sorted(
        _compute_file_stats(lines).collect(), key=lambda file: _file_sort_key(file.name)
    ):
        entries = index.setdefault(file.folder, [])
        first_line = entries[-1].first_line + entries[-1].n_lines if entries else 1
        # Spark's reader strips a leading byte order mark, so a file with one is larger than the lines read from it.
        has_bom = file.bytes_read < file.n_bytes
        entries.append(
            LineFile(
                file.name,
                first_line,
                file.n_lines,
                file.n_bytes,
                has_bom,
                file.checksum,
            )
        )
    return index


def find_index_mismatches(
    spark: SparkSession,
    lines: DataFrame | None,
    index: Mapping[str, Sequence[LineFile]],
) -> DataFrame:
    """Return the `folder`, `name`, `fault`, `lines_listed` and `lines_found` of each file that differs from the index.

    `fault` is `missing` (deleted or empty), `stray` (not indexed), `resized`, or `altered` (same size, different
    content). `lines` is None if there are no folders left to scan. Only one row per file is shuffled.
    """
    stats = F.struct("n_lines", "n_bytes", "checksum")
    expected = _build_index_table(spark, index)
    actual = (
        _build_index_table(spark, {}) if lines is None else _compute_file_stats(lines)
    )
    files = expected.select("folder", "name", stats.alias("listed")).join(
        actual.select("folder", "name", stats.alias("found")),
        ["folder", "name"],
        "full",
    )
    counts = (
        f"coalesce({side}.n_lines, 0) AS lines_{side}" for side in ("listed", "found")
    )
    return files.selectExpr(
        "folder", "name", f"{_FAULT_EXPR} AS fault", *counts
    ).dropna(subset="fault")


def number_lines(
    spark: SparkSession,
    scan: Callable[[SparkSession], DataFrame],
    index: Mapping[str, Sequence[LineFile]],
) -> DataFrame:
    """Return the lines read by `scan`, with a per-folder `line_no` and any stripped byte order mark restored.

    To avoid incorrect line numbers, the read fails on a file that is not indexed or differs from its indexed size.
    Raises `FileNotFoundError` eagerly if the scan has fewer files than the index.
    """
    lines = scan(_create_whole_file_session(spark))
    n_files = sum(map(len, index.values()))
    # Count the files in the JVM to avoid one Py4J call per file name.
    if (n_missing := n_files - len(lines._jdf.inputFiles())) > 0:
        raise FileNotFoundError(
            f"{n_missing} of {n_files} files have gone since their lines were counted"
        )
    n_tasks = _count_tasks(
        spark, [file.n_bytes for files in index.values() for file in files]
    )
    lines = lines.selectExpr(
        "* EXCEPT (_metadata)",
        "_metadata.file_name AS name",
        "_metadata.file_block_length AS bytes_read",
        f"monotonically_increasing_id() & {2**_ROW_BITS - 1} AS in_file",
    )
    files = _build_index_table(spark, index)
    files = (
        F.broadcast(files) if n_files <= MAX_BROADCAST_FILES else files.hint("merge")
    )
    # A join uses the session of its left side, so the caller's config applies to everything except the scan.
    joined = files.join(lines.coalesce(n_tasks), ["folder", "name"], "right")
    error_expr = "raise_error(folder || '/' || name || ' has changed since its lines were counted')"
    return joined.withColumns(
        {
            "line_no": F.expr(
                f"if(bytes_read = n_bytes AND in_file < n_lines, first_line + in_file, {error_expr})"
            ),
            "payload": F.expr(
                f"if(marked AND in_file = 0, '{_BYTE_ORDER_MARK}' || payload, payload)"
            ),
        }
    )


def _count_tasks(spark: SparkSession, sizes: Sequence[int]) -> int:
    """Return a task count at which each task reads one file, or several within `spark.sql.files.maxPartitionBytes`.

    Tasks get equal numbers of files and a scan lists the largest first, so the largest must fit in one task together.
    """
    max_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    files_per_task = max(
        bisect_right(list(accumulate(sorted(sizes, reverse=True))), max_bytes), 1
    )
    return max(math.ceil(len(sizes) / files_per_task), get_parallelism(spark))


def _compute_file_stats(lines: DataFrame) -> DataFrame:
    name = F.col("_metadata.file_name").alias("name")
    n_bytes = F.col("_metadata.file_size").alias("n_bytes")
    return lines.groupBy("folder", name, n_bytes).agg(
        F.count("*").alias("n_lines"),
        F.sum(F.octet_length("payload") + 1).alias("bytes_read"),
        F.sum(F.crc32(F.col("payload").cast("binary"))).alias("checksum"),
    )


def _build_index_table(
    spark: SparkSession, index: Mapping[str, Sequence[LineFile]]
) -> DataFrame:
    entries = [
        (folder, *astuple(file)) for folder, files in index.items() for file in files
    ]
    return create_small_table(spark, entries, _INDEX_SCHEMA)


def _create_whole_file_session(spark: SparkSession) -> SparkSession:
    """Create a session that reads one partition per file, with the file system options of `spark`.

    A separate session is needed because input splits follow the config of the session that created the scan.
    """
    session = spark.newSession()
    fs_options = {
        key: value
        for key, value in spark.conf.getAll.items()
        if not key.startswith("spark.")
    }
    for key, value in (fs_options | _ONE_PARTITION_PER_FILE).items():
        session.conf.set(key, value)
    apply_defaults(session)
    return session


def _file_sort_key(name: str) -> tuple[tuple[int, ...], str]:
    """Return a sort key of the writer task number and per-task file number, if present, followed by the file name."""
    match = re.match(r"part-(\d+)-.*c(\d+)\.", name)
    return tuple(map(int, match.groups())) if match else (), name
