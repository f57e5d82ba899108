"""The raw zone: offers stored as UTF-8 JSON lines, partitioned by source and day.

    <root>/publication=<id>/source=<source>/dt=<day>/part-*    data files written for a day by one run
    <root>/<source>/offres_<day>.json/<id>                     manifest with that folder's path and file index

A run stages all its data files, then writes one manifest per day. Readers use the latest manifest under a day's
object name. Files are immutable, so replacing a day is atomic on any storage backend.
"""

import json
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date, datetime, timezone
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.operators.days import OBJECT_NAME_TEMPLATE, with_landing_key
from offerlake.session import apply_defaults
from offerlake.sources.files import Folder
from offerlake.sources.line_index import (
    LineFile,
    count_lines,
    find_index_mismatches,
    number_lines,
)
from offerlake.sources.partitioned import PartitionedTable
from offerlake.sources.tables import create_small_table
from offerlake.workspace import run_concurrently

DAY_PARTITION_COLUMNS = ("source", "dt")
LINE_SCHEMA = "payload string, source string, dt date"

# Limits the work per task when assigning line numbers within a file.
MAX_LINES_PER_FILE = 250_000

MANIFEST_SCHEMA = "source string, dt string, publication string, marked boolean"

# Glob patterns for all manifests and all partition folders, relative to the zone root.
MANIFEST_GLOB = f"{OBJECT_NAME_TEMPLATE % ('*', '*')}/[0-9]*"
PARTITION_GLOB = "publication=*/source=*/dt=*"

_BOM_MARKER = ".marked"
_POSITION_COLUMNS = ("file_name", "file_block_start", "read_order")


def order_by_arrival(lines_df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Repartition and sort lines so that each day's files, read in part number order, are sorted by `order`.

    Uses range partitioning rather than partitioning by day, so a large day is written by multiple tasks.
    """
    # The writer drops the sort if it detects that `source` is a constant, so wrap it in a generator.
    partition_cols = F.inline(F.array(F.struct(*DAY_PARTITION_COLUMNS)))
    data_cols = [name for name in lines_df.columns if name not in DAY_PARTITION_COLUMNS]
    # Use the input partition id as a tiebreaker, so lines with equal `order` can be split across tasks.
    keyed_df = lines_df.select(*data_cols, partition_cols).withColumn(
        "_origin", F.spark_partition_id()
    )
    return (
        keyed_df.repartitionByRange(*DAY_PARTITION_COLUMNS, *order, "_origin")
        .sortWithinPartitions(*DAY_PARTITION_COLUMNS, *order)
        .drop("_origin")
    )


def line_sort_key() -> Column:
    """Return a sort key that restores line order within a day for the output of `RawZone.read_placed`."""
    return F.struct(*_file_sort_columns(), *_POSITION_COLUMNS[1:])


def count_landed(lines_df: DataFrame) -> DataFrame:
    """Return `object_name`, `n_lines` and `n_bytes` (including newline separators) per source and day."""
    n_lines = F.count("*")
    n_bytes = F.sum(F.octet_length("payload")) + n_lines - 1
    daily_stats_df = lines_df.groupBy(*DAY_PARTITION_COLUMNS).agg(
        n_lines.alias("n_lines"), n_bytes.alias("n_bytes")
    )
    return with_landing_key(daily_stats_df).select(
        *DAY_PARTITION_COLUMNS, "object_name", "n_lines", "n_bytes"
    )


class JsonLines(PartitionedTable):
    """A text table with one `payload` per line. Lines are stored verbatim, including blank and malformed ones."""

    file_format = "text"
    options = {"lineSep": "\n", "maxRecordsPerFile": str(MAX_LINES_PER_FILE)}


@dataclass(frozen=True, order=True)
class DayFiles:
    """The data files of one `publication` for a source and ISO date. `marked` means some lines start with a BOM (U+FEFF).

    Files written directly to `<root>/source=<source>/dt=<day>/` by an external writer have an empty `publication`.
    The `files` index is populated once the lines have been counted or the manifest has been read.
    """

    source: str
    dt: str
    publication: str
    marked: bool = False
    files: tuple[LineFile, ...] | None = field(default=None, compare=False)

    @classmethod
    def in_folder(cls, folder: str) -> "DayFiles":
        """Parse a folder path that includes a publication id. Inverse of `folder`."""
        publication_dir, _, partition = folder.partition("/")
        return cls.in_partition(partition, publication_dir.partition("=")[2])

    @classmethod
    def in_partition(cls, partition: str, publication_id: str) -> "DayFiles":
        """Parse a partition path that starts with `source=<source>/dt=<day>`."""
        return cls(
            *(segment.partition("=")[2] for segment in partition.split("/")[:2]),
            publication_id,
        )

    @classmethod
    def of_manifest(cls, manifest_path: str) -> "DayFiles":
        """Parse a manifest path, so the zone can be listed without opening files. Inverse of `manifest`."""
        source, dir_name, file_name = manifest_path.split("/")
        day = dir_name.partition("_")[2].removesuffix(".json")
        return cls(
            source,
            day,
            file_name.removesuffix(_BOM_MARKER),
            file_name.endswith(_BOM_MARKER),
        )

    @property
    def object_name(self) -> str:
        """The name under which the day is published."""
        return OBJECT_NAME_TEMPLATE % (self.source, self.dt)

    @property
    def partition(self) -> str:
        """The Hive-style partition path for this source and day."""
        return f"source={self.source}/dt={self.dt}"

    @property
    def folder(self) -> str:
        """The data folder, relative to the zone root."""
        return (
            f"publication={self.publication}/{self.partition}"
            if self.publication
            else self.partition
        )

    @property
    def manifest(self) -> str:
        """The manifest path, relative to the zone root."""
        return (
            f"{self.object_name}/{self.publication}{_BOM_MARKER if self.marked else ''}"
        )

    def with_files(self, files: Iterable[LineFile]) -> "DayFiles":
        """Return a copy with the given file index. In externally written files, a BOM is not part of the first line."""
        files = tuple(
            file if self.publication else replace(file, marked=False) for file in files
        )
        return replace(self, files=files, marked=any(file.marked for file in files))


class RawZone:
    """Stores raw lines verbatim, including blank and malformed ones, and reads them as `payload`, `source` and `dt`."""

    def __init__(self, spark: SparkSession, root: str):
        apply_defaults(spark)
        self.spark = spark
        self.root = root
        self._files = Folder(spark, root)
        self._indexed: dict[str, DayFiles] = {}

    def days(self, since: date = date.min, source: str = "*") -> list[DayFiles]:
        """List the current version of each day on or after `since`, optionally filtered by source."""
        external_days = (
            DayFiles.in_partition(path, "")
            for path in self._files.find(f"source={source}/dt=*")
        )
        published_days = map(
            DayFiles.of_manifest,
            self._files.find(f"{OBJECT_NAME_TEMPLATE % (source, '*')}/[0-9]*"),
        )
        latest_by_name = {
            day.object_name: day for day in (*external_days, *published_days)
        }
        return sorted(
            day for day in latest_by_name.values() if day.dt >= since.isoformat()
        )

    def resolve(self, *object_names: str) -> list[DayFiles]:
        """Resolve object names to their latest published versions, skipping names that were never published."""
        listings = run_concurrently(
            self.spark,
            *(partial(self._files.find, f"{name}/[0-9]*") for name in object_names),
        )
        return [
            DayFiles.of_manifest(manifests[-1]) for manifests in listings if manifests
        ]

    def copies(self, since: date = date.min) -> list[DayFiles]:
        """List all published versions of each day on or after `since`, with file indexes. The current one sorts last."""
        published_days = map(DayFiles.of_manifest, self._files.find(MANIFEST_GLOB))
        return sorted(
            self._with_index(
                [day for day in published_days if day.dt >= since.isoformat()]
            )
        )

    def unused_folders(self) -> list[str]:
        """List folders orphaned by replaced days or interrupted runs. They can be expired once no job is using them."""
        return sorted(
            set(self._files.find(PARTITION_GLOB)) - {day.folder for day in self.days()}
        )

    def new_publication(self) -> str:
        """Generate a publication id that sorts after all previously staged ones."""
        return self._files.next_id("publication")

    def stage(
        self, lines_df: DataFrame, publication_id: str | None = None
    ) -> list[DayFiles]:
        """Write lines already sorted by `order_by_arrival`. They are not visible to readers until published."""
        publication_id = publication_id or self.new_publication()
        writer = (
            lines_df.select("payload", *DAY_PARTITION_COLUMNS)
            .write.options(**JsonLines.options)
            .partitionBy(*DAY_PARTITION_COLUMNS)
        )
        writer.text(f"{self.root}/publication={publication_id}")
        written_partitions = Folder(
            self.spark, f"{self.root}/publication={publication_id}"
        ).find("source=*/dt=*")
        days = [
            DayFiles.in_partition(partition, publication_id)
            for partition in written_partitions
        ]
        self._files.note_made(day.folder for day in days)
        return self.counted(days)

    def counted(self, days: Sequence[DayFiles]) -> list[DayFiles]:
        """Return the days with file indexes built by counting lines. The scan shuffles one row per file."""
        files_by_folder = {}
        for layout_group in _group_by_layout(days):
            files_by_folder |= count_lines(self._scan(self.spark, layout_group))
        return [day.with_files(files_by_folder.get(day.folder, ())) for day in days]

    def publish(
        self, days: Sequence[DayFiles], timestamps: Sequence[datetime] | None = None
    ) -> None:
        """Atomically publish each staged day. `timestamps` are the UTC publication times and default to now."""
        timestamps = timestamps or [
            datetime.now(timezone.utc).replace(tzinfo=None)
        ] * len(days)

        def write_manifest(day: DayFiles, published_at: datetime) -> None:
            manifest = asdict(day) | {
                "folder": day.folder,
                "published_at": published_at.isoformat(),
            }
            self._files.put(day.manifest, json.dumps(manifest).encode())

        run_concurrently(
            self.spark,
            *(
                partial(write_manifest, *args)
                for args in zip(days, timestamps, strict=True)
            ),
        )
        self._files.note_made(day.manifest for day in days)
        self._indexed |= {day.folder: day for day in days if day.files is not None}

    def replace_days(
        self, lines_df: DataFrame, emptied: Iterable[DayFiles] = ()
    ) -> None:
        """Publish each day in `lines_df` (valid JSON only). Days in `emptied` with no new lines are published as empty."""
        self.publish(self.with_emptied(self.stage(lines_df), emptied))

    def with_emptied(
        self, staged_days: Sequence[DayFiles], emptied: Iterable[DayFiles]
    ) -> list[DayFiles]:
        """Return `staged_days` plus a newly staged empty partition for each day in `emptied` that is not among them."""
        empty_partitions = {day.partition for day in emptied} - {
            day.partition for day in staged_days
        }
        publication_id = self.new_publication() if empty_partitions else ""
        empty_days = [
            DayFiles.in_partition(partition, publication_id).with_files(())
            for partition in empty_partitions
        ]
        for day in empty_days:
            self._files.touch(f"{day.folder}/part-00000.txt")
        return [*staged_days, *empty_days]

    def land_ndjson(self, lines_df: DataFrame, order: Sequence[str]) -> None:
        """Publish arbitrary lines sorted by `order`. Days in the input are fully replaced; other days are unchanged."""
        self.publish(
            self.stage(
                order_by_arrival(
                    lines_df.select(*DAY_PARTITION_COLUMNS, *order, "payload"), order
                )
            )
        )

    def read(self, days: Sequence[DayFiles] | None = None) -> DataFrame:
        """Read a snapshot of the given days (default: all current days). Later publications do not affect the result."""
        return self.read_placed(days).drop(*_POSITION_COLUMNS)

    def read_placed(self, days: Sequence[DayFiles] | None = None) -> DataFrame:
        """Like `read`, with the position columns for `line_sort_key`. Opens no manifests and may split large files."""
        days = self.days() if days is None else days
        position_exprs = (
            "_metadata.file_name",
            "_metadata.file_block_start",
            "monotonically_increasing_id() AS read_order",
        )
        non_bom_groups = _group_by_layout([day for day in days if not day.marked])
        dfs = [
            self._scan(self.spark, layout_group).selectExpr(
                "payload", *DAY_PARTITION_COLUMNS, *position_exprs
            )
            for layout_group in non_bom_groups
        ]
        if bom_days := [day for day in days if day.marked]:
            position_exprs = (
                "'' AS file_name",
                "0L AS file_block_start",
                "line_no AS read_order",
            )
            dfs.append(
                self.read_numbered(bom_days).selectExpr(
                    "payload", *DAY_PARTITION_COLUMNS, *position_exprs
                )
            )
        return self._union(
            dfs, "file_name string, file_block_start bigint, read_order bigint"
        )

    def read_numbered(self, days: Sequence[DayFiles] | None = None) -> DataFrame:
        """Like `read`, with a 1-based `line_no` within each day.

        Manifests store each file's line offset, so this takes a single scan and does not shuffle the lines.
        """
        return self.read_copies(self.days() if days is None else days).drop("folder")

    def read_copies(self, versions: Sequence[DayFiles]) -> DataFrame:
        """Like `read_numbered`, with a `folder` column to distinguish versions of the same day."""
        dfs = [
            number_lines(
                self.spark,
                partial(self._scan, days=layout_group),
                {day.folder: day.files for day in layout_group},
            )
            for layout_group in _group_by_layout(self._with_index(versions))
        ]
        dfs = [
            df.select("payload", *DAY_PARTITION_COLUMNS, "line_no", "folder")
            for df in dfs
        ]
        return self._union(dfs, "line_no bigint, folder string")

    def read_page(self, object_name: str, first_line: int, n_lines: int) -> DataFrame:
        """Like `read_stretch`, for the day published under `object_name`."""
        return self.read_stretch(
            self.resolve(object_name), range(first_line, first_line + n_lines)
        )

    def read_stretch(self, days: Sequence[DayFiles], line_range: range) -> DataFrame:
        """Like `read_numbered`, filtered to `line_range`. Files outside the range are skipped."""
        dfs = []
        for day in self._with_index(days):
            if files := [file for file in day.files if file.overlaps(line_range)]:
                scan = partial(
                    self._scan, days=[day], names=[file.name for file in files]
                )
                lines_df = number_lines(self.spark, scan, {day.folder: files}).select(
                    "payload", *DAY_PARTITION_COLUMNS, "line_no"
                )
                dfs.append(
                    lines_df.where(
                        F.col("line_no").between(line_range.start, line_range.stop - 1)
                    )
                )
        return self._union(dfs, "line_no bigint")

    def verify(self, since: date = date.min) -> DataFrame:
        """List files that differ from their manifest, for published days on or after `since`. See `find_index_mismatches`."""
        days = self._with_index([day for day in self.days(since) if day.publication])
        folders = set(self._files.find(PARTITION_GLOB))
        existing_days = [day for day in days if day.folder in folders]
        lines_df = self._scan(self.spark, existing_days) if existing_days else None
        return find_index_mismatches(
            self.spark, lines_df, {day.folder: day.files for day in days}
        )

    def watch(self) -> DataFrame:
        """Return a stream with one `DayFiles` row per published day. A replaced day is emitted again."""
        self._files.create()
        return self.spark.readStream.schema(MANIFEST_SCHEMA).json(
            f"{self.root}/{MANIFEST_GLOB}"
        )

    def _with_index(self, days: Sequence[DayFiles]) -> list[DayFiles]:
        """Return the days with `files` populated, counting lines if there is no manifest or a legacy one with no index."""
        uncached_days = [
            day
            for day in days
            if day.publication and day.files is None and day.folder not in self._indexed
        ]
        manifests = run_concurrently(
            self.spark,
            *(partial(self._files.get, day.manifest) for day in uncached_days),
        )
        for day, manifest in zip(uncached_days, map(json.loads, manifests)):
            if manifest.get("files") is not None:
                self._indexed[day.folder] = day.with_files(
                    LineFile(**file) for file in manifest["files"]
                )
        days = [self._indexed.get(day.folder, day) for day in days]
        return [day for day in days if day.files is not None] + self.counted(
            [day for day in days if day.files is None]
        )

    def _scan(
        self,
        spark: SparkSession,
        days: Sequence[DayFiles],
        names: Sequence[str] = ("",),
    ) -> DataFrame:
        """Read lines with `folder` and `_metadata` columns. Either all `days` must have a publication id, or none."""
        partition_cols = (
            ("publication", *DAY_PARTITION_COLUMNS)
            if days[0].publication
            else DAY_PARTITION_COLUMNS
        )
        schema = (
            f"{LINE_SCHEMA}, publication string" if days[0].publication else LINE_SCHEMA
        )
        reader = spark.read.options(**JsonLines.options, basePath=self.root).schema(
            schema
        )
        lines_df = reader.text(
            [f"{self.root}/{day.folder}/{name}" for day in days for name in names]
        )
        folder_segments_sql = ", ".join(
            f"'{col_name}=' || {col_name}" for col_name in partition_cols
        )
        return lines_df.selectExpr(
            "payload",
            *DAY_PARTITION_COLUMNS,
            f"concat_ws('/', {folder_segments_sql}) AS folder",
            "_metadata",
        )

    def _union(self, dfs: Sequence[DataFrame], extra_columns_ddl: str) -> DataFrame:
        if not dfs:
            return create_small_table(
                self.spark, [], f"{LINE_SCHEMA}, {extra_columns_ddl}"
            )
        return reduce(DataFrame.union, dfs)


def _group_by_layout(days: Sequence[DayFiles]) -> list[list[DayFiles]]:
    """Group days by whether they have a publication id, since a scan supports only one partition layout."""
    layout_groups = (
        [day for day in days if bool(day.publication) == is_published]
        for is_published in (True, False)
    )
    return [group for group in layout_groups if group]


def _file_sort_columns() -> list[Column]:
    """Return sort columns for part files: task number, file number within the task, and file name."""
    part_numbers = (
        F.regexp_extract("file_name", r"part-(\d+)-.*c(\d+)\.", group).try_cast("int")
        for group in (1, 2)
    )
    return [*part_numbers, F.col("file_name")]
