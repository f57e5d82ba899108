"""Tables that support partition overwrites without modifying the files of earlier writes.

    <root>/version=<id>/<column>=<value>/part-*    the partitions produced by one write
    <root>/version=<id>/_COMMITTED                 an empty commit marker, created last; without it the write is ignored

Readers take each partition from the latest committed write that contains it. All partitions of a write therefore become
visible atomically, even on a store that cannot rename folders, and concurrent readers are unaffected.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from offerlake.session import apply_defaults
from offerlake.sources.files import Folder
from offerlake.sources.tables import create_small_table

_COMMITTED = "_COMMITTED"

# Placeholder file that preserves an empty partition's folder. Spark's readers skip names that start with an underscore.
_EMPTIED = "_EMPTIED"


class PartitionedTable:
    """A partitioned table with a declared schema. Supports only one writer at a time.

    Partitions that another writer wrote directly to `<root>/<column>=<value>/` are read until they are overwritten.
    """

    file_format = "parquet"
    options: Mapping[str, str] = {}

    def __init__(
        self, spark: SparkSession, root: str, schema: str, partition_by: Sequence[str]
    ):
        apply_defaults(spark)
        self.spark = spark
        self.root = root
        self.schema = StructType.fromDDL(schema)
        self.partition_by = tuple(partition_by)
        self._files = Folder(spark, root)
        self._any_partition = "/".join(f"{column}=*" for column in partition_by)

    def live_folders(self) -> list[str]:
        """Return the current folder of each partition, relative to the root."""
        committed = {
            marker.partition("/")[0]
            for marker in self._files.find(f"version=*/{_COMMITTED}")
        }
        folder_by_partition = {
            partition: partition for partition in self._files.find(self._any_partition)
        }
        for folder in self._files.find(f"version=*/{self._any_partition}"):
            version, _, partition = folder.partition("/")
            if version in committed:
                folder_by_partition[partition] = folder
        return sorted(folder_by_partition.values())

    def unused_folders(self) -> list[str]:
        """Return superseded and uncommitted partition folders. They can be expired once no job is using them."""
        folders = {
            *self._files.find(self._any_partition),
            *self._files.find(f"version=*/{self._any_partition}"),
        }
        return sorted(folders.difference(self.live_folders()))

    def read(self) -> DataFrame:
        """Return a snapshot of the table, unaffected by later writes. A table that was never written is empty."""
        # A single scan supports only one directory layout, so group the paths by depth.
        paths_by_depth: dict[int, list[str]] = {}
        for folder in self.live_folders():
            paths_by_depth.setdefault(folder.count("/"), []).append(
                f"{self.root}/{folder}"
            )
        reader = self.spark.read.format(self.file_format).options(
            **self.options, basePath=self.root
        )
        scans = [
            reader.load(paths, schema=self.schema).select(self.schema.names)
            for paths in paths_by_depth.values()
        ]
        return (
            reduce(DataFrame.union, scans)
            if scans
            else create_small_table(self.spark, [], self.schema)
        )

    def replace_partitions(self, df: DataFrame, emptied: Iterable[str] = ()) -> None:
        """Overwrite the partitions present in `df`, and truncate those in `emptied` for which `df` has no rows.

        Partitions are identified by their relative paths, such as `source=range/dt=2024-01-15`.
        """
        version = f"version={self._files.next_id('version')}"
        writer = (
            df.select(self.schema.names)
            .write.format(self.file_format)
            .options(**self.options)
        )
        writer.partitionBy(*self.partition_by).save(f"{self.root}/{version}")
        version_folder = Folder(self.spark, f"{self.root}/{version}")
        for partition in set(emptied).difference(
            version_folder.find(self._any_partition)
        ):
            version_folder.touch(f"{partition}/{_EMPTIED}")
        version_folder.touch(_COMMITTED)

    def reload_partitions(self, df: DataFrame, partitions: Iterable[str]) -> DataFrame:
        """Replace the entire contents of the given partitions with `df` and return the updated table."""
        self.replace_partitions(df, emptied=partitions)
        return self.read()
