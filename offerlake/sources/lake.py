"""The data lake, which holds the raw zone and every table that the jobs write."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from offerlake.sources.partitioned import PartitionedTable
from offerlake.sources.raw_zone import RawZone
from offerlake.sources.stored import KeyedTable, StoredTable
from offerlake.workspace import new_scratch_path


class Lake:
    """Resolves tables to paths under `root`, which defaults to a new scratch folder in the shared workspace."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark, "lake")

    def path(self, name: str) -> str:
        """Return the path of a table or model in the lake."""
        return f"{self.root}/{name}"

    @cached_property
    def raw(self) -> RawZone:
        """The landing zone for ingested offers."""
        return self.zone("raw")

    def zone(self, name: str) -> RawZone:
        """Return a zone of JSON Lines files partitioned by source and day."""
        return RawZone(self.spark, self.path(name))

    def table(self, name: str, schema: str | StructType | None = None) -> StoredTable:
        """Return a table that supports full overwrites and appends."""
        return StoredTable(self.spark, self.path(name), schema)

    def keyed_table(
        self,
        name: str,
        schema: str | StructType,
        keys: Sequence[str],
        order: Sequence[str] = (),
    ) -> KeyedTable:
        """Return a table that supports upserts."""
        return KeyedTable(self.spark, self.path(name), schema, keys, order)

    def partitioned_table(
        self, name: str, schema: str, partition_by: Sequence[str]
    ) -> PartitionedTable:
        """Return a Parquet table that supports partition overwrites."""
        return PartitionedTable(self.spark, self.path(name), schema, partition_by)
