"""Parquet tables with atomic commits.

Each write goes to a new folder and is committed by creating an empty marker file of the same name in `_commits`.
Nothing is overwritten, so a failed job leaves the table unchanged and readers never see a partial write.
"""

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offerlake.operators.versions import latest_per_key
from offerlake.session import estimate_task_count
from offerlake.sources.files import Folder
from offerlake.sources.tables import create_small_table

# Number of same-generation folders compacted into one folder of the next generation. This keeps the folder count
# and write amplification low, even for long-running streams.
FOLDERS_PER_MERGE = 16

# Number of narrow rows (a few numeric columns) that fit in the task memory of one typical row.
_NARROW_ROWS = 5


class _Commit(NamedTuple):
    """A folder covering table versions `first` to `last`, superseding earlier folders for those versions."""

    last: int
    generation: int
    first: int
    tag: str

    @property
    def folder(self) -> str:
        return f"{self.last:010d}-{self.generation}-{self.first}-{self.tag}"


class StoredTable:
    """A single-writer table supporting overwrite and append. With a `schema`, it reads as empty before the first write."""

    def __init__(
        self, spark: SparkSession, root: str, schema: str | StructType | None = None
    ):
        self.spark = spark
        self.root = root
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._markers = Folder(spark, f"{root}/_commits")

    def read(self) -> DataFrame:
        """Read the current snapshot of the table. Later commits do not affect the result."""
        if commits := self._live_commits():
            return self._combine(commits)
        if self.schema is None:
            raise FileNotFoundError(f"No table has been published at {self.root}")
        return create_small_table(self.spark, [], self.schema)

    def live_folders(self) -> list[str]:
        """List the folders in the current snapshot. Other folders can be expired once no job is using them."""
        return self._paths(self._live_commits())

    def publish(self, rows: DataFrame) -> DataFrame:
        """Replace the table contents with `rows` and return them as read back from storage."""
        return self._commit(rows, first=0, last=self._next_number())

    def append(self, rows: DataFrame) -> DataFrame:
        """Append `rows` to the table and return them as read back from storage."""
        return self._append(rows, self._next_number())

    def append_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Append a streaming micro-batch exactly once. Replaying a batch leaves the table unchanged."""
        if batch_id >= self._next_number():
            self._append(rows, batch_id)
        else:
            # A stateful stream only commits its state when the batch is evaluated.
            rows.write.format("noop").mode("append").save()

    def _append(self, rows: DataFrame, number: int) -> DataFrame:
        appended_df = self._commit(rows, first=number, last=number)
        while to_compact := self._due_for_merging():
            self._commit(
                self._combine(to_compact),
                to_compact[0].first,
                number,
                to_compact[0].generation + 1,
            )
        return appended_df

    def _due_for_merging(self) -> list[_Commit]:
        latest_commits = self._live_commits()[-FOLDERS_PER_MERGE:]
        return (
            latest_commits
            if len(latest_commits) == FOLDERS_PER_MERGE
            and latest_commits[0].generation == latest_commits[-1].generation
            else []
        )

    def _commit(
        self, rows: DataFrame, first: int, last: int, generation: int = 0
    ) -> DataFrame:
        if self.schema is not None:
            rows = rows.select(self.schema.fieldNames())
        commit = _Commit(last, generation, first, uuid.uuid4().hex)
        [path] = self._paths([commit])
        self._as_written(rows, commit).write.parquet(path)
        self._markers.touch(commit.folder)
        return self.spark.read.schema(rows.schema).parquet(path)

    def _live_commits(self) -> list[_Commit]:
        live_commits: list[_Commit] = []
        for folder in self._markers.find("[0-9]*"):
            *numeric_parts, tag = folder.split("-")
            commit = _Commit(*map(int, numeric_parts), tag)
            live_commits = [
                *(
                    previous
                    for previous in live_commits
                    if previous.last < commit.first
                ),
                commit,
            ]
        return live_commits

    def _next_number(self) -> int:
        commits = self._live_commits()
        return commits[-1].last + 1 if commits else 0

    def _paths(self, commits: list[_Commit]) -> list[str]:
        return [f"{self.root}/{commit.folder}" for commit in commits]

    def _as_written(self, rows: DataFrame, commit: _Commit) -> DataFrame:
        return rows

    def _combine(self, commits: list[_Commit]) -> DataFrame:
        return self.spark.read.load(
            self._paths(commits), format="parquet", schema=self.schema
        )


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key. Appending is an upsert that writes only the given rows.

    Reads return the latest row per key by `order`, breaking ties by the most recent commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str | StructType,
        keys: Sequence[str],
        order: Sequence[str] = (),
    ):
        super().__init__(spark, root, schema)
        self.keys = keys
        self.order = order

    def _as_written(self, rows: DataFrame, commit: _Commit) -> DataFrame:
        return rows.withColumn("_commit", F.lit(commit.last).cast("bigint"))

    def _combine(self, commits: list[_Commit]) -> DataFrame:
        schema = StructType([*self.schema]).add("_commit", "long")
        versions_df = self.spark.read.schema(schema).parquet(*self._paths(commits))
        return latest_per_key(versions_df, self.keys, [*self.order, "_commit"]).drop(
            "_commit"
        )


class MinValueTable(StoredTable):
    """A table that keeps the minimum value ever appended for each key. The value is the schema's last column.

    The other columns form the key. Rows are repartitioned by the first one, which should have high cardinality.
    """

    def append_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Aggregate a micro-batch to one row per key and append it. The input is evaluated twice."""
        super().append_batch(self._earliest(rows), batch_id)

    def _combine(self, commits: list[_Commit]) -> DataFrame:
        return self._earliest(super()._combine(commits))

    def _earliest(self, rows: DataFrame) -> DataFrame:
        *keys, value_col = self.schema.fieldNames()
        repartitioned_df = rows.repartition(
            estimate_task_count(self.spark, rows.count() // _NARROW_ROWS), keys[0]
        )
        return repartitioned_df.groupBy(keys).agg(F.min(value_col).alias(value_col))
