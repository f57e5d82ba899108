"""Expire unused versions of day partitions in the raw zone.

Reruns leave superseded versions behind, and interrupted runs leave unpublished ones. These are kept for a retention
period because a reader that started before the overwrite, or a writer that has yet to publish, may still use them.
"""

import json
import logging
from collections.abc import Sequence
from datetime import datetime, timedelta, timezone
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerlake.operators.days import OBJECT_NAME_TEMPLATE
from offerlake.operators.skew import lookup_join
from offerlake.sources.files import Folder
from offerlake.sources.raw_zone import (
    DAY_PARTITION_COLUMNS,
    PARTITION_GLOB,
    MANIFEST_GLOB,
    DayFiles,
    JsonLines,
    RawZone,
)
from offerlake.sources.stored import KeyedTable
from offerlake.sources.tables import create_small_table
from offerlake.workspace import run_concurrently, materialize

logger = logging.getLogger(__name__)

RETENTION = timedelta(hours=168)

EXPIRED_SCHEMA = (
    "publication string, source string, dt date, reason string, unused_since timestamp_ntz, n_lines bigint,"
    " n_bytes bigint, current string, folder string, record string"
)

_PUBLICATION_KEY = ("publication", *DAY_PARTITION_COLUMNS)
_HISTORY_SCHEMA = "publication string, source string, dt date, published_at timestamp_ntz, written_at timestamp_ntz"

# Marker file prefix. A restored version that was never published has a marker with its last write time, not a manifest.
_UNPUBLISHED = "unpublished-"


def expire_publications(
    spark: SparkSession, root: str, run_time: datetime, retention: timedelta = RETENTION
) -> DataFrame:
    """Expire and return the partition versions in the zone at `root` that have been unused for at least `retention`.

    A version counts as `replaced` from the time its successor was published, or `abandoned` from its last write if it
    was never published. A day's `current` version never expires, so object names keep resolving to the same data.

    Expired versions are first recorded in `expired_table` with the line and byte counts of their files. The library
    only deletes files it created in the same run. Other versions stay listed for external storage tooling, which
    should delete each one's metadata file (`record`), if any, and then its `folder`.
    """
    if retention < timedelta():
        raise ValueError("The retention cannot be negative.")
    zone = RawZone(spark, root)
    root_folder = Folder(spark, root)
    utc_time = (
        run_time.astimezone(timezone.utc).replace(tzinfo=None)
        if run_time.tzinfo
        else run_time
    )
    is_expired = F.col("unused_since") <= F.lit(
        (utc_time - retention).isoformat()
    ).cast("timestamp_ntz")
    expired = materialize(find_unused_publications(zone).where(is_expired))
    expired_rows = expired.selectExpr(
        "source", "string(dt)", "publication", "record"
    ).collect()
    metadata_paths = {DayFiles(*day_key): path for *day_key, path in expired_rows}
    expiry_report = expired_table(zone).append(
        expired.join(_sizes(zone, list(metadata_paths)), list(_PUBLICATION_KEY))
    )

    # Delete oldest first, and metadata before data, so an interruption never leaves a manifest without its files.
    n_skipped = 0
    for day, path in sorted(metadata_paths.items()):
        n_skipped += not (
            (path is None or root_folder.remove_if_made_here(path))
            and root_folder.remove_if_made_here(day.folder)
        )
    if n_skipped:
        logger.warning(
            "%d expired copies are from earlier runs. They are listed in %s/expired.",
            n_skipped,
            root,
        )
    return expiry_report


def expired_table(zone: RawZone) -> KeyedTable:
    """Return the table of all expired partition versions. `folder` and `record` are paths relative to the zone root."""
    return KeyedTable(zone.spark, f"{zone.root}/expired", EXPIRED_SCHEMA, ["folder"])


def find_unused_publications(zone: RawZone) -> DataFrame:
    """Return unreferenced partition versions with their `reason`, `unused_since` and day's `current` publication."""
    is_published = F.col("published_at").isNotNull()
    day_window = Window.partitionBy(*DAY_PARTITION_COLUMNS)
    # Match the order in which readers resolve a day's manifests.
    replaced_at = F.lead("published_at").over(
        day_window.orderBy(is_published, "publication")
    )
    classified_versions = _read_publication_history(zone).select(
        *_PUBLICATION_KEY,
        F.when(is_published, "replaced").otherwise("abandoned").alias("reason"),
        F.when(is_published, replaced_at)
        .otherwise(F.col("written_at"))
        .alias("unused_since"),
        F.max(F.when(is_published, F.col("publication")))
        .over(day_window)
        .alias("current"),
        "record",
    )
    return classified_versions.dropna(subset="unused_since")


def restore_publications(
    publication_log: DataFrame, lines: DataFrame, zone: RawZone
) -> None:
    """Rebuild a zone from `publication_log` and `lines` with the original timestamps. The zone must not exist yet.

    Each day's publications are ordered by `published_at`, then `publication_id`. Those with no lines are skipped.
    """
    sequence_no = F.row_number().over(
        Window.partitionBy(*DAY_PARTITION_COLUMNS).orderBy(
            "published_at", "publication_id"
        )
    )
    publication_log = materialize(
        publication_log.withColumn(
            "publication", F.format_string("%010d-%d", sequence_no, "publication_id")
        )
    )
    keyed_lines = lookup_join(
        lines,
        publication_log.select("publication_id", *_PUBLICATION_KEY),
        ["publication_id"],
    )
    sorted_lines = keyed_lines.repartitionByRange(
        *_PUBLICATION_KEY, "line_id"
    ).sortWithinPartitions(*_PUBLICATION_KEY, "line_id")
    sorted_lines.select("payload", *_PUBLICATION_KEY).write.options(
        **JsonLines.options
    ).partitionBy(*_PUBLICATION_KEY).text(zone.root)

    root_folder = Folder(zone.spark, zone.root)
    days = zone.counted(
        [DayFiles.in_folder(folder) for folder in root_folder.find(PARTITION_GLOB)]
    )
    entries = {entry.publication: entry for entry in publication_log.collect()}
    published_days = [day for day in days if entries[day.publication].published_at]
    zone.publish(
        published_days,
        [entries[day.publication].published_at for day in published_days],
    )

    def write_unpublished_marker(day: DayFiles) -> str:
        marker_path = f"{day.object_name}/{_UNPUBLISHED}{day.publication}"
        entry = entries[day.publication]
        root_folder.put(
            marker_path,
            json.dumps(
                {
                    column: str(entry[column])
                    for column in (*_PUBLICATION_KEY, "written_at")
                }
            ).encode(),
        )
        return marker_path

    marker_paths = run_concurrently(
        zone.spark,
        *(
            partial(write_unpublished_marker, day)
            for day in set(days).difference(published_days)
        ),
    )
    root_folder.note_made([*marker_paths, *(day.folder for day in days)])


def restored_id(publication_column: str) -> Column:
    """Extract the `publication_id` from a publication name generated by `restore_publications`."""
    return F.regexp_extract(publication_column, r"^\d+-(.+)", 1).try_cast("bigint")


def _read_publication_history(zone: RawZone) -> DataFrame:
    """Read each version's timestamps and manifest or marker path (`record`), falling back to file modification time."""
    root_folder = Folder(zone.spark, zone.root)
    reader = zone.spark.read
    # List data folders before manifests, so a version published between the two listings does not look abandoned.
    data_folders = root_folder.find(PARTITION_GLOB)
    metadata_paths = root_folder.find(MANIFEST_GLOB) + root_folder.find(
        f"{OBJECT_NAME_TEMPLATE % ('*', '*')}/{_UNPUBLISHED}*"
    )
    tracked_folders = {
        DayFiles.of_manifest(path.replace(f"/{_UNPUBLISHED}", "/")).folder
        for path in metadata_paths
    }
    history = create_small_table(zone.spark, [], f"{_HISTORY_SCHEMA}, record string")
    if metadata_paths:
        json_schema = _HISTORY_SCHEMA.replace("timestamp_ntz", "string")
        modified_at_sql = _to_utc_sql("_metadata.file_modification_time")
        history = history.union(
            zone.spark.read.json(
                [f"{zone.root}/{path}" for path in metadata_paths],
                json_schema,
                mode="FAILFAST",
            ).selectExpr(
                *_PUBLICATION_KEY,
                f"if(written_at IS NULL, coalesce(CAST(published_at AS TIMESTAMP_NTZ), {modified_at_sql}), NULL)",
                "CAST(written_at AS TIMESTAMP_NTZ)",
                f"format_string('{OBJECT_NAME_TEMPLATE}/%s', source, string(dt), _metadata.file_name)",
            )
        )
    if untracked_paths := [
        f"{zone.root}/{folder}"
        for folder in data_folders
        if folder not in tracked_folders
    ]:
        files_by_version = reader.load(
            untracked_paths, "binaryFile", basePath=zone.root
        ).groupBy(*_PUBLICATION_KEY)
        # Use the publication's latest write time, so none of a run's days expire while it is still writing another.
        written_at = F.max(F.max(F.expr(_to_utc_sql("modificationTime")))).over(
            Window.partitionBy("publication")
        )
        history = history.unionByName(
            files_by_version.agg(written_at.alias("written_at")),
            allowMissingColumns=True,
        )
    return history


def _to_utc_sql(timestamp_expr: str) -> str:
    return f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + unix_micros({timestamp_expr}) * INTERVAL 1 MICROSECOND"


def _sizes(zone: RawZone, days: Sequence[DayFiles]) -> DataFrame:
    """Return each partition version's `folder`, `n_lines` and `n_bytes`, excluding the trailing newline."""

    def to_row(day: DayFiles) -> tuple:
        n_lines = sum(file.n_lines for file in day.files)
        n_bytes = sum(file.n_bytes for file in day.files)
        return (
            day.publication,
            day.source,
            day.dt,
            day.folder,
            n_lines,
            max(n_bytes - 1, 0),
        )

    schema = "publication string, source string, dt string, folder string, n_lines bigint, n_bytes bigint"
    return create_small_table(
        zone.spark, list(map(to_row, zone.counted(days))), schema
    ).withColumn("dt", F.to_date("dt"))
