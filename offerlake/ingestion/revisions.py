"""Diff the publications of each raw zone day and restore days that a rerun truncated.

A rerun overwrites the whole day, even if the feed returned only a few pages. The raw zone retains the previous copy
until it expires, so the two can be compared and the larger one restored without refetching a past day from the feed.
"""

from collections.abc import Sequence
from datetime import date
from itertools import groupby, pairwise
from operator import attrgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.ingestion.landing import republish
from offerlake.operators.skew import lookup_join
from offerlake.sources.lake import Lake
from offerlake.sources.raw_zone import DayFiles, RawZone
from offerlake.sources.tables import create_small_table
from offerlake.workspace import materialize

# Minimum line count, as a percentage of the day's largest copy. Withdrawn offers cannot explain a bigger drop.
MIN_LINE_COUNT_PERCENT = 80

_CHANGES_SCHEMA = (
    "change int, source string, dt date, publication string, replaced string"
)
_DIFF_SIDES_SCHEMA = "change int, folder string, is_new boolean"
_REVIEWED_SCHEMA = (
    "source string, dt date, publication string, lines_before bigint, restored string"
)


def diff_publications(zone: RawZone, since: date = date.min) -> DataFrame:
    """Diff each `publication` against the one it `replaced`, for days from `since` onward where both still exist.

    `n_kept`, `n_added` and `n_removed` match lines by exact text, counting duplicates and ignoring order.
    `first_change` is the first line number that differs, or null if the rerun changed nothing.
    Each copy is read once. Only digests are shuffled, and duplicate lines are aggregated before the shuffle.
    """
    pairs = [
        pair
        for copies in _group_publications_by_day(zone, since)
        for pair in pairwise(copies)
    ]
    changes = [
        (change_id, *_publication_key(new), old.publication)
        for change_id, (old, new) in enumerate(pairs)
    ]
    sides = [
        (change_id, copy.folder, copy is pair[1])
        for change_id, pair in enumerate(pairs)
        for copy in pair
    ]
    lines = zone.read_copies(sorted({copy for pair in pairs for copy in pair}))
    digests = materialize(
        lines.selectExpr("folder", "line_no", "unhex(sha2(payload, 256)) AS digest")
    )
    diff_lines = lookup_join(
        digests, create_small_table(zone.spark, sides, _DIFF_SIDES_SCHEMA), ["folder"]
    )
    return (
        create_small_table(zone.spark, changes, _CHANGES_SCHEMA)
        .join(_count_line_changes(diff_lines), "change", "left")
        .fillna(0)
        .join(_find_first_changed_lines(diff_lines), "change", "left")
        .drop("change")
    )


def restore_shrunken_days(
    lake: Lake, since: date = date.min, min_percent: int = MIN_LINE_COUNT_PERCENT
) -> DataFrame:
    """Restore the largest copy of each day from `since` onward that has under `min_percent` of that copy's lines.

    Ties go to the latest copy. Returns one row per published day with its `publication` and `lines_before` prior to
    the restore, and the `restored` publication, if any. Line counts come from the manifests, so only restored days
    are read. The operation is idempotent.
    """
    report, to_restore = [], []
    for copies in _group_publications_by_day(lake.raw, since):
        current = copies[-1]
        largest = max(reversed(copies), key=_count_lines)
        has_shrunk = 100 * _count_lines(current) < min_percent * _count_lines(largest)
        report.append(
            (
                *_publication_key(current),
                _count_lines(current),
                largest.publication if has_shrunk else None,
            )
        )
        if has_shrunk:
            to_restore.append(largest)
    republish(lake, to_restore)
    return create_small_table(lake.spark, report, _REVIEWED_SCHEMA)


def _count_line_changes(diff_lines: DataFrame) -> DataFrame:
    digest_counts = diff_lines.groupBy("change", "digest").agg(
        F.count_if("is_new").alias("n_new"), F.count_if(~F.col("is_new")).alias("n_old")
    )
    n_kept = F.sum(F.least("n_new", "n_old"))
    return digest_counts.groupBy("change").agg(
        n_kept.alias("n_kept"),
        (F.sum("n_new") - n_kept).alias("n_added"),
        (F.sum("n_old") - n_kept).alias("n_removed"),
    )


def _find_first_changed_lines(diff_lines: DataFrame) -> DataFrame:
    unmatched = (
        diff_lines.groupBy("change", "line_no", "digest").count().where("count = 1")
    )
    return unmatched.groupBy("change").agg(F.min("line_no").alias("first_change"))


def _group_publications_by_day(zone: RawZone, since: date) -> list[Sequence[DayFiles]]:
    return [
        list(copies)
        for _, copies in groupby(zone.copies(since), attrgetter("object_name"))
    ]


def _publication_key(copy: DayFiles) -> tuple[str, date, str]:
    return copy.source, date.fromisoformat(copy.dt), copy.publication


def _count_lines(copy: DayFiles) -> int:
    return sum(file.n_lines for file in copy.files)
