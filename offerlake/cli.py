"""Command-line interface. Run `python -m offerlake --help` to list the commands."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.config import FeedConfig
from offerlake.functions.dates import previous_day, utc_day
from offerlake.ingestion.backfill import DEFAULT_NAME, BackfillAttempt, finished_days
from offerlake.ingestion.daily import daily_run, schedule_searches
from offerlake.ingestion.landing import OnError, republish
from offerlake.ingestion.lineage import read_keyword
from offerlake.ingestion.retention import RETENTION, expire_publications
from offerlake.ingestion.revisions import (
    MIN_LINE_COUNT_PERCENT,
    diff_publications,
    restore_shrunken_days,
)
from offerlake.session import build_session
from offerlake.sources.feeds import Feed, RecordedFeed
from offerlake.sources.lake import Lake
from offerlake.sources.raw_zone import count_landed
from offerlake.sources.tables import load_tables
from offerlake.staging.loading import PAGED_OFFERS, RANGE_OFFERS, load_offers
from offerlake.warehouse.evolving import load_evolving_warehouse

JOB_PACKAGES = "ingestion matching models monitoring operators plans reports staging streaming warehouse".split()


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show or save the resulting DataFrame."""
    options = _parser().parse_args(argv)
    result = options.command(build_session(), options)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.rows, truncate=100)


def available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Discover the public queries in each job package's `queries` module that require only `spark` and `data_dir`."""
    queries = {}
    for package in JOB_PACKAGES:
        module = import_module(f"{__package__}.{package}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            parameters = inspect.signature(function).parameters.values()
            required = [
                parameter.name
                for parameter in parameters
                if parameter.default is parameter.empty
            ]
            is_public = function.__module__ == module.__name__ and not name.startswith(
                "_"
            )
            if (
                is_public
                and required == ["spark", "data_dir"]
                and function.__annotations__["return"] is DataFrame
            ):
                queries[name] = function
    return queries


def _daily(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    lake = Lake(spark, options.lake)
    yesterday = utc_day(options.run_time) - timedelta(days=1)
    searches, feed = _build_searches_and_feed(lake, options, yesterday, yesterday)
    return daily_run(searches, feed, lake, options.run_time, OnError(options.on_error))


def _backfill(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    lake = Lake(spark, options.lake)
    searches, feed = _build_searches_and_feed(
        lake, options, options.first_day, options.last_day
    )
    BackfillAttempt.begin(
        searches, feed, lake, OnError(options.on_error), options.name
    ).run(options.days_per_step)
    return finished_days(lake, options.name).read().orderBy(F.desc("dt"), "source")


def _load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    lake = Lake(spark, options.lake)
    range_offers, paged_offers = (
        load_offers(lake, table, options.since).select(
            F.lit(table.source).alias("source"), "dt"
        )
        for table in (RANGE_OFFERS, PAGED_OFFERS)
    )
    return (
        range_offers.union(paged_offers)
        .groupBy("source", "dt")
        .count()
        .orderBy(F.desc("dt"), "source")
    )


def _warehouse(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return load_evolving_warehouse(Lake(spark, options.lake)).orderBy(
        F.desc("typed_in"), "source", "path"
    )


def _lines(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    lake = Lake(spark, options.lake)
    if options.keyword is not None:
        return read_keyword(lake, options.name, options.keyword).orderBy("line_no")
    return lake.raw.read_page(options.name, options.first, options.rows).orderBy(
        "line_no"
    )


def _verify(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return Lake(spark, options.lake).raw.verify(options.since).orderBy("folder", "name")


def _changes(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return diff_publications(Lake(spark, options.lake).raw, options.since).orderBy(
        F.desc("dt"), "source", "publication"
    )


def _restore(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    lake = Lake(spark, options.lake)
    if options.publication is None:
        return restore_shrunken_days(lake, options.since, options.min_percent).dropna(
            subset="restored"
        )
    copies = [
        copy
        for copy in lake.raw.copies(options.since)
        if copy.publication == options.publication
    ]
    if not copies:
        raise ValueError(
            f"The publication {options.publication} has no day from {options.since} on."
        )
    republish(lake, copies)
    return count_landed(
        lake.raw.read(lake.raw.resolve(*(copy.object_name for copy in copies)))
    )


def _expire(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    root = Lake(spark, options.lake).raw.root
    retention = timedelta(hours=options.retention_hours)
    return expire_publications(spark, root, options.run_time, retention).orderBy(
        "unused_since"
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    query = available_queries()[options.name]
    accepts_output_dir = "output_dir" in inspect.signature(query).parameters
    return query(
        spark,
        options.data,
        **({"output_dir": options.lake} if accepts_output_dir else {}),
    )


def _build_searches_and_feed(
    lake: Lake, options: argparse.Namespace, first_day: date, last_day: date
) -> tuple[DataFrame, Feed]:
    if options.replay:
        searches, responses = load_tables(
            lake.spark, options.replay, "searches", "responses"
        )
        return searches.where(
            previous_day(F.col("run_at")).between(first_day, last_day)
        ), RecordedFeed(responses)
    config = FeedConfig.read(options.feeds)
    searches = schedule_searches(
        lake.spark, config.keywords, first_day, last_day, list(config.endpoints)
    )
    return searches, config.open_feed(lake)


def _parser() -> argparse.ArgumentParser:
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--save", metavar="PATH", help="write the result as Parquet to a new folder"
    )
    output_parser.add_argument(
        "--rows", type=int, default=20, help="rows of the result to show otherwise"
    )

    ingestion_parser = argparse.ArgumentParser(add_help=False, parents=[output_parser])
    ingestion_parser.add_argument(
        "--lake", required=True, help="folder or URI of the lake to write to"
    )
    source_group = ingestion_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--feeds", metavar="TOML", help="call the live feeds that this file describes"
    )
    source_group.add_argument(
        "--replay",
        metavar="FOLDER",
        help="replay the tables searches and responses of this folder",
    )
    ingestion_parser.add_argument(
        "--on-error",
        choices=[policy.value for policy in OnError],
        default=OnError.TRUNCATE.value,
        help="for a search that was not read in full: land its good pages, skip it, or stop before writing",
    )

    parser = argparse.ArgumentParser(
        prog="offerlake", description="Collect and analyse job offers on Spark."
    )
    commands = parser.add_subparsers(required=True)

    daily = commands.add_parser(
        "daily", parents=[ingestion_parser], help="land yesterday's offers"
    )
    now = datetime.now(timezone.utc)
    daily.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=now,
        help="ISO time, UTC by default",
    )
    daily.set_defaults(command=_daily)

    backfill = commands.add_parser(
        "backfill",
        parents=[ingestion_parser],
        help="land a span of days, resuming if interrupted",
    )
    backfill.add_argument("--first-day", type=date.fromisoformat, required=True)
    backfill.add_argument("--last-day", type=date.fromisoformat, required=True)
    backfill.add_argument(
        "--days-per-step", type=int, default=31, help="days to fetch and land together"
    )
    backfill.add_argument(
        "--name", default=DEFAULT_NAME, help="a new name fetches finished days again"
    )
    backfill.set_defaults(command=_backfill)

    lake_parser = argparse.ArgumentParser(add_help=False, parents=[output_parser])
    lake_parser.add_argument("--lake", required=True, help="folder or URI of the lake")

    load = commands.add_parser(
        "load",
        parents=[lake_parser],
        help="load the raw zone into the feeds' typed tables",
    )
    load.add_argument(
        "--since",
        type=date.fromisoformat,
        default=date.min,
        help="first day to load; by default all",
    )
    load.set_defaults(command=_load)

    warehouse = commands.add_parser(
        "warehouse",
        parents=[lake_parser],
        help="load every field, with an inferred schema",
    )
    warehouse.set_defaults(command=_warehouse)

    lines = commands.add_parser(
        "lines",
        parents=[lake_parser],
        help="read some lines of a raw day by number or keyword",
    )
    lines.add_argument(
        "name", help="the day's name, such as range/offres_2024-01-15.json"
    )
    lines_group = lines.add_mutually_exclusive_group()
    lines_group.add_argument(
        "--first",
        type=int,
        default=1,
        help="number of the first line; --rows says how many",
    )
    lines_group.add_argument(
        "--keyword", help="read the lines that this keyword's search gave"
    )
    lines.set_defaults(command=_lines)

    verify = commands.add_parser(
        "verify",
        parents=[lake_parser],
        help="list raw files that differ from their manifests",
    )
    verify.add_argument(
        "--since",
        type=date.fromisoformat,
        default=date.min,
        help="first day to read; by default all",
    )
    verify.set_defaults(command=_verify)

    changes = commands.add_parser(
        "changes",
        parents=[lake_parser],
        help="compare raw days with the copies they replaced",
    )
    changes.add_argument(
        "--since",
        type=date.fromisoformat,
        default=date.min,
        help="first day to read; by default all",
    )
    changes.set_defaults(command=_changes)

    restore = commands.add_parser(
        "restore",
        parents=[lake_parser],
        help="make earlier copies of raw days current again",
    )
    restore.add_argument(
        "--since",
        type=date.fromisoformat,
        required=True,
        help="first day that may be changed",
    )
    restore_group = restore.add_mutually_exclusive_group()
    restore_group.add_argument(
        "--min-percent",
        type=int,
        default=MIN_LINE_COUNT_PERCENT,
        help="restore days that shrank below this",
    )
    restore_group.add_argument(
        "--publication",
        help="restore the days of this publication instead, whatever their size",
    )
    restore.set_defaults(command=_restore)

    expire = commands.add_parser(
        "expire",
        parents=[lake_parser],
        help="list the copies of raw days that can be deleted",
    )
    expire.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=now,
        help="ISO time, UTC by default",
    )
    expire.add_argument(
        "--retention-hours", type=float, default=RETENTION / timedelta(hours=1)
    )
    expire.set_defaults(command=_expire)

    query = commands.add_parser(
        "query", parents=[output_parser], help="run any job on a folder of tables"
    )
    query.add_argument(
        "name",
        choices=sorted(available_queries()),
        metavar="NAME",
        help="one of %(choices)s",
    )
    query.add_argument(
        "--data", required=True, metavar="FOLDER", help="folder that holds the tables"
    )
    query.add_argument(
        "--lake",
        help="lake for the jobs that write; by default a new one in the shared workspace",
    )
    query.set_defaults(command=_query)
    return parser
