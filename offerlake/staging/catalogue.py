"""A unified offer catalogue for both feeds, built in batch or updated incrementally as raw days are published."""

import uuid
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.functions.dates import epoch_second, is_plausible_epoch, parse_utc
from offerlake.functions.json_values import integer_at, string_at
from offerlake.functions.text import trim_to_null
from offerlake.operators.skew import semi_join
from offerlake.protocol import RANGE
from offerlake.sources.lake import Lake
from offerlake.sources.raw_zone import DAY_PARTITION_COLUMNS, line_sort_key
from offerlake.sources.tables import create_small_table
from offerlake.staging.validation import filter_valid_lines

OFFER_KEY = ["source", "offer_ref"]

# Maps each catalogue text column to its JSON paths: (range feed, paged feed).
CATALOGUE_PATHS = {
    "title": ("$.intitule", "$.name"),
    "employer_name": ("$.entreprise.nom", "$.organization.name"),
    "city": ("$.lieu.ville", "$.offices[0].city"),
    "contract_type": ("$.contrat", "$.contract_type"),
}

INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"

_FIELDS_SCHEMA = "title string, employer_name string, city string, contract_type string, published_epoch bigint"
CHANGE_SCHEMA = f"source string, offer_ref string, change_type string, first_dt date, last_dt date, n_lines bigint, {_FIELDS_SCHEMA}"


def centralise_offers(lines_df: DataFrame) -> DataFrame:
    """Merge the raw lines of both feeds into one row per offer, taking the common columns from its latest line."""
    offer_agg = _aggregate_offer(
        F.lit(1), F.struct("dt", "line_id"), counts=F.lit(True)
    )
    return (
        _with_fields(lines_df)
        .groupBy(OFFER_KEY)
        .agg(offer_agg.alias("offer"))
        .select(*OFFER_KEY, "offer.*")
    )


class LiveCatalogue:
    """An incremental catalogue of a lake's raw zone. `refresh` processes only days published since the last refresh.

    Each loaded day is summarised as one row per offer. If replacing a day removes an offer's lines, the offer is
    recomputed from the other days' summaries without rereading their raw files. The table of loaded days is committed
    last, so an interrupted refresh is safe to retry.
    """

    def __init__(self, lake: Lake):
        self._lake = lake
        self.changes = lake.table("live_catalogue/changes", CHANGE_SCHEMA)
        self._offers = lake.keyed_table(
            "live_catalogue/offers", CHANGE_SCHEMA, OFFER_KEY
        )
        self._loaded = lake.table(
            "live_catalogue/days",
            "source string, dt date, publication string, load string",
        )
        self._summaries = lake.table(
            "live_catalogue/summaries",
            f"source string, dt date, load string, offer_ref string, n_lines bigint, fields struct<{_FIELDS_SCHEMA}>",
        )

    def read(self) -> DataFrame:
        """Read the current catalogue, with the same columns as `centralise_offers`."""
        return (
            self._offers.read()
            .where(F.col("change_type") != DELETED)
            .drop("change_type")
        )

    def refresh(self) -> DataFrame:
        """Load newly published days and return the inserted, updated and deleted offers.

        Deleted offers carry their previous values. The result overwrites the `changes` table unless there are no new days.
        """
        spark = self._lake.spark
        load_id = uuid.uuid4().hex
        previous_load_ids = {
            (row.source, row.dt.isoformat(), row.publication): row.load
            for row in self._loaded.read().collect()
        }
        load_id_by_day = {
            day: previous_load_ids.get((day.source, day.dt, day.publication), load_id)
            for day in self._lake.raw.days()
        }
        if load_id not in load_id_by_day.values():
            return create_small_table(spark, [], CHANGE_SCHEMA)

        lines_df = _with_fields(
            self._lake.raw.read_placed(
                [day for day in load_id_by_day if load_id_by_day[day] == load_id]
            )
        )
        latest_fields = F.max_by("fields", line_sort_key()).alias("fields")
        summaries_df = lines_df.groupBy(*DAY_PARTITION_COLUMNS, "offer_ref").agg(
            F.count("*").alias("n_lines"), latest_fields
        )
        self._summaries.append(summaries_df.withColumn("load", F.lit(load_id)))

        load_records = [
            (
                day.source,
                date.fromisoformat(day.dt),
                day.publication,
                load_id_by_day[day],
            )
            for day in load_id_by_day
        ]
        loaded_days_df = create_small_table(spark, load_records, self._loaded.schema)
        changes_df = self.changes.publish(
            _compute_changes(
                self._summaries.read(), self._loaded.read(), loaded_days_df
            )
        )
        self._offers.append(changes_df)
        self._loaded.publish(loaded_days_df)
        return changes_df


def _with_fields(lines_df: DataFrame) -> DataFrame:
    """Filter to valid lines and extract the common columns into a `fields` struct."""
    offer = F.col("document")
    is_range = F.col("source") == RANGE
    fields = {
        name: trim_to_null(
            F.when(is_range, string_at(offer, range_path)).otherwise(
                string_at(offer, paged_path)
            )
        )
        for name, (range_path, paged_path) in CATALOGUE_PATHS.items()
    }
    fields["contract_type"] = F.upper(fields["contract_type"])
    created_epoch = epoch_second(parse_utc(string_at(offer, "$.dateCreation")))
    published_epoch = integer_at(offer, "$.published_at_timestamp")
    fields["published_epoch"] = F.when(is_range, created_epoch).when(
        is_plausible_epoch(published_epoch), published_epoch
    )
    return filter_valid_lines(lines_df).withColumn(
        "fields", F.struct(*(field.alias(name) for name, field in fields.items()))
    )


def _aggregate_offer(n_lines: Column, order: Column, counts: Column) -> Column:
    """Aggregate an offer's rows matching the `counts` predicate into a struct of catalogue columns, or null if none match."""
    day = F.when(counts, F.col("dt"))
    latest_fields = F.max_by("fields", F.when(counts, order))
    stats = (
        F.min(day).alias("first_dt"),
        F.max(day).alias("last_dt"),
        F.sum(F.when(counts, n_lines)).alias("n_lines"),
    )
    fields = (
        latest_fields[name].alias(name)
        for name in (*CATALOGUE_PATHS, "published_epoch")
    )
    return F.when(F.bool_or(counts), F.struct(*stats, *fields))


def _compute_changes(
    summaries_df: DataFrame, old_days_df: DataFrame, new_days_df: DataFrame
) -> DataFrame:
    """Diff the catalogue between two sets of loaded days, recomputing only offers in added, replaced or removed days."""
    join_keys = [*DAY_PARTITION_COLUMNS, "load"]
    days_df = old_days_df.selectExpr(*join_keys, "true AS in_old").join(
        new_days_df.selectExpr(*join_keys, "true AS in_new"), join_keys, "full"
    )
    flagged_df = summaries_df.join(days_df.fillna(False), join_keys)
    affected_df = semi_join(flagged_df, flagged_df.where("in_old != in_new"), OFFER_KEY)
    version_aggs = (
        _aggregate_offer(F.col("n_lines"), F.col("dt"), F.col(f"in_{version}")).alias(
            version
        )
        for version in ("old", "new")
    )
    change_type_sql = f"CASE WHEN old IS NULL THEN '{INSERTED}' WHEN new IS NULL THEN '{DELETED}' ELSE '{UPDATED}' END"
    changed_df = (
        affected_df.groupBy(OFFER_KEY)
        .agg(*version_aggs)
        .where("old IS DISTINCT FROM new")
    )
    classified_df = changed_df.selectExpr(
        *OFFER_KEY, f"{change_type_sql} AS change_type", "coalesce(new, old) AS offer"
    )
    return classified_df.select(*OFFER_KEY, "change_type", "offer.*")
