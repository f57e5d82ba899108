"""Load each feed's raw lines into its own typed staging table.

Each field is parsed independently with a declared type. A missing field or type mismatch yields null without
affecting other fields, so a bad record cannot fail the load.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.functions.dates import parse_utc
from offerlake.functions.json_values import (
    as_number,
    integer_at,
    string_at,
    strings_at,
    value_at,
)
from offerlake.protocol import PAGED, RANGE
from offerlake.sources.lake import Lake
from offerlake.staging.validation import quarantine_table, validate_lines
from offerlake.workspace import run_concurrently, materialize

LIST_SEPARATOR = "|"


@dataclass(frozen=True)
class StagingTable:
    """A source's staging table definition: its schema and the function that extracts its fields from an offer."""

    source: str
    schema: str
    fields: Callable[[Column], Mapping[str, Column]]


def _extract_range_fields(offer: Column) -> dict[str, Column]:
    # Schema drift: `postes` changed from a number to a string, so accept both.
    n_posts_str = F.coalesce(
        integer_at(offer, "$.postes").cast("string"), string_at(offer, "$.postes")
    )
    return {
        "title": string_at(offer, "$.intitule"),
        "town_code": string_at(offer, "$.lieu.code"),
        "employer_name": string_at(offer, "$.entreprise.nom"),
        "contract_type": string_at(offer, "$.contrat"),
        "created_at": parse_utc(string_at(offer, "$.dateCreation")),
        "n_posts": F.when(
            n_posts_str.rlike(r"\A\d{1,9}\z"), n_posts_str.try_cast("int")
        ),
        "skills": F.concat_ws(
            LIST_SEPARATOR, strings_at(offer, "$.competences", "libelle")
        ),
    }


def _extract_paged_fields(offer: Column) -> dict[str, Column]:
    countries = strings_at(offer, "$.offices", "country_code")
    return {
        "title": string_at(offer, "$.name"),
        "employer_name": string_at(offer, "$.organization.name"),
        # Schema drift: `remote` moved under `workplace`; older records have it at the top level.
        "remote": F.coalesce(
            string_at(offer, "$.workplace.remote"), string_at(offer, "$.remote")
        ),
        "published_epoch": integer_at(offer, "$.published_at_timestamp"),
        "salary_min": as_number(value_at(offer, "$.salary.min")),
        "n_offices": F.array_size(countries),
        "countries": F.concat_ws(
            LIST_SEPARATOR, F.sort_array(F.array_distinct(countries))
        ),
    }


RANGE_OFFERS = StagingTable(
    RANGE,
    "offer_ref string, title string, town_code string, employer_name string, contract_type string,"
    " created_at timestamp_ntz, n_posts int, skills string, dt date",
    _extract_range_fields,
)
PAGED_OFFERS = StagingTable(
    PAGED,
    "offer_ref string, title string, employer_name string, remote string, published_epoch bigint,"
    " salary_min double, n_offices int, countries string, dt date",
    _extract_paged_fields,
)


def load_offers(
    lake: Lake, staging_table: StagingTable, since: date = date.min
) -> DataFrame:
    """Load a source's raw days on or after `since` into the `<source>_offers` table and return that table.

    Rejected lines go to the quarantine table. Reloading a day overwrites its partition in both tables.
    """
    days = lake.raw.days(since, staging_table.source)
    fields = staging_table.fields(F.col("document"))
    is_valid = F.col("reason").isNull()
    validated_df = validate_lines(lake.raw.read(days))
    typed_df = validated_df.withColumns(
        {**fields, "payload": F.when(~is_valid, F.col("payload"))}
    )
    staged_df = materialize(typed_df.drop("document"))
    target_table = lake.partitioned_table(
        f"{staging_table.source}_offers", staging_table.schema, ["dt"]
    )
    offers_df, _ = run_concurrently(
        lake.spark,
        lambda: target_table.reload_partitions(
            staged_df.where(is_valid), [f"dt={day.dt}" for day in days]
        ),
        lambda: quarantine_table(lake).reload_partitions(
            staged_df.where(~is_valid), [day.partition for day in days]
        ),
    )
    return offers_df.select("dt", "offer_ref", *fields)
