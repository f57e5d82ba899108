"""The reporting star schema: one fact row per current offer, with employer, town and date dimensions.

Dimension lookups use plain joins: adaptive query execution broadcasts small dimensions and otherwise splits skewed
partitions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.functions.dates import month_start, week_start
from offerlake.functions.offers import yearly_pay
from offerlake.functions.text import UNKNOWN, fill_unknown
from offerlake.sources.lake import Lake
from offerlake.workspace import run_concurrently, materialize


class ReferentialIntegrityError(RuntimeError):
    """Raised when a fact row references a missing dimension member."""


@dataclass(frozen=True)
class Dimension:
    """A dimension table `dim_<name>`, referenced from the fact table by `<name>_key`."""

    name: str
    natural_key: str
    labels: Sequence[str] = ()

    @property
    def key(self) -> str:
        """The surrogate key column. Values are `<name>:<natural key>`, so none collides with the unknown member's."""
        return f"{self.name}_key"

    def publish(self, members: DataFrame, lake: Lake) -> DataFrame:
        """Write the dimension members plus the unknown member, filling missing labels with `unknown`."""
        keyed_members = members.withColumn(self.key, self._member_key())
        unknown_member = lake.spark.range(1, numPartitions=1).select(
            F.lit(UNKNOWN).alias(self.key)
        )
        dim_df = keyed_members.unionByName(unknown_member, allowMissingColumns=True)
        labels = {name: fill_unknown(F.col(name)) for name in self.labels}
        return lake.table(f"dim_{self.name}").publish(dim_df.withColumns(labels))

    def assign_keys(self, facts: DataFrame, members: DataFrame) -> DataFrame:
        """Replace the natural key in `facts` with the surrogate key, mapping unmatched rows to the unknown member."""
        key_lookup = members.select(
            self.natural_key, self._member_key().alias(self.key)
        )
        return (
            facts.join(key_lookup, self.natural_key, "left")
            .fillna(UNKNOWN, self.key)
            .drop(self.natural_key)
        )

    def _member_key(self) -> Column:
        return F.concat(F.lit(f"{self.name}:"), F.col(self.natural_key).cast("string"))


EMPLOYER = Dimension("employer", "employer_id", ("employer_name", "sector"))
TOWN = Dimension(
    "town", "town_code", ("town_code", "town_name", "region_name", "country_code")
)
DATE = Dimension("date", "dt")


def with_main_town(offers: DataFrame, towns: DataFrame) -> DataFrame:
    """Add the `town_code` of each offer's first office in a known town, or null if none. Reads `offers` twice."""
    offices = offers.select(
        "offer_id", F.posexplode("offices.town_code").alias("position", "town_code")
    )
    matched_offices = offices.join(towns, "town_code", "left_semi")
    main_offices = matched_offices.groupBy("offer_id").agg(
        F.min("position").alias("position")
    )
    town_code = F.get("offices.town_code", "position")
    return (
        offers.join(main_offices, "offer_id", "left")
        .withColumn("town_code", town_code)
        .drop("position")
    )


def build_offer_star(
    offers: DataFrame, employers: DataFrame, towns: DataFrame, lake: Lake
) -> DataFrame:
    """Publish the three dimensions and `fact_offers`, and return the stored facts joined to their dimensions.

    Offers with a missing employer, town or date are kept and reference that dimension's unknown member.
    Raises `ReferentialIntegrityError` if a stored fact references a missing dimension member.
    """
    created_date = F.col("created_at").cast("date").alias("dt")
    pay = yearly_pay().alias("yearly_pay")
    offers = materialize(
        offers.select("offer_id", "source", "employer_id", "offices", created_date, pay)
    )
    dimensions = {EMPLOYER: employers, TOWN: towns, DATE: _build_date_dimension(offers)}
    facts = with_main_town(offers, towns).drop("offices")
    for dimension, dim_df in dimensions.items():
        facts = dimension.assign_keys(facts, dim_df)
    star_df, *published_dims = run_concurrently(
        lake.spark,
        partial(lake.table("fact_offers").publish, facts),
        *(
            partial(dimension.publish, dim_df, lake)
            for dimension, dim_df in dimensions.items()
        ),
    )
    for dimension, dim_df in zip(dimensions, published_dims):
        star_df = star_df.join(
            dim_df.withColumn(f"has_{dimension.name}", F.lit(True)),
            dimension.key,
            "left",
        )
    match_flags = [f"has_{dimension.name}" for dimension in dimensions]
    if n_orphans := star_df.where(
        F.array_size(F.array_compact(F.array(*match_flags))) < len(match_flags)
    ).count():
        raise ReferentialIntegrityError(
            f"{n_orphans} facts refer to a member that is missing from its dimension."
        )
    return star_df.drop(*match_flags)


def _build_date_dimension(offers: DataFrame) -> DataFrame:
    day = F.col("dt")
    attributes = {
        "weekday": F.weekday(day) + 1,
        "week_start": week_start(day),
        "month_start": month_start(day),
    }
    return materialize(offers.select("dt").dropna().distinct()).withColumns(attributes)
