"""Equivalents of the feeds' search filters, for offers that are already stored.

For a live feed, the same conditions are sent in the request (see `offerlake.plans.paging`) and are not reapplied,
because the server may match keywords more loosely than these filters do.
"""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.functions.offers import has_office_in
from offerlake.functions.text import contains_keyword

SEARCHED_TEXTS = ("title", "description")


def filter_created_day(
    offers: DataFrame, day: date, time: str = "created_at"
) -> DataFrame:
    """Keep the rows whose timestamp falls on the given UTC day, including fractions of its last second."""
    start, end = (
        F.lit(bound).cast("timestamp_ntz") for bound in (day, day + timedelta(days=1))
    )
    return offers.where((F.col(time) >= start) & (F.col(time) < end))


def filter_published_epoch(
    offers: DataFrame,
    min_epoch: int | Column,
    max_epoch: int | Column,
    epoch_col: str = "published_at_timestamp",
) -> DataFrame:
    """Keep the rows published between `min_epoch` and `max_epoch` (epoch seconds, both inclusive)."""
    return offers.where(F.col(epoch_col).between(min_epoch, max_epoch))


def filter_keyword(
    offers: DataFrame, keyword: str, text_cols: Sequence[str] = SEARCHED_TEXTS
) -> DataFrame:
    """Keep the rows where any of `text_cols` contains the keyword as a whole word."""
    return offers.where(
        reduce(
            or_, (contains_keyword(F.col(name), F.lit(keyword)) for name in text_cols)
        )
    )


def filter_office_country(
    offers: DataFrame, country: str, offices_col: str = "offices"
) -> DataFrame:
    """Keep the rows with an office in `country`. Multiple matching offices do not duplicate a row."""
    return offers.where(has_office_in(country, offices_col))
