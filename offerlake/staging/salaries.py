"""Parsing of the range feed's free-text salary labels into yearly amounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.functions.json_values import string_at
from offerlake.functions.offers import periods_per_year
from offerlake.functions.text import trim_to_null
from offerlake.operators.documents import with_computed, with_document
from offerlake.protocol import RANGE

# Maps the French units used in salary labels to pay periods.
PERIOD_OF_UNIT = {"annuel": "year", "mensuel": "month", "horaire": "hour"}

# Unit, amount, optional second amount and optional number of months, as in "mensuel de 2537,50 euros sur 13 mois".
_AMOUNT_PATTERN = r"(\d+(?:[.,]\d+)?)"
_LABEL_PATTERN = rf"\A({'|'.join(PERIOD_OF_UNIT)}) +de +{_AMOUNT_PATTERN}(?: +à +{_AMOUNT_PATTERN})? +euros(?: +sur +(\d\d?) +mois)?\z"


def parse_salary_labels(lines: DataFrame) -> DataFrame:
    """Return one row per range feed line with a salary `label`. Period and yearly amounts are null if parsing fails."""
    offers = with_document(lines.where(F.col("source") == RANGE), "payload")
    labels = with_computed(
        offers, "label", string_at(F.col("document"), "$.salaire.libelle")
    ).dropna(subset="label")
    unit, *numbers = (
        F.regexp_extract(F.lower(F.trim("label")), _LABEL_PATTERN, group)
        for group in (1, 2, 3, 4)
    )
    first_amount, second_amount, months = (
        F.translate(trim_to_null(number), ",", ".").cast("double") for number in numbers
    )
    period = F.create_map(
        *(F.lit(word) for entry in PERIOD_OF_UNIT.items() for word in entry)
    )[unit]
    parsed = labels.withColumns(
        {
            "pay_period": period,
            "first": first_amount,
            "second": second_amount,
            "months": months,
        }
    )
    yearly_factor = F.coalesce(
        F.when(F.col("pay_period") == "month", F.col("months")),
        periods_per_year(F.col("pay_period")),
    )
    return parsed.select(
        "line_id",
        "label",
        "pay_period",
        (F.least("first", "second") * yearly_factor).alias("yearly_min"),
        (F.greatest("first", "second") * yearly_factor).alias("yearly_max"),
    )
