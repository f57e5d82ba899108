"""Column expressions for typed offers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pay periods in a year of full-time work (35 hours a week).
PERIODS_PER_YEAR = {"year": 1, "month": 12, "hour": 1820}


def periods_per_year(period: Column) -> Column:
    """Return the annualization factor for a pay period, or null if the period is unknown."""
    return F.create_map(
        *(F.lit(item) for entry in PERIODS_PER_YEAR.items() for item in entry)
    )[period]


def yearly_pay() -> Column:
    """Return the annualized midpoint of the salary range. Non-positive amounts are treated as missing."""
    low, high = (
        F.when(F.col(name) > 0, F.col(name)) for name in ("salary_min", "salary_max")
    )
    return F.coalesce((low + high) / 2, low, high) * periods_per_year(
        F.col("salary_period")
    )


def has_office_in(country: str, offices_col: str = "offices") -> Column:
    """Check whether any office has exactly this country code. Never returns null."""
    return F.coalesce(
        F.array_contains(F.col(offices_col).getField("country_code"), country),
        F.lit(False),
    )


def office_town_codes() -> Column:
    """Return the offices' sorted, distinct town codes, or an empty array if there are none."""
    return F.expr(
        "sort_array(array_except(coalesce(offices.town_code, array()), array(null)))"
    )
