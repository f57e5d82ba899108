"""Date and epoch helpers. Timestamps are TIMESTAMP_NTZ values in UTC, so the session time zone has no effect."""

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# Larger epochs are milliseconds sent by mistake.
MAX_EPOCH_SECOND = 9_999_999_999

_UTC_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"


def utc_day(timestamp: datetime) -> date:
    """Return the UTC date of a datetime. Naive datetimes are treated as UTC, not local time."""
    return (
        timestamp.astimezone(timezone.utc) if timestamp.tzinfo else timestamp
    ).date()


def previous_day(timestamp: Column) -> Column:
    """Return the date before a timestamp, which is the date that a run at that time ingests."""
    return F.date_sub(timestamp.cast("date"), 1)


def week_start(timestamp: Column) -> Column:
    """Return the Monday on or before a timestamp or date."""
    return F.trunc(timestamp.cast("date"), "week")


def month_start(timestamp: Column) -> Column:
    """Return the first day of the month for a timestamp or date."""
    return F.trunc(timestamp.cast("date"), "month")


def day_start_epoch(day: Column) -> Column:
    """Return the first epoch second of a day."""
    return F.unix_date(day).cast("bigint") * SECONDS_PER_DAY


def day_end_epoch(day: Column) -> Column:
    """Return the last epoch second of a day."""
    return day_start_epoch(day) + (SECONDS_PER_DAY - 1)


def is_plausible_epoch(epoch: Column) -> Column:
    """Check that epoch seconds are in range, rejecting the zeros and millisecond values that feeds sometimes send."""
    return epoch.between(1, MAX_EPOCH_SECOND)


def epoch_day(epoch: Column) -> Column:
    """Convert epoch seconds to a UTC date, or null if the value is implausible."""
    return F.when(
        is_plausible_epoch(epoch),
        F.date_from_unix_date(F.floor(epoch / SECONDS_PER_DAY).cast("int")),
    )


def epoch_second(timestamp: Column) -> Column:
    """Convert a timestamp to epoch seconds, rounding down."""
    return F.floor(_seconds_since_epoch(timestamp)).cast("bigint")


def epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to epoch microseconds."""
    return (_seconds_since_epoch(timestamp) * MICROS_PER_SECOND).cast("bigint")


def parse_utc(text: Column) -> Column:
    """Parse a timestamp in the exact format `YYYY-MM-DDThh:mm:ssZ`, returning null if it is invalid."""
    return F.when(
        text.rlike(_UTC_TIMESTAMP_PATTERN),
        F.replace(text, F.lit("Z")).try_cast("timestamp_ntz"),
    )


def _seconds_since_epoch(timestamp: Column) -> Column:
    # Spark's epoch functions use the session time zone, which shifts timestamps inside a daylight-saving gap.
    return (timestamp - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast(
        "decimal(18, 6)"
    )
