"""Date and time helpers that use UTC regardless of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from linemill.functions.columns import as_column

_SECONDS_PER_DAY = 24 * 60 * 60


def parse_date(text: Column | str) -> Column:
    """Parse a strict yyyy-MM-dd date; return null for invalid input, including year 0000."""
    text = as_column(text)
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(time) / _SECONDS_PER_DAY).cast("int")
    )


def utc_week(time: Column | str) -> Column:
    """Return the first day (Monday) of a timestamp's UTC week."""
    return F.trunc(utc_date(time), "week")


def utc_month(time: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(time), "month")


def utc_quarter(time: Column | str) -> Column:
    """Return the first day of a timestamp's UTC quarter."""
    return F.trunc(utc_date(time), "quarter")


def is_before(time: Column | str, cutoff: datetime) -> Column:
    """Check whether a timestamp is before `cutoff`, which must be timezone-aware."""
    if cutoff.tzinfo is None:
        raise ValueError(f"{cutoff} has no time zone")
    return as_column(time) < F.lit(cutoff)
