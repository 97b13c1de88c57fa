"""Date expressions for timezone-naive timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month abbreviations used in the calendar table.
MONTHS = (
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
)


def month_number(month_col: str) -> Column:
    """Return the month number (1-12) for an exact match in ``MONTHS``, or null otherwise."""
    position = F.array_position(F.lit(list(MONTHS)), F.col(month_col))
    return F.nullif(position, F.lit(0)).cast("int")


def date_of(time_col: str) -> Column:
    """Cast a timestamp column to a date."""
    return F.col(time_col).cast("date")


def month_start(time_col: str) -> Column:
    """Truncate a date or timestamp column to the first day of the month."""
    return F.trunc(date_of(time_col), "month")


def days_between(start_col: str, end_col: str) -> Column:
    """Return the difference in calendar days, which is negative if the end precedes the start."""
    return F.datediff(date_of(end_col), date_of(start_col))


def time_bucket(timestamp: Column, bucket_minutes: int) -> Column:
    """Return a timestamp's bucket index, counting ``bucket_minutes`` intervals from the epoch."""
    epoch_days = F.unix_date(timestamp.cast("date")).cast("bigint")
    return F.floor(
        (epoch_days * 24 * 60 + F.hour(timestamp) * 60 + F.minute(timestamp))
        / bucket_minutes
    )
