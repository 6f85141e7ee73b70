"""Convert epoch seconds to calendar periods in UTC, regardless of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.functions.columns import ColumnOrName, column

SECONDS_PER_DAY = 86_400

# From the first second of year 1 to the last of year 9999. Out-of-range values are treated as null.
EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)


def to_epoch_seconds(day: date) -> int:
    """Return the epoch seconds at the start of ``day`` in UTC."""
    return (day - date(1970, 1, 1)).days * SECONDS_PER_DAY


def start_of_day(day: date) -> Column:
    """Return the start of ``day`` as a ``timestamp_ntz``."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def _null_if_out_of_range(seconds: ColumnOrName) -> Column:
    seconds = column(seconds)
    return F.when(seconds.between(*EPOCH_SECONDS_RANGE), seconds)


def to_epoch_day(seconds: ColumnOrName = "unix_review_time") -> Column:
    """Convert epoch seconds to days since 1970-01-01."""
    return F.floor(_null_if_out_of_range(seconds) / SECONDS_PER_DAY).cast("int")


def review_time(seconds: ColumnOrName = "unix_review_time") -> Column:
    """Convert epoch seconds to a ``timestamp_ntz`` in UTC."""
    return start_of_day(date(1970, 1, 1)) + _null_if_out_of_range(seconds).cast(
        "interval second"
    )


def review_date(
    seconds: ColumnOrName = "unix_review_time", time_zone: str | None = None
) -> Column:
    """Return the date in UTC or ``time_zone``. Pass it to the functions below for local periods."""
    if time_zone is None:
        return F.date_from_unix_date(to_epoch_day(seconds))
    return F.convert_timezone(
        F.lit("UTC"), F.lit(time_zone), review_time(seconds)
    ).cast("date")


def review_year(date_col: Column | None = None) -> Column:
    """Format a date as ``yyyy``, defaulting to the review date."""
    return _zero_pad(F.year(review_date() if date_col is None else date_col), 4)


def review_month(date_col: Column | None = None) -> Column:
    """Format a date as ``yyyy-MM``, defaulting to the review date."""
    date_col = review_date() if date_col is None else date_col
    return F.concat(review_year(date_col), F.lit("-"), _zero_pad(F.month(date_col), 2))


def month_number(month: ColumnOrName = "review_month") -> Column:
    """Convert ``yyyy-MM`` to a sequential index that increases by one per calendar month."""
    month = column(month)
    return month.substr(1, 4).cast("int") * 12 + month.substr(6, 2).cast("int")


def _zero_pad(number: Column, width: int) -> Column:
    return F.lpad(number.cast("string"), width, "0")
