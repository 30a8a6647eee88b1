"""Time conversions that never depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from herdbook.functions._columns import as_col


def utc_wall_clock(c) -> Column:
    """A zoned timestamp as ``timestamp_ntz`` holding its UTC date and time.

    Epoch arithmetic keeps the result identical under every session zone,
    across daylight-saving changes and before 1970; a cast would use the
    session zone instead.
    """
    return F.timestamp_add("MICROSECOND", F.unix_micros(as_col(c)), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def utc_date(c) -> Column:
    """UTC calendar date of a zoned timestamp."""
    return utc_wall_clock(c).cast("date")


def utc_month(c) -> Column:
    """First day of the UTC calendar month of a zoned timestamp."""
    return F.trunc(utc_date(c), "month")


MICROS_PER_DAY = 86_400_000_000
