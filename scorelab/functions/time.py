"""UTC calendar truncation that does not depend on the session time zone.

All arithmetic goes through epoch seconds, so a cluster whose session time zone is not
UTC still gets UTC dates, months and hours.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    days = F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def utc_month(ts: Column) -> Column:
    """The first day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def utc_hour(ts: Column) -> Column:
    """The timestamp truncated to the start of its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))


def hours_between(later: Column, earlier: Column) -> Column:
    """Exact difference in hours, as a double, from microsecond timestamps."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3_600_000_000.0)
