"""UTC days and hours of timestamps, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3_600_000_000


def utc_day(timestamp: str) -> Column:
    """The date of a timestamp in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(timestamp) / (24 * HOUR)).cast("int"))


def utc_hour(timestamp: str) -> Column:
    """The beginning of a timestamp's hour in UTC."""
    return F.timestamp_micros(F.unix_micros(timestamp) - F.pmod(F.unix_micros(timestamp), F.lit(HOUR)))
