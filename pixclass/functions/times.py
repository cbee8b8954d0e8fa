"""Calendar values in UTC, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(time: Column | str) -> Column:
    """The date of a timestamp in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int"))


def utc_month(time: Column | str) -> Column:
    """``YYYY-MM`` of a timestamp in UTC."""
    return utc_date(time).cast("string").substr(1, 7)
