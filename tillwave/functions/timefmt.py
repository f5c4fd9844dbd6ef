"""Time rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_SECONDS = "yyyy-MM-dd'T'HH:mm:ss"


def iso_seconds(ts: Column) -> Column:
    """``yyyy-MM-dd'T'HH:mm:ss`` in the session zone (UTC for the jobs)."""
    return F.date_format(ts, ISO_SECONDS)


def whole_seconds(ts: Column) -> Column:
    return F.date_trunc("second", ts)


def day_of(time: Column) -> Column:
    """The day of a time as a number: days since 1970."""
    return F.unix_date(F.to_date(time))
