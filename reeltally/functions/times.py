"""UTC calendar arithmetic on epoch seconds that does not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, month, trunc, when, year

SECONDS_PER_DAY = 86_400

# Timestamps at or above this limit are in milliseconds. Zero and negative ones are placeholders.
TIME_LIMIT = 2**32


def is_usable_time(ts: Column) -> Column:
    """Check whether the value is a plausible, non-null timestamp in epoch seconds."""
    return ts.isNotNull() & (ts > 0) & (ts < TIME_LIMIT)


def utc_date(ts: Column) -> Column:
    """Convert epoch seconds to a UTC date, returning null for invalid timestamps."""
    epoch_day = floor(ts / SECONDS_PER_DAY).try_cast("int")
    return when(is_usable_time(ts), date_from_unix_date(epoch_day))


def month_start(date: Column | str) -> Column:
    """Truncate the date to the first day of its month."""
    return trunc(date, "month")


def month_index(date: Column | str) -> Column:
    """Return an index that increases by one per calendar month."""
    return year(date) * 12 + month(date)
