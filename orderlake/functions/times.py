"""Date and time arithmetic on shop-local timestamps (`timestamp_ntz`).

`date_trunc`, `timestampdiff` and `unix_timestamp` convert through the session time zone, so their
results shift around daylight saving transitions. These expressions are unaffected.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_now() -> datetime:
    """Return the current UTC time. This is the default clock for load timestamps and the ledger."""
    return datetime.now(timezone.utc)


def shop_time_literal(moment: datetime) -> Column:
    """Convert a naive datetime to a `timestamp_ntz` literal."""
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def day_of(column: str) -> Column:
    """Return the calendar date of a timestamp."""
    return F.col(column).cast("date")


def month_of(column: str) -> Column:
    """Return the first day of a timestamp's month."""
    return F.trunc(day_of(column), "month")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from `start` to `end`, as a decimal."""
    return (end - start).cast("decimal(18,6)")


def slot_of_day(column: str, slot_duration: timedelta) -> Column:
    """Return the zero-based index of a timestamp's fixed-width slot, counted from midnight."""
    seconds = F.hour(column) * 3600 + F.minute(column) * 60 + F.second(column)
    return F.floor(seconds / int(slot_duration.total_seconds()))
