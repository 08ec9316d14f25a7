"""Epoch-millisecond time handling, independent of the session time zone."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch milliseconds whose microsecond value still fits a 64-bit integer, with a day to spare for the
# windows around a time.
_MAX_ABS_MS = 9_223_372_036_854_775 - 86_400_000
# Days from 1970 to the first and last date of a four-digit year.
_FIRST_DAY, _LAST_DAY = -719_162, 2_932_896


def to_epoch_ms(value) -> int:
    """Accept epoch ms, an ISO-8601 string or a datetime (naive means UTC)."""
    if isinstance(value, bool):
        raise TypeError("as_of must be a time, not a bool")
    if isinstance(value, int):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return calendar.timegm(value.utctimetuple()) * 1000 + value.microsecond // 1000
    raise TypeError(f"cannot read a time from {value!r}")


def millis_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds as a timestamp; null for null or unrepresentable values."""
    return F.when(ms.between(-_MAX_ABS_MS, _MAX_ABS_MS), F.timestamp_millis(ms))


def ms_literal(ms: int) -> Column:
    """A timestamp literal for an epoch-millisecond instant."""
    return F.timestamp_millis(F.lit(ms).cast("long"))


def utc_date(ms: Column) -> Column:
    """The UTC calendar date of an epoch-millisecond time; null outside the years 1 to 9999."""
    day = F.floor(ms / F.lit(86_400_000))
    return F.when(day.between(_FIRST_DAY, _LAST_DAY), F.date_from_unix_date(day.try_cast("int")))
