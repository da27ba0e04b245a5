"""Calendar buckets and date filters.

Dates are taken in UTC whatever the session time zone, from the instant's
seconds since the epoch, so a report does not shift when run elsewhere.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """Calendar date (UTC) of a timestamp instant."""
    days = F.floor(F.unix_seconds(_col(ts)) / F.lit(_SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def month_start(day: Column | str) -> Column:
    """First day of the month of a date, as a date."""
    return F.trunc(_col(day), "month")


def as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def as_utc_timestamp(value: dt.datetime | dt.date | str) -> dt.datetime:
    """A timezone-aware UTC datetime for use as a literal bound."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value


def trailing_window(day: Column | str, days: int, as_of: dt.date | str) -> Column:
    """Keeps ``day >= as_of - days``; there is no upper bound.

    The bound is a literal, so the filter reaches the Parquet scan.
    """
    start = as_date(as_of) - dt.timedelta(days=days)
    return _col(day) >= F.lit(start)


def closed_window(ts: Column | str, start, end) -> Column:
    """Keeps a past half-open range ``[start, end)`` of instants."""
    return ((_col(ts) >= F.lit(as_utc_timestamp(start)))
            & (_col(ts) < F.lit(as_utc_timestamp(end))))
