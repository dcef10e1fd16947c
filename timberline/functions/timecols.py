"""Time constants and zone-independent column expressions.

Instants are Spark ``timestamp`` values.  Dates and hours are taken from epoch
seconds, so they are UTC whatever the session zone is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Open end of a closed-interval version: 2999-12-31 11:00:00 UTC, as epoch seconds.
OPEN_END_EPOCH = 32503633200
# Start of a dictionary key's first version: the Unix epoch.
EPOCH_START = 0
OPEN_END = dt.datetime(2999, 12, 31, 11, 0, 0, tzinfo=dt.timezone.utc)

# Half-open convention of versioned dimensions: first and open-end dates.
HALF_OPEN_LOW = dt.date(1900, 1, 1)
HALF_OPEN_HIGH = dt.date(2999, 12, 31)


def open_end() -> Column:
    return F.timestamp_seconds(F.lit(OPEN_END_EPOCH))


def epoch_start() -> Column:
    return F.timestamp_seconds(F.lit(EPOCH_START))


def ts_lit(value: dt.datetime | str) -> Column:
    """A timestamp literal for a UTC instant given as datetime or 'yyyy-MM-dd HH:mm:ss' text."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.timestamp_seconds(F.lit(int(value.timestamp())))


def epoch_seconds(c: Column | str) -> Column:
    return F.unix_seconds(F.col(c) if isinstance(c, str) else c)


def minus_one_second(c: Column) -> Column:
    return F.timestamp_seconds(F.unix_seconds(c) - 1)


def utc_date(c: Column | str) -> Column:
    """UTC calendar date of an instant."""
    secs = epoch_seconds(c)
    return F.date_from_unix_date(F.floor(secs / F.lit(86400)).cast("int"))


def utc_hour(c: Column | str) -> Column:
    secs = epoch_seconds(c)
    return F.floor(F.pmod(secs, F.lit(86400)) / F.lit(3600)).cast("int")


def date_id(d: Column | str) -> Column:
    """yyyyMMdd as an int."""
    d = F.col(d) if isinstance(d, str) else d
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """end minus start in whole seconds (long)."""
    return epoch_seconds(end) - epoch_seconds(start)


def utc_text(c: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text of an instant in UTC (requires a UTC session)."""
    return F.date_format(F.col(c) if isinstance(c, str) else c, "yyyy-MM-dd HH:mm:ss")


def end_of_day(d: Column) -> Column:
    """The instant d 23:59:59 UTC for a date column."""
    return F.timestamp_seconds(F.unix_date(d).cast("long") * 86400 + 86399)


def day_start(d: Column) -> Column:
    return F.timestamp_seconds(F.unix_date(d).cast("long") * 86400)
