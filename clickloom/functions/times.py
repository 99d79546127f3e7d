"""Reporting dates, and arithmetic on event times, which are microseconds since 1970.

Nothing here depends on the session's time zone.
"""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import col, date_from_unix_date, expr, lit, pmod, trunc

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY


def shard_name(day: dt.date) -> str:
    """The `yyyyMMdd` text by which the export names a day."""
    return day.isoformat().replace("-", "")


def shard_date(column: str) -> Column:
    """The date in a `yyyyMMdd` column, by arithmetic, which is much faster than a format parser."""
    number = f"int({column})"
    return expr(
        f"make_date({number} DIV 10000, {number} DIV 100 % 100, {number} % 100)"
    )


def month_start(date: Column | str) -> Column:
    """The first day of the date's month."""
    return trunc(date, "month")


def week_start(date: Column | str) -> Column:
    """The Monday of the date's week."""
    return trunc(date, "week")


def floor_to(time: Column | str, width: int) -> Column:
    """The start of the span of `width` microseconds that holds the time."""
    time = col(time) if isinstance(time, str) else time
    return time - pmod(time, lit(width))


def utc_date(time: Column | str) -> Column:
    """The UTC date that holds the time."""
    return date_from_unix_date((floor_to(time, DAY) / DAY).cast("int"))


def utc_week(time: Column | str) -> Column:
    """The Monday of the UTC week that holds the time."""
    return week_start(utc_date(time))


def utc_midnight(day: dt.date) -> int:
    """The event time at which a UTC day begins."""
    return (day - dt.date(1970, 1, 1)).days * DAY
