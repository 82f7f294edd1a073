"""Date arithmetic on `timestamp_ntz` values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    datediff,
    dayofmonth,
    dayofweek,
    floor,
    lit,
    month,
    substring,
    to_date,
    trunc,
    year,
)

SUNDAY, SATURDAY = 1, 7
UNDATED = "undated"


def timestamp_literal(text: str) -> Column:
    """A constant zone-less timestamp, given like '2016-07-01' or '2016-07-01 02:00'."""
    return lit(text).cast("timestamp_ntz")


def month_start(ts: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(ts, "month")


def month_label(ts: Column | str) -> Column:
    """Format the month as yyyy-MM. Nulls become `UNDATED`, which sorts after every month."""
    return coalesce(substring(to_date(ts).cast("string"), 1, 7), lit(UNDATED))


def date_key(ts: Column | str) -> Column:
    """Return the date as a yyyymmdd integer key."""
    return year(ts) * 10000 + month(ts) * 100 + dayofmonth(ts)


def sunday_week_number(day: Column | str, within: str) -> Column:
    """Return the week number within the 'year' or 'month', where week 1 contains its first day.

    Weeks start on Sunday, unlike the ISO weeks returned by `weekofyear`.
    """
    first_day = trunc(day, within)
    days_since_first_sunday = datediff(day, first_day) + dayofweek(first_day) - SUNDAY
    return (floor(days_since_first_sunday / 7) + 1).cast("int")


def is_weekend(day: Column | str) -> Column:
    """Return true for Saturdays and Sundays."""
    return dayofweek(day).isin(SATURDAY, SUNDAY)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return (end - start).cast("bigint")
