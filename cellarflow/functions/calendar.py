"""Calendar parts of a timestamp or date column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def year(c: Column) -> Column:
    return F.year(c).cast("bigint")


def month(c: Column) -> Column:
    return F.month(c).cast("bigint")


def iso_week(c: Column) -> Column:
    """ISO-8601 week number (weeks start on Monday; week 1 holds the first Thursday)."""
    return F.weekofyear(c).cast("bigint")


def iso_year(c: Column) -> Column:
    """ISO-8601 week-numbering year, which differs from the calendar year near New Year."""
    return F.extract(F.lit("YEAROFWEEK"), c).cast("bigint")


def month_name(c: Column) -> Column:
    """Full English month name ('January')."""
    return F.date_format(c, "MMMM")


def weekday_name(c: Column) -> Column:
    """Full English day name ('Saturday')."""
    return F.date_format(c, "EEEE")


def month_index(y: Column, m: Column) -> Column:
    """Months since year 0, so that consecutive calendar months differ by one."""
    return y * 12 + m - 1


def date_id(c: Column) -> Column:
    """YYYYMMDD as a number."""
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("bigint")


def utc_day(ts: Column, session_time_zone: str) -> Column:
    """Calendar day in UTC of a zoned timestamp, whatever the session time zone."""
    local = ts.cast("timestamp_ntz")
    return F.to_date(F.convert_timezone(F.lit(session_time_zone), F.lit("UTC"), local))
