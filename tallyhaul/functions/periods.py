"""Month and time interval helpers, all independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import date_format, floor, lit, make_date, month, year


def month_number(date_col: Column | str) -> Column:
    """Convert a date to a month index, where consecutive months differ by one."""
    return year(date_col) * 12 + month(date_col) - 1


def month_start(month_index: Column) -> Column:
    """Return the first day of the month for a ``month_number`` index."""
    return make_date(floor(month_index / 12).cast("int"), month_index % 12 + 1, lit(1))


def year_month(date_col: Column | str) -> Column:
    """Format a date as yyyy-MM."""
    return date_format(date_col, "yyyy-MM")


def month_label(month_index: Column) -> Column:
    """Format a ``month_number`` index as yyyy-MM. It is cheaper to group by the index first."""
    return year_month(month_start(month_index))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds between two timestamp_ntz values."""
    return (end - start).cast("decimal(18,6)")


def timestamp_literal(timestamp: datetime | str | None) -> Column:
    """Convert a datetime or ISO string to a timestamp_ntz literal."""
    return lit(timestamp and str(timestamp)).cast("timestamp_ntz")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as stored in audit columns."""
    return datetime.now(timezone.utc).replace(tzinfo=None)
