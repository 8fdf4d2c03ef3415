"""Helpers for date keys, calendar attributes and TIMESTAMP_NTZ values. All are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_format,
    dayofmonth,
    dayofweek,
    format_string,
    hour,
    isnull,
    lit,
    make_dt_interval,
    month,
    quarter,
    to_date,
    try_make_timestamp_ntz,
    weekday,
    weekofyear,
    when,
    year,
)

from citylake.functions.columns import ColumnOrName, as_column

NOT_AVAILABLE = "N/A"


def date_key(day: ColumnOrName) -> Column:
    """Convert a date, timestamp or ISO string to a yyyyMMdd integer key."""
    return year(day) * 10000 + month(day) * 100 + dayofmonth(day)


def date_key_year(key: ColumnOrName) -> Column:
    """Extract the year from a date key."""
    return (as_column(key) / 10000).cast("int")


def date_key_month(key: ColumnOrName) -> Column:
    """Extract the year and month from a date key as a yyyyMM integer."""
    return (as_column(key) / 100).cast("int")


def _split_date_key(key: ColumnOrName) -> tuple[Column, Column, Column]:
    return date_key_year(key), date_key_month(key) % 100, as_column(key) % 100


def key_date(key: ColumnOrName) -> Column:
    """Convert a date key to a date, or null if the key is not a valid date."""
    return try_make_timestamp_ntz(*_split_date_key(key), lit(0), lit(0), lit(0)).cast(
        "date"
    )


def key_day_text(key: ColumnOrName) -> Column:
    """Format a date key as yyyy-MM-dd, or 'N/A' if null."""
    return when(isnull(key), NOT_AVAILABLE).otherwise(
        format_string("%04d-%02d-%02d", *_split_date_key(key))
    )


def key_month_text(key: ColumnOrName) -> Column:
    """Format a date key as yyyy-MM, or 'N/A' if null."""
    return when(isnull(key), NOT_AVAILABLE).otherwise(
        format_string("%04d-%02d", *_split_date_key(key)[:2])
    )


def key_digits(key: ColumnOrName) -> Column:
    """Cast a date key to a string, or return 'N/A' if null."""
    return coalesce(as_column(key).cast("string"), lit(NOT_AVAILABLE))


def is_weekend(day: ColumnOrName) -> Column:
    """Return whether the date is a Saturday or Sunday."""
    return weekday(day) >= 5


def calendar_attributes(day: ColumnOrName) -> dict[str, Column]:
    """Build the date dimension attributes. Weeks use ISO numbering; ``day_of_week`` starts at 1 for Sunday."""
    return {
        "year": year(day),
        "quarter": quarter(day),
        "month": month(day),
        "month_name": date_format(day, "MMMM"),
        "week": weekofyear(day),
        "day_of_week": dayofweek(day),
        "day_name": date_format(day, "EEEE"),
        "is_weekend": is_weekend(day),
    }


def timestamp_ntz_literal(moment: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal. Passing a datetime to ``F.lit`` would convert it using the system time zone."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def floor_to_hour(moment: ColumnOrName) -> Column:
    """Truncate a TIMESTAMP_NTZ to the hour. ``date_trunc`` would shift times that fall in a DST gap."""
    return to_date(moment).cast("timestamp_ntz") + make_dt_interval(hours=hour(moment))


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Compute the wall-clock minutes between two TIMESTAMP_NTZ values, with one-second precision."""
    return (as_column(end) - as_column(start)).cast("bigint") / 60
