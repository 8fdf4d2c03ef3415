"""Strict parsers that return null for malformed input.

Spark's casts are too permissive for source data: they accept 'NaN' or '1.5d' as a number, and a bare year as a date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get_json_object, lit, trim, when

from citylake.functions.columns import ColumnOrName, as_column

_ISO_DATE = r"(?!0000)\d{4}-\d\d-\d\d"


def _cast_if_matching(text: Column, pattern: str, data_type: str) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def parse_number(text: ColumnOrName) -> Column:
    """Parse a decimal string as a double, ignoring leading and trailing spaces."""
    return _cast_if_matching(
        trim(text), r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", "double"
    )


def parse_whole_number(text: ColumnOrName) -> Column:
    """Parse an integer string as an int, ignoring leading and trailing spaces."""
    return _cast_if_matching(trim(text), r"[+-]?\d+", "int")


def parse_date(text: ColumnOrName) -> Column:
    """Parse a yyyy-MM-dd string as a date, or return null if it is invalid."""
    return _cast_if_matching(as_column(text), _ISO_DATE, "date")


def parse_wall_clock(text: ColumnOrName) -> Column:
    """Parse a yyyy-MM-ddTHH:mm[:ss] string as a TIMESTAMP_NTZ, or return null if it is invalid."""
    return _cast_if_matching(
        as_column(text), _ISO_DATE + r"T\d\d:\d\d(:\d\d)?", "timestamp_ntz"
    )


def get_json_field(
    document: ColumnOrName, *keys: str, default: str | None = None
) -> Column:
    """Extract a nested JSON field as a string, or ``default`` if it is null or any key in the path is missing."""
    json_path = "$" + "".join(f"['{key}']" for key in keys)
    return coalesce(get_json_object(document, json_path), lit(default))
