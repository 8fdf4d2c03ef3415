"""Locale-independent string formatting for reports and messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    format_number,
    format_string,
    lit,
    to_json,
    transform,
    translate,
)

from citylake.functions.columns import ColumnOrName


def _format_plain_number(value: ColumnOrName, places: int) -> Column:
    return translate(format_number(value, places), ",", "")


def revenue_text(amount: ColumnOrName) -> Column:
    """Format a dollar amount with thousands separators, e.g. '$1,234.56'."""
    return concat(lit("$"), format_number(amount, 2))


def fare_text(amount: ColumnOrName) -> Column:
    """Format a dollar amount without thousands separators, e.g. '$1234.56'."""
    return concat(lit("$"), _format_plain_number(amount, 2))


def miles_text(distance: ColumnOrName) -> Column:
    """Format a distance to one decimal place, e.g. '4.8 miles'."""
    return concat(_format_plain_number(distance, 1), lit(" miles"))


def percent_text(percentage: ColumnOrName, places: int = 2) -> Column:
    """Format a percentage, e.g. '12.50%'."""
    return concat(_format_plain_number(percentage, places), lit("%"))


def count_text(count: ColumnOrName) -> Column:
    """Format a count with thousands separators, e.g. '1,234'."""
    return format_number(count, 0)


def numbered_lines(items: ColumnOrName) -> Column:
    """Format a string array as numbered lines ('1. first', '2. second', ...). An empty array yields an empty string."""
    return array_join(
        transform(items, lambda item, index: format_string("%d. %s", index + 1, item)),
        "\n",
    )


def to_json_with_nulls(record: ColumnOrName) -> Column:
    """Serialize a struct to JSON, including null fields."""
    return to_json(record, {"ignoreNullFields": "false"})
