"""Helpers for building column expressions."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import col, from_json, lit
from pyspark.sql.types import ArrayType, StructType

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column. Column inputs are returned unchanged."""
    return col(column) if isinstance(column, str) else column


def quoted_column(name: str) -> Column:
    """Reference a top-level column by its exact name, which may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def struct_array_literal(
    rows: Iterable[Mapping[str, Any]], schema: StructType | str
) -> Column:
    """Build an array-of-structs literal from a small list of records, passed to Spark in a single call."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return from_json(lit(json.dumps(list(rows))), ArrayType(struct_type))
