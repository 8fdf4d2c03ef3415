"""A wrapper around the six Gold tables that tolerates missing tables and columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from citylake.frames import create_local_df
from citylake.tables import GOLD_SCHEMAS


class StarSchema:
    """Gold tables by name, cast to their declared schemas. Missing tables are empty and missing columns are null."""

    def __init__(
        self, spark: SparkSession, tables: Mapping[str, DataFrame | None]
    ) -> None:
        self._spark = spark
        self._found = {name: df for name, df in tables.items() if df is not None}
        self._completed: dict[str, DataFrame] = {}

    def has_table(self, table: str) -> bool:
        """Return whether the table exists in the input."""
        return table in self._found

    def has_column(self, table: str, column: str) -> bool:
        """Return whether the table exists in the input and contains the column."""
        return self.has_table(table) and column in self._found[table].columns

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._completed:
            self._completed[table] = self._complete(table)
        return self._completed[table]

    def _complete(self, table: str) -> DataFrame:
        schema = StructType.fromDDL(GOLD_SCHEMAS[table])
        if not self.has_table(table):
            return create_local_df(self._spark, [], schema)
        df = self._found[table]
        actual_types = {field.name: field.dataType for field in df.schema}
        casts = {
            field.name: (
                col(field.name) if field.name in actual_types else lit(None)
            ).try_cast(field.dataType)
            for field in schema
            if actual_types.get(field.name) != field.dataType
        }
        return df.withColumns(casts)
