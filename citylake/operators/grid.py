"""A 3D grid index over ``x``, ``y`` and ``z`` columns that turns a proximity join into an equi-join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, floor, sequence

AXES = ("x", "y", "z")


def cube(cell_size: float) -> Column:
    """Return the indices of the grid cell containing the row's position."""
    return array(*(floor(col(axis) / cell_size) for axis in AXES))


def explode_neighbouring_cells(
    df: DataFrame, cell_column: str, radius: float, cell_size: float
) -> DataFrame:
    """Explode each row to every cell that may hold a point within ``radius`` (eight if ``cell_size`` is twice that)."""
    index_columns = [f"{cell_column}_{axis}" for axis in AXES]
    for axis, index_column in zip(AXES, index_columns, strict=True):
        min_index = floor((col(axis) - radius) / cell_size)
        max_index = floor((col(axis) + radius) / cell_size)
        df = df.withColumn(index_column, explode(sequence(min_index, max_index)))
    return df.withColumn(cell_column, array(*index_columns)).drop(*index_columns)
