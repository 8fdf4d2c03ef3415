"""Shared DataFrame utilities."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, min_by, row_number, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small, possibly empty DataFrame with the given schema.

    Passing the rows as an Arrow table embeds them in the plan as a local relation, so reads need no Python worker.
    """
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def combine_single_row_dfs(*dfs: DataFrame) -> DataFrame:
    """Combine the columns of DataFrames with at most one row each into a single row. Empty inputs yield nulls."""
    unioned = union_all(dfs)
    return unioned.agg(*(F.max(column).alias(column) for column in unioned.columns))


def with_column_no_pushdown(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but block predicate pushdown so later filters do not re-evaluate ``expr``."""
    return df.withColumn(col_name, explode(array(expr)))


def first_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    sort_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return ``value_cols`` from the first row for each key, ordered by ``sort_cols``.

    Uses an aggregation instead of a window so that skewed keys are partially aggregated before the shuffle.
    """
    first_row = min_by(struct(*value_cols), struct(*sort_cols))
    return (
        df.groupBy(*key_cols).agg(first_row.alias("first")).select(*key_cols, "first.*")
    )


def top_n_rows(df: DataFrame, sort_cols: Sequence[Column], count: int) -> DataFrame:
    """Return the first ``count`` rows ordered by ``sort_cols``, with a 1-based rank in a leading ``place`` column."""
    top_rows = df.orderBy(*sort_cols).limit(count)
    return top_rows.select(
        row_number().over(Window.orderBy(*sort_cols)).alias("place"), "*"
    )


def with_surrogate_key(df: DataFrame, key_col: str, block: Column) -> DataFrame:
    """Prepend a sequential, 0-based surrogate key, ordered by ``block`` and then by all columns.

    Keys are deterministic regardless of input order or partitioning. Rows are numbered within each block (e.g. a
    year), so only the per-block row counts go through a global window.
    """
    with_block = df.withColumn("block", block)
    block_counts = with_block.groupBy(col("block").alias("sized_block")).count()
    offsets = block_counts.select(
        "sized_block",
        (F.sum("count").over(Window.orderBy("sized_block")) - col("count")).alias(
            "offset"
        ),
    )
    index_in_block = (
        row_number().over(Window.partitionBy("block").orderBy(*df.columns)) - 1
    )
    return with_block.join(offsets, col("block").eqNullSafe(col("sized_block"))).select(
        (col("offset") + index_in_block).cast("int").alias(key_col), *df.columns
    )
