"""Compute multiple metrics over a table in a single aggregation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, lit, posexplode

from citylake.functions.columns import struct_array_literal


@dataclass(frozen=True)
class MetricSpec:
    """A metric definition: constant metadata, an aggregate expression, and a column to take the min and max of.

    For pre-aggregated rows with separate min and max columns, set ``maximum_of`` to the column to use for the max.
    """

    description: Mapping[str, Any]
    observed: Column | None = None
    extremes_of: Column | None = None
    maximum_of: Column | None = None

    def maximum(self) -> Column:
        """Return the aggregate expression for the maximum."""
        return F.max(self.extremes_of if self.maximum_of is None else self.maximum_of)


def compute_metrics(
    df: DataFrame, specs: Sequence[MetricSpec], description_schema: str
) -> DataFrame:
    """Return one row per spec: its description, ``observed``, ``observed_min``, ``observed_max`` and ``rows_checked``.

    The input is scanned once, and each task shuffles a single row of partial aggregates.
    """
    null_col = lit(None)
    agg_exprs = {
        "observed": [
            null_col if spec.observed is None else spec.observed for spec in specs
        ],
        "observed_min": [
            null_col if spec.extremes_of is None else F.min(spec.extremes_of)
            for spec in specs
        ],
        "observed_max": [
            null_col if spec.extremes_of is None else spec.maximum() for spec in specs
        ],
    }
    metrics_df = df.agg(
        count("*").alias("rows_checked"),
        *(
            array(*columns).cast("array<double>").alias(name)
            for name, columns in agg_exprs.items()
        ),
    )
    descriptions = struct_array_literal(
        (spec.description for spec in specs), description_schema
    )
    return metrics_df.select(
        "*", posexplode(descriptions).alias("position", "description")
    ).selectExpr(
        "description.*",
        *(f"{name}[position] AS {name}" for name in agg_exprs),
        "rows_checked",
    )
