"""Pre-aggregate each Gold table into a small summary from which all audit metrics are derived."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from citylake.operators.star import StarSchema
from citylake.tables import (
    DIM_DATE,
    DIM_FX,
    DIM_GDP,
    DIM_ZONE,
    FACT_AIR,
    FACT_TAXI,
    GOLD_SCHEMAS,
)

# Maps each table to its grouping keys and the measures to aggregate with sum, min and max.
_GRAINS = {
    DIM_DATE: (["date_key"], []),
    DIM_FX: (["fx_date"], ["usd_eur_rate"]),
    DIM_GDP: (["year"], ["gdp_usd"]),
    DIM_ZONE: (["taxi_zone_id"], []),
    FACT_TAXI: (
        ["date_key", "pickup_zone_id"],
        ["total_trips", "total_fare", "avg_fare"],
    ),
    FACT_AIR: (["date_key", "taxi_zone_id"], ["pm25"]),
}
_CLEAN_AIR_AGGREGATES = [
    "count_if(pm25 <= 12) AS clean_days",
    "count_if(pm25 <= 12 AND aqi <= 50) AS rated_clean",
]


def summarize_table(star: StarSchema, table: str) -> DataFrame:
    """Compute ``rows``, each ``<column>_count``, and each ``<measure>_sum``, ``_min`` and ``_max`` per group.

    Counting every column forces the whole table to be decoded, so the same scan also detects corrupt data.
    """
    keys, measures = _GRAINS[table]
    agg_exprs = [
        "count(*) AS rows",
        *(
            f"count({column}) AS {column}_count"
            for column in StructType.fromDDL(GOLD_SCHEMAS[table]).names
        ),
        *(
            f"{func}({measure}) AS {measure}_{func}"
            for measure in measures
            for func in ("sum", "min", "max")
        ),
        *(_CLEAN_AIR_AGGREGATES if table == FACT_AIR else []),
    ]
    return star[table].groupBy(*keys).agg(*map(expr, agg_exprs))


def mean_expr(measure: str, condition: str = "true") -> str:
    """Build a SQL aggregate for a measure's row-level mean across the summary groups matching ``condition``."""
    total, count = (
        f"sum({measure}_{func}) FILTER (WHERE {condition})" for func in ("sum", "count")
    )
    return f"try_divide(double({total}), {count})"


class SummaryProvider:
    """Provides a summary for each star schema table, building a lazy DataFrame if no ``stored`` summary exists."""

    def __init__(
        self, star: StarSchema, stored: Mapping[str, DataFrame] | None = None
    ) -> None:
        self._star = star
        self._summaries = dict(stored or {})

    def has(self, table: str, *columns: str) -> bool:
        """Return whether the source table exists and has all the given columns."""
        return self._star.has_table(table) and all(
            self._star.has_column(table, column) for column in columns
        )

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._summaries:
            self._summaries[table] = summarize_table(self._star, table)
        return self._summaries[table]
