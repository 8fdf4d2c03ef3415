"""Mobility and air quality metrics for comparison with GDP trends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, avg, col, isnotnull, when, zeroifnull

from citylake.frames import combine_single_row_dfs, top_n_rows
from citylake.functions.dates import date_key_year
from citylake.functions.exact import exact_mean, exact_sum

RECENT_YEARS = 20
MILLION = 1e6
TRILLION = 1e12


def gdp_recent_years(gdp: DataFrame, count: int = RECENT_YEARS) -> DataFrame:
    """Return the latest ``count`` GDP rows with a non-null year, oldest first, in trillions of USD."""
    sort_cols = ["year", "country_code", "gdp_usd"]
    recent_gdp = (
        gdp.filter("year IS NOT NULL").orderBy(sort_cols, ascending=False).limit(count)
    )
    return top_n_rows(recent_gdp, [asc(column) for column in sort_cols], count).select(
        "place",
        "year",
        "country_code",
        (col("gdp_usd") / TRILLION).alias("gdp_trillions"),
    )


def yearly_mobility(taxi: DataFrame) -> DataFrame:
    """Sum trips and fare revenue, excluding tips, by pickup year."""
    return taxi.groupBy(date_key_year("date_key").alias("year")).agg(
        F.sum("total_trips").alias("total_trips"),
        exact_sum("total_fare").alias("total_revenue"),
    )


def aggregate_air_quality(air: DataFrame, *group_cols: str) -> DataFrame:
    """Average PM2.5 and AQI over station-days with a PM2.5 value, optionally grouped by ``group_cols``.

    Both averages are null when there are no PM2.5 values.
    """
    return air.groupBy(*group_cols).agg(
        exact_mean("pm25").alias("avg_pm25"),
        avg(when(isnotnull("pm25"), col("aqi"))).alias("avg_aqi"),
    )


def key_metrics(taxi: DataFrame, air: DataFrame) -> DataFrame:
    """Return a single row with total trips and fare revenue in millions, plus mean PM2.5 and AQI."""
    mobility = taxi.agg(
        (zeroifnull(F.sum("total_trips")) / MILLION).alias("trips_millions"),
        (zeroifnull(exact_sum("total_fare")) / MILLION).alias("revenue_millions"),
    )
    return combine_single_row_dfs(mobility, aggregate_air_quality(air))
