"""Date coverage of the taxi and air quality fact tables, which can only be compared on overlapping dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline, lit, struct, when

from citylake.functions.dates import key_day_text


def _get_date_coverage(taxi: DataFrame, air: DataFrame) -> DataFrame:
    tagged_dates = taxi.selectExpr("date_key", "true AS is_taxi").unionByName(
        air.selectExpr("date_key", "false AS is_taxi")
    )
    coverage = tagged_dates.groupBy("date_key").agg(
        F.max("is_taxi").alias("in_taxi"), (~F.min("is_taxi")).alias("in_air")
    )
    return coverage.filter("date_key IS NOT NULL")


def common_days(taxi: DataFrame, air: DataFrame) -> DataFrame:
    """Return the ``date_key`` values present in both fact tables."""
    return _get_date_coverage(taxi, air).filter("in_taxi AND in_air").select("date_key")


def period_profile(taxi: DataFrame, air: DataFrame) -> DataFrame:
    """Return the day count and date range for each fact table ('taxi', 'air') and for their overlap ('common')."""

    def build_period_stats(scope: str, condition: str) -> Column:
        matching_date = when(expr(condition), col("date_key"))
        return struct(
            lit(scope).alias("scope"),
            count(matching_date).alias("days"),
            F.min(matching_date).alias("first_date_key"),
            F.max(matching_date).alias("last_date_key"),
        )

    periods = array(
        build_period_stats("taxi", "in_taxi"),
        build_period_stats("air", "in_air"),
        build_period_stats("common", "in_taxi AND in_air"),
    )
    return (
        _get_date_coverage(taxi, air)
        .agg(periods.alias("periods"))
        .select(inline("periods"))
        .withColumns(
            {
                "first_day": key_day_text("first_date_key"),
                "last_day": key_day_text("last_date_key"),
            }
        )
    )
