"""USD to EUR fare conversion. Rates are quoted in USD per EUR, so amounts are divided by the rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    lead,
    row_number,
    sequence,
    try_divide,
    unix_date,
    when,
    year,
)

from citylake.analytics.traffic_air import MIN_COMPLETE_DAY_TRIPS
from citylake.functions.dates import date_key, key_date
from citylake.functions.exact import rounded_mean
from citylake.operators.taxi import zone_days


def aggregate_daily_fares(
    taxi_fact: DataFrame, complete_day_threshold: int = MIN_COMPLETE_DAY_TRIPS
) -> DataFrame:
    """Return each day's trip count, unweighted mean of ``avg_fare`` and a completeness flag based on trip count."""
    total_trips = F.sum("total_trips")
    return taxi_fact.groupBy("date_key").agg(
        (total_trips > complete_day_threshold).alias("is_complete"),
        total_trips.alias("total_trips"),
        rounded_mean("avg_fare").alias("avg_fare_usd"),
    )


def fare_usd_eur(
    taxi_fact: DataFrame,
    rates: DataFrame,
    complete_day_threshold: int = MIN_COMPLETE_DAY_TRIPS,
) -> DataFrame:
    """Return the mean fare in USD and EUR for each day with an exchange rate.

    Complete and incomplete days are indexed separately.
    """
    daily_rates = rates.select(
        date_key("fx_date").alias("date_key"), col("usd_eur_rate").cast("double")
    )
    daily_fares = aggregate_daily_fares(taxi_fact, complete_day_threshold).join(
        daily_rates, "date_key"
    )
    return daily_fares.select(
        "date_key",
        "is_complete",
        (
            row_number().over(Window.partitionBy("is_complete").orderBy("date_key")) - 1
        ).alias("day_index"),
        "total_trips",
        "avg_fare_usd",
        "usd_eur_rate",
        try_divide("avg_fare_usd", "usd_eur_rate").alias("avg_fare_eur"),
    )


def summarize_fare_fx(daily_fares: DataFrame) -> DataFrame:
    """Average the daily fares and rates from ``fare_usd_eur``, separately for complete and incomplete days."""
    return daily_fares.groupBy("is_complete").agg(
        count("*").alias("days"),
        avg("avg_fare_usd").alias("avg_fare_usd"),
        avg("avg_fare_eur").alias("avg_fare_eur"),
        avg("usd_eur_rate").alias("avg_rate"),
    )


def _forward_fill_rates(rates: DataFrame) -> DataFrame:
    """Forward-fill exchange rates for every ``day`` from the first rate date to the last.

    This turns the as-of join into an equi-join. The window is partitioned by year, and each year's last rate is
    carried forward until the first rate of the next year with data.
    """
    rates = rates.withColumn("year", year("fx_date"))
    year_bounds = rates.groupBy("year").agg(
        lead(F.min("fx_date")).over(Window.orderBy("year")).alias("next_years_first")
    )
    next_date = coalesce(
        lead("fx_date").over(Window.partitionBy("year").orderBy("fx_date")),
        "next_years_first",
    )
    intervals = rates.join(year_bounds, "year").withColumn(
        "last_day", coalesce(date_sub(next_date, 1), "fx_date")
    )
    return intervals.filter("last_day >= fx_date").select(
        explode(sequence(unix_date("fx_date"), unix_date("last_day"))).alias("day"),
        col("fx_date").alias("rate_date"),
        col("usd_eur_rate").cast("double"),
    )


def convert_revenue_to_eur_asof(taxi: DataFrame, rates: DataFrame) -> DataFrame:
    """Convert daily revenue per pickup zone to EUR using the latest rate as of each day.

    Rows that predate the first rate are kept with null EUR revenue.
    """
    day = unix_date(key_date("date_key"))
    last_published_day = rates.agg(unix_date(F.max("fx_date"))).scalar()
    revenue = zone_days(taxi).withColumn(
        "day", when(day > last_published_day, last_published_day).otherwise(day)
    )
    revenue_with_rates = revenue.join(_forward_fill_rates(rates), "day", "left").drop(
        "day"
    )
    return revenue_with_rates.withColumn(
        "revenue_eur", try_divide("revenue_usd", "usd_eur_rate")
    )
