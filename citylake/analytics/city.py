"""Views that join mobility, air quality, weather and exchange rate data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, window

from citylake.analytics.economy import aggregate_air_quality
from citylake.analytics.weather import city_weather
from citylake.functions.dates import date_key, is_weekend, key_date
from citylake.functions.exact import exact_mean, exact_sum
from citylake.operators.series import (
    RECORD_FIELDS,
    TEMPERATURE,
    WIND,
    get_weather_fields,
)


def hourly_trips_vs_weather(trips: DataFrame, samples: DataFrame) -> DataFrame:
    """Return the trip count, mean fare and citywide weather for each hour with a pickup. Missing weather is null."""
    pickups = trips.withColumn("hour_start", window("pickup_datetime", "1 hour").start)
    demand = pickups.groupBy("hour_start").agg(
        count("*").alias("trips"), exact_mean("fare_amount").alias("avg_fare")
    )
    windowed_samples = samples.withColumn("hour_start", window("ts", "1 hour").start)
    return demand.join(
        city_weather(windowed_samples, "hour_start", RECORD_FIELDS),
        "hour_start",
        "left",
    )


def aggregate_daily_weather(samples: DataFrame) -> DataFrame:
    """Return citywide mean temperature and wind for each day with at least one non-null weather value."""
    valid_samples = samples.filter(coalesce(*get_weather_fields(samples)).isNotNull())
    return city_weather(
        valid_samples.withColumn("date_key", date_key("ts")),
        "date_key",
        [TEMPERATURE, WIND],
    )


def build_city_daily_overview(
    taxi: DataFrame, air: DataFrame, samples: DataFrame, rates: DataFrame
) -> DataFrame:
    """Build one row per day with trip, air quality or weather data, aggregating each source by day before joining."""
    mobility = taxi.groupBy("date_key").agg(
        F.sum("total_trips").alias("trips"),
        exact_sum("total_fare").alias("revenue_usd"),
    )
    daily_rates = rates.select(
        date_key("fx_date").alias("date_key"), col("usd_eur_rate").cast("double")
    )
    overview = (
        mobility.join(aggregate_air_quality(air, "date_key"), "date_key", "full")
        .join(aggregate_daily_weather(samples), "date_key", "full")
        .filter("date_key IS NOT NULL")
        .join(daily_rates, "date_key", "left")
    )
    return overview.select(
        "date_key",
        is_weekend(key_date("date_key")).alias("is_weekend"),
        *overview.columns[1:],
    )
