"""Cleaned tables and the star schema's taxi and economy tables, derived from raw inputs without being materialized."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citylake.analytics.traffic_air import daily_trips
from citylake.operators import cleaning, dimensions, taxi
from citylake.sources.inputs import FX_RATES, GDP, TRIPS


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with a positive distance and fare, with columns renamed to match the warehouse schema."""
    return cleaning.clean_trips(TRIPS.read(spark, data_dir))


def clean_gdp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize every GDP row to country code, year and GDP in USD."""
    return cleaning.clean_gdp(GDP.read(spark, data_dir))


def clean_fx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the exchange rate for each date with a published value; non-numeric values become null."""
    return cleaning.clean_fx(FX_RATES.read(spark, data_dir))


def load_valid_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exchange rate dimension rows without surrogate keys, for queries that join on date."""
    return dimensions.filter_valid_rates(clean_fx(spark, data_dir))


def dim_fx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the exchange rate dimension: one valid rate per day, with a surrogate key."""
    return dimensions.dim_fx(clean_fx(spark, data_dir))


def dim_gdp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the GDP dimension: yearly values per country, with a surrogate key."""
    return dimensions.dim_gdp(clean_gdp(spark, data_dir))


def trip_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project trips onto the taxi fact table's additive measures, for queries that only need sums."""
    return taxi.trip_totals(clean_trips(spark, data_dir))


def fact_taxi_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips, passengers, distance, fares and tips by day, pickup zone and drop-off zone."""
    return taxi.fact_taxi_daily(clean_trips(spark, data_dir))


def calendar_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join daily trip counts onto the date dimension, filling days without trips with 0."""
    daily_trips_df = daily_trips(trip_totals(spark, data_dir))
    return (
        dimensions.dim_date(spark)
        .join(daily_trips_df, "date_key", "left")
        .fillna(0, ["trips"])
    )
