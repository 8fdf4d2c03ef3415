"""Analytical queries on traffic, air quality, fares and the economy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citylake.analytics import city, currency, economy, periods, traffic_air, zones
from citylake.jobs.questions import answer_business_questions
from citylake.operators.dimensions import filter_valid_gdp
from citylake.plans.air import fact_air_quality_daily
from citylake.plans.loads import build_scratch_warehouse
from citylake.plans.star import (
    clean_gdp,
    clean_trips,
    fact_taxi_daily,
    trip_totals,
    load_valid_rates,
)
from citylake.plans.weather import load_gauge_samples
from citylake.sources.inputs import TAXI_ZONES


def business_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key metrics for the four business questions, computed from a stored star schema."""
    return answer_business_questions(build_scratch_warehouse(spark, data_dir))


def period_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the date coverage and overlap of the taxi and air quality fact tables."""
    return periods.period_profile(
        trip_totals(spark, data_dir), fact_air_quality_daily(spark, data_dir)
    )


def common_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates that have both traffic and air quality data."""
    return periods.common_days(
        trip_totals(spark, data_dir), fact_air_quality_daily(spark, data_dir)
    )


def daily_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count taxi trips per day."""
    return traffic_air.daily_trips(trip_totals(spark, data_dir))


def daily_pm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the citywide mean PM2.5 per day, with the day of the week."""
    return traffic_air.daily_pm25(fact_air_quality_daily(spark, data_dir))


def traffic_air_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range, mean and maximum of daily trips and daily PM2.5."""
    return traffic_air.traffic_air_summary(
        daily_trips(spark, data_dir), daily_pm25(spark, data_dir)
    )


def traffic_air_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between daily trips and PM2.5 for weekdays, weekends and all days."""
    return traffic_air.traffic_air_correlation(
        trip_totals(spark, data_dir), fact_air_quality_daily(spark, data_dir)
    )


def zone_traffic_air_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between daily pickups and PM2.5 for each zone."""
    air_quality_df = fact_air_quality_daily(spark, data_dir)
    return traffic_air.zone_traffic_air_correlation(
        trip_totals(spark, data_dir), air_quality_df
    )


def top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 pickup zones by trip count, with their mean fare."""
    return zones.top_pickup_zones(fact_taxi_daily(spark, data_dir))


def zone_pm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean PM2.5 per taxi zone."""
    return zones.mean_pm25_by_zone(fact_air_quality_daily(spark, data_dir))


def zone_demand_vs_pollution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare taxi demand with PM2.5 in the busiest pickup zones."""
    return zones.zone_demand_vs_pollution(
        fact_taxi_daily(spark, data_dir), fact_air_quality_daily(spark, data_dir)
    )


def fare_by_zone_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips, fares and tips by pickup zone, with borough subtotals and a grand total."""
    return zones.fare_by_zone_rollup(
        trip_totals(spark, data_dir), TAXI_ZONES.read(spark, data_dir)
    )


def daily_fare_complete_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count, mean fare and completeness flag per day, including days with no exchange rate."""
    return currency.aggregate_daily_fares(fact_taxi_daily(spark, data_dir))


def fare_usd_eur(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily mean fare in USD and EUR, flagging complete days."""
    return currency.fare_usd_eur(
        fact_taxi_daily(spark, data_dir), load_valid_rates(spark, data_dir)
    )


def fare_fx_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean USD fare, EUR fare and exchange rate, separately for complete and incomplete days."""
    return currency.summarize_fare_fx(fare_usd_eur(spark, data_dir))


def revenue_eur_last_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert fare revenue per day and zone to EUR, forward-filling the rate over weekends and holidays."""
    return currency.convert_revenue_to_eur_asof(
        trip_totals(spark, data_dir), load_valid_rates(spark, data_dir)
    )


def gdp_recent_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 20 years of GDP, in trillions of USD."""
    return economy.gdp_recent_years(filter_valid_gdp(clean_gdp(spark, data_dir)))


def yearly_mobility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate taxi trips and fare revenue by year."""
    return economy.yearly_mobility(trip_totals(spark, data_dir))


def key_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total trips, total revenue and mean air quality."""
    return economy.key_metrics(
        trip_totals(spark, data_dir), fact_air_quality_daily(spark, data_dir)
    )


def hourly_trips_vs_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join hourly taxi demand with citywide weather for the same hour."""
    return city.hourly_trips_vs_weather(
        clean_trips(spark, data_dir), load_gauge_samples(spark, data_dir)
    )


def city_daily_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine mobility, air quality, weather and the exchange rate into one row per day."""
    return city.build_city_daily_overview(
        trip_totals(spark, data_dir),
        fact_air_quality_daily(spark, data_dir),
        load_gauge_samples(spark, data_dir),
        load_valid_rates(spark, data_dir),
    )
