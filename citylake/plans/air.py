"""Queries for air quality stations, readings and the daily fact table, built from the raw API responses."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from citylake.analytics import interpolation, sensors
from citylake.functions.air import POLLUTANTS
from citylake.joins import find_hot_key_hashes
from citylake.operators import air, stations
from citylake.plans.settings import REFERENCE_TIME
from citylake.sources.air import (
    parse_daily_readings,
    parse_sensor_listings,
    station_listings,
    with_sensor_id,
)
from citylake.sources.inputs import READING_PAGES, STATION_PAGES, TAXI_ZONES

RUN_DATE = REFERENCE_TIME.date()


def flatten_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten station pages to one row per listed sensor, with defaults for missing fields."""
    return parse_sensor_listings(STATION_PAGES.read(spark, data_dir))


def flatten_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten reading pages to one row per daily reading that has a value and a date."""
    return parse_daily_readings(READING_PAGES.read(spark, data_dir))


def dim_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station dimension, mapping each station to its nearest taxi zone."""
    return stations.dim_zone(
        flatten_stations(spark, data_dir), TAXI_ZONES.read(spark, data_dir)
    )


def select_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the PM2.5, NO2 and ozone sensors to fetch readings for, with their stations and taxi zones."""
    listings = flatten_stations(spark, data_dir)
    return stations.pollutant_sensors(
        listings, stations.dim_zone(listings, TAXI_ZONES.read(spark, data_dir))
    )


def enrich_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich PM2.5, NO2 and ozone readings with their station, taxi zone and normalised pollutant name."""
    pages = READING_PAGES.read(spark, data_dir)
    hot_key_hashes = find_hot_key_hashes(with_sensor_id(pages), ["sensor_id"])
    return air.enrich_readings(
        parse_daily_readings(pages), select_sensors(spark, data_dir), hot_key_hashes
    )


def pivot_pollutants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot daily station means by pollutant, including the negative and extreme values that the fact table excludes."""
    totals = air.compute_station_day_totals(
        flatten_readings(spark, data_dir), select_sensors(spark, data_dir)
    )
    return air.with_pollutant_means(totals).select(*air.STATION_DAY_KEY, *POLLUTANTS)


def fact_air_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean PM2.5, NO2 and ozone and the air quality index, per station and day."""
    return air.fact_air_quality_daily(
        flatten_readings(spark, data_dir), select_sensors(spark, data_dir)
    )


def stations_in_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations within 25 km of the city centre."""
    return stations.stations_in_radius(
        station_listings(STATION_PAGES.read(spark, data_dir))
    )


def readings_lookback(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    lookback_days: int = air.LOOKBACK_DAYS,
) -> DataFrame:
    """Summarise readings per station and pollutant over the lookback window before the run date."""
    recent_readings = air.filter_recent_readings(
        flatten_readings(spark, data_dir), run_date, lookback_days
    )
    return sensors.station_pollutant_summary(
        recent_readings, select_sensors(spark, data_dir)
    )


def sensor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's reported days and longest gap, to identify inactive, unlisted and intermittent sensors."""
    listed_sensors = stations.deduplicate_sensors(flatten_stations(spark, data_dir))
    return sensors.sensor_coverage(flatten_readings(spark, data_dir), listed_sensors)


def colocated_station_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group co-located stations with different ids, so that each site can be counted once."""
    return sensors.colocated_station_groups(
        stations.deduplicate_stations(flatten_stations(spark, data_dir))
    )


def interpolate_zone_pm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate each taxi zone's daily PM2.5 from stations within 5 km, to also cover zones without a station."""
    fact = fact_air_quality_daily(spark, data_dir)
    zones = TAXI_ZONES.read(spark, data_dir)
    return interpolation.interpolate_zone_pm25(fact, dim_zone(spark, data_dir), zones)
