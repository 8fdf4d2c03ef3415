"""Streaming jobs, each backfilled from a raw table in several batches with a restart between batches."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from citylake.jobs.air import get_air_fact_table
from citylake.jobs.deliveries import get_taxi_fact_table
from citylake.operators.air import FACT_COLUMNS
from citylake.plans.air import select_sensors
from citylake.plans.settings import REFERENCE_TIME, create_scratch_warehouse
from citylake.plans.weather import read_polled_points, create_scratch_series
from citylake.scratch import materialize
from citylake.sources.inputs import (
    READING_PAGES,
    TRIPS,
    WEATHER_FEED,
    WEATHER_POLLS,
    WEATHER_RECORDS,
)
from citylake.storage.series_store import GAUGE_TAGS, POLL_TAGS
from citylake.storage.warehouse import RESULTS
from citylake.streaming import air, trips, weather
from citylake.streaming.closed_hours import ALLOWED_DELAY, FinalizedHourTables
from citylake.streaming.landing import RUN_ONCE
from citylake.streaming.replay import replay


def stream_trips_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream trips into the Silver table and the taxi fact table, and return the fact table."""
    warehouse = create_scratch_warehouse(spark)
    replay(
        TRIPS.read(spark, data_dir),
        lambda landing: trips.stream_trips_to_gold(landing, warehouse, RUN_ONCE),
    )
    return get_taxi_fact_table(warehouse).read().drop("deliveries", "month")


def stream_trip_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate streamed trips and return the stored violation counts and pass/fail status per provider and hour."""
    warehouse = create_scratch_warehouse(spark)
    replay(
        TRIPS.read(spark, data_dir),
        lambda landing: trips.stream_trip_quality(landing, warehouse, RUN_ONCE),
    )
    return trips.trip_quality_table(warehouse).read().drop("month")


def stream_air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream sensor responses into the air quality fact table and return the table."""
    warehouse = create_scratch_warehouse(spark)
    sensors_df = materialize(select_sensors(spark, data_dir), "sensors")
    pages_df = READING_PAGES.read(spark, data_dir)
    replay(
        pages_df,
        lambda landing: air.stream_air_quality(
            landing, sensors_df, warehouse, RUN_ONCE
        ),
    )
    return get_air_fact_table(warehouse).read().select(*FACT_COLUMNS)


def weather_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream weather polls into a time series store and return the stored points."""
    store = create_scratch_series(spark, POLL_TAGS)
    run_log = create_scratch_warehouse(spark).location(RESULTS, "weather_runs")
    replay(
        WEATHER_POLLS.read(spark, data_dir),
        lambda landing: weather.stream_polls(landing, store, run_log, RUN_ONCE),
    )
    return read_polled_points(store)


def stream_hourly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream gauge records, including late data and corrections, and return the stored hourly means."""
    store = create_scratch_series(spark, GAUGE_TAGS)
    means_table = create_scratch_warehouse(spark).location(RESULTS, "hourly_means")
    records_df = WEATHER_RECORDS.read(spark, data_dir)
    replay(
        records_df,
        lambda landing: weather.stream_hourly_mean(
            landing, store, means_table, RUN_ONCE
        ),
    )
    return weather.read_hourly_means(means_table)


def stream_latest_reading(
    spark: SparkSession, data_dir: str, as_of: datetime = REFERENCE_TIME
) -> DataFrame:
    """Stream gauge records and return the latest stored reading per series, flagging stale series."""
    latest_readings_table = create_scratch_warehouse(spark).location(
        RESULTS, "last_readings"
    )
    records_df = WEATHER_RECORDS.read(spark, data_dir)
    replay(
        records_df,
        lambda landing: weather.stream_latest_reading(
            landing, latest_readings_table, as_of, RUN_ONCE
        ),
    )
    return weather.read_latest_readings(latest_readings_table, as_of)


def closed_hourly_means(
    spark: SparkSession, data_dir: str, allowed_delay: timedelta = ALLOWED_DELAY
) -> DataFrame:
    """Stream the weather feed in arrival order and return hourly means by state: sent, open or rejected."""
    hourly_tables = FinalizedHourTables(
        create_scratch_warehouse(spark).location(RESULTS, "closed_hours"), allowed_delay
    )
    replay(
        WEATHER_FEED.read(spark, data_dir),
        lambda landing: hourly_tables.send_means(landing, RUN_ONCE),
        lambda landing: hourly_tables.keep_rejected(landing, RUN_ONCE),
        order_by="received_at",
    )
    return hourly_tables.account()
