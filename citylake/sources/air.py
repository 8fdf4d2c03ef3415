"""Parse raw air quality API responses into stations, sensors and daily readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, posexplode, substring

from citylake.frames import with_column_no_pushdown
from citylake.functions.exact import round_to_hundredths
from citylake.functions.parsing import parse_date
from citylake.sources.payloads import is_successful_response, with_parsed_payload

STATION_PAYLOAD_SCHEMA = """struct<results: array<struct<
    id: bigint, name: string,
    coordinates: struct<latitude: double, longitude: double>,
    sensors: array<struct<id: bigint, parameter: struct<name: string>>>>>>"""
READING_PAYLOAD_SCHEMA = "struct<results: array<struct<value: double, period: struct<datetimeFrom: struct<local: string>>>>>"

# Sort keys for sensor listings. Deduplication keeps the first occurrence in this order.
LISTING_ORDER = ("page_id", "station_pos", "sensor_pos")


def station_listings(pages_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per station on each parseable page, with its position on the page and its ``sensors`` array.

    The page columns named in ``passthrough_cols`` come first in the output.
    """
    parsed_df = with_parsed_payload(
        pages_df.filter(is_successful_response()), STATION_PAYLOAD_SCHEMA
    )
    return parsed_df.select(
        *passthrough_cols,
        "page_id",
        posexplode("document.results").alias("station_pos", "station"),
    ).select(
        *passthrough_cols,
        "page_id",
        "station_pos",
        col("station.id").alias("location_id"),
        coalesce("station.name", lit("Unknown")).alias("location_name"),
        "station.coordinates.latitude",
        "station.coordinates.longitude",
        "station.sensors",
    )


def parse_sensor_listings(pages_df: DataFrame) -> DataFrame:
    """Return one row per listed sensor with its station attributes. Stations without sensors are dropped."""
    sensors_df = station_listings(pages_df).select(
        "*", posexplode("sensors").alias("sensor_pos", "sensor")
    )
    return sensors_df.select(
        *LISTING_ORDER,
        "location_id",
        "location_name",
        col("sensor.id").alias("sensor_id"),
        coalesce("sensor.parameter.name", lit("unknown")).alias("parameter"),
        "latitude",
        "longitude",
    )


def with_sensor_id(pages_df: DataFrame) -> DataFrame:
    """Add a ``sensor_id`` column parsed from each page's request path."""
    return pages_df.withColumn(
        "sensor_id", expr("try_cast(split_part(request_path, '/', 3) AS bigint)")
    )


def parse_readings(pages_df: DataFrame) -> DataFrame:
    """Return one row per reading with a non-null value and a valid date. Dates stay in the sensor's local time zone."""
    parsed_df = with_sensor_id(
        with_parsed_payload(
            pages_df.filter(is_successful_response()), READING_PAYLOAD_SCHEMA
        )
    )
    readings_df = parsed_df.select(
        "response_id",
        "sensor_id",
        posexplode("document.results").alias("reading_pos", "sent"),
    )
    reading_date = parse_date(substring("sent.period.datetimeFrom.local", 1, 10))
    with_date_df = with_column_no_pushdown(
        readings_df.filter("sent.value IS NOT NULL"), "reading_date", reading_date
    )
    return with_date_df.filter("reading_date IS NOT NULL").select(
        "response_id", "reading_pos", "sensor_id", "reading_date", "sent.value"
    )


def parse_daily_readings(pages_df: DataFrame) -> DataFrame:
    """Parse readings and round their values to two decimal places for the warehouse."""
    return parse_readings(pages_df).withColumn("value", round_to_hundredths("value"))
