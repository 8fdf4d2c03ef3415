"""Builders for small raw test tables. All data is synthetic."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from citylake.frames import create_local_df
from citylake.sources import inputs
from citylake.tables import FACT_TAXI, GOLD_SCHEMAS

NOON = datetime(2025, 10, 15, 12)


def make_df(schema: str, *rows: dict) -> DataFrame:
    """Build a DataFrame from dicts, filling missing columns with null."""
    columns = StructType.fromDDL(schema).names
    return create_local_df(
        SparkSession.active(),
        [[row.get(column) for column in columns] for row in rows],
        schema,
    )


def make_trip(
    fare=10.0, miles=2.0, at=NOON, minutes=10, origin=1, destination=2, **overrides
) -> dict:
    return {
        "tpep_pickup_datetime": at,
        "tpep_dropoff_datetime": (
            at + timedelta(minutes=minutes) if at and minutes is not None else None
        ),
        "trip_distance": miles,
        "fare_amount": fare,
        "pulocationid": origin,
        "dolocationid": destination,
        **overrides,
    }


def make_raw_trips(*trips: dict) -> DataFrame:
    return make_df(inputs.TRIPS.schema, *trips)


def make_taxi_fact(*rows: dict) -> DataFrame:
    defaults = {
        "date_key": 20251015,
        "pickup_zone_id": 1,
        "dropoff_zone_id": 2,
        "total_trips": 1,
        "total_distance": 2.0,
        "total_fare": 10.0,
        "avg_trip_distance": 2.0,
        "avg_fare": 10.0,
    }
    return make_df(GOLD_SCHEMAS[FACT_TAXI], *({**defaults, **row} for row in rows))


def station(
    location_id: int,
    sensors: dict[int, str],
    latitude=40.7,
    longitude=-74.0,
    name="Pier",
) -> dict:
    return {
        "id": location_id,
        "name": name,
        "coordinates": {"latitude": latitude, "longitude": longitude},
        "sensors": [
            {"id": sensor_id, "parameter": {"name": parameter}}
            for sensor_id, parameter in sensors.items()
        ],
    }


def make_station_pages(*pages: list[dict]) -> DataFrame:
    rows = (
        {"page_id": n, "http_status": 200, "payload": json.dumps({"results": page})}
        for n, page in enumerate(pages)
    )
    return make_df(inputs.STATION_PAGES.schema, *rows)


def make_reading_pages(*responses: tuple[int, dict[str, float | None]]) -> DataFrame:
    """Build one response page per ``(sensor_id, {local_time: value})`` pair."""
    rows = []
    for response_id, (sensor_id, values) in enumerate(responses):
        results = [
            {"value": value, "period": {"datetimeFrom": {"local": time}}}
            for time, value in values.items()
        ]
        path = f"/sensors/{sensor_id}/days"
        payload = json.dumps({"results": results})
        rows.append(
            {
                "response_id": response_id,
                "request_path": path,
                "http_status": 200,
                "payload": payload,
            }
        )
    return make_df(inputs.READING_PAGES.schema, *rows)


def taxi_zones(*zones: tuple[int, float, float]) -> DataFrame:
    """Build taxi zones from ``(zone_id, latitude, longitude)`` tuples, assigning ordinals in input order."""
    rows = [
        (zone_id, f"Zone {zone_id}", "North", lat, lon, i)
        for i, (zone_id, lat, lon) in enumerate(zones)
    ]
    return create_local_df(SparkSession.active(), rows, inputs.TAXI_ZONES.schema)


def make_poll(
    poll_id: int,
    times: list[str | None],
    status: int | None = 200,
    **hourly_fields: list | None,
) -> dict:
    payload = json.dumps({"hourly": {"time": times, **hourly_fields}})
    return {
        "poll_id": poll_id,
        "location": "Pier",
        "http_status": status,
        "payload": payload,
    }


def weather_polls(*polls: dict) -> DataFrame:
    return make_df(inputs.WEATHER_POLLS.schema, *polls)


def make_gauge_record(
    ingest_seq: int,
    at: datetime = NOON,
    temperature=None,
    humidity=None,
    location="Pier",
) -> dict:
    return {
        "ingest_seq": ingest_seq,
        "ts": at,
        "location": location,
        "temperature_c": temperature,
        "humidity_percent": humidity,
    }


def weather_records(*records: dict) -> DataFrame:
    return make_df(inputs.WEATHER_RECORDS.schema, *records)
