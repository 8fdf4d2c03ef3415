"""Streaming ingestion of air quality sensor responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from citylake.jobs.air import merge_readings, get_air_fact_table
from citylake.sources.air import parse_daily_readings
from citylake.sources.inputs import READING_PAGES
from citylake.storage.warehouse import Warehouse
from citylake.streaming.landing import HOURLY, Schedule, start_file_stream


def stream_air_quality(
    landing_dir: str,
    sensors: DataFrame,
    warehouse: Warehouse,
    schedule: Schedule = HOURLY,
) -> StreamingQuery:
    """Start a stream that upserts the station-day rows affected by each micro-batch of readings.

    The pollutant ``sensors`` are re-read for every micro-batch, so they should come from a stored table.
    """

    def process_batch(pages: DataFrame, batch_name: str) -> None:
        merge_readings(parse_daily_readings(pages), sensors, batch_name, warehouse)

    return start_file_stream(
        READING_PAGES,
        landing_dir,
        get_air_fact_table(warehouse).location,
        process_batch,
        schedule,
    )
