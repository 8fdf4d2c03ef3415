"""Streaming jobs that ingest trip files from a landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from citylake.functions.dates import date_key, date_key_month
from citylake.jobs.deliveries import merge_trips, get_taxi_fact_table
from citylake.quality.profiling import sum_violation_counts, count_trip_violations
from citylake.sources.inputs import TRIPS
from citylake.storage.merging import MergedTable
from citylake.storage.warehouse import RESULTS, Warehouse
from citylake.streaming.landing import HOURLY, Schedule, start_file_stream

VIOLATION_SCHEMA = """vendorid bigint, hour_start timestamp_ntz, row_count bigint, bad_distance bigint, bad_fare bigint,
    bad_zone bigint, bad_rows bigint, passed boolean, month int"""


def stream_trips_to_gold(
    landing: str, warehouse: Warehouse, schedule: Schedule = HOURLY
) -> StreamingQuery:
    """Append each micro-batch's cleaned trips to the Silver table and merge them into the taxi fact table."""

    def process_batch(raw_trips_df: DataFrame, batch_id: str) -> None:
        merge_trips(raw_trips_df, batch_id, warehouse)

    return start_file_stream(
        TRIPS, landing, get_taxi_fact_table(warehouse).location, process_batch, schedule
    )


def _with_month(counts_df: DataFrame) -> DataFrame:
    return counts_df.withColumn("month", date_key_month(date_key("hour_start")))


def trip_quality_table(warehouse: Warehouse) -> MergedTable:
    """Return the table of violation counts and pass/fail results per vendor and hour."""
    location = warehouse.location(RESULTS, "trip_quality")
    return MergedTable(
        location,
        VIOLATION_SCHEMA,
        ["month"],
        lambda df: _with_month(sum_violation_counts(df)),
    )


def stream_trip_quality(
    landing: str, warehouse: Warehouse, schedule: Schedule = HOURLY
) -> StreamingQuery:
    """Merge each micro-batch's rule violation counts into the trip quality table."""
    table = trip_quality_table(warehouse)

    def process_batch(raw_trips_df: DataFrame, batch_id: str) -> None:
        table.merge(_with_month(count_trip_violations(raw_trips_df)), batch_id)

    return start_file_stream(TRIPS, landing, table.location, process_batch, schedule)
