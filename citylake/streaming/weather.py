"""Streaming jobs that ingest weather polls and gauge records from a landing directory."""

from __future__ import annotations

from dataclasses import astuple, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from citylake.analytics.weather import CHARTED_FIELDS, MAX_READING_AGE, GAUGE_FIELDS
from citylake.frames import create_local_df
from citylake.functions.dates import date_key, floor_to_hour, timestamp_ntz_literal
from citylake.jobs.weather import ingest_polls
from citylake.operators.series import (
    HOUR_KEY,
    SERIES_KEY,
    aggregate_fields,
    by_hour,
    hourly_mean,
    points,
    records_to_samples,
)
from citylake.sources.inputs import WEATHER_POLLS, WEATHER_RECORDS
from citylake.sources.weather import SPARSE_FORMAT, PollFormat
from citylake.storage.daily_log import DailyLog, partition_by_day, location_bucket
from citylake.storage.files import HadoopPath
from citylake.storage.merging import MergedTable, collect_partitions
from citylake.storage.series_store import SeriesStore
from citylake.streaming.landing import (
    HOURLY,
    Schedule,
    parse_batch_number,
    start_file_stream,
)

RUN_SCHEMA = """status string, polls bigint, failed_polls bigint, records_fetched bigint, records_written bigint,
    errors array<string>, started_at timestamp, ended_at timestamp, duration_seconds double"""
HOURLY_SCHEMA = "location string, field string, window_end timestamp_ntz, points bigint, mean_value double, run bigint"
LAST_POINT_SCHEMA = (
    "location string, ts timestamp_ntz, value double, ingest_seq bigint, field string"
)

# Broadcast the join keys for batches up to this size to avoid shuffling samples from unaffected hours.
SMALL_BATCH_RECORDS = 100_000

_HOURLY_STREAM_SETTINGS = {
    # Use sort aggregation on sorted input to avoid hash tables. Spark 4.1 then ignores FILTER clauses, so avoid them.
    "spark.sql.execution.replaceHashWithSortAgg": "true",
    # Spark greatly underestimates the size of a batch's join keys because it uses the compressed file size.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def stream_polls(
    landing: str,
    store: SeriesStore,
    run_log: HadoopPath,
    schedule: Schedule = HOURLY,
    poll_format: PollFormat = SPARSE_FORMAT,
) -> StreamingQuery:
    """Upsert each micro-batch of polls into the series store and log its status and counts to the ``run_log`` table.

    Failed polls do not stop the stream. A failed write is logged and then fails the stream, so the batch is retried on
    restart.
    """

    def process_batch(polls_df: DataFrame, batch_id: str) -> None:
        run = ingest_polls(polls_df, store, poll_format)
        run_df = create_local_df(
            run_log.spark,
            [(run.status, *astuple(run), run.duration_seconds)],
            RUN_SCHEMA,
        )
        run_df.write.mode("overwrite").parquet((run_log / f"batch={batch_id}").path)
        if run.write_error:
            raise OSError(run.write_error)

    return start_file_stream(
        WEATHER_POLLS, landing, store.location, process_batch, schedule
    )


def _get_latest_means(means: DataFrame) -> DataFrame:
    """Deduplicate hourly means, keeping the latest run of each. All fields for an hour are shuffled as one row."""
    run_expr = "if(field = '{field}', run, NULL)"
    agg_exprs = {
        metric: f"max_by({metric}, {run_expr})" for metric in ("points", "mean_value")
    }
    latest_df = aggregate_fields(
        means, HOUR_KEY, CHARTED_FIELDS, **agg_exprs, run=f"max({run_expr})"
    )
    return latest_df.filter("run IS NOT NULL").select(
        *SERIES_KEY, "window_end", *agg_exprs, "run"
    )


def hourly_means_log(means: HadoopPath) -> DailyLog:
    """Return the log of means written by ``stream_hourly_mean``, deduplicated by latest ``run``."""
    return DailyLog(means, HOURLY_SCHEMA, _get_latest_means)


def _read_affected_hour_samples(records_df: DataFrame, store: SeriesStore) -> DataFrame:
    """Read the stored samples for every location and hour in the batch, partitioned with ``by_hour``.

    An upsert stores one sample per location and second, so a batch adds at most 3,600 samples to each group.
    """
    # A stream runs in a cloned session, so these settings do not affect the caller's queries.
    spark = records_df.sparkSession
    for key, value in _HOURLY_STREAM_SETTINGS.items():
        spark.conf.set(key, value)
    log = replace(store, root=HadoopPath(spark, store.root.path)).log
    counts_df = records_df.groupBy(
        date_key("ts").alias("day"), location_bucket().alias("bucket")
    ).count()
    partitions = collect_partitions(counts_df, "day", "bucket", "count")
    samples_df = log.read(
        {day for day, _, _ in partitions},
        {int(bucket) for _, bucket, _ in partitions},
        by_hour,
    )
    keys_df = records_df.select(
        "location", (floor_to_hour("ts") + expr("INTERVAL 1 HOUR")).alias("window_end")
    ).distinct()
    if sum(int(count) for _, _, count in partitions) <= SMALL_BATCH_RECORDS:
        keys_df = broadcast(keys_df)
    return samples_df.join(keys_df, keys_df.columns, "left_semi").sortWithinPartitions(
        *HOUR_KEY
    )


def stream_hourly_mean(
    landing: str, store: SeriesStore, means: HadoopPath, schedule: Schedule = HOURLY
) -> StreamingQuery:
    """Upsert each micro-batch of gauge records, then recompute the means for the affected locations and hours.

    A streaming windowed mean would count both a point and its correction; the series store is already deduplicated.
    """
    window_start_day = date_key(expr("window_end - INTERVAL 1 HOUR"))

    def process_batch(records_df: DataFrame, batch_id: str) -> None:
        store.upsert(records_to_samples(records_df))
        affected_df = _read_affected_hour_samples(records_df, store)
        hourly_df = hourly_mean(
            affected_df,
            CHARTED_FIELDS,
            lambda rows: partition_by_day(rows, window_start_day),
        )
        run_id = lit(parse_batch_number(batch_id)).cast("bigint")
        hourly_means_log(means).append(
            hourly_df.withColumn("run", run_id), window_start_day, arranged=True
        )

    return start_file_stream(
        WEATHER_RECORDS, landing, store.location, process_batch, schedule
    )


def read_hourly_means(means: HadoopPath) -> DataFrame:
    """Read the hourly means written by ``stream_hourly_mean``."""
    return hourly_means_log(means).read().drop("run")


def _get_latest_and_future_points(rows: DataFrame, clock: datetime) -> DataFrame:
    """Return each series' latest point before ``clock``, plus the latest version of every point at or after it."""
    future_ts = when(col("ts") >= timestamp_ntz_literal(clock), col("ts"))
    latest = F.max(struct("ts", "ingest_seq", "value"))
    return (
        rows.groupBy(*SERIES_KEY, future_ts)
        .agg(latest.alias("latest"))
        .select(*SERIES_KEY, "latest.*")
    )


def _last_point_table(location: HadoopPath, clock: datetime) -> MergedTable:
    return MergedTable(
        location,
        LAST_POINT_SCHEMA,
        ["field"],
        lambda rows: _get_latest_and_future_points(rows, clock),
    )


def stream_latest_reading(
    landing: str,
    table_path: HadoopPath,
    clock: datetime | None = None,
    schedule: Schedule = HOURLY,
) -> StreamingQuery:
    """Maintain the latest temperature and humidity per location. Late-arriving points never overwrite newer ones.

    Points at or after ``clock`` (by default, each batch's processing time) are all retained until it passes them.
    """

    def process_batch(records_df: DataFrame, batch_id: str) -> None:
        now = clock or datetime.now()
        gauge_points_df = points(records_to_samples(records_df)).filter(
            col("field").isin(*GAUGE_FIELDS)
        )
        _last_point_table(table_path, now).merge(
            _get_latest_and_future_points(gauge_points_df, now), batch_id
        )

    return start_file_stream(
        WEATHER_RECORDS, landing, table_path, process_batch, schedule
    )


def read_latest_readings(table_path: HadoopPath, clock: datetime) -> DataFrame:
    """Read the latest values before ``clock``, which must not be earlier than the stream's clock.

    ``is_current`` is false for stale series.
    """
    past_df = (
        _last_point_table(table_path, clock)
        .read()
        .filter(col("ts") < timestamp_ntz_literal(clock))
    )
    is_current = (col("ts") >= timestamp_ntz_literal(clock - MAX_READING_AGE)).alias(
        "is_current"
    )
    return _get_latest_and_future_points(past_df, clock).select(
        "location", "field", "ts", "value", "ingest_seq", is_current
    )
