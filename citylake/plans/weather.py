"""Plans that load weather polls and gauge records into time series and build the weather dashboard."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake.analytics import weather
from citylake.jobs.weather import ingest_polls, refresh_dashboard
from citylake.operators import series
from citylake.operators.series import DEFAULT_RANGE, TEMPERATURE, TimeRange
from citylake.plans.settings import REFERENCE_TIME, create_scratch_warehouse
from citylake.scratch import new_scratch_path
from citylake.sources.inputs import WEATHER_POLLS, WEATHER_RECORDS
from citylake.sources.weather import (
    DENSE_FORMAT,
    SPARSE_FORMAT,
    PollFormat,
    deduplicate_polls,
)
from citylake.storage.files import HadoopPath
from citylake.storage.series_store import GAUGE_TAGS, POLL_TAGS, SeriesStore, SeriesTags


def create_scratch_series(spark: SparkSession, tags: SeriesTags) -> SeriesStore:
    """Create an empty series store in the cluster's shared scratch directory."""
    return SeriesStore(HadoopPath(spark, new_scratch_path(spark, "series")), tags)


def read_polled_points(store: SeriesStore) -> DataFrame:
    """Read the points ingested from polls, with each value's source ``poll_id``."""
    return series.points(store.read()).withColumnRenamed("ingest_seq", "poll_id")


def parse_weather_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse deduplicated polls into hourly rows with six measures, omitting missing values."""
    return SPARSE_FORMAT.parse(deduplicate_polls(WEATHER_POLLS.read(spark, data_dir)))


def parse_weather_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse deduplicated polls into hourly rows with four measures, filling missing entries with 0."""
    return DENSE_FORMAT.parse(deduplicate_polls(WEATHER_POLLS.read(spark, data_dir)))


def ingest_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and record counts of each poll."""
    return SPARSE_FORMAT.outcomes(WEATHER_POLLS.read(spark, data_dir))


def weather_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how often, and by how much, later polls revise earlier values."""
    return weather.summarize_weather_revisions(
        SPARSE_FORMAT.parse(WEATHER_POLLS.read(spark, data_dir))
    )


def _ingest_weather(
    spark: SparkSession, data_dir: str, poll_format: PollFormat
) -> DataFrame:
    store = create_scratch_series(spark, POLL_TAGS)
    ingest_polls(WEATHER_POLLS.read(spark, data_dir), store, poll_format)
    return read_polled_points(store)


def weather_ingest_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest six poll measures into a series store and return its points. Newer polls overwrite resent hours."""
    return _ingest_weather(spark, data_dir, SPARSE_FORMAT)


def weather_ingest_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest four poll measures into a series store and return its points. Missing entries default to 0."""
    return _ingest_weather(spark, data_dir, DENSE_FORMAT)


def load_gauge_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the gauge samples with all corrections applied, without storing them."""
    return series.records_to_samples(WEATHER_RECORDS.read(spark, data_dir))


def upsert_weather_points(
    spark: SparkSession, data_dir: str, tags: SeriesTags = GAUGE_TAGS
) -> DataFrame:
    """Split the gauge records into two batches, upsert each into a series store, and return its points."""
    records_df = WEATHER_RECORDS.read(spark, data_dir)
    store = create_scratch_series(spark, tags)
    is_first_batch = F.hash("ingest_seq") < 0
    for batch_df in (
        records_df.filter(is_first_batch),
        records_df.filter(~is_first_batch),
    ):
        store.upsert(series.records_to_samples(batch_df))
    return series.points(store.read())


def _load_samples_in_range(
    spark: SparkSession, data_dir: str, time_range: TimeRange
) -> DataFrame:
    """Load samples covering at least ``time_range``. Records are filtered first to allow predicate pushdown."""
    padded_range = TimeRange(time_range.start, time_range.stop + timedelta(seconds=1))
    return series.records_to_samples(
        WEATHER_RECORDS.read(spark, data_dir).filter(padded_range.covers())
    )


def series_slice(
    spark: SparkSession,
    data_dir: str,
    field: str = TEMPERATURE,
    as_of: datetime = REFERENCE_TIME,
    lookback: timedelta = DEFAULT_RANGE,
) -> DataFrame:
    """Return one field of the gauge series for the ``lookback`` period ending at ``as_of``."""
    time_range = TimeRange.before(as_of, lookback)
    return series.series_slice(
        _load_samples_in_range(spark, data_dir, time_range), field, time_range
    )


def hourly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean temperature, humidity and wind speed per location and hour, after corrections."""
    return series.hourly_mean(
        load_gauge_samples(spark, data_dir), weather.CHARTED_FIELDS
    )


def series_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, minimum and maximum of each hourly series over its full history."""
    return weather.compute_series_stats(hourly_mean(spark, data_dir))


def latest_reading(
    spark: SparkSession, data_dir: str, as_of: datetime = REFERENCE_TIME
) -> DataFrame:
    """Return each location's current temperature and humidity, with their dashboard colors."""
    past_hour = TimeRange.before(as_of, weather.MAX_READING_AGE)
    return weather.latest_reading(
        _load_samples_in_range(spark, data_dir, past_hour), as_of
    )


def weather_dashboard(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = REFERENCE_TIME,
    lookback: timedelta = DEFAULT_RANGE,
) -> DataFrame:
    """Store the gauge series and use it to refresh the dashboard's statistics, current values and colors."""
    store = create_scratch_series(spark, GAUGE_TAGS)
    store.upsert(load_gauge_samples(spark, data_dir))
    return refresh_dashboard(store, create_scratch_warehouse(spark), as_of, lookback)
