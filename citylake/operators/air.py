"""Transform pollutant readings and build the daily air quality fact table, with one row per station and day."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from citylake.functions.air import POLLUTANTS, aqi_from_pm25, null_if_negative
from citylake.functions.dates import date_key
from citylake.functions.exact import hundredths, rounded_quotient
from citylake.joins import inner_join_lookup

LOOKBACK_DAYS = 90

STATION_DAY_KEY = ("date_key", "location_id", "taxi_zone_id")
FACT_COLUMNS = (*STATION_DAY_KEY, *POLLUTANTS, "aqi")
_TOTALS = [
    (pollutant, metric)
    for pollutant in POLLUTANTS
    for metric in ("hundredths", "readings")
]


def enrich_readings(
    readings: DataFrame, sensors: DataFrame, hot_key_hashes: Sequence[int] = ()
) -> DataFrame:
    """Inner join readings to ``sensors`` to add the station, taxi zone and pollutant.

    The sensor table grows with the data, so Spark decides whether to broadcast it based on its size. In a shuffle join,
    readings matching ``hot_key_hashes`` (from ``find_hot_key_hashes``) are spread across tasks to reduce skew.
    """
    return inner_join_lookup(readings, sensors, "sensor_id", hot_key_hashes).select(
        "response_id",
        "reading_pos",
        "sensor_id",
        "reading_date",
        "location_id",
        "taxi_zone_id",
        "parameter",
        "value",
    )


def filter_recent_readings(
    readings: DataFrame, run_date: date, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Keep readings from ``days`` days before the run date through the run date, inclusive."""
    return readings.filter(
        col("reading_date").between(run_date - timedelta(days=days), run_date)
    )


def aggregate_sensor_days(readings: DataFrame) -> DataFrame:
    """Compute the number of ``readings`` and their sum in ``hundredths`` per sensor and day.

    Each sensor has at most one row per day regardless of how often it was fetched, so downstream joins and windows
    keyed on the sensor have no hot keys.
    """
    return readings.groupBy("sensor_id", "reading_date").agg(
        F.sum(hundredths("value")).alias("hundredths"), count("*").alias("readings")
    )


def compute_station_day_totals(
    readings: DataFrame, sensors: DataFrame, **partition_columns: Column
) -> DataFrame:
    """Compute each pollutant's exact sum and reading count per station and day. Unlike means, these are additive.

    ``partition_columns`` are extra columns derived from ``location_id`` and ``date_key``. Totals are aggregated within
    each partition, so a partitioned write needs no additional shuffle.
    """
    pollutant_columns = (
        when(col("parameter") == pollutant, col(metric)).alias(f"{pollutant}_{metric}")
        for pollutant, metric in _TOTALS
    )
    sensor_days = inner_join_lookup(
        aggregate_sensor_days(readings), sensors, "sensor_id"
    ).withColumn("date_key", date_key("reading_date"))
    if partition_columns:
        sensor_days = sensor_days.withColumns(partition_columns).repartition(
            *partition_columns
        )
    return merge_station_day_totals(
        sensor_days.select(*partition_columns, *STATION_DAY_KEY, *pollutant_columns),
        *partition_columns,
    )


def merge_station_day_totals(totals: DataFrame, *partition_columns: str) -> DataFrame:
    """Sum totals by station and day, within the input's ``partition_columns``.

    Each station has one taxi zone. It is carried as an aggregate so that Spark can prune it when a query does not use it.
    """
    total_columns = (f"{pollutant}_{metric}" for pollutant, metric in _TOTALS)
    # A struct forces sort-based aggregation. A partitioned write needs that sort anyway, so this avoids a hash table.
    zone = (
        F.max(struct("taxi_zone_id"))["taxi_zone_id"]
        if partition_columns
        else F.max("taxi_zone_id")
    )
    return totals.groupBy(*partition_columns, "location_id", "date_key").agg(
        zone.alias("taxi_zone_id"), *(F.sum(name).alias(name) for name in total_columns)
    )


def with_pollutant_means(totals: DataFrame) -> DataFrame:
    """Add each pollutant's mean, rounded to one decimal place, or null if the station-day has no readings for it."""
    return totals.withColumns(
        {
            name: rounded_quotient(f"{name}_hundredths", f"{name}_readings", places=1)
            for name in POLLUTANTS
        }
    )


def with_fact_measures(totals: DataFrame) -> DataFrame:
    """Add the pollutant means, cast to the fact table's decimal type, and the AQI.

    A negative PM2.5 mean becomes null. Means that overflow the type also become null, but the AQI uses the uncast value.
    """
    means = with_pollutant_means(totals).withColumn("pm25", null_if_negative("pm25"))
    decimal_means = {
        pollutant: col(pollutant).try_cast("decimal(5,1)") for pollutant in POLLUTANTS
    }
    return means.withColumns({**decimal_means, "aqi": aqi_from_pm25("pm25")})


def fact_air_quality_daily(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Build the fact table from all readings of the given pollutant sensors, including duplicates and negative values."""
    return with_fact_measures(compute_station_day_totals(readings, sensors)).select(
        *FACT_COLUMNS
    )
