"""Correlation between taxi traffic and PM2.5.

``taxi`` is the daily taxi fact table or any finer-grained DataFrame with the same additive measures.
``air`` is the daily air quality fact table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    dayofweek,
    explode,
    lit,
    when,
    zeroifnull,
)

from citylake.functions.dates import is_weekend, key_date
from citylake.functions.exact import exact_mean
from citylake.functions.statistics import correlation, percentage
from citylake.operators.taxi import zone_days

# Days at or below this trip count are incomplete: they contain isolated records rather than a full day of traffic.
MIN_COMPLETE_DAY_TRIPS = 10_000


def daily_trips(taxi: DataFrame) -> DataFrame:
    """Sum trips by day. Trips without a pickup time are grouped under a null ``date_key``."""
    return taxi.groupBy("date_key").agg(F.sum("total_trips").alias("trips"))


def mean_pm25(air: DataFrame, *group_cols: str) -> DataFrame:
    """Return the count (``station_days``) and mean (``avg_pm25``) of PM2.5 values for each group that has any."""
    pm25_stats = air.groupBy(*group_cols).agg(
        count("pm25").alias("station_days"), exact_mean("pm25").alias("avg_pm25")
    )
    return pm25_stats.filter("station_days > 0")


def daily_pm25(air: DataFrame) -> DataFrame:
    """Return daily citywide mean PM2.5 with the day of the week, weighting all stations equally."""
    day_of_week = dayofweek(key_date("date_key")).alias("day_of_week")
    return mean_pm25(air, "date_key").select("date_key", day_of_week, "avg_pm25")


def _describe_series(daily_series: DataFrame, metric: str, value_col: str) -> DataFrame:
    stats = daily_series.agg(
        lit(metric).alias("metric"),
        count("*").alias("days"),
        F.min("date_key").alias("first_date_key"),
        F.max("date_key").alias("last_date_key"),
        zeroifnull(avg(value_col)).alias("mean_value"),
        zeroifnull(F.max(value_col)).cast("double").alias("max_value"),
    )
    pct_of_max = when(
        col("max_value") > 0, percentage("mean_value", "max_value")
    ).otherwise(0.0)
    return stats.withColumn("mean_pct_of_max", pct_of_max)


def traffic_air_summary(trips_by_day: DataFrame, pm25_by_day: DataFrame) -> DataFrame:
    """Return the date range, mean and maximum of each daily series, including non-overlapping dates."""
    trip_stats = _describe_series(trips_by_day, "trips", "trips")
    return trip_stats.unionByName(_describe_series(pm25_by_day, "pm25", "avg_pm25"))


def _correlation_aggregates() -> list[Column]:
    return [
        count("*").alias("days"),
        avg("trips").alias("mean_trips"),
        avg("avg_pm25").alias("mean_pm25"),
        correlation("trips", "avg_pm25").alias("correlation"),
    ]


def traffic_air_correlation(
    taxi: DataFrame,
    air: DataFrame,
    complete_day_threshold: int = MIN_COMPLETE_DAY_TRIPS,
) -> DataFrame:
    """Correlate daily trips with PM2.5 for weekdays, weekends and all days, grouped by day completeness."""
    daily_metrics = daily_trips(taxi).join(mean_pm25(air, "date_key"), "date_key")
    day_type = when(is_weekend(key_date("date_key")), "weekend").otherwise("weekday")
    return (
        daily_metrics.withColumn("day_type", explode(array(day_type, lit("all"))))
        .groupBy(
            (col("trips") > complete_day_threshold).alias("is_complete"), "day_type"
        )
        .agg(*_correlation_aggregates())
    )


def zone_traffic_air_correlation(taxi: DataFrame, air: DataFrame) -> DataFrame:
    """Correlate pickups with PM2.5 for each zone, using only days with data for both."""
    pickups = zone_days(taxi).withColumnRenamed("pickup_zone_id", "zone_id")
    pollution = mean_pm25(air, "date_key", "taxi_zone_id").withColumnRenamed(
        "taxi_zone_id", "zone_id"
    )
    return (
        pickups.join(pollution, ["date_key", "zone_id"])
        .groupBy("zone_id")
        .agg(*_correlation_aggregates())
    )
