"""Air quality sensor network health: data freshness, coverage gaps and co-located stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, datediff, lag, zeroifnull

from citylake.joins import inner_join_lookup, salted_left_join
from citylake.operators.air import aggregate_sensor_days
from citylake.operators.proximity import group_by_proximity
from citylake.scratch import materialize

SAME_SITE_KM = 0.01


def station_pollutant_summary(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Return the reading count, date coverage and mean value for each station and pollutant."""
    sensor_days = inner_join_lookup(
        aggregate_sensor_days(readings), sensors, "sensor_id"
    )
    return sensor_days.groupBy("location_id", "parameter", "taxi_zone_id").agg(
        F.sum("readings").alias("readings"),
        count_distinct("reading_date").alias("days"),
        F.min("reading_date").alias("first_date"),
        F.max("reading_date").alias("last_date"),
        (F.sum("hundredths") / (F.sum("readings") * 100)).alias("mean_value"),
    )


def sensor_coverage(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Return the date coverage and longest gap between reporting days for every sensor in either input."""
    previous_day = lag("reading_date").over(
        Window.partitionBy("sensor_id").orderBy("reading_date")
    )
    sensor_days = aggregate_sensor_days(readings).withColumn(
        "gap", datediff("reading_date", previous_day) - 1
    )
    coverage = sensor_days.groupBy("sensor_id").agg(
        F.sum("readings").alias("readings"),
        count("*").alias("days"),
        F.min("reading_date").alias("first_date"),
        F.max("reading_date").alias("last_date"),
        zeroifnull(F.max("gap")).alias("longest_gap_days"),
    )
    known_sensors = sensors.select("sensor_id", "location_id")
    return known_sensors.join(coverage, "sensor_id", "full").fillna(
        0, ["readings", "days"]
    )


def colocated_station_groups(
    stations: DataFrame, distance_km: float = SAME_SITE_KM
) -> DataFrame:
    """Return the site ID and site size for each station.

    A site is a connected component of stations, where stations at most ``distance_km`` apart are linked.
    """
    groups = group_by_proximity(stations, "location_id", distance_km)
    sites = materialize(groups.withColumnRenamed("group_id", "site_id"), "sites")
    site_sizes = sites.groupBy("site_id").agg(count("*").alias("site_size"))
    return salted_left_join(sites, site_sizes, "site_id").select(
        "location_id", "site_id", "site_size"
    )
