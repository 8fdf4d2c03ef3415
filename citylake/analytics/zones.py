"""Demand, fares and pollution by taxi zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc, expr, zeroifnull

from citylake.analytics.traffic_air import mean_pm25
from citylake.frames import top_n_rows
from citylake.functions.exact import exact_sum, rounded_mean
from citylake.functions.statistics import percentage
from citylake.operators.graph import page_rank
from citylake.operators.nearest import UNKNOWN
from citylake.scratch import materialize

TOP_ZONES = 20


def top_pickup_zones(taxi_fact: DataFrame, count: int = TOP_ZONES) -> DataFrame:
    """Return the top ``count`` pickup zones by trip count.

    ``avg_fare`` is the unweighted mean of the fact rows' averages, not the fare per trip.
    """
    zone_stats = taxi_fact.groupBy("pickup_zone_id").agg(
        F.sum("total_trips").alias("trips"), rounded_mean("avg_fare").alias("avg_fare")
    )
    return top_n_rows(
        zone_stats, [desc("trips"), asc_nulls_last("pickup_zone_id")], count
    )


def mean_pm25_by_zone(air: DataFrame) -> DataFrame:
    """Return mean PM2.5 per taxi zone. Stations without a zone are grouped under a null zone ID."""
    return mean_pm25(air, "taxi_zone_id")


def zone_demand_vs_pollution(
    taxi_fact: DataFrame, air: DataFrame, count: int = TOP_ZONES
) -> DataFrame:
    """Compare trips and PM2.5 for the top pickup zones, dropping those without PM2.5 readings.

    Each metric is also expressed as a percentage of its maximum across the returned zones.
    """
    pollution = mean_pm25_by_zone(air).withColumnRenamed(
        "taxi_zone_id", "pickup_zone_id"
    )
    matched_zones = top_pickup_zones(taxi_fact, count).join(pollution, "pickup_zone_id")
    global_window = Window.partitionBy()
    return matched_zones.select(
        "pickup_zone_id",
        "trips",
        "avg_fare",
        "avg_pm25",
        percentage("trips", F.max("trips").over(global_window)).alias("trips_pct"),
        percentage("avg_pm25", F.max("avg_pm25").over(global_window)).alias("pm25_pct"),
    )


def fare_by_zone_rollup(taxi: DataFrame, taxi_zones: DataFrame) -> DataFrame:
    """Roll up trips, fares and tips by pickup zone, borough and grand total.

    Trips are aggregated by zone before joining the borough lookup.
    """
    sum_exprs = (
        F.sum("total_trips").alias("total_trips"),
        zeroifnull(exact_sum("total_fare")).alias("total_fare"),
        zeroifnull(exact_sum("total_tips")).alias("total_tips"),
    )
    borough_lookup = taxi_zones.selectExpr("zone_id AS pickup_zone_id", "borough")
    zone_totals = (
        taxi.groupBy("pickup_zone_id")
        .agg(*sum_exprs)
        .join(borough_lookup, "pickup_zone_id", "left")
    )
    level = expr(
        "CASE grouping_id() WHEN 0 THEN 'zone' WHEN 1 THEN 'borough' ELSE 'total' END AS level"
    )
    rollup = (
        zone_totals.fillna({"borough": UNKNOWN})
        .rollup("borough", "pickup_zone_id")
        .agg(level, *sum_exprs)
    )
    return rollup.selectExpr(
        "level",
        "borough",
        "pickup_zone_id",
        "total_trips AS trips",
        "total_fare",
        "total_tips",
        "total_fare / total_trips AS fare_per_trip",
    )


def compute_zone_pagerank(taxi: DataFrame) -> DataFrame:
    """Compute each zone's outbound and inbound trip counts and PageRank, excluding trips missing either zone."""
    routes = taxi.selectExpr(
        "pickup_zone_id AS source", "dropoff_zone_id AS target", "total_trips"
    ).dropna()
    edges = materialize(
        routes.groupBy("source", "target").agg(F.sum("total_trips").alias("weight")),
        "flows",
    )
    endpoints = edges.selectExpr(
        "stack(2, source, weight, 0L, target, 0L, weight) AS (node, leaving, arriving)"
    )
    trip_counts = endpoints.groupBy("node").agg(
        F.sum("leaving").alias("trips_out"), F.sum("arriving").alias("trips_in")
    )
    return trip_counts.join(page_rank(edges), "node").withColumnRenamed(
        "node", "zone_id"
    )
