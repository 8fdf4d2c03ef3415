"""The daily taxi fact table: one row per pickup date, pickup zone and drop-off zone. Null keys form their own groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylake.functions.dates import date_key
from citylake.functions.exact import exact_sum, hundredths, rounded_quotient

FACT_KEY = ("date_key", "pickup_zone_id", "dropoff_zone_id")


def trip_totals(trips: DataFrame, *extra_cols: str) -> DataFrame:
    """Project each cleaned trip to a single-trip fact row, omitting the averages and including ``extra_cols``.

    Queries that only sum the ``total_`` columns give the same result on these rows as on the fact table, so they can
    aggregate trips directly to a coarser grain without building it first.
    """
    return trips.withColumn("date_key", date_key("pickup_datetime")).selectExpr(
        "date_key",
        "pickup_location_id AS pickup_zone_id",
        "dropoff_location_id AS dropoff_zone_id",
        "1L AS total_trips",
        "passenger_count AS total_passengers",
        "trip_distance AS total_distance",
        "fare_amount AS total_fare",
        "tip_amount AS total_tips",
        *extra_cols,
    )


def roll_up(
    totals: DataFrame, *extra_aggs: Column, key: Sequence[str] = FACT_KEY
) -> DataFrame:
    """Sum fact rows by key, recompute the averages from the new totals, and add any ``extra_aggs``.

    Totals are exact, so rolling up partial aggregates gives the same rows as rolling up all their trips at once.
    """
    trip_count = F.sum("total_trips")
    return totals.groupBy(*key).agg(
        trip_count.alias("total_trips"),
        F.sum("total_passengers").alias("total_passengers"),
        *(
            exact_sum(measure).alias(measure)
            for measure in ("total_distance", "total_fare", "total_tips")
        ),
        rounded_quotient(F.sum(hundredths("total_distance")), trip_count).alias(
            "avg_trip_distance"
        ),
        rounded_quotient(F.sum(hundredths("total_fare")), trip_count).alias("avg_fare"),
        *extra_aggs,
    )


def fact_taxi_daily(trips: DataFrame) -> DataFrame:
    """Build the fact table from cleaned trips in a single shuffle, with map-side partial aggregation."""
    return roll_up(trip_totals(trips))


def zone_days(totals: DataFrame) -> DataFrame:
    """Sum trips and fare revenue per day and pickup zone."""
    return totals.groupBy("date_key", "pickup_zone_id").agg(
        F.sum("total_trips").alias("trips"),
        exact_sum("total_fare").alias("revenue_usd"),
    )
