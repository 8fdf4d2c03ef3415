"""Compute report metrics from the taxi fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_distinct,
    desc_nulls_last,
    min_by,
    struct,
    zeroifnull,
)

from citylake.frames import top_n_rows
from citylake.functions.dates import key_digits, key_month_text
from citylake.functions.exact import exact_sum, rounded_mean
from citylake.functions.formatting import fare_text, revenue_text
from citylake.operators.taxi import FACT_KEY

TOP_RECORDS = 5


def totals() -> list[Column]:
    """Return aggregates for total trips, revenue and passengers (0 if null) and the unweighted mean of ``avg_fare``."""
    return [
        zeroifnull(F.sum("total_trips")).alias("total_trips"),
        zeroifnull(exact_sum("total_fare")).alias("total_revenue_usd"),
        zeroifnull(F.sum("total_passengers")).alias("total_passengers"),
        rounded_mean("avg_fare").alias("avg_fare_usd"),
    ]


def _summary_aggregates() -> list[Column]:
    return [
        *totals(),
        rounded_mean("avg_trip_distance").alias("avg_trip_distance_miles"),
        count_distinct("pickup_zone_id").alias("unique_pickup_zones"),
        count_distinct("dropoff_zone_id").alias("unique_dropoff_zones"),
        F.min("date_key").alias("min_date_key"),
        F.max("date_key").alias("max_date_key"),
    ]


def peak_record() -> Column:
    """Return an aggregate for the date, trips and total fare of the highest-revenue row. Ties go to the lowest key."""
    sort_keys = [-col("total_fare"), *map(col, FACT_KEY)]
    nulls_last_key = struct(
        *(part for key in sort_keys for part in (key.isNull(), key))
    )
    return min_by(struct("date_key", "total_trips", "total_fare"), nulls_last_key)


def export_summary(taxi_fact: DataFrame) -> DataFrame:
    """Return one row with the nine summary statistics. Averages are unweighted means of the per-row averages."""
    return taxi_fact.agg(*_summary_aggregates())


def monthly_summaries(taxi_fact: DataFrame) -> DataFrame:
    """Compute summary statistics and the peak record per month. Rows without a date are grouped under period 'N/A'."""
    by_month = taxi_fact.groupBy(key_month_text("date_key").alias("period"))
    return (
        by_month.agg(*_summary_aggregates(), peak_record().alias("peak"))
        .selectExpr(
            "*", "peak.date_key AS peak_date_key", "peak.total_trips AS peak_trips"
        )
        .withColumn("peak_revenue", col("peak.total_fare"))
        .drop("peak")
    )


def top_revenue_records(taxi_fact: DataFrame, limit: int = TOP_RECORDS) -> DataFrame:
    """Return the top ``limit`` fact rows by revenue, formatted for display. Ties go to the lowest key."""
    order_by = [desc_nulls_last("total_fare"), *map(asc_nulls_last, FACT_KEY)]
    return top_n_rows(taxi_fact, order_by, limit).select(
        "place",
        key_digits("date_key").alias("date"),
        col("pickup_zone_id").alias("pickup_zone"),
        col("total_trips").alias("trips"),
        revenue_text("total_fare").alias("revenue"),
        fare_text("avg_fare").alias("avg_fare"),
    )
