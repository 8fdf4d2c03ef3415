"""Reconcile row counts across layers and check referential integrity between tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, expr, lit, zeroifnull

from citylake.frames import union_all
from citylake.functions.dates import date_key
from citylake.functions.exact import exact_sum
from citylake.operators.cleaning import has_positive_distance, has_positive_fare


def find_missing_keys(fact_df: DataFrame, dim_df: DataFrame, key: str) -> DataFrame:
    """Return the fact table's distinct ``key`` values that have no match in the dimension. Null keys never match.

    Uses a left join because Spark would push an anti join below the ``distinct`` and join every fact row.
    """
    dim_keys_df = dim_df.select(key, lit(True).alias("is_known"))
    return (
        fact_df.select(key)
        .distinct()
        .join(dim_keys_df, key, "left")
        .filter("is_known IS NULL")
        .select(key)
    )


def find_orphan_keys(
    taxi_fact: DataFrame, calendar: DataFrame, taxi_zones: DataFrame
) -> DataFrame:
    """Return date and zone keys missing from their dimensions, with counts of the affected fact rows and trips."""
    dim_keys_by_column = {
        "date_key": calendar.select("date_key"),
        "pickup_zone_id": taxi_zones.select("zone_id"),
        "dropoff_zone_id": taxi_zones.select("zone_id"),
    }
    dim_keys_df = union_all(
        keys_df.toDF("key_value").withColumns(
            {"column_name": lit(column), "is_known": lit(True)}
        )
        for column, keys_df in dim_keys_by_column.items()
    )
    fact_keys_df = (
        taxi_fact.unpivot(
            "total_trips", list(dim_keys_by_column), "column_name", "key_value"
        )
        .groupBy("column_name", "key_value")
        .agg(F.count("*").alias("fact_rows"), F.sum("total_trips").alias("trips"))
    )
    return (
        fact_keys_df.join(dim_keys_df, ["column_name", "key_value"], "left")
        .filter("is_known IS NULL")
        .drop("is_known")
    )


def _raw_counts() -> list[Column]:
    return [
        F.count("*").alias("bronze_rows"),
        count_if(~has_positive_distance().eqNullSafe(True)).alias("dropped_distance"),
        count_if(has_positive_distance() & ~has_positive_fare().eqNullSafe(True)).alias(
            "dropped_fare"
        ),
    ]


def compute_expected_layer_metrics(raw_trips: DataFrame) -> DataFrame:
    """Compute, in one scan, the ``layer_reconciliation`` metrics expected after a correct load of these trips."""
    by_day_and_route = raw_trips.groupBy(
        date_key("tpep_pickup_datetime").alias("date_key"),
        "pulocationid",
        "dolocationid",
    )
    counts_df = by_day_and_route.agg(
        *_raw_counts(),
        count_if(has_positive_distance() & has_positive_fare()).alias("silver_rows"),
    )
    return counts_df.groupBy("date_key").agg(
        *(F.sum(name).alias(name) for name in counts_df.columns[3:]),
        expr("count_if(silver_rows > 0) AS gold_rows"),
        F.sum("silver_rows").alias("gold_trips"),
    )


def layer_reconciliation(
    raw_trips: DataFrame, cleaned_trips: DataFrame, taxi_fact: DataFrame
) -> DataFrame:
    """Count rows in each layer and dropped raw rows by reason, per pickup date. Null dates form their own group.

    Each layer is counted from its own table, so lost or duplicated rows show up as mismatched counts.
    """
    bronze_df = raw_trips.groupBy(
        date_key("tpep_pickup_datetime").alias("date_key")
    ).agg(*_raw_counts())
    silver_df = cleaned_trips.groupBy(
        date_key("pickup_datetime").alias("date_key")
    ).agg(F.count("*").alias("silver_rows"))
    gold_df = taxi_fact.groupBy("date_key").agg(
        F.count("*").alias("gold_rows"), F.sum("total_trips").alias("gold_trips")
    )
    layers_df = union_all([bronze_df, silver_df, gold_df])
    return layers_df.groupBy("date_key").agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in layers_df.columns[1:])
    )


def net_revenue(raw_trips: DataFrame) -> DataFrame:
    """Break down the revenue booked in the taxi fact table into duplicate, refunded and net amounts per pickup date.

    Cleaning keeps duplicates, and drops refunds but keeps the trips they cancel. A refund has the same provider,
    timestamps, zones and distance as its trip, with the fare negated. Records are grouped by this key rather than
    self-joined, so any number of duplicates collapses to one row.
    """
    trip_keys = [
        "vendorid",
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        "pulocationid",
        "dolocationid",
    ]
    by_trip = raw_trips.filter(has_positive_distance()).groupBy(
        *trip_keys, "trip_distance", F.abs("fare_amount").alias("fare")
    )
    counts_df = by_trip.agg(
        count_if(has_positive_fare()).alias("booked"),
        expr("int(bool_or(fare_amount < 0)) AS refunded"),
    )
    trip_counts = {
        "booked": col("booked"),
        "repeated": col("booked") - 1,
        "refunded": col("refunded"),
        "net": 1 - col("refunded"),
    }
    by_day = counts_df.filter("booked > 0").groupBy(
        date_key("tpep_pickup_datetime").alias("date_key")
    )
    return by_day.agg(
        *(F.sum(count).alias(f"{name}_trips") for name, count in trip_counts.items()),
        *(
            exact_sum(count * col("fare")).alias(f"{name}_revenue")
            for name, count in trip_counts.items()
        ),
    )


def compute_load_completeness(air_fact: DataFrame) -> DataFrame:
    """Return one row of air fact counts: total rows, rows with PM2.5, rows with a taxi zone and distinct stations."""
    return air_fact.agg(
        F.count("*").alias("row_count"),
        F.count("pm25").alias("rows_with_pm25"),
        F.count("taxi_zone_id").alias("rows_with_zone"),
        count_distinct("location_id").alias("stations"),
    )
