"""Synthetic taxi fact data, for trying out quality suites and reports before any real data is loaded."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, lit, pmod, when, xxhash64

from citylake.functions.dates import date_key

FIRST_DAY = date(2025, 10, 1)
NUM_DAYS = 31

# The range that each column is sampled from; upper bounds are exclusive.
COUNT_RANGES = {
    "pickup_zone_id": (1, 265),
    "dropoff_zone_id": (1, 265),
    "total_trips": (10, 1_000),
    "total_passengers": (10, 2_000),
}
AMOUNT_RANGES = {
    "total_distance": (10, 5_000),
    "total_fare": (100, 50_000),
    "avg_trip_distance": (0.5, 20),
    "avg_fare": (10, 100),
}


def generate_sample_taxi_fact(
    spark: SparkSession, rows: int = 1_000, seed: int = 42, null_fares: int = 0
) -> DataFrame:
    """Generate independent, uniformly distributed measures over a repeating date range.

    ``avg_fare`` is null in the first ``null_fares`` rows. Values are hashes of the row ID, so the output is
    deterministic for a given seed on any cluster.
    """

    def random_int(column: str, low: int, high: int) -> Column:
        return pmod(xxhash64("id", lit(seed), lit(column)), high - low) + low

    counts = {
        column: random_int(column, low, high)
        for column, (low, high) in COUNT_RANGES.items()
    }
    amounts = {
        column: random_int(column, round(lo * 100), round(hi * 100)) / 100
        for column, (lo, hi) in AMOUNT_RANGES.items()
    }
    amounts["avg_fare"] = when(col("id") >= null_fares, amounts["avg_fare"])
    day = date_add(lit(FIRST_DAY), (col("id") % NUM_DAYS).cast("int"))
    return (
        spark.range(rows)
        .withColumns({"date_key": date_key(day), **counts, **amounts})
        .drop("id")
    )
