"""Fare distributions, computed from histograms to avoid sorting a group's trips or shuffling them to one partition."""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from citylake.functions.dates import date_key

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The quantile sketch has a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 5_000
DRIFT_BUCKETS = 250


def fare_quantiles_by_zone(trips: DataFrame) -> DataFrame:
    """Return the trip count and nearest-rank fare percentiles (p50, p90, p99) for each pickup zone.

    Fares are whole cents, so counting trips by zone and fare yields few rows, evenly distributed across reducers.
    Per-zone sketches would cause skew: one reducer would merge the busiest zone's sketches from every scan task.
    """
    zone_window = Window.partitionBy("pickup_zone_id")
    counts = trips.groupBy(
        col("pickup_location_id").alias("pickup_zone_id"), "fare_amount"
    ).count()
    cdf = counts.withColumn(
        "share",
        F.sum("count").over(zone_window.orderBy("fare_amount"))
        / F.sum("count").over(zone_window),
    )
    quantile_exprs = (
        F.min(when(col("share") >= q, col("fare_amount"))).alias(name)
        for name, q in QUANTILES.items()
    )
    return cdf.groupBy("pickup_zone_id").agg(
        F.sum("count").alias("trips"), *quantile_exprs
    )


def _with_fare_bucket(trips: DataFrame, num_quantiles: int) -> DataFrame:
    """Add an ordinal ``bucket``. Each bucket holds one distinct fare or at most about ``1 / num_quantiles`` of trips."""
    cutoffs = trips.approxQuantile(
        "fare_amount",
        [i / num_quantiles for i in range(1, num_quantiles)],
        1 / SKETCH_ACCURACY,
    )
    bounds = {
        -math.inf,
        0.0,
        math.inf,
        *cutoffs,
        *(math.nextafter(cutoff, math.inf) for cutoff in cutoffs),
    }
    return Bucketizer(
        splits=sorted(bounds), inputCol="fare_amount", outputCol="bucket"
    ).transform(trips)


def fare_distribution_drift(
    trips: DataFrame, num_quantiles: int = DRIFT_BUCKETS
) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance from the overall fare distribution for each day and ``vendorid``.

    The two CDFs are compared exactly at both edges of each of the group's non-empty buckets, so the result is
    accurate to within ``1 / num_quantiles``.
    """
    group_cols = ["date_key", "vendorid"]
    bucketed = _with_fare_bucket(
        trips.withColumn("date_key", date_key("pickup_datetime")), num_quantiles
    )
    histograms = bucketed.groupBy(*group_cols, "bucket").agg(count("*").alias("trips"))

    def with_cdf_bounds(
        counts: DataFrame, partition_cols: list[str], prefix: str
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols)
        cumulative = F.sum("trips").over(window.orderBy("bucket"))
        total = F.sum("trips").over(window)
        return counts.withColumns(
            {
                f"{prefix}_below": (cumulative - col("trips")) / total,
                f"{prefix}_to": cumulative / total,
            }
        )

    overall_cdf = with_cdf_bounds(
        histograms.groupBy("bucket").agg(F.sum("trips").alias("trips")), [], "overall"
    ).drop("trips")
    joined_cdfs = with_cdf_bounds(histograms, group_cols, "own").join(
        overall_cdf, "bucket"
    )
    return joined_cdfs.groupBy(*group_cols).agg(
        F.sum("trips").alias("trips"),
        expr(
            "max(greatest(abs(own_below - overall_below), abs(own_to - overall_to)))"
        ).alias("drift"),
    )
