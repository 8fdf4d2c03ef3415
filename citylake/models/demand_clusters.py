"""Cluster pickup zones by their hourly demand profiles."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, from_json, lit

from citylake.scratch import materialize

DEFAULT_NUM_CLUSTERS = 4

_HOURS = range(24)
# Smaller distances between profiles and centroids are treated as floating-point error.
_DISTANCE_TOLERANCE = 1e-12

Centroids = list[list[float]]


def build_hourly_profiles(trips: DataFrame) -> DataFrame:
    """Return each pickup zone's ``trips`` count and ``profile``, its share of pickups in each of the 24 hours."""
    pickups = trips.selectExpr(
        "pickup_location_id AS pickup_zone_id", "hour(pickup_datetime) AS hour"
    ).dropna()
    shares_sql = ", ".join(
        f"sum(IF(hour = {hour}, count, 0)) / sum(count)" for hour in _HOURS
    )
    hourly_counts = pickups.groupBy("pickup_zone_id", "hour").count()
    return hourly_counts.groupBy("pickup_zone_id").agg(
        F.sum("count").alias("trips"), expr(f"array({shares_sql})").alias("profile")
    )


def zone_demand_clusters(
    trips: DataFrame, num_clusters: int = DEFAULT_NUM_CLUSTERS
) -> DataFrame:
    """Return each zone's k-means ``cluster`` and the ``distance`` from its profile to the cluster centroid.

    Unlike MLlib's k-means, this uses no randomness, so results are reproducible regardless of partitioning. No cluster
    is left empty as long as there are enough distinct profiles. Only the centroids are collected to the driver.
    Iterates until convergence, which is guaranteed because every centroid update lowers the sum of squared distances.
    """
    profiles = materialize(build_hourly_profiles(trips), "profiles")
    centroids = _compute_centroids(profiles.withColumn("cluster", lit(0)))
    while True:
        while len(centroids) < num_clusters and (
            next_centroid := _select_next_centroid(profiles, centroids)
        ):
            centroids.append(next_centroid)
        previous = centroids
        centroids = _compute_centroids(_assign_clusters(profiles, centroids))
        if len(previous) == len(centroids) and np.allclose(
            previous, centroids, rtol=0, atol=_DISTANCE_TOLERANCE
        ):
            return _assign_clusters(profiles, centroids).drop("profile")


def _assign_clusters(profiles: DataFrame, centroids: Centroids) -> DataFrame:
    squared_distance_sql = "aggregate(zip_with(profile, centre, (p, c) -> (p - c) * (p - c)), 0D, (total, part) -> total + part)"
    return (
        profiles.withColumn(
            "centres", from_json(lit(json.dumps(centroids)), "array<array<double>>")
        )
        .selectExpr(
            "*", f"transform(centres, centre -> {squared_distance_sql}) AS squared"
        )
        .selectExpr(
            *profiles.columns,
            "int(array_position(squared, array_min(squared)) - 1) AS cluster",
            "sqrt(array_min(squared)) AS distance",
        )
    )


def _compute_centroids(assignments: DataFrame) -> Centroids:
    means_sql = ", ".join(f"avg(profile[{hour}])" for hour in _HOURS)
    return [
        centroid
        for _, centroid in sorted(
            assignments.groupBy("cluster").agg(expr(f"array({means_sql})")).collect()
        )
    ]


def _select_next_centroid(
    profiles: DataFrame, centroids: Centroids
) -> list[float] | None:
    """Select the profile that seeds the next cluster. Weighting by trip count avoids noisy, low-volume zones."""
    candidates = _assign_clusters(profiles, centroids).filter(
        col("distance") > _DISTANCE_TOLERANCE
    )
    worst_fit = candidates.orderBy(
        expr("-trips * distance * distance"), "pickup_zone_id"
    ).first()
    return worst_fit.profile if worst_fit else None
