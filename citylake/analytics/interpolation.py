"""Spatial interpolation of PM2.5 for locations without a station."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count, explode, expr, greatest, lit

from citylake.functions.exact import exact_sum
from citylake.functions.geo import haversine_km, to_cartesian_km
from citylake.joins import salted_left_join
from citylake.operators.grid import cube, explode_neighbouring_cells
from citylake.scratch import materialize

RADIUS_KM = 5.0
# Clamp distances to this minimum so that a station at the zone centroid does not get all the weight.
MIN_DISTANCE_KM = 0.1

_SITE_COLUMNS = ["latitude", "longitude"]


def interpolate_zone_pm25(
    air: DataFrame,
    station_dimension: DataFrame,
    taxi_zones: DataFrame,
    radius_km: float = RADIUS_KM,
) -> DataFrame:
    """Estimate PM2.5 by inverse distance weighting for every taxi zone on each day with PM2.5 data.

    Stations within the radius are counted in ``stations`` and weighted by inverse squared distance. Stations with the
    same coordinates are pre-aggregated, and a grid join computes each site-to-zone distance once.
    """
    station_coords = station_dimension.selectExpr(
        "zone_id AS location_id", *_SITE_COLUMNS
    ).dropna()
    station_days = air.filter("pm25 IS NOT NULL").join(station_coords, "location_id")
    totals = station_days.groupBy(*_SITE_COLUMNS, "date_key").agg(
        count("*").alias("stations"), exact_sum("pm25").alias("total")
    )
    site_days = materialize(totals, "site-days")
    weighted = site_days.join(
        _inverse_distance_weights(
            site_days.select(*_SITE_COLUMNS).distinct(), taxi_zones, radius_km
        ),
        _SITE_COLUMNS,
    )
    date_keys = site_days.agg(collect_set("date_key")).scalar()
    zone_dates = taxi_zones.select(
        col("zone_id").alias("taxi_zone_id"), date_keys.alias("days")
    )
    densified = weighted.unionByName(
        zone_dates.select("taxi_zone_id", explode("days").alias("date_key")), True
    )
    return densified.groupBy("taxi_zone_id", "date_key").agg(
        expr("zeroifnull(sum(stations)) AS stations"),
        expr("sum(weight * total) / sum(weight * stations) AS estimated_pm25"),
    )


def _inverse_distance_weights(
    sites: DataFrame, taxi_zones: DataFrame, radius_km: float
) -> DataFrame:
    """Compute the inverse squared distance ``weight`` for each site-zone pair within the radius."""
    site_cells = sites.withColumns(to_cartesian_km(*_SITE_COLUMNS)).select(
        *_SITE_COLUMNS, cube(radius_km).alias("cube")
    )
    zone_cells = explode_neighbouring_cells(
        taxi_zones.withColumns(to_cartesian_km("lat", "lon")),
        "cube",
        radius_km,
        radius_km,
    )
    candidates = salted_left_join(
        site_cells,
        zone_cells.selectExpr("cube", "zone_id AS taxi_zone_id", "lat", "lon"),
        "cube",
    )
    distance = haversine_km(*_SITE_COLUMNS, "lat", "lon")
    weight = greatest(distance, lit(MIN_DISTANCE_KM)) ** -2
    return candidates.filter(distance <= radius_km).select(
        *_SITE_COLUMNS, "taxi_zone_id", weight.alias("weight")
    )
