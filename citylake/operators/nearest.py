"""Match points to the taxi zone with the nearest centroid, with no distance limit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, get, lit, struct, transform, when
from pyspark.sql.types import StructType

from citylake.frames import first_per_key, union_all
from citylake.functions.columns import struct_array_literal
from citylake.functions.geo import haversine, haversine_km, to_cartesian_km
from citylake.joins import salted_left_join
from citylake.operators.grid import cube, explode_neighbouring_cells
from citylake.scratch import materialize

UNKNOWN = "Unknown"

# Lookups with up to this many zones are inlined in the query plan; larger ones are searched with joins.
MAX_INLINE_ZONES = 2_000

# Radii grow geometrically from 100 m until they cover the whole globe.
_SEARCH_RADII_KM = [0.1 * 4**step for step in range(10)]
_COORDINATE_COLUMNS = ["latitude", "longitude"]
_ZONE_COLUMNS = ["ordinal", "zone_id", "zone_name", "borough"]


def with_nearest_zone(
    points: DataFrame, zones: DataFrame, max_inline_zones: int = MAX_INLINE_ZONES
) -> DataFrame:
    """Add ``taxi_zone_id``, ``taxi_zone_name`` and ``borough`` to rows that have a ``latitude`` and a ``longitude``.

    Ties are broken by lowest ordinal, then lowest id. If a coordinate is null or there are no zones, the point gets
    a null id and 'Unknown' for the zone name and borough.
    """
    zone_rows = zones.take(max_inline_zones + 1)
    if len(zone_rows) <= max_inline_zones:
        matched = _match_inline_zones(points, zone_rows, zones.schema)
    else:
        matched = salted_left_join(
            points, _match_by_expanding_radius(points, zones), *_COORDINATE_COLUMNS
        )
    return matched.select(
        *points.columns,
        col("match.zone_id").alias("taxi_zone_id"),
        coalesce("match.zone_name", lit(UNKNOWN)).alias("taxi_zone_name"),
        coalesce("match.borough", lit(UNKNOWN)).alias("borough"),
    )


def _has_finite_coordinates() -> Column:
    """Return whether both coordinates are finite."""
    return F.abs("latitude") + F.abs("longitude") < float("inf")


def _match_inline_zones(
    points: DataFrame, zones: list[Row], schema: StructType
) -> DataFrame:
    """Add each point's nearest zone as ``match`` using an array literal, without shuffling or exploding rows."""
    sorted_zones = sorted(zones, key=lambda zone: (zone.ordinal, zone.zone_id))
    lookup = struct_array_literal((zone.asDict() for zone in sorted_zones), schema)
    distances = transform(
        lookup,
        lambda zone: haversine("latitude", "longitude", zone["lat"], zone["lon"]),
    )
    points_with_distances = points.withColumn(
        "distances", when(_has_finite_coordinates(), distances)
    )
    nearest_index = expr("int(array_position(distances, array_min(distances))) - 1")
    return points_with_distances.withColumn("match", get(lookup, nearest_index))


def _build_candidate_struct(zone: Column) -> Column:
    """Build a zone struct that sorts in the order ``_match_inline_zones`` ranks zones, with ``distance_km`` last."""
    coordinates = ("latitude", "longitude", zone["lat"], zone["lon"])
    fields = (zone[name].alias(name) for name in _ZONE_COLUMNS)
    return struct(
        haversine(*coordinates).alias("haversine"),
        *fields,
        haversine_km(*coordinates).alias("distance_km"),
    )


def _match_by_expanding_radius(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Find the nearest zone for each distinct position using grid joins with an expanding search radius.

    A match within the radius is final, since every zone excluded by the join lies outside that radius.
    """
    centroids = first_per_key(
        zones, ["lat", "lon"], ["ordinal", "zone_id"], _ZONE_COLUMNS
    )
    centroids = centroids.withColumns(
        {"zone": struct("*"), **to_cartesian_km("lat", "lon")}
    )
    unmatched = (
        points.filter(_has_finite_coordinates()).select(*_COORDINATE_COLUMNS).distinct()
    )
    matches = []
    for radius_km in _SEARCH_RADII_KM:
        query_points = unmatched.withColumns(
            to_cartesian_km(*_COORDINATE_COLUMNS)
        ).withColumn("cube", cube(2 * radius_km))
        candidates = query_points.join(
            explode_neighbouring_cells(centroids, "cube", radius_km, 2 * radius_km),
            "cube",
            "left",
        )
        nearest = materialize(
            candidates.groupBy(*_COORDINATE_COLUMNS).agg(
                F.min(_build_candidate_struct(col("zone"))).alias("match")
            ),
            "nearest",
        )
        is_within_radius = coalesce(col("match.distance_km") < radius_km, lit(False))
        matches.append(nearest.filter(is_within_radius))
        unmatched = nearest.filter(~is_within_radius).select(*_COORDINATE_COLUMNS)
        if unmatched.isEmpty():
            break
    return union_all(matches)
