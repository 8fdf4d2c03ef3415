"""Air quality stations and sensors, deduplicated to their first listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, lead, lit, row_number, struct, xxhash64

from citylake.frames import first_per_key
from citylake.functions.air import POLLUTANTS, normalize_parameter
from citylake.functions.dates import floor_to_hour
from citylake.functions.geo import haversine_km
from citylake.operators.nearest import with_nearest_zone
from citylake.session import task_slots
from citylake.sources.air import LISTING_ORDER

# The city centre as (latitude, longitude), and the radius within which stations belong to the city.
CITY_CENTRE = (40.7128, -74.0060)
CITY_RADIUS_KM = 25.0

_TRACKED_COLUMNS = ("location_name", "latitude", "longitude")
_HISTORY_ORDER = ("fetched_at", "page_id", "station_pos")


def deduplicate_stations(sensor_listings: DataFrame) -> DataFrame:
    """Return one row per station that lists a sensor, with its name and coordinates."""
    return first_per_key(
        sensor_listings,
        ["location_id"],
        LISTING_ORDER,
        ["location_name", "latitude", "longitude"],
    )


def deduplicate_sensors(sensor_listings: DataFrame) -> DataFrame:
    """Return one row per sensor, with its station and normalised parameter."""
    sensors = first_per_key(
        sensor_listings, ["sensor_id"], LISTING_ORDER, ["location_id", "parameter"]
    )
    return sensors.withColumn("parameter", normalize_parameter("parameter"))


def dim_zone(sensor_listings: DataFrame, taxi_zones: DataFrame) -> DataFrame:
    """Build the station dimension: every station that lists a sensor, with its nearest taxi zone."""
    # Repartition explicitly: station rows are small but expensive to process, so Spark would use too few tasks.
    num_partitions = task_slots(sensor_listings.sparkSession)
    stations = deduplicate_stations(sensor_listings).repartition(
        num_partitions, xxhash64("location_id")
    )
    return with_nearest_zone(stations, taxi_zones).selectExpr(
        "location_id AS zone_key",
        "location_id AS zone_id",
        "location_name AS zone_name",
        "borough",
        "taxi_zone_id",
        "taxi_zone_name",
        "latitude",
        "longitude",
    )


def pollutant_sensors(
    sensor_listings: DataFrame, station_dimension: DataFrame
) -> DataFrame:
    """Return the PM2.5, NO2 and ozone sensors, each with its station and that station's taxi zone."""
    sensors = deduplicate_sensors(sensor_listings).filter(
        col("parameter").isin(*POLLUTANTS)
    )
    zones = station_dimension.selectExpr("zone_id AS location_id", "taxi_zone_id")
    return sensors.join(zones, "location_id", "left").select(
        "sensor_id", "location_id", "taxi_zone_id", "parameter"
    )


def build_station_versions(listings: DataFrame, taxi_zones: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of station names and coordinates, with each version's nearest taxi zone.

    Changes are first detected within each hour to reduce skew: a frequently listed station is spread across many
    tasks, and only its changes are shuffled to a single partition.
    """

    def filter_changes(df: DataFrame, *partition_cols: str) -> DataFrame:
        state = struct(*_TRACKED_COLUMNS)
        previous_state = lag(state).over(
            Window.partitionBy("location_id", *partition_cols).orderBy(*_HISTORY_ORDER)
        )
        return df.withColumn("is_change", ~state.eqNullSafe(previous_state)).filter(
            "is_change"
        )

    history_window = Window.partitionBy("location_id").orderBy(*_HISTORY_ORDER)
    versions = filter_changes(
        filter_changes(listings.withColumn("hour", floor_to_hour("fetched_at")), "hour")
    ).select(
        "location_id",
        row_number().over(history_window).alias("version"),
        *_TRACKED_COLUMNS,
        col("fetched_at").alias("valid_from"),
        lead("fetched_at").over(history_window).alias("valid_to"),
    )
    versions_with_zone = with_nearest_zone(versions, taxi_zones)
    return versions_with_zone.select(
        "location_id",
        "version",
        *_TRACKED_COLUMNS,
        "taxi_zone_id",
        "valid_from",
        "valid_to",
    )


def stations_in_radius(
    station_listings: DataFrame,
    centre: tuple[float, float] = CITY_CENTRE,
    radius_km: float = CITY_RADIUS_KM,
) -> DataFrame:
    """Return the stations within the radius, with or without sensors, and their distance from the centre."""
    stations = first_per_key(
        station_listings,
        ["location_id"],
        ["page_id", "station_pos"],
        ["latitude", "longitude"],
    )
    distance = haversine_km(lit(centre[0]), lit(centre[1]), "latitude", "longitude")
    return stations.withColumn("distance_km", distance).filter(
        col("distance_km") <= radius_km
    )
