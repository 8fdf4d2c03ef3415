"""DuckDB SQL for air quality stations, readings and the daily fact table."""

from citylake.plans.star_sql import date_key, rounded_mean

# The raw response payload as JSON, or null if the request failed or the payload is malformed.
DOCUMENT = (
    "(CASE WHEN http_status = 200 AND json_valid(payload) THEN payload END)::JSON"
)


def distance_km(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Build a SQL expression for the great-circle distance between two points."""
    return f"""(2 * 6371 * asin(sqrt(pow(sin(radians({lat2} - ({lat1})) / 2), 2)
        + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - ({lon1})) / 2), 2))))"""


STATION_LISTINGS = f"""
SELECT page_id, station_pos, (station ->> 'id')::BIGINT AS location_id,
       coalesce(station ->> 'name', 'Unknown') AS location_name,
       (station ->> '$.coordinates.latitude')::DOUBLE AS latitude,
       (station ->> '$.coordinates.longitude')::DOUBLE AS longitude,
       json_extract(station, '$.sensors[*]') AS sensors
FROM (
    SELECT page_id, (generate_subscripts(stations, 1) - 1)::INTEGER AS station_pos, unnest(stations) AS station
    FROM (SELECT page_id, json_extract({DOCUMENT}, '$.results[*]') AS stations FROM air_station_pages)
)
"""

FLATTEN_STATIONS = f"""
SELECT page_id, station_pos, sensor_pos, location_id, location_name, (sensor ->> 'id')::BIGINT AS sensor_id,
       coalesce(sensor ->> '$.parameter.name', 'unknown') AS parameter, latitude, longitude
FROM (
    SELECT *, (generate_subscripts(sensors, 1) - 1)::INTEGER AS sensor_pos, unnest(sensors) AS sensor
    FROM ({STATION_LISTINGS})
)
"""

FIRST_STATION_LISTINGS = f"""
SELECT * FROM ({FLATTEN_STATIONS})
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY page_id, station_pos, sensor_pos) = 1
"""

FIRST_SENSOR_LISTINGS = f"""
SELECT * FROM ({FLATTEN_STATIONS})
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY page_id, station_pos, sensor_pos) = 1
"""

FLATTEN_READINGS = rf"""
WITH entries AS (
    SELECT response_id, request_path, generate_subscripts(readings, 1) - 1 AS position, unnest(readings) AS reading
    FROM (SELECT *, json_extract({DOCUMENT}, '$.results[*]') AS readings FROM air_reading_pages)
), texts AS (
    SELECT *, left(reading ->> '$.period.datetimeFrom.local', 10) AS day, (reading ->> 'value')::DOUBLE AS sent
    FROM entries
)
SELECT response_id, position::INTEGER AS reading_pos, split_part(request_path, '/', 3)::BIGINT AS sensor_id,
       try_cast(day AS DATE) AS reading_date, printf('%.2f', sent)::DOUBLE AS value
FROM texts
WHERE sent IS NOT NULL AND regexp_full_match(day, '\d\d\d\d-\d\d-\d\d') AND try_cast(day AS DATE) IS NOT NULL
"""

NEAREST_ZONE = f"""
SELECT * FROM taxi_zones
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
ORDER BY {distance_km("latitude", "longitude", "lat", "lon")}, ordinal, zone_id
LIMIT 1
"""

DIM_ZONE = f"""
SELECT location_id AS zone_key, location_id AS zone_id, location_name AS zone_name,
       coalesce(nearest.borough, 'Unknown') AS borough, nearest.zone_id AS taxi_zone_id,
       coalesce(nearest.zone_name, 'Unknown') AS taxi_zone_name, latitude, longitude
FROM ({FIRST_STATION_LISTINGS})
LEFT JOIN LATERAL ({NEAREST_ZONE}) AS nearest ON true
"""

SELECT_SENSORS = f"""
SELECT sensor_id, location_id, taxi_zone_id, replace(lower(parameter), '.', '') AS parameter
FROM ({FIRST_SENSOR_LISTINGS}) AS sensors
JOIN ({DIM_ZONE}) AS stations ON zone_id = location_id
WHERE lower(sensors.parameter) IN ('pm25', 'pm2.5', 'no2', 'o3')
"""

ENRICH_READINGS = f"""
SELECT response_id, reading_pos, sensor_id, reading_date, location_id, taxi_zone_id, parameter, value
FROM ({FLATTEN_READINGS}) JOIN ({SELECT_SENSORS}) USING (sensor_id)
"""

PIVOT_POLLUTANTS = f"""
SELECT {date_key("reading_date")} AS date_key, location_id, taxi_zone_id,
       {rounded_mean("CASE WHEN parameter = 'pm25' THEN value END", places=1)} AS pm25,
       {rounded_mean("CASE WHEN parameter = 'no2' THEN value END", places=1)} AS no2,
       {rounded_mean("CASE WHEN parameter = 'o3' THEN value END", places=1)} AS o3
FROM ({ENRICH_READINGS})
GROUP BY 1, 2, 3
"""

FACT_AIR_QUALITY_DAILY = f"""
SELECT date_key, location_id, taxi_zone_id,
       try_cast(p AS DECIMAL(5, 1)) AS pm25, try_cast(no2 AS DECIMAL(5, 1)) AS no2, try_cast(o3 AS DECIMAL(5, 1)) AS o3,
       trunc(CASE WHEN p <= 12 THEN p / 12 * 50
                  WHEN p <= 35.4::DOUBLE THEN 50 + (p - 12) / 23.4::DOUBLE * 50
                  WHEN p IS NOT NULL THEN 100 END)::INTEGER AS aqi
FROM (SELECT *, CASE WHEN pm25 >= 0 THEN pm25 END AS p FROM ({PIVOT_POLLUTANTS}))
"""

STATIONS_IN_RADIUS = f"""
SELECT * FROM (
    SELECT location_id, latitude, longitude,
           {distance_km("40.7128", "-74.0060", "latitude", "longitude")} AS distance_km
    FROM ({STATION_LISTINGS})
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY page_id, station_pos) = 1
)
WHERE distance_km <= 25
"""

READINGS_LOOKBACK = f"""
SELECT location_id, parameter, taxi_zone_id, count(*) AS readings, count(DISTINCT reading_date) AS days,
       min(reading_date) AS first_date, max(reading_date) AS last_date,
       sum(round(value * 100)) / (100 * count(*)) AS mean_value
FROM ({ENRICH_READINGS})
WHERE reading_date BETWEEN DATE '2025-08-01' AND DATE '2025-10-30'
GROUP BY 1, 2, 3
"""

SENSOR_COVERAGE = f"""
WITH steps AS (
    SELECT *, reading_date - lag(reading_date) OVER (PARTITION BY sensor_id ORDER BY reading_date) AS step
    FROM ({FLATTEN_READINGS})
), reported AS (
    SELECT sensor_id, count(*) AS readings, count(DISTINCT reading_date) AS days, min(reading_date) AS first_date,
           max(reading_date) AS last_date, greatest(max(step) - 1, 0)::INTEGER AS longest_gap_days
    FROM steps
    GROUP BY 1
)
SELECT sensor_id, location_id, coalesce(readings, 0) AS readings, coalesce(days, 0) AS days,
       first_date, last_date, longest_gap_days
FROM ({FIRST_SENSOR_LISTINGS}) FULL JOIN reported USING (sensor_id)
"""

COLOCATED_STATION_GROUPS = f"""
WITH RECURSIVE stations AS ({FIRST_STATION_LISTINGS}), links AS (
    SELECT a.location_id AS here, b.location_id AS there
    FROM stations AS a
    JOIN stations AS b ON b.latitude BETWEEN a.latitude - 0.001 AND a.latitude + 0.001
    WHERE {distance_km("a.latitude", "a.longitude", "b.latitude", "b.longitude")} <= 0.01
), reached (location_id, other) AS (
    SELECT location_id, location_id FROM stations
    UNION
    SELECT location_id, there FROM reached JOIN links ON other = here
)
SELECT location_id, min(other) AS site_id, count(*) AS site_size FROM reached GROUP BY 1
"""

INTERPOLATE_ZONE_PM25 = f"""
WITH pairs AS (
    SELECT zones.zone_id AS taxi_zone_id, date_key, pm25, {distance_km("latitude", "longitude", "lat", "lon")} AS km,
           if(km <= 5, 1 / pow(greatest(km, 0.1), 2), NULL) AS weight
    FROM ({FACT_AIR_QUALITY_DAILY}) JOIN ({FIRST_STATION_LISTINGS}) USING (location_id), taxi_zones AS zones
    WHERE pm25 IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
)
SELECT taxi_zone_id, date_key, count(weight) AS stations, sum(weight * pm25) / sum(weight) AS estimated_pm25
FROM pairs
GROUP BY 1, 2
"""
