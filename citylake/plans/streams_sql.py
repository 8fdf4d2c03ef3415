"""DuckDB SQL for the streaming jobs' output once all input is processed, which matches the batch result."""

from citylake.plans.air_sql import FACT_AIR_QUALITY_DAILY
from citylake.plans.star_sql import FACT_TAXI_DAILY
from citylake.plans.weather_sql import (
    REFERENCE_TIME,
    HOURLY_MEAN,
    UPSERT_WEATHER_POINTS,
    WEATHER_INGEST_SPARSE,
)

STREAM_TRIPS_TO_GOLD = FACT_TAXI_DAILY
STREAM_AIR_QUALITY = FACT_AIR_QUALITY_DAILY
STREAM_HOURLY_MEAN = HOURLY_MEAN
WEATHER_STREAM_INGEST = WEATHER_INGEST_SPARSE

STREAM_TRIP_QUALITY = """
WITH faults AS (
    SELECT vendorid, date_trunc('hour', tpep_pickup_datetime) AS hour_start,
           trip_distance IS NULL OR trip_distance <= 0 AS distance,
           fare_amount IS NULL OR fare_amount < 1 OR fare_amount > 500 AS fare,
           pulocationid IS NULL OR pulocationid < 1 OR pulocationid > 265 AS place
    FROM raw_taxi_trips
)
SELECT vendorid, hour_start, count(*) AS row_count, count(*) FILTER (distance) AS bad_distance,
       count(*) FILTER (fare) AS bad_fare, count(*) FILTER (place) AS bad_zone,
       count(*) FILTER (distance OR fare OR place) AS bad_rows, NOT bool_or(distance OR fare OR place) AS passed
FROM faults
GROUP BY 1, 2
"""

STREAM_LATEST_READING = f"""
SELECT *, ts >= {REFERENCE_TIME} - INTERVAL 1 HOUR AS is_current
FROM ({UPSERT_WEATHER_POINTS})
WHERE field IN ('temperature_c', 'humidity_pct') AND ts < {REFERENCE_TIME}
QUALIFY ts = max(ts) OVER (PARTITION BY location, field)
"""

CLOSED_HOURLY_MEANS = """
WITH points AS (
    SELECT *, received_at BETWEEN ts AND ts + INTERVAL 3 HOUR AS is_timely,
           date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end
    FROM (SELECT location, ts, received_at, temperature_c, humidity_percent AS humidity_pct, wind_speed_kmh
          FROM weather_feed)
    UNPIVOT (value FOR field IN (temperature_c, humidity_pct, wind_speed_kmh))
)
SELECT location, field, window_end,
       CASE WHEN NOT is_timely THEN 'rejected'
            WHEN window_end <= (SELECT max(ts) - INTERVAL 3 HOUR FROM points WHERE is_timely) THEN 'sent'
            ELSE 'open' END AS state,
       count(*) AS points, avg(value) AS mean_value
FROM points
GROUP BY 1, 2, 3, 4
"""
