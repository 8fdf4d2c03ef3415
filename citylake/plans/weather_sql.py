"""DuckDB SQL for weather polls, the time series and the dashboard."""

from citylake.plans.air_sql import DOCUMENT

REFERENCE_TIME = "TIMESTAMP '2025-10-30 06:00:00'"

POLL_ARRAYS = f"""
SELECT poll_id, location, document,
       (document -> '$.hourly.time')::VARCHAR[] AS times,
       (document -> '$.hourly.temperature_2m')::DOUBLE[] AS temperature,
       (document -> '$.hourly.relative_humidity_2m')::DOUBLE[] AS humidity,
       (document -> '$.hourly.precipitation')::DOUBLE[] AS precipitation,
       (document -> '$.hourly.wind_speed_10m')::DOUBLE[] AS wind,
       (document -> '$.hourly.pressure_msl')::DOUBLE[] AS pressure,
       (document -> '$.hourly.cloud_cover')::DOUBLE[] AS clouds
FROM (SELECT poll_id, location, {DOCUMENT} AS document FROM (SELECT DISTINCT * FROM weather_polls))
"""

POLL_HOURS = rf"""
SELECT *, (place - 1)::INTEGER AS hour_pos
FROM (
    SELECT *, try_strptime(times[place], ['%Y-%m-%dT%H:%M', '%Y-%m-%dT%H:%M:%S']) AS ts
    FROM (SELECT *, generate_subscripts(times, 1) AS place FROM ({POLL_ARRAYS}))
    WHERE regexp_full_match(times[place], '\d\d\d\d-\d\d-\d\dT\d\d:\d\d(:\d\d)?')
)
WHERE ts IS NOT NULL
"""

PARSE_WEATHER_SPARSE = f"""
SELECT poll_id, location, hour_pos, ts, temperature[place] AS temperature_c, humidity[place] AS humidity_pct,
       precipitation[place] AS precipitation_mm, wind[place] AS wind_speed_kmh, pressure[place] AS pressure_hpa,
       clouds[place] AS cloud_cover_pct
FROM ({POLL_HOURS})
WHERE place <= least(place, len(temperature), len(humidity), len(precipitation), len(wind), len(pressure), len(clouds))
"""

PARSE_WEATHER_DENSE = f"""
SELECT poll_id, location, hour_pos, ts,
       CASE WHEN place <= len(temperature) THEN temperature[place] ELSE 0 END AS temperature_c,
       CASE WHEN place <= len(humidity) THEN humidity[place] ELSE 0 END AS humidity_percent,
       CASE WHEN place <= len(wind) THEN wind[place] ELSE 0 END AS wind_speed_kmh,
       CASE WHEN place <= len(precipitation) THEN precipitation[place] ELSE 0 END AS precipitation_mm
FROM ({POLL_HOURS})
"""

INGEST_RUN_METRICS = f"""
SELECT poll_id, location, CASE WHEN written > 0 THEN 'success' ELSE 'failed' END AS status,
       coalesce(len(times), 0) AS records_fetched, coalesce(written, 0) AS records_written,
       CASE WHEN written > 0 THEN NULL
            WHEN len(json_keys(document)) > 0 THEN 'No data points after transformation'
            ELSE 'Failed to fetch weather data' END AS error
FROM ({POLL_ARRAYS})
LEFT JOIN (SELECT poll_id, count(*) AS written FROM ({PARSE_WEATHER_SPARSE}) GROUP BY 1) USING (poll_id)
"""

SPARSE_POLL_VALUES = f"""
SELECT * FROM ({PARSE_WEATHER_SPARSE}) UNPIVOT (
    value FOR field IN (temperature_c, humidity_pct, precipitation_mm, wind_speed_kmh, pressure_hpa, cloud_cover_pct)
)
"""

_RECORD_FIELDS = "temperature_c, humidity_percent AS 'humidity_pct', wind_speed_kmh, precipitation_mm"
_IS_LATEST_POLL_VALUE = "row_number() OVER (PARTITION BY location, field, ts ORDER BY poll_id DESC, hour_pos DESC) = 1"

WEATHER_INGEST_SPARSE = f"SELECT location, field, ts, value, poll_id FROM ({SPARSE_POLL_VALUES}) QUALIFY {_IS_LATEST_POLL_VALUE}"

WEATHER_INGEST_DENSE = f"""
SELECT location, field, ts, value, poll_id
FROM ({PARSE_WEATHER_DENSE}) UNPIVOT (value FOR field IN ({_RECORD_FIELDS}))
QUALIFY {_IS_LATEST_POLL_VALUE}
"""

WEATHER_REVISIONS = f"""
WITH points AS (
    SELECT location, field, ts, count(*) > 1 AS resent,
           abs(last(value ORDER BY poll_id, hour_pos) - first(value ORDER BY poll_id, hour_pos)) AS change
    FROM ({SPARSE_POLL_VALUES})
    GROUP BY 1, 2, 3
)
SELECT location, field, count(*) AS points, count(*) FILTER (resent) AS resent_points,
       count(*) FILTER (change <> 0) AS revised_points,
       avg(change) FILTER (resent) AS mean_abs_change, max(change) FILTER (resent) AS max_abs_change
FROM points
GROUP BY 1, 2
"""

UPSERT_WEATHER_POINTS = f"""
SELECT location, field, date_trunc('second', ts) AS ts, arg_max(value, ingest_seq) AS value,
       max(ingest_seq) AS ingest_seq
FROM weather_records UNPIVOT (value FOR field IN ({_RECORD_FIELDS}))
GROUP BY 1, 2, 3
"""

PAST_WEEK_POINTS = f"SELECT * FROM ({UPSERT_WEATHER_POINTS}) WHERE ts >= {REFERENCE_TIME} - INTERVAL 7 DAY AND ts < {REFERENCE_TIME}"

SERIES_SLICE = f"SELECT location, ts, value FROM ({PAST_WEEK_POINTS}) WHERE field = 'temperature_c'"

HOURLY_MEAN = f"""
SELECT location, field, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end, count(*) AS points,
       avg(value) AS mean_value
FROM ({UPSERT_WEATHER_POINTS})
WHERE field <> 'precipitation_mm'
GROUP BY 1, 2, 3
"""

_STATISTICS = """location, field, count(*) AS hours, avg(mean_value) AS mean_value, max(mean_value) AS max_value,
    min(mean_value) FILTER (field <> 'wind_speed_kmh') AS min_value"""

SERIES_STATS = f"SELECT {_STATISTICS} FROM ({HOURLY_MEAN}) GROUP BY 1, 2"

LATEST_READING = f"""
SELECT location, field, ts, value,
       CASE WHEN field = 'temperature_c' THEN
           CASE WHEN value < 0 THEN 'blue' WHEN value < 10 THEN 'green' WHEN value < 20 THEN 'yellow'
                WHEN value < 30 THEN 'orange' ELSE 'red' END
       ELSE
           CASE WHEN value < 30 THEN 'red' WHEN value < 50 THEN 'orange' WHEN value < 80 THEN 'green' ELSE 'blue' END
       END AS color
FROM ({PAST_WEEK_POINTS})
WHERE field IN ('temperature_c', 'humidity_pct') AND ts >= {REFERENCE_TIME} - INTERVAL 1 HOUR
QUALIFY ts = max(ts) OVER (PARTITION BY location, field)
"""

WEATHER_DASHBOARD = f"""
SELECT week.*, value AS current_value, color AS current_color
FROM (
    SELECT {_STATISTICS}
    FROM ({HOURLY_MEAN})
    WHERE window_end > {REFERENCE_TIME} - INTERVAL 7 DAY AND window_end <= {REFERENCE_TIME}
    GROUP BY 1, 2
) AS week
LEFT JOIN ({LATEST_READING}) USING (location, field)
"""
