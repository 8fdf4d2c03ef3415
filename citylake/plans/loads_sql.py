"""DuckDB SQL for the tables and summaries produced by the load jobs."""

from citylake.plans.air_sql import (
    DIM_ZONE,
    FACT_AIR_QUALITY_DAILY,
    FLATTEN_STATIONS,
    NEAREST_ZONE,
)
from citylake.plans.star_sql import (
    CLEAN_FX,
    CLEAN_GDP,
    CLEAN_TRIPS,
    DIM_DATE,
    DIM_FX,
    DIM_GDP,
    FACT_TAXI_DAILY,
    date_key,
    parse_double,
)
from citylake.plans.validation_sql import RULE_VIOLATION_CONDITION, RULE_RESULTS

INGEST_TRIP_FILES = """
SELECT tpep_pickup_datetime::DATE AS pickup_date, count(*) AS row_count,
       min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup
FROM raw_taxi_trips
GROUP BY 1
"""

INGEST_GDP_JSON = """
WITH pages AS (
    SELECT page_id, json_extract(CASE WHEN json_valid(payload) THEN payload END, '$[1][*]') AS records FROM gdp_pages
), entries AS (
    SELECT page_id, (generate_subscripts(records, 1) - 1)::INTEGER AS record_pos, unnest(records) AS record FROM pages
)
SELECT page_id, record_pos, record ->> '$.country.id' AS id, record ->> 'countryiso3code' AS countryiso3code,
       record ->> 'date' AS date, (record ->> 'value')::DOUBLE AS value,
       record ->> '$.indicator.id' AS indicator_id, record ->> '$.indicator.value' AS indicator_value
FROM entries
"""

INGEST_FX_CSV = rf"""
WITH lines AS (
    SELECT file_id, unnest(regexp_split_to_array(body, '\r?\n')) AS line FROM fx_csv_files
), split AS (
    SELECT file_id, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS fields FROM lines
), named AS (
    SELECT file_id, trim(fields[2], '"') AS freq, trim(fields[3], '"') AS currency,
           trim(fields[6], '"') AS day, trim(fields[7], '"') AS published
    FROM split
    WHERE len(fields) = 8
)
SELECT file_id, try_cast(day AS DATE) AS time_period, {parse_double("published")} AS obs_value, freq, currency
FROM named
WHERE regexp_full_match(day, '\d\d\d\d-\d\d-\d\d') AND try_cast(day AS DATE) IS NOT NULL
"""

BRONZE_TO_SILVER = f"""
SELECT 'cleaned_taxi_trips' AS table_name, count(*) AS row_count FROM ({CLEAN_TRIPS})
UNION ALL SELECT 'cleaned_gdp', count(*) FROM ({CLEAN_GDP})
UNION ALL SELECT 'cleaned_fx_rates', count(*) FROM ({CLEAN_FX})
"""

SILVER_TO_GOLD = f"""
SELECT 'DimDate' AS table_name, count(*) AS row_count FROM ({DIM_DATE})
UNION ALL SELECT 'DimFX', count(*) FROM ({DIM_FX})
UNION ALL SELECT 'DimGDP', count(*) FROM ({DIM_GDP})
UNION ALL SELECT 'FactTaxiDaily', count(*) FROM ({FACT_TAXI_DAILY})
"""

AIR_QUALITY_TO_GOLD = f"""
SELECT * FROM (
    SELECT 'DimZone' AS table_name, count(*) AS row_count FROM ({DIM_ZONE})
    UNION ALL SELECT 'FactAirQualityDaily', count(*) FROM ({FACT_AIR_QUALITY_DAILY})
)
WHERE EXISTS ({FLATTEN_STATIONS})
"""

WAREHOUSE_REFRESH = f"""
SELECT phase, table_name, row_count, rows_with_pm25, rows_with_zone
FROM (
    SELECT 1 AS phase, * FROM ({BRONZE_TO_SILVER})
    UNION ALL SELECT 2, * FROM ({SILVER_TO_GOLD})
    UNION ALL SELECT 3, * FROM ({AIR_QUALITY_TO_GOLD})
)
LEFT JOIN (
    SELECT 'FactAirQualityDaily' AS table_name, count(pm25) AS rows_with_pm25, count(taxi_zone_id) AS rows_with_zone
    FROM ({FACT_AIR_QUALITY_DAILY})
) USING (table_name)
"""

MERGE_TRIP_DELIVERIES = f"""
WITH providers AS (
    SELECT DISTINCT {date_key("tpep_pickup_datetime")} AS day, pulocationid, dolocationid, vendorid
    FROM raw_taxi_trips
    WHERE trip_distance > 0 AND fare_amount > 0
)
SELECT fact.*, count(*) AS deliveries
FROM ({FACT_TAXI_DAILY}) AS fact
JOIN providers ON day IS NOT DISTINCT FROM date_key
    AND pulocationid IS NOT DISTINCT FROM pickup_zone_id AND dolocationid IS NOT DISTINCT FROM dropoff_zone_id
GROUP BY ALL
"""

ECONOMY_TO_GOLD = rf"""
WITH usable AS (
    SELECT 'DimFX' AS table_name, {date_key("time_period")} AS period, currency AS code, file_id AS download,
           obs_value AS sent, try_cast(obs_value::VARCHAR AS DECIMAL(10, 6))::DOUBLE AS stored
    FROM ({INGEST_FX_CSV})
    WHERE currency = 'QZA'
    UNION ALL
    SELECT 'DimGDP', try_cast(trim(date) AS INTEGER), id, page_id, value, try_cast(value::VARCHAR AS DECIMAL(20, 2))
    FROM ({INGEST_GDP_JSON})
    WHERE id = 'X57' AND regexp_full_match(date, ' *[+-]?\d+ *')
)
SELECT table_name, period, code, stored AS value
FROM usable
WHERE stored IS NOT NULL AND period IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY table_name, period ORDER BY download DESC, sent DESC) = 1
"""

QUARANTINE_TRIPS = f"""
WITH trips AS MATERIALIZED (
    SELECT row_number() OVER () AS trip, * FROM raw_taxi_trips
), cells AS (
    SELECT trip::BIGINT AS trip, column_name, text IS NULL AS is_null, try_cast(text AS DOUBLE) AS value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM trips)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (trip))))
), broken AS (
    SELECT trip, string_agg(rule_id, ',' ORDER BY rule_id) AS broken_rules
    FROM cells JOIN quality_rules USING (column_name)
    WHERE suite IN ('money', 'route') AND {RULE_VIOLATION_CONDITION}
      AND rule_id IN (SELECT rule_id FROM ({RULE_RESULTS}) WHERE NOT is_error)
    GROUP BY 1
)
SELECT * EXCLUDE (trip) FROM trips JOIN broken USING (trip)
"""

STATION_HISTORY = f"""
WITH listings AS (
    SELECT DISTINCT fetched_at, page_id, station_pos, location_id, location_name, latitude, longitude
    FROM ({FLATTEN_STATIONS}) JOIN air_station_pages USING (page_id)
), changes AS (
    SELECT * FROM listings
    WINDOW history AS (PARTITION BY location_id ORDER BY fetched_at, page_id, station_pos)
    QUALIFY location_name IS DISTINCT FROM lag(location_name) OVER history
         OR latitude IS DISTINCT FROM lag(latitude) OVER history
         OR longitude IS DISTINCT FROM lag(longitude) OVER history
)
SELECT location_id, (row_number() OVER history)::INTEGER AS version, location_name, latitude, longitude,
       nearest.zone_id AS taxi_zone_id, fetched_at AS valid_from, lead(fetched_at) OVER history AS valid_to
FROM changes LEFT JOIN LATERAL ({NEAREST_ZONE}) AS nearest ON true
WINDOW history AS (PARTITION BY location_id ORDER BY fetched_at, page_id, station_pos)
"""
