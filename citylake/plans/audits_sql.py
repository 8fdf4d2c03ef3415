"""DuckDB SQL for the warehouse audit, reconciliation and feed health."""

from citylake.plans.air_sql import DIM_ZONE, FACT_AIR_QUALITY_DAILY, FLATTEN_STATIONS
from citylake.plans.loads_sql import AIR_QUALITY_TO_GOLD, SILVER_TO_GOLD
from citylake.plans.star_sql import (
    DIM_DATE,
    DIM_FX,
    DIM_GDP,
    FACT_TAXI_DAILY,
    date_key,
    exact_sum,
)

_WITH_GOLD_TABLES = f"""WITH DimDate AS ({DIM_DATE}), DimFX AS ({DIM_FX}), DimGDP AS ({DIM_GDP}),
    DimZone AS ({DIM_ZONE}), FactTaxiDaily AS ({FACT_TAXI_DAILY}), FactAirQualityDaily AS ({FACT_AIR_QUALITY_DAILY})"""

_STATUS = (
    "CASE WHEN passed THEN 'OK' WHEN NOT passed THEN 'FAIL' ELSE 'WARN' END AS status"
)


def _null_counts_sql(table: str, *columns: str) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{table}', '{name}', count(*) - count({name}) FROM {table}"
        for name in columns
    )


def _column_stats_sql(table: str, column: str) -> str:
    return f"'{table}.{column}', min({column})::DOUBLE, max({column})::DOUBLE, avg({column})"


AUDIT_ROW_COUNTS = f"""
SELECT table_name AS check_name, row_count, min_rows::BIGINT AS min_rows, max_rows::BIGINT AS max_rows,
       coalesce(row_count BETWEEN min_rows AND max_rows, false) AS passed, if(passed, 'PASS', 'FAIL') AS status,
       true AS gating
FROM (
    VALUES ('DimDate', 365, 1000), ('DimFX', 1000, 10000), ('DimGDP', 50, 100), ('DimZone', 10, 200),
           ('FactTaxiDaily', 100000, 500000), ('FactAirQualityDaily', 100, 5000)
) AS bands (table_name, min_rows, max_rows)
LEFT JOIN ({SILVER_TO_GOLD} UNION ALL {AIR_QUALITY_TO_GOLD}) USING (table_name)
"""

TABLE_ROW_COUNTS = f"""
SELECT check_name AS table_name, row_count, if(row_count IS NULL, 'ERROR', 'OK') AS status FROM ({AUDIT_ROW_COUNTS})
"""

AUDIT_NULLS = f"""
{_WITH_GOLD_TABLES}, counts (table_name, column_name, missing) AS (
    {_null_counts_sql("FactTaxiDaily", "date_key", "pickup_zone_id", "total_trips", "total_fare")}
    UNION ALL {_null_counts_sql("FactAirQualityDaily", "date_key", "location_id")}
    UNION ALL {_null_counts_sql("DimDate", "date_key", "full_date", "year", "month")}
    UNION ALL {_null_counts_sql("DimFX", "fx_key", "fx_date", "usd_eur_rate")}
    UNION ALL {_null_counts_sql("DimGDP", "gdp_key", "year", "gdp_usd")}
    UNION ALL {_null_counts_sql("DimZone", "zone_key", "zone_id")}
)
SELECT table_name || '.' || column_name AS check_name, if(row_count IS NULL, NULL, missing) AS null_count,
       null_count = 0 AS passed, {_STATUS}, true AS gating
FROM counts JOIN (SELECT table_name, row_count FROM ({TABLE_ROW_COUNTS})) USING (table_name)
"""

AUDIT_RANGES = f"""
{_WITH_GOLD_TABLES}, ranges (check_name, observed_min, observed_max, observed_mean, passed, gating) AS (
    SELECT {_column_stats_sql("FactTaxiDaily", "avg_fare")}, bool_and(avg_fare BETWEEN 0 AND 1000), true
    FROM FactTaxiDaily
    UNION ALL
    SELECT {_column_stats_sql("FactTaxiDaily", "total_trips")}, bool_and(total_trips > 0), false FROM FactTaxiDaily
    UNION ALL
    SELECT {_column_stats_sql("DimFX", "usd_eur_rate")}, bool_and(usd_eur_rate BETWEEN 0.5 AND 2), true FROM DimFX
    UNION ALL
    SELECT {_column_stats_sql("FactAirQualityDaily", "pm25")}, bool_and(pm25 BETWEEN 0 AND 500), false
    FROM FactAirQualityDaily
)
SELECT * EXCLUDE (gating), {_STATUS}, gating FROM ranges
"""

AUDIT_FOREIGN_KEYS = f"""
{_WITH_GOLD_TABLES}, orphans (check_name, orphan_count, gating) AS (
    SELECT 'FactTaxiDaily.date_key', count(*), true
    FROM (SELECT date_key FROM FactTaxiDaily EXCEPT SELECT date_key FROM DimDate)
    UNION ALL
    SELECT 'FactAirQualityDaily.date_key', count(*), false
    FROM (SELECT date_key FROM FactAirQualityDaily EXCEPT SELECT date_key FROM DimDate)
)
SELECT check_name, orphan_count, orphan_count = 0 AS passed, if(passed, 'OK', 'WARN') AS status, gating FROM orphans
"""

AUDIT_BUSINESS_RULES = f"""
{_WITH_GOLD_TABLES}
SELECT 'date_coverage' AS check_name, NULL::DOUBLE AS observed,
       min(date_key) >= 20250101 AND max(date_key) <= 20261231 AS passed, if(passed, 'OK', 'WARN') AS status,
       false AS gating
FROM FactTaxiDaily
UNION ALL
SELECT 'zone_overlap', count(pickup_zone_id) AS shared, shared > 0, if(shared > 0, 'OK', 'FAIL'), true
FROM (SELECT pickup_zone_id FROM FactTaxiDaily INTERSECT SELECT taxi_zone_id FROM FactAirQualityDaily)
UNION ALL
SELECT 'aqi_accuracy', avg(if(aqi <= 50, 100, 0)) AS share, share >= 90,
       CASE WHEN share >= 90 THEN 'OK' WHEN share < 90 THEN 'WARN' ELSE 'SKIP' END, false
FROM FactAirQualityDaily
WHERE pm25 <= 12
"""

AUDIT_PLAUSIBILITY = f"""
{_WITH_GOLD_TABLES}, figures (check_name, observed, low, high) AS (
    SELECT 'mean_fare', avg(avg_fare), 15::DOUBLE, 50::DOUBLE FROM FactTaxiDaily
    UNION ALL SELECT 'october_rate', avg(usd_eur_rate), 1, 1.25 FROM DimFX
        WHERE fx_date BETWEEN DATE '2025-10-01' AND DATE '2025-10-31'
    UNION ALL SELECT 'mean_pm25', avg(pm25), 2, 25 FROM FactAirQualityDaily
    UNION ALL SELECT 'total_trips', sum(total_trips), 2e6, 6e6 FROM FactTaxiDaily
    UNION ALL SELECT 'gdp_2023', max(gdp_usd), 25e12, 32e12 FROM DimGDP WHERE year = 2023
)
SELECT *, observed BETWEEN low AND high AS passed, {_STATUS}, observed IS NOT NULL AS gating FROM figures
"""

AUDIT_WAREHOUSE = f"""
WITH sections AS (
    SELECT 1 AS section, check_name, passed, status, gating FROM ({AUDIT_ROW_COUNTS})
    UNION ALL SELECT 2, check_name, passed, status, gating FROM ({AUDIT_NULLS})
    UNION ALL SELECT 3, check_name, passed, status, gating FROM ({AUDIT_RANGES})
    UNION ALL SELECT 4, check_name, passed, status, gating FROM ({AUDIT_FOREIGN_KEYS})
    UNION ALL SELECT 5, check_name, passed, status, gating FROM ({AUDIT_BUSINESS_RULES})
    UNION ALL SELECT 6, check_name, passed, status, gating FROM ({AUDIT_PLAUSIBILITY})
), checks AS (
    SELECT * EXCLUDE (no_air) REPLACE (if(no_air, NULL, passed) AS passed, if(no_air, 'WARN', status) AS status)
    FROM (
        SELECT *, check_name IN ('FactAirQualityDaily.date_key', 'zone_overlap', 'aqi_accuracy')
                  AND NOT EXISTS ({FLATTEN_STATIONS}) AS no_air
        FROM sections
    )
)
SELECT *, count(*) FILTER (gating AND NOT passed) OVER (PARTITION BY section) = 0 AS section_ok,
       count(*) FILTER (gating AND NOT passed) OVER () = 0 AS warehouse_ok
FROM checks
"""

WAREHOUSE_METRICS = f"""
{_WITH_GOLD_TABLES}
SELECT *
FROM (SELECT sum(total_trips)::BIGINT AS total_trips, {exact_sum("total_fare")} AS total_fare FROM FactTaxiDaily)
POSITIONAL JOIN (
    SELECT avg(pm25) AS avg_pm25, avg(aqi) AS avg_aqi, count(DISTINCT location_id) AS stations FROM FactAirQualityDaily
)
POSITIONAL JOIN (SELECT avg(usd_eur_rate) AS avg_rate FROM DimFX)
"""

LOAD_COMPLETENESS = f"""
SELECT count(*) AS row_count, count(pm25) AS rows_with_pm25, count(taxi_zone_id) AS rows_with_zone,
       count(DISTINCT location_id) AS stations
FROM ({FACT_AIR_QUALITY_DAILY})
"""

ORPHAN_KEYS = f"""
WITH fact AS ({FACT_TAXI_DAILY}), orphans (column_name, key_value, total_trips) AS (
    SELECT 'date_key', date_key, total_trips FROM fact WHERE date_key IS NULL OR date_key // 10000 NOT IN (2025, 2026)
    UNION ALL
    SELECT 'pickup_zone_id', pickup_zone_id, total_trips FROM fact ANTI JOIN taxi_zones ON zone_id = pickup_zone_id
    UNION ALL
    SELECT 'dropoff_zone_id', dropoff_zone_id, total_trips FROM fact ANTI JOIN taxi_zones ON zone_id = dropoff_zone_id
)
SELECT column_name, key_value, count(*) AS fact_rows, sum(total_trips)::BIGINT AS trips FROM orphans GROUP BY 1, 2
"""

LAYER_RECONCILIATION = f"""
WITH fates AS (
    SELECT *, CASE WHEN coalesce(trip_distance, 0) <= 0 THEN 'distance'
                   WHEN coalesce(fare_amount, 0) <= 0 THEN 'fare' ELSE 'kept' END AS fate
    FROM raw_taxi_trips
)
SELECT {date_key("tpep_pickup_datetime")} AS date_key, count(*) AS bronze_rows,
       count(*) FILTER (fate = 'distance') AS dropped_distance, count(*) FILTER (fate = 'fare') AS dropped_fare,
       count(*) FILTER (fate = 'kept') AS silver_rows,
       count(DISTINCT [pulocationid, dolocationid]) FILTER (fate = 'kept') AS gold_rows,
       count(*) FILTER (fate = 'kept') AS gold_trips
FROM fates
GROUP BY 1
"""

NET_REVENUE = f"""
WITH records AS (
    SELECT *, [vendorid, epoch_us(tpep_pickup_datetime), epoch_us(tpep_dropoff_datetime), pulocationid, dolocationid]
              || [round(trip_distance * 100), round(abs(fare_amount) * 100)]::BIGINT[] AS journey
    FROM raw_taxi_trips
    WHERE trip_distance > 0
), booked AS (
    SELECT *, CASE WHEN row_number() OVER (PARTITION BY journey) > 1 THEN 'repeated'
                   WHEN journey::VARCHAR IN (SELECT journey::VARCHAR FROM records WHERE fare_amount < 0) THEN 'refunded'
                   ELSE 'net' END AS fate
    FROM records
    WHERE fare_amount > 0
)
SELECT {date_key("tpep_pickup_datetime")} AS date_key, count(*) AS booked_trips,
       count(*) FILTER (fate = 'repeated') AS repeated_trips, count(*) FILTER (fate = 'refunded') AS refunded_trips,
       count(*) FILTER (fate = 'net') AS net_trips, {exact_sum("fare_amount")} AS booked_revenue,
       {exact_sum("if(fate = 'repeated', fare_amount, 0)")} AS repeated_revenue,
       {exact_sum("if(fate = 'refunded', fare_amount, 0)")} AS refunded_revenue,
       {exact_sum("if(fate = 'net', fare_amount, 0)")} AS net_revenue
FROM booked
GROUP BY 1
"""

RESPONSE_OUTCOMES = """
WITH responses AS (
    SELECT 'air_station_pages' AS feed, fetched_at, http_status, payload FROM air_station_pages
    UNION ALL SELECT 'air_reading_pages', fetched_at, http_status, payload FROM air_reading_pages
    UNION ALL SELECT 'weather_polls', fetched_at, http_status, payload FROM weather_polls
)
SELECT feed, fetched_at::DATE AS fetch_date,
       CASE WHEN http_status IS NULL THEN 'timeout' WHEN http_status <> 200 THEN 'refused'
            WHEN json_type(body) = 'OBJECT' THEN 'ok' ELSE 'unreadable' END AS outcome,
       http_status, CASE WHEN http_status <> 200 THEN body ->> 'detail' END AS detail, count(*) AS responses
FROM (SELECT *, (CASE WHEN json_valid(payload) THEN payload END)::JSON AS body FROM responses)
GROUP BY 1, 2, 3, 4, 5
"""

GAUGE_OUTAGES = """
SELECT *, floor(epoch(resumed_at - last_seen)) / 3600 AS silent_hours
FROM (
    SELECT location, lag(ts) OVER (PARTITION BY location ORDER BY ts) AS last_seen, ts AS resumed_at
    FROM weather_records
)
WHERE resumed_at >= last_seen + INTERVAL 3 HOUR
"""
