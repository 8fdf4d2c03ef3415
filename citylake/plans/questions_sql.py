"""DuckDB SQL for the business questions."""

from citylake.plans.air_sql import FACT_AIR_QUALITY_DAILY
from citylake.plans.star_sql import (
    CLEAN_TRIPS,
    DIM_FX,
    DIM_GDP,
    FACT_TAXI_DAILY,
    date_key,
    exact_sum,
    rounded_mean,
)
from citylake.plans.weather_sql import UPSERT_WEATHER_POINTS

_DAY = "make_date(date_key // 10000, date_key // 100 % 100, date_key % 100)"
_MEAN_PM25 = "sum(pm25 * 10)::DOUBLE / (10 * count(pm25))"
_CORRELATION_AGGREGATES = """count(*) AS days, avg(trips) AS mean_trips, avg(avg_pm25) AS mean_pm25,
    CASE WHEN count(*) >= 3 AND count(DISTINCT trips) > 1 AND count(DISTINCT avg_pm25) > 1
         THEN corr(trips, avg_pm25) END AS correlation"""

PM25_STATION_DAYS = f"SELECT * FROM ({FACT_AIR_QUALITY_DAILY}) WHERE pm25 IS NOT NULL"

DAILY_RATES = f"SELECT {date_key('fx_date')} AS date_key, usd_eur_rate::DOUBLE AS usd_eur_rate FROM ({DIM_FX})"

ZONE_DAYS = f"""
SELECT date_key, pickup_zone_id, sum(total_trips)::BIGINT AS trips, {exact_sum("total_fare")} AS revenue_usd
FROM ({FACT_TAXI_DAILY})
GROUP BY 1, 2
"""

COMMON_DAYS = f"SELECT date_key FROM ({FACT_TAXI_DAILY}) INTERSECT SELECT date_key FROM ({FACT_AIR_QUALITY_DAILY})"

_PERIOD_AGGREGATES = f"""count(DISTINCT date_key) AS days, min(date_key) AS first_date_key, max(date_key) AS last_date_key,
    coalesce(min({_DAY})::VARCHAR, 'N/A') AS first_day, coalesce(max({_DAY})::VARCHAR, 'N/A') AS last_day"""

PERIOD_PROFILE = f"""
SELECT 'taxi' AS scope, {_PERIOD_AGGREGATES} FROM ({FACT_TAXI_DAILY})
UNION ALL SELECT 'air', {_PERIOD_AGGREGATES} FROM ({FACT_AIR_QUALITY_DAILY})
UNION ALL SELECT 'common', {_PERIOD_AGGREGATES} FROM ({COMMON_DAYS})
"""

DAILY_TRIPS = f"SELECT date_key, sum(total_trips)::BIGINT AS trips FROM ({FACT_TAXI_DAILY}) GROUP BY 1"

DAILY_PM25 = f"""
SELECT date_key, (dayofweek({_DAY}) + 1)::INTEGER AS day_of_week, {_MEAN_PM25} AS avg_pm25
FROM ({PM25_STATION_DAYS})
GROUP BY date_key
"""

_SERIES_AGGREGATES = """count(*) AS days, min(date_key) AS first_date_key, max(date_key) AS last_date_key,
    coalesce(avg(value), 0) AS mean_value, coalesce(max(value), 0)::DOUBLE AS max_value,
    CASE WHEN max(value) > 0 THEN avg(value) / max(value) * 100 ELSE 0 END AS mean_pct_of_max"""

TRAFFIC_AIR_SUMMARY = f"""
SELECT 'trips' AS metric, {_SERIES_AGGREGATES} FROM (SELECT date_key, trips AS value FROM ({DAILY_TRIPS}))
UNION ALL SELECT 'pm25', {_SERIES_AGGREGATES} FROM (SELECT date_key, avg_pm25 AS value FROM ({DAILY_PM25}))
"""

TRAFFIC_AIR_CORRELATION = f"""
SELECT is_complete, coalesce(own_type, 'all') AS day_type, {_CORRELATION_AGGREGATES}
FROM (
    SELECT *, trips > 10000 AS is_complete, if(day_of_week IN (1, 7), 'weekend', 'weekday') AS own_type
    FROM ({DAILY_TRIPS}) JOIN ({DAILY_PM25}) USING (date_key)
)
GROUP BY GROUPING SETS ((is_complete, own_type), (is_complete))
"""

ZONE_TRAFFIC_AIR_CORRELATION = f"""
SELECT pickup_zone_id AS zone_id, {_CORRELATION_AGGREGATES}
FROM ({ZONE_DAYS})
JOIN (
    SELECT date_key, taxi_zone_id AS pickup_zone_id, {_MEAN_PM25} AS avg_pm25 FROM ({PM25_STATION_DAYS}) GROUP BY 1, 2
) USING (date_key, pickup_zone_id)
GROUP BY 1
"""

TOP_PICKUP_ZONES = f"""
SELECT (row_number() OVER (ORDER BY trips DESC, pickup_zone_id NULLS LAST))::INTEGER AS place, *
FROM (
    SELECT pickup_zone_id, sum(total_trips)::BIGINT AS trips, {rounded_mean("avg_fare")} AS avg_fare
    FROM ({FACT_TAXI_DAILY})
    GROUP BY 1
)
QUALIFY place <= 20
"""

ZONE_PM25 = f"""
SELECT taxi_zone_id, count(*) AS station_days, {_MEAN_PM25} AS avg_pm25 FROM ({PM25_STATION_DAYS}) GROUP BY 1
"""

ZONE_DEMAND_VS_POLLUTION = f"""
SELECT pickup_zone_id, trips, avg_fare, avg_pm25, trips / max(trips) OVER () * 100 AS trips_pct,
       avg_pm25 / nullif(max(avg_pm25) OVER (), 0) * 100 AS pm25_pct
FROM ({TOP_PICKUP_ZONES}) JOIN ({ZONE_PM25}) ON pickup_zone_id = taxi_zone_id
"""

FARE_BY_ZONE_ROLLUP = f"""
SELECT ['zone', 'borough', NULL, 'total'][grouping(borough, pickup_zone_id) + 1] AS level, borough, pickup_zone_id,
       count(*) AS trips, {exact_sum("fare_amount")} AS total_fare,
       coalesce({exact_sum("tip_amount")}, 0) AS total_tips, {exact_sum("fare_amount")} / count(*) AS fare_per_trip
FROM (
    SELECT coalesce(borough, 'Unknown') AS borough, pickup_location_id AS pickup_zone_id, fare_amount, tip_amount
    FROM ({CLEAN_TRIPS}) LEFT JOIN taxi_zones ON zone_id = pickup_location_id
)
GROUP BY ROLLUP (borough, pickup_zone_id)
HAVING count(*) > 0
"""

DAILY_FARE_COMPLETE_DAYS = f"""
SELECT date_key, sum(total_trips) > 10000 AS is_complete, sum(total_trips)::BIGINT AS total_trips,
       {rounded_mean("avg_fare")} AS avg_fare_usd
FROM ({FACT_TAXI_DAILY})
GROUP BY 1
"""

FARE_USD_EUR = f"""
SELECT date_key, is_complete,
       (row_number() OVER (PARTITION BY is_complete ORDER BY date_key) - 1)::INTEGER AS day_index,
       total_trips, avg_fare_usd, usd_eur_rate, avg_fare_usd / nullif(usd_eur_rate, 0) AS avg_fare_eur
FROM ({DAILY_FARE_COMPLETE_DAYS}) JOIN ({DAILY_RATES}) USING (date_key)
"""

FARE_FX_SUMMARY = f"""
SELECT is_complete, count(*) AS days, avg(avg_fare_usd) AS avg_fare_usd, avg(avg_fare_eur) AS avg_fare_eur,
       avg(usd_eur_rate) AS avg_rate
FROM ({FARE_USD_EUR})
GROUP BY 1
"""

REVENUE_EUR_LAST_RATE = f"""
SELECT date_key, pickup_zone_id, trips, revenue_usd, fx_date AS rate_date, usd_eur_rate::DOUBLE AS usd_eur_rate,
       revenue_usd / nullif(usd_eur_rate, 0)::DOUBLE AS revenue_eur
FROM (SELECT *, {_DAY} AS day FROM ({ZONE_DAYS})) ASOF LEFT JOIN ({DIM_FX}) ON day >= fx_date
"""

GDP_RECENT_YEARS = f"""
SELECT (row_number() OVER (ORDER BY year, country_code, gdp_usd))::INTEGER AS place, year, country_code,
       gdp_usd::DOUBLE / 1e12 AS gdp_trillions
FROM (SELECT * FROM ({DIM_GDP}) WHERE year IS NOT NULL ORDER BY year DESC, country_code DESC, gdp_usd DESC LIMIT 20)
"""

YEARLY_MOBILITY = f"""
SELECT year(pickup_datetime)::INTEGER AS year, count(*) AS total_trips, {exact_sum("fare_amount")} AS total_revenue
FROM ({CLEAN_TRIPS})
GROUP BY 1
"""

KEY_METRICS = f"""
SELECT *
FROM (
    SELECT count(*) / 1e6 AS trips_millions, coalesce({exact_sum("fare_amount")}, 0) / 1e6 AS revenue_millions
    FROM ({CLEAN_TRIPS})
)
POSITIONAL JOIN (SELECT {_MEAN_PM25} AS avg_pm25, avg(aqi) AS avg_aqi FROM ({PM25_STATION_DAYS}))
"""

HOURLY_TRIPS_VS_WEATHER = f"""
WITH demand AS (
    SELECT date_trunc('hour', pickup_datetime) AS hour_start, count(*) AS trips,
           sum(round(fare_amount * 100)) / (100 * count(*)) AS avg_fare
    FROM ({CLEAN_TRIPS})
    WHERE pickup_datetime IS NOT NULL
    GROUP BY 1
), locations AS (
    SELECT date_trunc('hour', ts) AS hour_start, location, field, avg(value) AS mean
    FROM ({UPSERT_WEATHER_POINTS})
    GROUP BY 1, 2, 3
)
SELECT hour_start, trips, avg_fare,
       avg(mean) FILTER (field = 'temperature_c') AS temperature_c,
       avg(mean) FILTER (field = 'humidity_pct') AS humidity_pct,
       avg(mean) FILTER (field = 'wind_speed_kmh') AS wind_speed_kmh,
       avg(mean) FILTER (field = 'precipitation_mm') AS precipitation_mm
FROM demand LEFT JOIN locations USING (hour_start)
GROUP BY 1, 2, 3
"""

DAILY_WEATHER = f"""
SELECT date_key, avg(mean) FILTER (field = 'temperature_c') AS temperature_c,
       avg(mean) FILTER (field = 'wind_speed_kmh') AS wind_speed_kmh
FROM (
    SELECT {date_key("ts")} AS date_key, location, field, avg(value) AS mean
    FROM ({UPSERT_WEATHER_POINTS})
    GROUP BY 1, 2, 3
)
GROUP BY 1
"""

CITY_DAILY_OVERVIEW = f"""
WITH mobility AS (
    SELECT date_key, sum(trips)::BIGINT AS trips, {exact_sum("revenue_usd")} AS revenue_usd
    FROM ({ZONE_DAYS})
    GROUP BY 1
), air AS (
    SELECT date_key, {_MEAN_PM25} AS avg_pm25, avg(aqi) FILTER (pm25 IS NOT NULL) AS avg_aqi
    FROM ({FACT_AIR_QUALITY_DAILY})
    GROUP BY 1
)
SELECT date_key, isodow({_DAY}) > 5 AS is_weekend, trips, revenue_usd, avg_pm25, avg_aqi,
       temperature_c, wind_speed_kmh, usd_eur_rate
FROM (SELECT * FROM mobility FULL JOIN air USING (date_key) FULL JOIN ({DAILY_WEATHER}) USING (date_key))
LEFT JOIN ({DAILY_RATES}) USING (date_key)
WHERE date_key IS NOT NULL
"""

BUSINESS_QUESTIONS = f"""
WITH series AS ({TRAFFIC_AIR_SUMMARY}), fares AS (SELECT * FROM ({FARE_FX_SUMMARY}) WHERE is_complete),
     totals AS ({KEY_METRICS})
SELECT 'periods' AS question, 'common_days' AS metric, count(*)::DOUBLE AS value FROM ({COMMON_DAYS})
UNION ALL SELECT 'Q1', 'mean_daily_' || metric, mean_value FROM series
UNION ALL SELECT 'Q2', 'zones_matched', count(*) FROM ({ZONE_DEMAND_VS_POLLUTION})
UNION ALL SELECT 'Q3', 'avg_fare_usd', max(avg_fare_usd) FROM fares
UNION ALL SELECT 'Q3', 'avg_fare_eur', max(avg_fare_eur) FROM fares
UNION ALL SELECT 'Q3', 'avg_rate', max(avg_rate) FROM fares
UNION ALL SELECT 'Q4', metric, value FROM totals UNPIVOT INCLUDE NULLS (
    value FOR metric IN (trips_millions, revenue_millions, avg_pm25, avg_aqi)
)
UNION ALL SELECT 'Q4', 'latest_gdp_trillions', arg_max(gdp_trillions, place) FROM ({GDP_RECENT_YEARS})
"""
