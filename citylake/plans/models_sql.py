"""DuckDB SQL for the training data of models that the tests refit independently."""

from citylake.plans.questions_sql import DAILY_WEATHER, PM25_STATION_DAYS, ZONE_DAYS

PM25_OBSERVATIONS = f"""
SELECT pm25::DOUBLE AS pm25, coalesce(trips, 0) AS zone_trips, temperature_c, wind_speed_kmh,
       (isodow(strptime(date_key::VARCHAR, '%Y%m%d')) > 5)::INTEGER AS is_weekend
FROM ({PM25_STATION_DAYS})
JOIN ({DAILY_WEATHER}) USING (date_key)
LEFT JOIN (SELECT *, pickup_zone_id AS taxi_zone_id FROM ({ZONE_DAYS})) USING (date_key, taxi_zone_id)
WHERE taxi_zone_id IS NOT NULL AND pm25 <= 500 AND temperature_c IS NOT NULL AND wind_speed_kmh IS NOT NULL
"""
