"""DuckDB SQL for the cleaned tables, the dimensions and the taxi fact table."""


def rounded_mean(column: str, places: int = 2) -> str:
    """Return SQL for the exact mean of two-decimal values, rounded half away from zero using integer arithmetic."""
    scaled_sum = f"sum(({column})::DECIMAL(30, 2) * 100)::HUGEINT"
    divisor = f"(count({column}) * {10 ** (2 - places)})"
    return f"(sign({scaled_sum}) * ((2 * abs({scaled_sum}) + {divisor}) // (2 * {divisor})))::DOUBLE / {10**places}"


def exact_sum(column: str) -> str:
    """Return SQL for the exact sum of two-decimal values."""
    return f"sum(({column})::DECIMAL(30, 2))::DOUBLE"


def date_key(column: str) -> str:
    """Return SQL that converts a date or timestamp to an integer yyyyMMdd key."""
    return f"strftime({column}, '%Y%m%d')::INTEGER"


def parse_double(column: str) -> str:
    """Return SQL that casts a string to DOUBLE, yielding NULL if it is not a decimal number."""
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    return f"CASE WHEN regexp_full_match({column}, '{pattern}') THEN try_cast(trim({column}) AS DOUBLE) END"


CLEAN_TRIPS = """
SELECT tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime, passenger_count,
       trip_distance, pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
       fare_amount, tip_amount, total_amount, payment_type
FROM raw_taxi_trips
WHERE trip_distance > 0 AND fare_amount > 0
"""

CLEAN_GDP = r"""
SELECT id AS country_code,
       CASE WHEN regexp_full_match(date, ' *[+-]?\d+ *') THEN try_cast(trim(date) AS INTEGER) END AS year,
       value AS gdp_usd
FROM raw_gdp
"""

CLEAN_FX = f"""
SELECT time_period AS date, {parse_double("obs_value")} AS usd_eur_rate FROM raw_fx_rates WHERE obs_value IS NOT NULL
"""

DIM_FX = f"""
SELECT (row_number() OVER (ORDER BY fx_date) - 1)::INTEGER AS fx_key, *
FROM (
    SELECT time_period AS fx_date, try_cast(trim(obs_value) AS DECIMAL(10, 6)) AS usd_eur_rate
    FROM raw_fx_rates
    WHERE {parse_double("obs_value")} IS NOT NULL
)
WHERE usd_eur_rate IS NOT NULL
"""

DIM_GDP = f"""
SELECT (row_number() OVER (ORDER BY year NULLS FIRST, country_code, gdp_usd) - 1)::INTEGER AS gdp_key, *
FROM (SELECT year, country_code, try_cast(gdp_usd::VARCHAR AS DECIMAL(20, 2)) AS gdp_usd FROM ({CLEAN_GDP}))
WHERE gdp_usd IS NOT NULL
"""

DIM_DATE = f"""
SELECT {date_key("day")} AS date_key, day::DATE AS full_date, year(day)::INTEGER AS year,
       quarter(day)::INTEGER AS quarter, month(day)::INTEGER AS month, monthname(day) AS month_name,
       week(day)::INTEGER AS week, (dayofweek(day) + 1)::INTEGER AS day_of_week, dayname(day) AS day_name,
       isodow(day) > 5 AS is_weekend
FROM generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2026-12-31', INTERVAL 1 DAY) AS days (day)
"""

FACT_TAXI_DAILY = f"""
SELECT {date_key("pickup_datetime")} AS date_key,
       pickup_location_id AS pickup_zone_id,
       dropoff_location_id AS dropoff_zone_id,
       count(*) AS total_trips,
       sum(passenger_count)::BIGINT AS total_passengers,
       {exact_sum("trip_distance")} AS total_distance,
       {exact_sum("fare_amount")} AS total_fare,
       {exact_sum("tip_amount")} AS total_tips,
       {rounded_mean("trip_distance")} AS avg_trip_distance,
       {rounded_mean("fare_amount")} AS avg_fare
FROM ({CLEAN_TRIPS})
GROUP BY 1, 2, 3
"""

CALENDAR_TRIPS = f"""
SELECT calendar.*, coalesce(trips, 0)::BIGINT AS trips
FROM ({DIM_DATE}) AS calendar
LEFT JOIN (SELECT date_key, sum(total_trips) AS trips FROM ({FACT_TAXI_DAILY}) GROUP BY 1) USING (date_key)
"""
