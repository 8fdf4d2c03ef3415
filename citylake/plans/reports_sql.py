"""DuckDB SQL for the reports on the taxi fact table."""

from citylake.plans.star_sql import FACT_TAXI_DAILY, exact_sum, rounded_mean

_ORDER_BY_REVENUE = "ORDER BY total_fare DESC, date_key NULLS LAST, pickup_zone_id NULLS LAST, dropoff_zone_id NULLS LAST"

_STATISTICS = f"""coalesce(sum(total_trips), 0)::BIGINT AS total_trips,
    coalesce({exact_sum("total_fare")}, 0) AS total_revenue_usd,
    coalesce(sum(total_passengers), 0)::BIGINT AS total_passengers,
    {rounded_mean("avg_fare")} AS avg_fare_usd, {rounded_mean("avg_trip_distance")} AS avg_trip_distance_miles,
    count(DISTINCT pickup_zone_id) AS unique_pickup_zones, count(DISTINCT dropoff_zone_id) AS unique_dropoff_zones,
    min(date_key) AS min_date_key, max(date_key) AS max_date_key"""

EXPORT_SUMMARY = f"SELECT {_STATISTICS} FROM ({FACT_TAXI_DAILY})"

TOP_REVENUE_RECORDS = f"""
SELECT (row_number() OVER ({_ORDER_BY_REVENUE}))::INTEGER AS place, coalesce(date_key::VARCHAR, 'N/A') AS date,
       pickup_zone_id AS pickup_zone, total_trips AS trips, format('${{:,.2f}}', total_fare) AS revenue,
       printf('$%.2f', avg_fare) AS avg_fare
FROM ({FACT_TAXI_DAILY})
QUALIFY place <= 5
"""

MONTHLY_REPORTS = f"""
SELECT coalesce(printf('%04d-%02d', date_key // 10000, date_key // 100 % 100), 'N/A') AS period, {_STATISTICS},
       first(date_key {_ORDER_BY_REVENUE}) AS peak_date_key, first(total_trips {_ORDER_BY_REVENUE}) AS peak_trips,
       max(total_fare) AS peak_revenue
FROM ({FACT_TAXI_DAILY})
GROUP BY 1
"""

# The flat report fields that do not depend on the current time or the data source.
FLAT_REPORT_FIGURES = f"""
SELECT 'Taxi Data Report - 2025-10' AS report_title, '2025-10' AS period, totals.*,
       date AS top_zone_date, trips AS top_zone_trips, revenue AS top_zone_revenue,
       'Taxi data export completed. ' || row_count || ' records processed. Total revenue: ' || total_revenue
           AS notification_message
FROM (
    SELECT count(*) AS row_count, sum(total_trips)::BIGINT AS total_trips,
           format('${{:,.2f}}', {exact_sum("total_fare")}) AS total_revenue,
           coalesce(sum(total_passengers), 0)::BIGINT AS total_passengers,
           printf('$%.2f', {rounded_mean("avg_fare")}) AS avg_fare,
           printf('%.1f miles', {rounded_mean("avg_trip_distance", places=1)}) AS avg_distance
    FROM ({FACT_TAXI_DAILY})
) AS totals
POSITIONAL JOIN (SELECT date, trips, revenue FROM ({TOP_REVENUE_RECORDS}) WHERE place = 1)
"""

EXPORT_NESTED_REPORT = f"""
WITH summary AS (SELECT '2025-10' AS period, count(*) AS row_count, {_STATISTICS} FROM ({FACT_TAXI_DAILY}))
SELECT records.*, row_count, total_trips, total_revenue_usd,
       'New taxi data export available with ' || row_count || ' records.' AS message
FROM (SELECT *, '2025-10' AS period FROM ({TOP_REVENUE_RECORDS})) AS records JOIN summary USING (period)
"""

LOAD_FIRST_AVAILABLE = f"""
SELECT scenario, requested, source_used IS NOT NULL AS loaded, source_used,
       if(source_used IS NULL, NULL, (SELECT count(*) FROM ({FACT_TAXI_DAILY}))) AS row_count
FROM (
    VALUES ('both', 'auto', 'remote'), ('both', 'remote', 'remote'), ('both', 'local', 'local'),
           ('local_only', 'auto', 'local'), ('local_only', 'remote', NULL), ('local_only', 'local', 'local'),
           ('neither', 'auto', NULL), ('neither', 'remote', NULL), ('neither', 'local', NULL)
) AS attempts (scenario, requested, source_used)
"""
