"""DuckDB SQL for the validation suites. Free-text columns, such as details and messages, are omitted."""

from citylake.plans.star_sql import CLEAN_TRIPS, FACT_TAXI_DAILY

RULE_VIOLATION_CONDITION = """CASE expectation
    WHEN 'not_null' THEN is_null
    WHEN 'between' THEN value < min_value OR value > max_value
    WHEN 'between_strict' THEN is_null OR value < min_value OR value > max_value
    WHEN 'greater_than' THEN value <= coalesce(threshold, 0)
    WHEN 'positive' THEN is_null OR value <= 0 END"""

RULE_RESULTS = f"""
WITH columns AS (
    SELECT column_name, column_type <> 'TIMESTAMP' AS is_numeric FROM (DESCRIBE raw_taxi_trips)
), cells AS (
    SELECT column_name, text IS NULL AS is_null, try_cast(text AS DOUBLE) AS value, count(*) AS times
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_taxi_trips) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
), rules AS (
    SELECT *, is_numeric IS NOT NULL AS is_present,
           CASE WHEN expectation = 'column_exists' THEN false
                WHEN expectation = 'not_null' THEN is_numeric IS NULL
                WHEN expectation IN ('between', 'between_strict', 'greater_than', 'positive')
                    THEN is_numeric IS NOT TRUE
                ELSE true END AS is_error
    FROM quality_rules LEFT JOIN columns USING (column_name)
), figures AS (
    SELECT rule_id, min(value) AS lowest, max(value) AS highest, sum(times) AS total,
           coalesce(sum(times) FILTER ({RULE_VIOLATION_CONDITION}), 0)::BIGINT AS unexpected
    FROM rules LEFT JOIN cells USING (column_name)
    WHERE NOT is_error AND expectation <> 'column_exists'
    GROUP BY 1
)
SELECT rule_id, suite, expectation, column_name,
       CASE WHEN is_error THEN false
            WHEN expectation = 'column_exists' THEN is_present
            WHEN expectation = 'not_null' THEN coalesce(unexpected / total, 0) <= coalesce(threshold, 0)
            ELSE unexpected = 0 END AS passed,
       is_error, unexpected AS unexpected_count,
       if(expectation LIKE 'between%', lowest, NULL) AS observed_min,
       if(expectation LIKE 'between%', highest, NULL) AS observed_max
FROM rules LEFT JOIN figures USING (rule_id)
"""

RUN_RULE_SUITES = f"SELECT * EXCLUDE (expectation, column_name) FROM ({RULE_RESULTS})"

NUMBERED_FAILURES = f"""
SELECT suite, (row_number() OVER (PARTITION BY suite ORDER BY rule_id))::INTEGER AS place, rule_id AS ordinal,
       concat(expectation, '(', column_name, ')') AS check_name
FROM ({RULE_RESULTS})
WHERE NOT passed
"""

SUITE_METRICS = f"""
SELECT suite AS suite_name, (SELECT count(*) FROM raw_taxi_trips) AS row_count, count(*) AS total_checks,
       count(*) FILTER (results.passed) AS passed, count(*) FILTER (NOT results.passed) AS failed,
       avg(if(results.passed, 100, 0)) AS success_rate, bool_and(results.passed) AS is_success
FROM ({RULE_RESULTS}) AS results
GROUP BY 1
"""

SUITE_ALERTS = f"""
SELECT suite, count(*) AS evaluated, count(*) FILTER (NOT passed) AS failed,
       printf('%.1f%%', round_even(avg(if(passed, 1000, 0)), 0) / 10) AS success_rate,
       if(bool_and(passed), '[PASSED]', '[FAILED]') AS status,
       CASE WHEN bool_and(passed) THEN 'info' WHEN bool_or(is_error) THEN 'error' ELSE 'warning' END AS level,
       coalesce(string_agg(place || '. ' || expectation, chr(10) ORDER BY place) FILTER (NOT passed AND place <= 5), '')
           AS failed_list
FROM (SELECT *, row_number() OVER (PARTITION BY suite, passed ORDER BY rule_id) AS place FROM ({RULE_RESULTS}))
GROUP BY 1
"""

CUSTOM_EXPECTATIONS = f"""
WITH trips AS ({CLEAN_TRIPS}), counts (ordinal, check_name, unexpected_count) AS (
    SELECT 1, 'not_null(pickup_datetime)', count(*) FROM trips WHERE pickup_datetime IS NULL
    UNION ALL SELECT 2, 'dropoff_after_pickup', count(*) FROM trips WHERE dropoff_datetime <= pickup_datetime
    UNION ALL SELECT 3, 'toll_not_negative', NULL
    UNION ALL SELECT 4, 'total_covers_parts', count(*) FROM trips
        WHERE total_amount::DECIMAL(30, 2) < fare_amount::DECIMAL(30, 2) + tip_amount::DECIMAL(30, 2)
    UNION ALL SELECT 5, 'no_repeated_rows', count(*) FROM (FROM trips EXCEPT ALL SELECT DISTINCT * FROM trips)
)
SELECT *, coalesce(unexpected_count = 0, false) AS passed, unexpected_count IS NULL AS is_error FROM counts
"""

EXACT_COLUMN_PROFILE = """
SELECT column_name, count(*) AS row_count, count(*) - count(text) AS null_count, count(DISTINCT text) AS distinct_count
FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_taxi_trips) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
GROUP BY 1
"""

_REQUIRED_COLUMNS = (
    "date_key",
    "pickup_zone_id",
    "dropoff_zone_id",
    "total_trips",
    "total_fare",
    "avg_fare",
)
_NOT_NULL_COLUMNS = ("date_key", "pickup_zone_id", "total_trips")


def _fact_checks_sql(*checks: tuple[str, str, str | None]) -> str:
    """Build SQL returning one row per taxi fact check. Each check is a (kind, column, violation condition) tuple."""
    union_sql = "\nUNION ALL ".join(
        f"""SELECT {ordinal} AS ordinal, '{kind}' AS kind, '{column}' AS column_name, count(*) AS rows_checked,
            {f"count(*) FILTER ({violation_sql})" if violation_sql else "NULL::BIGINT"} AS unexpected_count,
            min(value)::DOUBLE AS lowest, max(value)::DOUBLE AS highest
        FROM (SELECT {column} AS value FROM fact)"""
        for ordinal, (kind, column, violation_sql) in enumerate(checks, start=1)
    )
    return f"""WITH fact AS ({FACT_TAXI_DAILY})
    SELECT *, coalesce(unexpected_count, 0) = 0 AS passed, if(kind LIKE '%between', lowest, NULL) AS observed_min,
           if(kind LIKE '%between', highest, NULL) AS observed_max
    FROM ({union_sql})"""


_SERVICE_CHECKS = _fact_checks_sql(
    *(("column_exists", column, None) for column in _REQUIRED_COLUMNS),
    *(("not_null", column, "value IS NULL") for column in _NOT_NULL_COLUMNS),
    (
        "values_between",
        "total_trips",
        "value IS NULL OR value NOT BETWEEN 1 AND 1000000",
    ),
    ("values_between", "avg_fare", "value IS NULL OR value NOT BETWEEN 1 AND 500"),
    (
        "values_between",
        "pickup_zone_id",
        "value IS NULL OR value NOT BETWEEN 1 AND 265",
    ),
    ("positive", "total_fare", "value IS NULL OR value <= 0"),
)

SERVICE_SUITE_RESULTS = f"""
SELECT ordinal, kind || '(' || column_name || ')' AS check_name, passed, unexpected_count, observed_min, observed_max,
       rows_checked, bool_and(passed) OVER () AS suite_passed
FROM ({_SERVICE_CHECKS})
"""

_DECLARATIVE_CHECKS = _fact_checks_sql(
    *(("expect_column_to_exist", column, None) for column in _REQUIRED_COLUMNS),
    *(
        ("expect_column_values_to_not_be_null", column, "value IS NULL")
        for column in _NOT_NULL_COLUMNS
    ),
    (
        "expect_column_values_to_be_between",
        "total_trips",
        "value NOT BETWEEN 1 AND 1000000",
    ),
    ("expect_column_values_to_be_between", "avg_fare", "value NOT BETWEEN 1 AND 500"),
    (
        "expect_column_values_to_be_between",
        "pickup_zone_id",
        "value NOT BETWEEN 1 AND 265",
    ),
    (
        "expect_column_values_to_be_between",
        "date_key",
        "value NOT BETWEEN 20250101 AND 20261231",
    ),
    ("expect_column_values_to_be_greater_than", "total_distance", "value <= 0"),
)

VALIDATE_DECLARATIVE_SUITE = f"""
SELECT ordinal, kind AS expectation_type, column_name, passed, unexpected_count,
       if(kind LIKE '%null', 100 * unexpected_count / greatest(rows_checked, 1), NULL) AS unexpected_percent,
       observed_min, observed_max, 100 * count(*) FILTER (passed) OVER () / 14 AS success_percent
FROM ({_DECLARATIVE_CHECKS})
"""

_ON_DEMAND_CHECKS = _fact_checks_sql(
    *(
        (f"Column Exists: {column}", column, None)
        for column in (*_NOT_NULL_COLUMNS, "total_fare")
    ),
    *((f"No Nulls: {column}", column, "value IS NULL") for column in _NOT_NULL_COLUMNS),
    (
        "Range: pickup_zone_id (1-265)",
        "pickup_zone_id",
        "value IS NULL OR value NOT BETWEEN 1 AND 265",
    ),
    (
        "Range: total_trips (1-1M)",
        "total_trips",
        "value IS NULL OR value NOT BETWEEN 1 AND 1000000",
    ),
    (
        "Range: avg_fare (1-500)",
        "avg_fare",
        "value IS NULL OR value NOT BETWEEN 1 AND 500",
    ),
    *(
        (f"Positive: {column}", column, "value IS NULL OR value <= 0")
        for column in ("total_distance", "total_fare")
    ),
)

ON_DEMAND_REPORT = f"""
SELECT 'taxi_quality' AS suite_name, max(rows_checked) AS rows_checked, count(*)::INTEGER AS evaluated,
       (count(*) FILTER (passed))::INTEGER AS passed_checks, (count(*) FILTER (NOT passed))::INTEGER AS failed_checks,
       round(avg(if(passed, 100, 0)), 1) AS success_rate, if(bool_and(passed), '[PASSED]', '[FAILED]') AS status,
       coalesce(string_agg(place || '. ' || kind, chr(10) ORDER BY place) FILTER (NOT passed), '') AS failed_list
FROM (SELECT *, row_number() OVER (PARTITION BY passed ORDER BY ordinal) AS place FROM ({_ON_DEMAND_CHECKS}))
"""
