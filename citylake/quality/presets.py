"""Built-in data quality suites for the daily taxi fact table."""

from __future__ import annotations

from citylake.quality.checks import between, column_exists, not_null, positive
from citylake.quality.declarations import build_suite
from citylake.quality.suites import Suite

# Fact table constraints: required columns, non-nullable columns and inclusive value ranges.
REQUIRED_COLUMNS = (
    "date_key",
    "pickup_zone_id",
    "dropoff_zone_id",
    "total_trips",
    "total_fare",
    "avg_fare",
)
NOT_NULL_COLUMNS = ("date_key", "pickup_zone_id", "total_trips")
TRIP_RANGE = (1, 1_000_000)
FARE_RANGE = (1, 500)
ZONE_RANGE = (1, 265)
DATE_RANGE = (20250101, 20261231)

_RANGES = {
    "total_trips": TRIP_RANGE,
    "avg_fare": FARE_RANGE,
    "pickup_zone_id": ZONE_RANGE,
}

# For scheduled runs. Nulls fail value checks.
SERVICE_SUITE = Suite.of(
    "taxi_service",
    [
        *map(column_exists, REQUIRED_COLUMNS),
        *map(not_null, NOT_NULL_COLUMNS),
        *(
            between(column, *bounds, nulls_fail=True).of_kind("values_between")
            for column, bounds in _RANGES.items()
        ),
        positive("total_fare"),
    ],
)

# Defined as JSON-compatible config. Value checks ignore nulls.
DECLARATIVE_SUITE = build_suite(
    "taxi_declarative",
    [
        *(
            {"type": "expect_column_to_exist", "column": column}
            for column in REQUIRED_COLUMNS
        ),
        *(
            {"type": "expect_column_values_to_not_be_null", "column": column}
            for column in NOT_NULL_COLUMNS
        ),
        *(
            {
                "type": "expect_column_values_to_be_between",
                "column": column,
                "min_value": low,
                "max_value": high,
            }
            for column, (low, high) in {**_RANGES, "date_key": DATE_RANGE}.items()
        ),
        {
            "type": "expect_column_values_to_be_greater_than",
            "column": "total_distance",
            "value": 0,
        },
    ],
)

# For on-demand runs, with human-readable check names for notifications. Nulls fail value checks.
ON_DEMAND_SUITE = Suite.of(
    "taxi_quality",
    [
        *(
            column_exists(column).labelled(f"Column Exists: {column}")
            for column in (*NOT_NULL_COLUMNS, "total_fare")
        ),
        *(
            not_null(column).labelled(f"No Nulls: {column}")
            for column in NOT_NULL_COLUMNS
        ),
        between("pickup_zone_id", *ZONE_RANGE, nulls_fail=True).labelled(
            "Range: pickup_zone_id (1-265)"
        ),
        between("total_trips", *TRIP_RANGE, nulls_fail=True).labelled(
            "Range: total_trips (1-1M)"
        ),
        between("avg_fare", *FARE_RANGE, nulls_fail=True).labelled(
            "Range: avg_fare (1-500)"
        ),
        *(
            positive(column).labelled(f"Positive: {column}")
            for column in ("total_distance", "total_fare")
        ),
    ],
)

PRESETS = {
    "service": SERVICE_SUITE,
    "declarative": DECLARATIVE_SUITE,
    "on-demand": ON_DEMAND_SUITE,
}
