"""Test approximations against exact results, and models against held-out data or injected anomalies."""

import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from citylake.analytics.fares import fare_distribution_drift, fare_quantiles_by_zone
from citylake.analytics.zones import compute_zone_pagerank
from citylake.models.demand_clusters import zone_demand_clusters
from citylake.models.demand_forecast import zone_demand_forecast
from citylake.models.pollution import fit_pm25, build_pm25_observations
from citylake.operators.cleaning import clean_trips
from citylake.operators.series import TimeRange, records_to_samples
from citylake.operators.taxi import trip_totals
from citylake.plans import validation, validation_sql
from citylake.tables import FACT_AIR, GOLD_SCHEMAS
from tests.builders import (
    make_gauge_record,
    make_raw_trips,
    make_df,
    make_taxi_fact,
    make_trip,
    weather_records,
)
from tests.support import assert_rows_equal, collect_rows, run_sql


@pytest.fixture(scope="module")
def trips(data_dir):
    raw_pdf = pd.read_parquet(f"{data_dir}/raw_taxi_trips.parquet").rename(
        columns={"tpep_pickup_datetime": "pickup"}
    )
    return raw_pdf[(raw_pdf.trip_distance > 0) & (raw_pdf.fare_amount > 0)]


def key(value):
    return None if pd.isna(value) else int(value)


def test_fare_quantiles_handle_single_trip_and_null_zone():
    trips_df = make_raw_trips(
        make_trip(fare=7.0),
        *(make_trip(fare=float(fare), origin=None) for fare in (*[5] * 8, 9, 9_000)),
    )
    assert_rows_equal(
        fare_quantiles_by_zone(clean_trips(trips_df)),
        [(1, 1, 7.0, 7.0, 7.0), (None, 10, 5.0, 9.0, 9_000.0)],
    )


def test_fare_drift_handles_skewed_fares_null_keys_and_single_row_group():
    trips_df = make_raw_trips(
        *[make_trip(fare=66.0, vendorid=1)] * 7,
        make_trip(fare=5.0),
        make_trip(fare=66.0),
        make_trip(fare=900.0, at=None),
    )
    assert_rows_equal(
        fare_distribution_drift(clean_trips(trips_df, "vendorid")),
        [(20251015, 1, 7, 0.1), (20251015, None, 2, 0.4), (None, None, 1, 0.9)],
    )


def test_distinct_estimates_are_within_tolerance_and_null_counts_exact(spark, data_dir):
    exact = {
        row[:3]: row[3]
        for row in run_sql(validation_sql.EXACT_COLUMN_PROFILE, data_dir)[1]
    }
    estimates = {
        row[:3]: row[3]
        for row in collect_rows(validation.trip_column_profile(spark, data_dir))
    }
    assert estimates == pytest.approx(exact, rel=0.03)


def test_pagerank_includes_dangling_zones_and_excludes_trips_with_null_zone():
    trips_df = make_raw_trips(
        make_trip(origin=1, destination=999),
        make_trip(origin=None, destination=5),
        make_trip(destination=None),
    )
    assert_rows_equal(
        compute_zone_pagerank(trip_totals(clean_trips(trips_df))),
        [(1, 1, 0, 1 / 2.85), (999, 0, 1, 1.85 / 2.85)],
    )


def make_metered_trips(count):
    """Yield trips priced at a $3 base fare plus $2.50 per mile and $0.50 per minute."""
    rng = random.Random(7)
    for _ in range(count):
        destination = rng.randint(1, 5)
        miles = round(destination * rng.uniform(1.8, 2.2), 1)
        minutes = round(miles * rng.uniform(3, 5))
        fare = 3 + 2.5 * miles + 0.5 * minutes
        tip = round(fare * rng.uniform(0, 0.25), 2)
        total = fare + tip + rng.choice([1.5, 4.0])
        yield make_trip(
            fare,
            miles,
            minutes=minutes,
            destination=destination,
            tip_amount=tip,
            total_amount=total,
        )


def test_forecast_learns_zone_peak_hour_from_training_window_only():
    training_window = TimeRange(datetime(2025, 3, 1), datetime(2025, 3, 9))
    peak_hour_trips = [
        make_trip(origin=zone, at=datetime(2025, 3, day, zone))
        for day in range(1, 9)
        for zone in (2, 20)
    ] * 5
    holdout_trips = [
        make_trip(origin=zone, at=datetime(2025, 3, 9, 12, 30)) for zone in (2, 77)
    ] * 50
    edge_case_trips = [
        make_trip(at=None),
        make_trip(origin=None, at=training_window.start),
        make_trip(origin=78, at=datetime(2009, 1, 1)),
    ]

    forecast_df = zone_demand_forecast(
        clean_trips(make_raw_trips(*peak_hour_trips, *holdout_trips, *edge_case_trips)),
        training_window,
        timedelta(days=1),
    )

    demand_by_zone_hour = {
        (zone, start.hour): demand for zone, start, *demand in forecast_df.collect()
    }
    assert set(demand_by_zone_hour) == {
        (zone, hour) for zone in (2, 20) for hour in range(24)
    }
    assert demand_by_zone_hour[2, 2] == pytest.approx([0, 5], abs=0.3)
    assert demand_by_zone_hour[2, 20] == pytest.approx([0, 0], abs=0.3)
    assert demand_by_zone_hour[2, 12] == pytest.approx([50, 0], abs=0.3)


def test_zones_with_identical_profiles_are_not_split_across_clusters():
    pickups = [(1, 8), (2, 8), (2, 8), (3, 22), (None, 8)]
    trips_df = make_raw_trips(
        *(
            make_trip(origin=zone, at=datetime(2025, 10, 1, hour))
            for zone, hour in pickups
        ),
        make_trip(at=None, origin=4),
    )
    clusters = {
        row.pickup_zone_id: (row.cluster, row.distance)
        for row in zone_demand_clusters(clean_trips(trips_df)).collect()
    }
    assert set(clusters) == {1, 2, 3}
    assert clusters[1] == clusters[2] != clusters[3]
    assert {distance for _, distance in clusters.values()} == {0}


def test_pm25_fit_recovers_known_coefficients_and_excludes_invalid_observations():
    rng = random.Random(9)
    taxi_rows, air_data, gauge_records = [], [], []
    for day in range(1, 15):
        noon = datetime(2025, 10, day, 12)
        date_key = 20251000 + day
        pickups = rng.choice([0, 10, 30])
        temperature = rng.randint(0, 20)
        wind = rng.randint(0, 9)
        pm25 = 20 + pickups // 10 + 2 * temperature - wind + 3 * (noon.weekday() >= 5)
        taxi_rows += [{"date_key": date_key, "total_trips": pickups}] if pickups else []
        air_data += [
            (date_key, 1, pm25),
            (date_key, 1, 501),
            (date_key, 1, None),
            (date_key, None, 400),
            (date_key + 100, 1, 400),
        ]
        gauge_records.append(
            {
                **make_gauge_record(day, noon, float(temperature)),
                "wind_speed_kmh": float(wind),
            }
        )
    air_data = make_df(
        GOLD_SCHEMAS[FACT_AIR],
        *(
            dict(zip(["date_key", "taxi_zone_id", "pm25"], row, strict=True))
            for row in air_data
        ),
    )

    fit_df = fit_pm25(
        build_pm25_observations(
            make_taxi_fact(*taxi_rows),
            air_data,
            records_to_samples(weather_records(*gauge_records)),
        )
    )

    expected_coefficients = {
        "intercept": 20.0,
        "zone_trips": 0.1,
        "temperature_c": 2.0,
        "wind_speed_kmh": -1.0,
        "is_weekend": 3.0,
    }
    assert_rows_equal(
        fit_df,
        [
            (term, coefficient, 14, 1.0)
            for term, coefficient in expected_coefficients.items()
        ],
    )
