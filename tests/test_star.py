from datetime import date
from decimal import Decimal

from pyspark.sql.functions import col, desc, floor

from citylake import frames
from citylake.joins import inner_join_lookup
from citylake.operators import air, cleaning, dimensions, stations, taxi
from citylake.sources.air import (
    parse_daily_readings,
    parse_sensor_listings,
    station_listings,
)
from tests.builders import (
    make_raw_trips,
    make_reading_pages,
    station,
    make_station_pages,
    taxi_zones,
    make_trip,
)
from tests.support import assert_rows_equal, collect_rows


def test_cleaning_drops_only_trips_without_positive_distance_and_fare():
    invalid_trips = [make_trip(fare=value) for value in (0.0, -5.0, None)] + [
        make_trip(miles=value) for value in (0.0, -1.0, None)
    ]
    valid_trips = [
        make_trip(),
        make_trip(),
        make_trip(at=None),
        make_trip(origin=None),
        make_trip(miles=250_000.0),
    ]
    assert cleaning.clean_trips(
        make_raw_trips(*invalid_trips, *valid_trips)
    ).count() == len(valid_trips)


def test_taxi_fact_keeps_null_keys_and_rounds_half_up():
    trips = make_raw_trips(
        make_trip(fare=1.0, miles=0.1, passenger_count=2**31 - 1, tip_amount=0.1),
        make_trip(fare=1.01, miles=0.2, passenger_count=1),
        make_trip(at=None, origin=None),
    )
    assert_rows_equal(
        taxi.fact_taxi_daily(cleaning.clean_trips(trips)),
        [
            (20251015, 1, 2, 2, 2**31, 0.3, 2.01, 0.1, 0.15, 1.01),
            (None, None, 2, 1, None, 2.0, 10.0, None, 2.0, 10.0),
        ],
    )


def test_roll_up_of_partial_facts_matches_full_aggregation():
    first_batch = cleaning.clean_trips(
        make_raw_trips(make_trip(fare=1.0), make_trip(fare=1.01))
    )
    second_batch = cleaning.clean_trips(make_raw_trips(make_trip(fare=1.0)))
    partial_facts = taxi.fact_taxi_daily(first_batch).union(
        taxi.fact_taxi_daily(second_batch)
    )
    assert_rows_equal(
        taxi.roll_up(partial_facts),
        taxi.fact_taxi_daily(first_batch.union(second_batch)),
    )


def test_dim_date_uses_iso_weeks_and_numbers_weekdays_from_sunday(spark):
    rows_by_date_key = {
        row.date_key: tuple(row)[1:] for row in dimensions.dim_date(spark).collect()
    }
    assert len(rows_by_date_key) == 730
    assert rows_by_date_key[20250105] == (
        date(2025, 1, 5),
        2025,
        1,
        1,
        "January",
        1,
        1,
        "Sunday",
        True,
    )
    assert rows_by_date_key[20251229] == (
        date(2025, 12, 29),
        2025,
        4,
        12,
        "December",
        1,
        2,
        "Monday",
        False,
    )


def test_invalid_fx_rates_are_kept_in_silver_and_dropped_in_gold(table):
    raw_rates = [" 1.2345675 ", "n/a", "", None, "10000", "0.9"]
    raw_df = table(
        "time_period date, obs_value string",
        *((date(2025 - n, 1, 1), rate) for n, rate in enumerate(raw_rates)),
    )
    cleaned_df = cleaning.clean_fx(raw_df)
    assert cleaned_df.count() == 5
    assert_rows_equal(
        dimensions.dim_fx(cleaned_df),
        [
            (0, date(2020, 1, 1), Decimal("0.9")),
            (1, date(2025, 1, 1), Decimal("1.234568")),
        ],
    )


def test_dim_gdp_requires_valid_value_but_allows_null_year(table):
    rows = [
        ("A", "2020 ", 1.005),
        ("A", "soon", 2.0),
        ("A", "later", 2.0),
        ("A", "2021", None),
        ("A", "2022", 1e18),
    ]
    dim_df = dimensions.dim_gdp(
        cleaning.clean_gdp(table("id string, date string, value double", *rows))
    )
    assert_rows_equal(
        dim_df,
        [
            (0, None, "A", Decimal(2)),
            (1, None, "A", Decimal(2)),
            (2, 2020, "A", Decimal("1.01")),
        ],
    )


def test_surrogate_keys_do_not_depend_on_order_or_partitioning(spark):
    shuffled_df = spark.range(100).repartition(7).sortWithinPartitions(desc("id"))
    keyed_df = frames.with_surrogate_key(
        shuffled_df, "key", block=floor(col("id") / 30)
    )
    assert_rows_equal(keyed_df, [(n, n) for n in range(100)])


def test_inner_join_lookup_drops_unmatched_and_null_keys(table):
    df = table("key int", [1], [1], [2], [None])
    lookup_df = table("key int, name string", (1, None), (3, "c"), (None, "n"))
    assert_rows_equal(inner_join_lookup(df, lookup_df, "key"), [(1, None), (1, None)])


def test_combine_single_row_dfs_returns_nulls_for_empty_input(table):
    assert_rows_equal(
        frames.combine_single_row_dfs(
            table("a int", [1]), table("b string"), table("c int", [3])
        ),
        [(1, None, 3)],
    )


def test_stations_and_sensors_are_deduplicated_by_first_listing():
    pages = make_station_pages(
        [
            station(1, {}, name="No sensors yet"),
            station(1, {10: "PM2.5", 11: "co"}, latitude=None, name="First"),
        ],
        [station(1, {11: "no2"}, name="Later"), station(2, {10: "o3", 20: "O3"})],
    )
    listings = parse_sensor_listings(pages)
    dim_df = stations.dim_zone(listings, taxi_zones((7, 41.0, -74.0)))
    assert_rows_equal(
        dim_df,
        [
            (1, 1, "First", "Unknown", None, "Unknown", None, -74.0),
            (2, 2, "Pier", "North", 7, "Zone 7", 40.7, -74.0),
        ],
    )
    assert_rows_equal(
        stations.pollutant_sensors(listings, dim_df),
        [(10, 1, None, "pm25"), (20, 2, 7, "o3")],
    )


def test_radius_filter_uses_first_listing_even_without_sensors():
    pages = make_station_pages(
        [station(1, {}), station(2, {}, latitude=42.0), station(3, {}, latitude=None)],
        [station(2, {})],
    )
    assert collect_rows(
        stations.stations_in_radius(station_listings(pages)), "location_id"
    ) == [(1,)]


def test_air_fact_applies_range_checks_after_averaging(table):
    sensors = table(
        "sensor_id bigint, location_id bigint, taxi_zone_id bigint, parameter string",
        (1, 9, None, "pm25"),
        (2, 9, None, "pm25"),
        (3, 9, None, "no2"),
    )
    pages = make_reading_pages(
        (
            1,
            {
                "2025-10-01": -4.0,
                "2025-10-02": -1.0,
                "2025-10-03": 99999.0,
                "2025-10-04": -0.04,
                "2025-10-05": 3e38,
            },
        ),
        (2, {"2025-10-01": 10.0}),
        (3, {"2025-10-02": -0.25}),
        (4, {"2025-10-09": 1.0}),
    )
    assert_rows_equal(
        air.fact_air_quality_daily(parse_daily_readings(pages), sensors).drop(
            "location_id", "taxi_zone_id"
        ),
        [
            (20251001, Decimal("3.0"), None, None, 12),
            (20251002, None, Decimal("-0.3"), None, None),
            (20251003, None, None, None, 100),
            (20251004, Decimal("0.0"), None, None, 0),
            (20251005, None, None, None, 100),
        ],
    )


def test_lookback_window_bounds_are_inclusive(table):
    readings = table(
        "reading_date date", *([date(2025, 10, day)] for day in range(1, 9))
    )
    recent_readings = air.filter_recent_readings(readings, date(2025, 10, 6), days=2)
    assert_rows_equal(recent_readings, [[date(2025, 10, day)] for day in (4, 5, 6)])
