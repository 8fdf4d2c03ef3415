from datetime import date
from decimal import Decimal

from citylake.analytics import currency, periods, sensors, traffic_air, zones
from citylake.reports import summary
from citylake.tables import FACT_AIR, GOLD_SCHEMAS
from tests.builders import make_df, make_taxi_fact, taxi_zones
from tests.support import assert_rows_equal, collect_rows

FX_RATE_SCHEMA = "fx_date date, usd_eur_rate decimal(10,6)"


def make_air_fact(*rows):
    return make_df(GOLD_SCHEMAS[FACT_AIR], *rows)


def test_flags_days_above_threshold_as_complete_and_drops_days_without_fx_rate(table):
    taxi_df = make_taxi_fact(
        {"date_key": 20251001, "total_trips": 10_000, "avg_fare": 30.0},
        {"date_key": 20251002, "total_trips": 10_001, "avg_fare": 30.0},
        {"date_key": 20251004},
        {"date_key": None},
    )
    rates_df = table(
        FX_RATE_SCHEMA,
        (date(2025, 10, 1), Decimal("1.2")),
        (date(2025, 10, 2), Decimal(0)),
    )
    assert_rows_equal(
        currency.fare_usd_eur(taxi_df, rates_df),
        [
            (20251001, False, 0, 10_000, 30.0, 1.2, 25.0),
            (20251002, True, 0, 10_001, 30.0, 0.0, None),
        ],
    )


def test_asof_conversion_uses_latest_rate_on_or_before_date(table):
    taxi_df = make_taxi_fact(
        *(
            {"date_key": key}
            for key in (None, 20251002, 20251003, 20251005, 20251006, 20400101)
        )
    )
    friday = date(2025, 10, 3)
    monday = date(2025, 10, 6)
    converted_df = currency.convert_revenue_to_eur_asof(
        taxi_df, table(FX_RATE_SCHEMA, (friday, Decimal(2)), (monday, Decimal(4)))
    )
    assert_rows_equal(
        converted_df.select("date_key", "rate_date", "revenue_eur"),
        [
            (None, None, None),
            (20251002, None, None),
            (20251003, friday, 5.0),
            (20251005, friday, 5.0),
            (20251006, monday, 2.5),
            (20400101, monday, 2.5),
        ],
    )


def test_top_zones_are_selected_before_join_and_null_keys_do_not_match():
    taxi_df = make_taxi_fact(
        *(
            {"pickup_zone_id": zone, "total_trips": trips}
            for zone, trips in [(None, 9), (1, 8), (2, 4), (3, 2)]
        )
    )
    air_df = make_air_fact(
        *({"taxi_zone_id": zone, "pm25": Decimal(5)} for zone in (None, 2, 3))
    )
    assert_rows_equal(
        zones.zone_demand_vs_pollution(taxi_df, air_df, count=3),
        [(2, 4, 10.0, 5.0, 100.0, 100.0)],
    )


def test_zone_ranking_breaks_ties_by_id_with_nulls_last():
    taxi_df = make_taxi_fact(
        {"pickup_zone_id": None}, {"pickup_zone_id": 5}, {"pickup_zone_id": 4}
    )
    assert_rows_equal(
        zones.top_pickup_zones(taxi_df).select("place", "pickup_zone_id"),
        [(1, 4), (2, 5), (3, None)],
    )


def test_rollup_distinguishes_null_zone_from_subtotal():
    taxi_df = make_taxi_fact(
        {"pickup_zone_id": 1, "total_tips": 2.0},
        {"pickup_zone_id": 999},
        {"pickup_zone_id": None},
    )
    assert_rows_equal(
        zones.fare_by_zone_rollup(taxi_df, taxi_zones((1, 40.7, -74.0))).drop(
            "total_fare", "fare_per_trip"
        ),
        [
            ("zone", "North", 1, 1, 2.0),
            ("zone", "Unknown", 999, 1, 0.0),
            ("zone", "Unknown", None, 1, 0.0),
            ("borough", "North", None, 1, 2.0),
            ("borough", "Unknown", None, 2, 0.0),
            ("total", None, None, 3, 2.0),
        ],
    )


def test_empty_air_fact_does_not_affect_taxi_metrics():
    taxi_df = make_taxi_fact({}, {"date_key": None, "total_trips": 3})
    air_df = make_air_fact()
    empty_profile = (0, None, None, "N/A", "N/A")
    assert_rows_equal(
        periods.period_profile(taxi_df, air_df),
        [
            ("taxi", 1, 20251015, 20251015, "2025-10-15", "2025-10-15"),
            ("air", *empty_profile),
            ("common", *empty_profile),
        ],
    )
    assert_rows_equal(
        traffic_air.traffic_air_summary(
            traffic_air.daily_trips(taxi_df), traffic_air.daily_pm25(air_df)
        ),
        [
            ("trips", 2, 20251015, 20251015, 2.0, 3.0, 200 / 3),
            ("pm25", 0, None, None, 0.0, 0.0, 0.0),
        ],
    )


def test_coverage_reports_inactive_sensors_unknown_sensors_and_gaps(table):
    sensor_days = [(1, 1), (1, 1), (1, 2), (1, 6), (3, 4)]
    readings_df = table(
        "sensor_id int, reading_date date, value double",
        *((s, date(2025, 10, d), 1.0) for s, d in sensor_days),
    )
    coverage_df = sensors.sensor_coverage(
        readings_df, table("sensor_id int, location_id int", (1, 10), (2, 20))
    )
    assert_rows_equal(
        coverage_df.drop("first_date", "last_date"),
        [(1, 10, 4, 3, 3), (2, 20, 0, 0, None), (3, None, 1, 1, 0)],
    )


def test_revenue_ranking_breaks_ties_by_lowest_key_with_nulls_last():
    taxi_df = make_taxi_fact(
        {"pickup_zone_id": None, "total_trips": 1, "total_fare": 1234.5},
        {"pickup_zone_id": 8, "total_trips": 2, "total_fare": 1234.5},
        {"pickup_zone_id": 7, "total_trips": 3, "total_fare": 1234.5},
        {"date_key": None, "total_trips": 4, "avg_fare": 1234.5},
    )
    assert collect_rows(
        summary.top_revenue_records(taxi_df).orderBy("place"),
        "date",
        "trips",
        "revenue",
        "avg_fare",
    ) == [
        ("20251015", 3, "$1,234.50", "$10.00"),
        ("20251015", 2, "$1,234.50", "$10.00"),
        ("20251015", 1, "$1,234.50", "$10.00"),
        ("N/A", 4, "$10.00", "$1234.50"),
    ]
    assert_rows_equal(
        summary.monthly_summaries(taxi_df).select("period", "peak_trips"),
        [("2025-10", 3), ("N/A", 4)],
    )


def test_correlation_is_computed_separately_for_complete_and_incomplete_days():
    daily_metrics = {
        20251001: (20_000, 5),
        20251002: (30_000, 15),
        20251003: (40_000, 10),
        20251006: (7, 99),
    }
    taxi_df = make_taxi_fact(
        *(
            {"date_key": day, "total_trips": trips}
            for day, (trips, _) in daily_metrics.items()
        )
    )
    air_df = make_air_fact(
        *(
            {"date_key": day, "pm25": Decimal(pm25)}
            for day, (_, pm25) in daily_metrics.items()
        )
    )
    assert_rows_equal(
        traffic_air.traffic_air_correlation(taxi_df, air_df)
        .filter("day_type = 'all'")
        .drop("day_type"),
        [(True, 3, 30_000.0, 10.0, 0.5), (False, 1, 7.0, 99.0, None)],
    )


def test_invalid_date_key_has_null_day_of_week():
    air_df = make_air_fact(
        *(
            {"date_key": day, "pm25": Decimal(1)}
            for day in (20251399, 20250229, 20251005)
        )
    )
    assert_rows_equal(
        traffic_air.daily_pm25(air_df).drop("avg_pm25"),
        [(20251399, None), (20250229, None), (20251005, 1)],
    )
