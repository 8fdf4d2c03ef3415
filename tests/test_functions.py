import math
import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from citylake.analytics.weather import GAUGE_COLORS
from citylake.functions import air, dates, exact, formatting, geo, parsing, statistics
from tests.support import assert_rows_equal, collect_rows


@pytest.fixture
def apply(table):
    """Return a helper that applies a single-column function to the given values and collects the results."""

    def evaluate(column_fn, data_type, *values):
        return [
            result
            for (result,) in collect_rows(
                table(f"x {data_type}", *([x] for x in values)).select(column_fn("x"))
            )
        ]

    return evaluate


def test_round_to_hundredths_matches_python_round(apply):
    rng = random.Random(1)
    values = [n / 1000 for n in range(-20_005, 20_005, 10)] + [
        0.125,
        0.375,
        1e-320,
        2.0**46 - 0.125,
        1.7e308,
    ]
    values += [rng.uniform(-1, 1) * 10 ** rng.randint(-3, 17) for _ in range(3_000)]
    assert apply(exact.round_to_hundredths, "double", *values) == [
        round(value, 2) for value in values
    ]


@pytest.mark.parametrize("places", [1, 2])
def test_rounded_mean_matches_decimal_arithmetic(table, places):
    rng = random.Random(2)
    groups = {
        key: [
            Decimal(rng.randint(-9_999, 9_999)) / 100
            for _ in range(rng.choice([1, 2, 4]))
        ]
        for key in range(500)
    }
    df = table(
        "key int, x double",
        *((key, float(value)) for key, values in groups.items() for value in values),
    )
    quantum = Decimal(10) ** -places
    expected = {
        key: float((sum(values) / len(values)).quantize(quantum, ROUND_HALF_UP))
        for key, values in groups.items()
    }
    assert (
        dict(collect_rows(df.groupBy("key").agg(exact.rounded_mean("x", places))))
        == expected
    )


def test_exact_aggregates_skip_nulls_and_handle_extreme_values(table):
    df = table("key int, x double", (1, 0.1), (1, 0.2), (1, None), (2, None), (3, 1e30))
    aggregated_df = df.groupBy("key").agg(exact.exact_sum("x"), exact.exact_mean("x"))
    assert sorted(collect_rows(aggregated_df)) == [
        (1, 0.3, 0.15),
        (2, None, None),
        (3, pytest.approx(1e30), pytest.approx(1e30)),
    ]


def test_converts_to_and_from_date_keys(apply):
    assert apply(
        dates.date_key, "timestamp_ntz", datetime(2025, 1, 5, 23, 59), None
    ) == [20250105, None]
    assert apply(dates.date_key, "string", "2024-02-29") == [20240229]
    assert apply(dates.key_date, "int", 20240229, None) == [date(2024, 2, 29), None]
    assert apply(dates.key_day_text, "int", 20250105, None) == ["2025-01-05", "N/A"]
    assert apply(dates.key_month_text, "int", 20250105, None) == ["2025-01", "N/A"]
    assert apply(dates.key_digits, "int", 20250105, None) == ["20250105", "N/A"]


def test_timestamp_ntz_functions_ignore_dst(apply):
    new_york_dst_gap_time = datetime(2025, 3, 9, 2, 30)
    assert apply(dates.floor_to_hour, "timestamp_ntz", new_york_dst_gap_time, None) == [
        datetime(2025, 3, 9, 2),
        None,
    ]
    end_ts = dates.timestamp_ntz_literal(datetime(2025, 3, 9, 4))
    assert apply(
        lambda x: dates.minutes_between(x, end_ts),
        "timestamp_ntz",
        datetime(2025, 3, 9, 1),
    ) == [180]


def test_parses_only_plain_numbers(apply):
    assert apply(parsing.parse_number, "string", " 1.25 ", "-.5", "3", "1e2") == [
        1.25,
        -0.5,
        3,
        100,
    ]
    assert set(
        apply(
            parsing.parse_number,
            "string",
            "",
            "-",
            "n/a",
            "NaN",
            "Infinity",
            "1.5d",
            "1,5",
            None,
        )
    ) == {None}
    assert apply(
        parsing.parse_whole_number, "string", "2019 ", "2019.0", "2025 est.", "9" * 12
    ) == [2019, *[None] * 3]


def test_parses_only_valid_iso_dates_and_local_timestamps(apply):
    assert apply(parsing.parse_date, "string", "2024-02-29") == [date(2024, 2, 29)]
    assert set(
        apply(
            parsing.parse_date,
            "string",
            "2025-02-29",
            "2025-1-1",
            "2025",
            "0000-01-01",
            "",
            None,
        )
    ) == {None}
    assert apply(
        parsing.parse_wall_clock, "string", "2025-03-09T02:30", "2025-03-09T02:30:15"
    ) == [
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 3, 9, 2, 30, 15),
    ]
    invalid = [
        "2025-10-01T24:00",
        "2025-10-01 01:00",
        "2025-10-01T01:00Z",
        "2025-10-01T01:00\n",
        "2025-10-01",
        "n/a",
    ]
    assert set(apply(parsing.parse_wall_clock, "string", *invalid)) == {None}


def test_get_json_field_falls_back_to_default(apply):
    documents = ['{"a": {"b": "found"}}', '{"a": {"b": null}}', '{"a": 1}', "{", None]
    actual = apply(
        lambda x: parsing.get_json_field(x, "a", "b", default="none"),
        "string",
        *documents,
    )
    assert actual == ["found", "none", "none", "none", "none"]


def test_formats_display_strings(apply):
    assert apply(formatting.revenue_text, "double", 1234567.5, None) == [
        "$1,234,567.50",
        None,
    ]
    assert apply(formatting.fare_text, "double", 1234.5) == ["$1234.50"]
    assert apply(formatting.miles_text, "double", 4.8, 1200.0) == [
        "4.8 miles",
        "1200.0 miles",
    ]
    assert apply(formatting.percent_text, "double", 12.5) == ["12.50%"]
    assert apply(formatting.count_text, "bigint", 1234) == ["1,234"]
    assert apply(formatting.numbered_lines, "array<string>", ["a", "b"], []) == [
        "1. a\n2. b",
        "",
    ]


def test_great_circle_distances(table):
    pairs_df = table(
        "name string, a double, b double, c double, d double",
        ("same", 40.7, -74.0, 40.7, -74.0),
        ("date line", 0.0, 179.5, 0.0, -179.5),
        ("opposite", 40.7, -74.0, -40.7, 106.0),
        ("unknown", None, 0.0, 0.0, 0.0),
    )
    km_per_degree = math.radians(geo.EARTH_RADIUS_KM)
    expected = [
        ("same", 0.0),
        ("date line", km_per_degree),
        ("opposite", 180 * km_per_degree),
        ("unknown", None),
    ]
    assert dict(
        collect_rows(pairs_df.select("name", geo.haversine_km(*"abcd")))
    ) == pytest.approx(dict(expected))


def test_aqi_is_truncated_and_capped_at_100(apply):
    pm25_values = [0.0, 6.0, 12.0, 12.1, 23.7, 35.4, 35.5, 300.0, None]
    assert apply(air.aqi_from_pm25, "double", *pm25_values) == [
        0,
        25,
        50,
        50,
        75,
        100,
        100,
        100,
        None,
    ]


def test_normalize_parameter_lowercases_without_trimming(apply):
    assert apply(air.normalize_parameter, "string", "PM2.5", "NO2", "pm25 ") == [
        "pm25",
        "no2",
        "pm25 ",
    ]


def test_band_lower_bounds_are_inclusive(apply):
    colors = apply(
        GAUGE_COLORS["temperature_c"].label, "double", -0.1, 0.0, 10.0, 29.9, 30.0, None
    )
    assert colors == ["blue", "green", "yellow", "orange", "red", None]


def test_correlation_is_null_when_undefined(table):
    linear_rows = [("line", 1, 6), ("line", 2, 4), ("line", 3, 2)]
    degenerate_rows = [
        ("flat", 1, 5),
        ("flat", 2, 5),
        ("flat", 3, 5),
        ("short", 1, 1),
        ("short", 2, 2),
    ]
    df = table("key string, x int, y int", *linear_rows, *degenerate_rows)
    assert_rows_equal(
        df.groupBy("key").agg(statistics.correlation("x", "y")),
        [("line", -1.0), ("flat", None), ("short", None)],
    )
