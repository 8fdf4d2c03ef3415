from datetime import datetime, timedelta

from citylake.analytics import weather
from citylake.operators import series
from citylake.operators.series import TimeRange
from citylake.sources.weather import SPARSE_FORMAT
from tests.builders import (
    NOON,
    make_gauge_record,
    make_poll,
    weather_polls,
    weather_records,
)
from tests.support import assert_rows_equal, collect_rows

HOUR = timedelta(hours=1)
SECOND = timedelta(seconds=1)


def make_samples(*gauge_records):
    return series.records_to_samples(weather_records(*gauge_records))


def test_points_keep_latest_write_per_field_and_second():
    samples = make_samples(
        make_gauge_record(2, NOON + SECOND / 2, 12.0),
        make_gauge_record(1, NOON, 10.0, 50.0),
        make_gauge_record(3),
        make_gauge_record(4, NOON, 1.0, None, "pier"),
    )
    assert_rows_equal(
        series.points(samples),
        [
            ("Pier", "temperature_c", NOON, 12.0, 2),
            ("Pier", "humidity_pct", NOON, 50.0, 1),
            ("pier", "temperature_c", NOON, 1.0, 4),
        ],
    )


def test_points_keep_last_non_null_value_within_poll():
    polls = weather_polls(
        make_poll(2, ["2025-10-15T12:00"] * 3, temperature_2m=[1.0, 2.0, None]),
        make_poll(1, ["2025-10-15T12:00:00"] * 4, temperature_2m=[7.0] * 4),
    )
    assert_rows_equal(
        series.points(series.polls_to_samples(SPARSE_FORMAT.parse(polls))),
        [("Pier", "temperature_c", NOON, 2.0, 2)],
    )


def test_hourly_window_includes_start_and_is_labelled_by_end_time():
    start = datetime(2025, 3, 9, 1)
    samples = make_samples(
        make_gauge_record(1, start, 1.0),
        make_gauge_record(2, start + HOUR - SECOND, 2.0),
        make_gauge_record(3, start + HOUR, 9.0),
    )
    assert_rows_equal(
        series.hourly_mean(samples, weather.CHARTED_FIELDS),
        [
            ("Pier", "temperature_c", start + HOUR, 2, 1.5),
            ("Pier", "temperature_c", start + 2 * HOUR, 1, 9.0),
        ],
    )


def test_series_slice_includes_start_and_excludes_stop():
    samples = make_samples(
        *(make_gauge_record(n, NOON + n * HOUR, float(n)) for n in range(-1, 3))
    )
    sliced_df = series.series_slice(
        samples, "temperature_c", TimeRange(NOON, NOON + 2 * HOUR)
    )
    assert sorted(collect_rows(sliced_df, "value")) == [(0.0,), (1.0,)]


def test_latest_reading_excludes_stale_points_and_forecasts():
    samples = make_samples(
        make_gauge_record(1, NOON - 2 * HOUR, 1.0, location="quiet"),
        make_gauge_record(2, NOON, 2.0, location="quiet"),
        make_gauge_record(9, NOON - HOUR, 5.0, 80.0),
        make_gauge_record(3, NOON - SECOND, 25.0),
    )
    assert_rows_equal(
        weather.latest_reading(samples, NOON),
        [
            ("Pier", "temperature_c", NOON - SECOND, 25.0, "orange"),
            ("Pier", "humidity_pct", NOON - HOUR, 80.0, "blue"),
        ],
    )


def test_city_weather_weights_locations_equally_regardless_of_row_count(table):
    df = table(
        "day int, location string, temperature_c double",
        *[(1, "busy", 10.0)] * 5,
        (1, "calm", 20.0)
    )
    assert_rows_equal(weather.city_weather(df, "day", ["temperature_c"]), [(1, 15.0)])


def test_revisions_compare_first_and_last_reported_values():
    timestamps = ["2025-10-01T00:00", "2025-10-01T01:00", "2025-10-01T02:00"]
    first_poll = make_poll(1, timestamps, temperature_2m=[1.0, 1.0, 1.0])
    polls = weather_polls(
        first_poll,
        first_poll,
        make_poll(2, timestamps, temperature_2m=[9.0, 9.0, None]),
        make_poll(3, timestamps, temperature_2m=[1.0, 4.0, None]),
    )
    assert_rows_equal(
        weather.summarize_weather_revisions(SPARSE_FORMAT.parse(polls)),
        [("Pier", "temperature_c", 3, 2, 1, 1.5, 3.0)],
    )
