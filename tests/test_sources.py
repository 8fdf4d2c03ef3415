import json
from dataclasses import replace
from datetime import date, datetime

import pytest

from citylake.quality.presets import DECLARATIVE_SUITE, SERVICE_SUITE
from citylake.quality.suites import run_suites
from citylake.sources import air, economy
from citylake.sources.failover import MissingSourceError, load_table
from citylake.sources.inputs import TRIPS
from citylake.sources.payloads import with_parsed_payload
from citylake.sources.sample import generate_sample_taxi_fact
from citylake.sources.weather import (
    DENSE_FORMAT,
    NO_POINTS_MESSAGE,
    FETCH_FAILED_MESSAGE,
    SPARSE_FORMAT,
    deduplicate_polls,
)
from tests.builders import (
    make_poll,
    make_raw_trips,
    make_reading_pages,
    station,
    make_station_pages,
    make_trip,
    weather_polls,
)
from tests.support import assert_rows_equal, collect_rows

HOURS = ["2025-10-01T00:00", "2025-10-01T01:00", "2025-10-01T02:00"]


def test_payload_parsing_requires_exactly_one_json_value(table):
    valid_json = '{"values": [1, 2]}'
    # These payloads are intentionally malformed.
    malformed_payloads = [
        valid_json[:-1],
        valid_json[:-2],
        valid_json + "}",
        valid_json + "]",
        valid_json + " x",
        f"{valid_json},{valid_json}",
        f"[{valid_json}]",
    ]
    malformed_payloads += [
        "{'values': [1]}",
        '{"other": NaN, "values": [1]}',
        "<html></html>",
        "",
        None,
    ]
    malformed_payloads += [
        valid_json + '],"x":[2',
        valid_json + "]} x",
        '{}],"content":[{},' + valid_json,
        valid_json + ',{"_seal":"1"}]}',
    ]
    pages = table(
        "payload string",
        [f" {valid_json}\n"],
        *([payload] for payload in malformed_payloads),
    )
    assert collect_rows(
        with_parsed_payload(pages, "struct<values: array<int>>"), "document.values"
    ) == [([1, 2],)]
    assert (
        with_parsed_payload(
            pages, "struct<values: array<int>>", keep_unreadable=True
        ).count()
        == len(malformed_payloads) + 1
    )


def test_sensor_listings_default_missing_fields_and_preserve_positions():
    minimal_station = {
        "id": 3,
        "sensors": [{"id": 30}, {"id": 31, "parameter": {"name": None}}],
    }
    listings = air.parse_sensor_listings(
        make_station_pages(
            [station(1, {}), station(2**40, {20: "NO2 "}, name=""), minimal_station]
        )
    )
    assert_rows_equal(
        listings,
        [
            (0, 1, 0, 2**40, "", 20, "NO2 ", 40.7, -74.0),
            (0, 2, 0, 3, "Unknown", 30, "unknown", None, None),
            (0, 2, 1, 3, "Unknown", 31, "unknown", None, None),
        ],
    )


def test_failed_response_yields_no_rows_even_with_valid_body():
    pages = make_station_pages([station(1, {10: "pm25"})]).replace(
        200, 503, "http_status"
    )
    assert air.parse_sensor_listings(pages).isEmpty()


def test_readings_preserve_local_date_and_drop_null_values_and_invalid_dates():
    values = {
        "2025-09-31T00:00:00-04:00": 1.0,
        "": 2.0,
        "2025-10-02": None,
        "2025-10-01T23:00:00-04:00": 2.675,
    }
    assert_rows_equal(
        air.parse_daily_readings(make_reading_pages((2**40, values))),
        [(0, 3, 2**40, date(2025, 10, 1), 2.67)],
    )


def test_short_array_truncates_sparse_poll_and_is_padded_in_dense_poll():
    polls = weather_polls(
        make_poll(
            1, HOURS, temperature_2m=[5.0, None], wind_speed_10m=[1.0, 2.0, 3.0, 4.0]
        )
    )
    sparse_df = SPARSE_FORMAT.parse(polls).select(
        "hour_pos", "temperature_c", "humidity_pct", "wind_speed_kmh"
    )
    dense_df = DENSE_FORMAT.parse(polls).select(
        "hour_pos", "temperature_c", "humidity_percent", "wind_speed_kmh"
    )
    assert_rows_equal(sparse_df, [(0, 5.0, None, 1.0), (1, None, None, 2.0)])
    assert_rows_equal(
        dense_df, [(0, 5.0, 0.0, 1.0), (1, None, 0.0, 2.0), (2, 0.0, 0.0, 3.0)]
    )


def test_invalid_timestamps_and_duplicate_polls_are_dropped():
    poll = make_poll(
        1, ["n/a", None, HOURS[0], HOURS[0]], temperature_2m=[1.0, 2.0, 3.0, 4.0]
    )
    hourly_df = SPARSE_FORMAT.parse(deduplicate_polls(weather_polls(poll, poll)))
    assert_rows_equal(
        hourly_df.select("hour_pos", "temperature_c"), [(2, 3.0), (3, 4.0)]
    )


def test_timestamps_are_converted_from_source_timezone_to_utc():
    hourly_df = replace(SPARSE_FORMAT, source_tz="America/New_York").parse(
        weather_polls(make_poll(1, HOURS[:1]))
    )
    assert collect_rows(hourly_df, "ts") == [(datetime(2025, 10, 1, 4),)]


def test_poll_outcomes_include_failure_reason():
    valid_poll = make_poll(1, [*HOURS, "n/a"])
    polls = weather_polls(
        valid_poll,
        valid_poll,
        make_poll(2, HOURS, temperature_2m=[]),
        make_poll(3, HOURS, status=None),
        {**make_poll(4, []), "payload": " { } "},
        {**make_poll(5, []), "payload": '{"note": null}'},
    )
    assert_rows_equal(
        SPARSE_FORMAT.outcomes(polls).drop("location"),
        [
            (1, "success", 4, 3, None),
            (2, "failed", 3, 0, NO_POINTS_MESSAGE),
            (3, "failed", 0, 0, FETCH_FAILED_MESSAGE),
            (4, "failed", 0, 0, FETCH_FAILED_MESSAGE),
            (5, "failed", 0, 0, NO_POINTS_MESSAGE),
        ],
    )


def test_gdp_pages_without_record_list_yield_no_rows(table):
    record = {
        "indicator": {"id": "GDP"},
        "country": {"id": "Ré"},
        "countryiso3code": "",
        "date": "2020 ",
        "value": 1.5,
    }
    payloads = [
        [{}, [record, {}]],
        [{}, None],
        [{"message": "error"}],
        [{}, record],
        {"detail": "error"},
    ]
    pages = table(
        "page_id bigint, payload string", *enumerate(map(json.dumps, payloads))
    )
    assert_rows_equal(
        economy.parse_gdp_records(pages),
        [(0, 0, "Ré", "", "2020 ", 1.5, "GDP", None), (0, 1, *[None] * 6)],
    )


def test_fx_parsing_skips_headers_and_malformed_lines(table):
    lines = [
        "Notes,about the series",
        "KEY,FREQ,CURRENCY,CURRENCY_DENOM,TITLE,TIME_PERIOD,OBS_VALUE,OBS_STATUS",
        'K,D,XAA,EUR,"The ""crown"", daily",2025-01-02, 1.5 ,A',
        "K,D,XAA,EUR,Crown,2025-01-03,n/a,",
        "K,D,XAA,EUR,Crown,2025-02-30,1.5,A",
        "K,D,XAA,EUR,Crown,2025-01-06,1.5",
        "K,D,XAA,EUR,Crown,2025-01-07,1.5,A,surplus",
        "",
    ]
    files = table(
        "file_id bigint, body string", (1, "\r\n".join(lines)), (2, ""), (3, None)
    )
    assert_rows_equal(
        economy.parse_fx_observations(files),
        [
            (1, date(2025, 1, 2), 1.5, "D", "XAA"),
            (1, date(2025, 1, 3), None, "D", "XAA"),
        ],
    )


def test_auto_uses_first_available_source_and_explicit_source_never_falls_back(
    spark, folder
):
    sources = {
        name: (folder / name).path for name in ("absent", "hollow", "first", "second")
    }
    (folder / "hollow").make_folder()
    spark.range(1).write.parquet(sources["first"])
    spark.range(2).write.parquet(sources["second"])
    assert load_table(spark, sources).source == "first"
    assert load_table(spark, sources, "second").rows.count() == 2
    with pytest.raises(MissingSourceError):
        load_table(spark, sources, "absent")
    with pytest.raises(ValueError, match="unknown source"):
        load_table(spark, sources, "sample")


def test_sample_data_is_deterministic_and_null_fares_fail_only_strict_suite(spark):
    sample_df = generate_sample_taxi_fact(spark, rows=200, null_fares=5)
    assert_rows_equal(
        sample_df, generate_sample_taxi_fact(spark, rows=200, null_fares=5)
    )
    failures = run_suites(sample_df, [SERVICE_SUITE, DECLARATIVE_SUITE]).filter(
        "NOT passed"
    )
    assert collect_rows(failures, "check_name", "unexpected_count") == [
        ("values_between(avg_fare)", 5)
    ]


@pytest.mark.parametrize("stored_type", ["bigint", "double"])
def test_trip_reader_casts_numeric_columns_to_expected_schema(
    spark, tmp_path, stored_type
):
    trips = make_raw_trips(make_trip(passenger_count=3))
    source_df = trips.withColumn(
        "passenger_count", trips.passenger_count.cast(stored_type)
    )
    source_df.write.parquet(str(tmp_path / TRIPS.name))
    actual_df = TRIPS.read(spark, str(tmp_path))
    assert (actual_df.dtypes, actual_df.collect()) == (trips.dtypes, trips.collect())
