from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from citylake.jobs.air import load_air_fact, get_air_fact_table
from citylake.jobs.deliveries import merge_trips, get_taxi_fact_table
from citylake.operators.series import points
from citylake.sources.air import parse_daily_readings
from citylake.sources.inputs import WEATHER_FEED
from citylake.storage.warehouse import SILVER
from citylake.streaming import air, trips, weather
from citylake.streaming.closed_hours import FinalizedHourTables
from citylake.streaming.landing import RUN_ONCE, Schedule
from citylake.tables import CLEANED_TRIPS
from tests.builders import (
    NOON,
    make_gauge_record,
    make_poll,
    make_raw_trips,
    make_reading_pages,
    make_df,
    make_trip,
    weather_polls,
    weather_records,
)
from tests.support import assert_rows_equal, collect_rows

HOUR = timedelta(hours=1)


@pytest.fixture
def landing(tmp_path):
    return str(tmp_path / "landing")


@pytest.fixture
def land(landing):
    """Return a function that appends a DataFrame to the landing folder as a single Parquet file."""
    return lambda df: df.coalesce(1).write.mode("append").parquet(landing)


def test_batch_replay_after_crash_is_idempotent(landing, land, warehouse, monkeypatch):
    def merge_then_crash(*args):
        merge_trips(*args)
        raise InterruptedError

    land(
        make_raw_trips(
            make_trip(fare=1.0),
            make_trip(fare=1.0),
            make_trip(at=datetime(2031, 1, 1)),
            make_trip(fare=-1.0),
        )
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(trips, "merge_trips", merge_then_crash)
        trips.stream_trips_to_gold(landing, warehouse, RUN_ONCE).awaitTermination()
    land(make_raw_trips(make_trip(fare=1.02)))

    trips.stream_trips_to_gold(landing, warehouse, RUN_ONCE).awaitTermination()

    fact_df = get_taxi_fact_table(warehouse).read()
    assert_rows_equal(
        fact_df.select("date_key", "total_trips", "avg_fare"),
        [(20251015, 3, 1.01), (20310101, 1, 10.0)],
    )
    assert warehouse.read(SILVER, CLEANED_TRIPS).count() == 4


def test_late_invalid_trip_fails_hourly_quality_check(landing, land, warehouse):
    land(make_raw_trips(make_trip()))
    land(make_raw_trips(make_trip(fare=0.5)))
    trips.stream_trip_quality(
        landing, warehouse, Schedule(max_files=1)
    ).awaitTermination()
    assert collect_rows(
        trips.trip_quality_table(warehouse).read(), "row_count", "bad_fare", "passed"
    ) == [(2, 1, False)]


def test_negative_mean_is_null_until_later_readings_make_it_valid(
    landing, land, warehouse, table
):
    sensors_df = table(
        "sensor_id bigint, location_id bigint, taxi_zone_id bigint, parameter string",
        (1, 9, 4, "pm25"),
    )
    for value, expected in [(-4.0, (None, None)), (10.0, (Decimal(3), 12))]:
        land(make_reading_pages((1, {"2025-08-01": value})))
        air.stream_air_quality(
            landing, sensors_df, warehouse, RUN_ONCE
        ).awaitTermination()
        assert collect_rows(get_air_fact_table(warehouse).read(), "pm25", "aqi") == [
            expected
        ]


def test_station_readings_merge_into_full_load_without_rewriting_other_buckets(
    landing, land, warehouse, table
):
    schema = (
        "sensor_id bigint, location_id bigint, taxi_zone_id bigint, parameter string"
    )
    sensors_df = table(schema, *((n, n, 4, "pm25") for n in range(30)))
    history_df = parse_daily_readings(
        make_reading_pages(*((n, {"2025-08-01": 2.0}) for n in range(30)))
    )
    files_before = set(load_air_fact(history_df, sensors_df, warehouse).inputFiles())
    land(make_reading_pages((7, {"2025-08-01": 4.0})))
    air.stream_air_quality(landing, sensors_df, warehouse, RUN_ONCE).awaitTermination()
    fact_df = get_air_fact_table(warehouse).read()
    assert_rows_equal(
        fact_df.select("location_id", "pm25"),
        [(n, Decimal(3 if n == 7 else 2)) for n in range(30)],
    )
    assert (
        len(files_before & set(fact_df.inputFiles())) == warehouse.station_buckets - 1
    )


def test_running_poll_stream_logs_each_run_and_ignores_stale_poll(
    spark, landing, land, store, folder
):
    land(weather_polls(make_poll(2, ["2025-10-15T12:00"], temperature_2m=[12.0])))
    query = weather.stream_polls(
        landing, store, folder / "runs", Schedule("100 milliseconds")
    )
    try:
        query.processAllAvailable()
        for poll in (
            make_poll(3, [], status=500),
            make_poll(1, ["2025-10-15T12:00"], temperature_2m=[10.0]),
        ):
            land(weather_polls(poll))
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(points(store.read()), [("Pier", "temperature_c", NOON, 12.0, 2)])
    runs_df = spark.read.parquet((folder / "runs").path).orderBy("batch")
    assert collect_rows(runs_df, "status", "records_written") == [
        ("success", 1),
        ("failed", 0),
        ("success", 1),
    ]


def test_correction_replaces_original_point_in_hourly_mean(
    landing, land, store, folder
):
    late_evening = datetime(2025, 10, 15, 23, 30)
    first_batch = [
        make_gauge_record(1, late_evening, 10.0),
        make_gauge_record(2, late_evening + HOUR / 4, 20.0),
        make_gauge_record(3, late_evening + HOUR, 5.0),
    ]
    for batch in (
        first_batch,
        [make_gauge_record(4, late_evening, 30.0), first_batch[0]],
    ):
        land(weather_records(*batch))
        weather.stream_hourly_mean(
            landing, store, folder / "means", RUN_ONCE
        ).awaitTermination()
    assert_rows_equal(
        weather.read_hourly_means(folder / "means").drop("location", "field"),
        [(datetime(2025, 10, 16, 0), 2, 25.0), (datetime(2025, 10, 16, 1), 1, 5.0)],
    )


@pytest.mark.parametrize("small_batch", [0, weather.SMALL_BATCH_RECORDS])
def test_hourly_mean_ignores_invalid_records_and_recomputes_only_affected_hours(
    landing, land, store, folder, monkeypatch, small_batch
):
    monkeypatch.setattr(weather, "SMALL_BATCH_RECORDS", small_batch)
    # The second of these hours does not exist in the session time zone (DST gap).
    pre_epoch_hour = datetime(1969, 12, 31, 23)
    dst_gap_hour = datetime(2025, 3, 9, 2)
    valid_records = [
        make_gauge_record(1, NOON, 10.0, 50.0),
        make_gauge_record(2, pre_epoch_hour + HOUR * 0.9999, 1.0),
        make_gauge_record(3, dst_gap_hour, 2.0),
    ]
    invalid_records = [
        make_gauge_record(4, NOON, 99.0, location=None),
        make_gauge_record(5, None, 99.0),
        make_gauge_record(None, NOON, 99.0),
        make_gauge_record(6, NOON + HOUR),
    ]
    later_records = [
        make_gauge_record(7, NOON, 30.0),
        make_gauge_record(8, NOON + HOUR / 2, 20.0),
        make_gauge_record(9, NOON, 3.0, location=""),
        valid_records[0],
    ]
    for batch in (
        [],
        2 * (valid_records + invalid_records),
        later_records + invalid_records,
    ):
        land(weather_records(*batch))
        weather.stream_hourly_mean(
            landing, store, folder / "means", RUN_ONCE
        ).awaitTermination()
    expected = [
        ("Pier", "temperature_c", pre_epoch_hour + HOUR, 1, 1.0, 1),
        ("Pier", "temperature_c", dst_gap_hour + HOUR, 1, 2.0, 1),
        ("Pier", "temperature_c", NOON + HOUR, 2, 25.0, 2),
        ("Pier", "humidity_pct", NOON + HOUR, 1, 50.0, 2),
        ("", "temperature_c", NOON + HOUR, 1, 3.0, 2),
    ]
    log = weather.hourly_means_log(folder / "means")
    assert_rows_equal(log.read(), expected)
    assert log.compact(min_files=2) == ["20251015"]
    assert_rows_equal(log.read(), expected)


def test_latest_reading_is_not_replaced_by_late_point_or_forecast(
    landing, land, folder
):
    for batch in (
        [make_gauge_record(1, NOON - HOUR, 10.0)],
        [
            make_gauge_record(2, NOON - 2 * HOUR, 5.0, 60.0),
            make_gauge_record(3, NOON, 99.0),
        ],
    ):
        land(weather_records(*batch))
        weather.stream_latest_reading(
            landing, folder / "last", NOON, RUN_ONCE
        ).awaitTermination()
    latest_df = weather.read_latest_readings(folder / "last", NOON)
    assert_rows_equal(
        latest_df.select("field", "value", "is_current"),
        [("temperature_c", 10.0, True), ("humidity_pct", 60.0, False)],
    )
    next_hour_df = weather.read_latest_readings(folder / "last", NOON + HOUR)
    assert_rows_equal(
        next_hour_df.filter("is_current").select("field", "value"),
        [("temperature_c", 99.0)],
    )


def test_append_only_feed_emits_each_hour_once_and_tracks_open_and_rejected_points(
    landing, land, folder
):
    # The first hour does not exist in the session time zone (DST gap).
    start = datetime(2025, 3, 9, 2)
    hour_tables = FinalizedHourTables(folder / "hours", 2 * HOUR)

    def process_batch(*readings):
        rows = (
            {
                **make_gauge_record(0, start + event_hour * HOUR, value),
                "received_at": start + received_hour * HOUR,
            }
            for event_hour, received_hour, value in readings
        )
        land(make_df(WEATHER_FEED.schema, *rows))
        for query in (
            hour_tables.send_means(landing, RUN_ONCE),
            hour_tables.keep_rejected(landing, RUN_ONCE),
        ):
            query.awaitTermination()
        return sorted(
            ((window_end - start) / HOUR, *rest)
            for _, _, window_end, *rest in hour_tables.account().collect()
        )

    assert hour_tables.account().isEmpty()
    first_result = process_batch((0, 0, 1.0), (900, 1, 7.0), (2.4, 2.4, 5.0))
    assert first_result == [
        (1, "open", 1, 1.0),
        (3, "open", 1, 5.0),
        (901, "rejected", 1, 7.0),
    ]
    second_result = process_batch(
        (0.5, 2.5, 3.0), (0.25, 2.5, 8.0), (3, 3, 9.0), (9, 9, None)
    )
    assert second_result == [
        (1, "rejected", 1, 8.0),
        (1, "sent", 2, 2.0),
        first_result[1],
        (4, "open", 1, 9.0),
        first_result[2],
    ]
