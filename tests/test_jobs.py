import json
import re
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from citylake.jobs import (
    air,
    audit,
    deliveries,
    export,
    ingest,
    quarantine,
    questions,
    refresh,
    validation,
    weather,
)
from citylake.operators.cleaning import clean_trips
from citylake.operators.economy import MixedSeriesError, select_currency_rates
from citylake.operators.series import records_to_samples
from citylake.operators.taxi import fact_taxi_daily
from citylake.quality.declarations import run_rules
from citylake.quality.presets import SERVICE_SUITE
from citylake.sources.inputs import FX_RATES, QUALITY_RULES, TRIPS
from citylake.sources.weather import NO_POINTS_MESSAGE, FETCH_FAILED_MESSAGE
from citylake.storage.warehouse import BRONZE, GOLD, RESULTS, SILVER
from citylake.streaming.landing import RUN_ONCE
from citylake.streaming.trips import stream_trips_to_gold
from citylake.tables import (
    CLEANED_TRIPS,
    DIM_FX,
    DIM_ZONE,
    FACT_AIR,
    FACT_TAXI,
    GOLD_SCHEMAS,
)
from tests import builders
from tests.builders import (
    NOON,
    make_gauge_record,
    make_poll,
    station,
    make_taxi_fact,
    make_trip,
)
from tests.support import (
    assert_rows_equal,
    get_final_plan,
    collect_rows,
    count_table_scans,
    stopped_at_rename,
)


def get_declared_types(warehouse, table):
    fact_tables = {
        FACT_TAXI: deliveries.get_taxi_fact_table(warehouse),
        FACT_AIR: air.get_air_fact_table(warehouse),
    }
    schema = fact_tables[table].schema if table in fact_tables else GOLD_SCHEMAS[table]
    return [
        (field.name, field.dataType.simpleString())
        for field in StructType.fromDDL(schema)
    ]


@pytest.fixture
def air_inputs(tmp_path):
    """Return a function that writes an air quality input directory with the given stations and no readings."""

    def write_inputs(*stations):
        tables = {
            "air_station_pages": builders.make_station_pages(list(stations)),
            "air_reading_pages": builders.make_reading_pages(),
            "taxi_zones": builders.taxi_zones((1, 40.7, -74.0)),
        }
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / "inputs" / name))
        return str(tmp_path / "inputs")

    return write_inputs


def test_refresh_rebuilds_same_gold_tables_after_interruption(
    spark, tiny_data_dir, warehouse
):
    report = collect_rows(
        refresh.refresh_warehouse(spark, tiny_data_dir, warehouse.root)
    )
    initial_rows = {
        table: collect_rows(warehouse.read(GOLD, table)) for table in GOLD_SCHEMAS
    }
    # Simulate partial output from a run that was interrupted mid-write.
    (warehouse.location(SILVER, CLEANED_TRIPS) / "part-99.parquet").write_text(
        "half a file"
    )
    warehouse.replace(GOLD, FACT_TAXI, make_taxi_fact({}))

    assert_rows_equal(
        refresh.refresh_warehouse(spark, tiny_data_dir, warehouse.root), report
    )

    for table, rows in initial_rows.items():
        assert warehouse.read(GOLD, table).dtypes == get_declared_types(
            warehouse, table
        )
        assert_rows_equal(warehouse.read(GOLD, table), rows)


def test_mixed_series_require_currency_and_country_filters(tiny_data_dir, warehouse):
    for ingest_fn in (
        ingest.ingest_trip_files,
        ingest.ingest_gdp_json,
        ingest.ingest_fx_csv,
        ingest.ingest_fx_csv,
    ):
        ingest_fn(tiny_data_dir, warehouse)
    bronze_dir = f"{warehouse.root}/{BRONZE}"
    for partial_filter in ({"currency": "QZA"}, {"country": "X57"}):
        with pytest.raises(MixedSeriesError):
            refresh.bronze_to_silver(bronze_dir, warehouse, **partial_filter)
    assert not warehouse.location(SILVER, CLEANED_TRIPS).exists()

    assert all(refresh.bronze_to_silver(bronze_dir, warehouse, "QZA", "X57").values())
    refresh.silver_to_gold(warehouse)
    questions.answer_business_questions(warehouse)

    fx_dates = collect_rows(warehouse.read(GOLD, DIM_FX), "fx_date")
    assert len(fx_dates) == len(set(fx_dates))
    assert (
        len(set(collect_rows(warehouse.read(RESULTS, "gdp_recent_years"), "year")))
        == 20
    )


def test_multiple_rates_per_day_require_currency_filter(table):
    rates_df = table(
        FX_RATES.schema,
        (NOON.date(), "1.1", "D", "USD"),
        (NOON.date(), "0.9", "D", "GBP"),
    )
    with pytest.raises(MixedSeriesError):
        select_currency_rates(rates_df)
    assert collect_rows(select_currency_rates(rates_df, "USD"), "obs_value") == [
        ("1.1",)
    ]


def test_full_load_merge_and_stream_keep_tables_consistent(spark, warehouse, folder):
    def assert_stored(*trips):
        cleaned_df = clean_trips(builders.make_raw_trips(*trips))
        assert_rows_equal(
            warehouse.read(SILVER, CLEANED_TRIPS).drop("delivery", "month"), cleaned_df
        )
        assert_rows_equal(
            warehouse.read(GOLD, FACT_TAXI).drop("deliveries", "month"),
            fact_taxi_daily(cleaned_df),
        )

    def merge_and_stream():
        deliveries.merge_trips(builders.make_raw_trips(merged_trip), "late", warehouse)
        stream_trips_to_gold(
            (folder / "landing").path, warehouse, RUN_ONCE
        ).awaitTermination()

    initial_trips = [
        make_trip(),
        make_trip(at=NOON.replace(month=9)),
        make_trip(at=None),
    ]
    merged_trip = make_trip(fare=3.0)
    streamed_trip = make_trip(fare=4.0)
    builders.make_raw_trips(streamed_trip).write.parquet((folder / "landing").path)
    deliveries.load_trips(builders.make_raw_trips(*initial_trips), warehouse)
    # This Parquet file is deliberately truncated.
    (folder / "broken" / "part-0.parquet").write_text("PAR1")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        deliveries.load_trips(
            spark.read.schema(TRIPS.schema).parquet((folder / "broken").path), warehouse
        )
    assert_stored(*initial_trips)

    merge_and_stream()
    assert_stored(*initial_trips, merged_trip, streamed_trip)

    deliveries.load_trips(
        builders.make_raw_trips(*initial_trips, merged_trip, streamed_trip), warehouse
    )
    merge_and_stream()
    assert_stored(*initial_trips, merged_trip, streamed_trip)
    for stored_df in (
        warehouse.read(SILVER, CLEANED_TRIPS),
        warehouse.read(GOLD, FACT_TAXI),
    ):
        assert re.search(
            r"PartitionFilters: \[[^]]*202509",
            get_final_plan(stored_df.filter("month = 202509")),
        )


def test_merge_scans_new_delivery_once_and_skips_replay(spark, warehouse, folder):
    builders.make_raw_trips(make_trip()).write.parquet((folder / "shipped").path)

    def merge():
        deliveries.merge_trips(
            spark.read.parquet((folder / "shipped").path), "late", warehouse
        )

    assert [count_table_scans(spark, "shipped", merge) for _ in range(2)] == [1, 0]


def test_merge_handles_empty_edge_case_and_interrupted_deliveries(warehouse):
    edge_case_trips = [
        make_trip(),
        make_trip(),
        make_trip(at=None),
        make_trip(origin=None),
        make_trip(at=NOON.replace(year=2002)),
        make_trip(fare=None),
    ]
    with stopped_at_rename(2):
        deliveries.merge_trips(
            builders.make_raw_trips(make_trip(fare=3.0)), "stopped", warehouse
        )
    trips_by_delivery = {
        "stopped": [make_trip(fare=3.0)],
        "empty": [],
        "undated": [make_trip(at=None)],
        "a/b=[1]* 5%": edge_case_trips,
    }
    for name, trips in trips_by_delivery.items():
        assert deliveries.merge_trips(builders.make_raw_trips(*trips), name, warehouse)
    cleaned_df = clean_trips(
        builders.make_raw_trips(
            *(trip for trips in trips_by_delivery.values() for trip in trips)
        )
    )
    assert_rows_equal(
        warehouse.read(SILVER, CLEANED_TRIPS).drop("delivery", "month"), cleaned_df
    )
    assert_rows_equal(
        warehouse.read(GOLD, FACT_TAXI).drop("deliveries", "month"),
        fact_taxi_daily(cleaned_df),
    )


def test_station_history_splits_version_on_late_page_and_ignores_replay(warehouse):
    original = station(1, {10: "pm25"})
    changed = station(1, {10: "pm25"}, latitude=None)
    pages_df = builders.make_station_pages(
        [original, station(2, {20: "o3"})], [changed, station(3, {})], [original]
    )
    timestamped_df = pages_df.withColumn(
        "fetched_at", expr("make_timestamp_ntz(2025, 10, 15, page_id, 0, 0)")
    )
    for page_filter in ("page_id <> 1", "page_id >= 1"):
        history_df = air.update_station_history(
            timestamped_df.filter(page_filter),
            builders.taxi_zones((7, 40.7, -74.0)),
            warehouse,
        )
    assert_rows_equal(
        history_df.selectExpr(
            "location_id",
            "version",
            "taxi_zone_id",
            "hour(valid_from)",
            "hour(valid_to)",
        ),
        [(1, 1, 7, 0, 1), (1, 2, None, 1, 2), (1, 3, 7, 2, None), (2, 1, 7, 0, None)],
    )


@pytest.fixture
def rules(table):
    return table(
        QUALITY_RULES.schema,
        (10, "money", "positive", "fare_amount", None, None, None),
        (9, "money", "not_null", "fare_amount", None, None, 0.9),
        (3, "money", "positive", "no_such_column", None, None, None),
        (4, "money", "column_exists", "no_such_column", None, None, None),
        (5, "other", "positive", "tip_amount", None, None, None),
    )


def test_quarantine_lists_all_violations_and_reports_unusable_rules(warehouse, rules):
    trips_df = builders.make_raw_trips(
        make_trip(), make_trip(fare=None), make_trip(fare=-1.0), make_trip(fare=-1.0)
    )
    quarantined_df = quarantine.quarantine_trips(trips_df, rules, ["money"], warehouse)
    assert_rows_equal(
        quarantined_df.select("fare_amount", "broken_rules"),
        [(None, "9,10"), (-1.0, "10"), (-1.0, "10")],
    )
    assert_rows_equal(
        warehouse.read(SILVER, "accepted_taxi_trips"),
        builders.make_raw_trips(make_trip()),
    )
    assert collect_rows(warehouse.read(RESULTS, "unusable_rules"), "rule_id") == [(3,)]
    flagged_df, _ = quarantine.with_rule_violations(trips_df, rules, rules_at_once=2)
    assert_rows_equal(
        flagged_df.select("broken_rules"), [("5",), ("5,9,10",), ("5,10",), ("5,10",)]
    )


def test_writes_one_validation_document_per_suite(warehouse, rules):
    validation.store_validation_documents(
        run_rules(builders.make_raw_trips(make_trip()), rules), warehouse
    )
    (file,) = Path(warehouse.location(RESULTS, "validation_documents").path).glob(
        "report=money/part-*"
    )
    document = json.loads(file.read_text())
    assert (document["total_checks"], document["failed"], len(document["results"])) == (
        4,
        2,
        4,
    )


def test_writes_one_report_file_per_month(tmp_path):
    fact_df = make_taxi_fact(
        {"total_trips": 2}, {"total_trips": 3}, {"date_key": 20250901}
    )
    export.export_monthly_reports(fact_df, str(tmp_path))
    trips_by_partition = {
        file.parent.name: json.loads(file.read_text())["total_trips"]
        for file in tmp_path.glob("*/part-*")
    }
    assert trips_by_partition == {"report=2025-09": 1, "report=2025-10": 5}


def test_fare_question_averages_complete_days_with_fx_rate(warehouse, table):
    days = {
        1: (10_001, 20.0, "1.25"),
        2: (20_000, 30.0, "1.5"),
        3: (10_000, 99.0, "1.1"),
        4: (30_000, 99.0, None),
    }
    fact_rows = (
        {"date_key": 20251000 + day, "total_trips": n, "avg_fare": usd}
        for day, (n, usd, _) in days.items()
    )
    rate_rows = (
        (day, date(2025, 10, day), Decimal(rate))
        for day, (_, _, rate) in days.items()
        if rate
    )
    warehouse.replace_all(
        GOLD,
        {
            FACT_TAXI: make_taxi_fact(*fact_rows),
            DIM_FX: table(GOLD_SCHEMAS[DIM_FX], *rate_rows),
        },
    )
    answers_df = (
        questions.answer_business_questions(warehouse)
        .filter("question = 'Q3'")
        .drop("question")
    )
    assert_rows_equal(
        answers_df,
        [("avg_fare_usd", 25.0), ("avg_fare_eur", (16 + 20) / 2), ("avg_rate", 1.375)],
    )


def test_air_tables_are_unchanged_without_sensors(warehouse, air_inputs, table):
    warehouse.replace(GOLD, DIM_ZONE, table("zone_key bigint", [7]))
    assert refresh.air_quality_to_gold(air_inputs(station(1, {})), warehouse) == {}
    assert collect_rows(warehouse.read(GOLD, DIM_ZONE)) == [(7,)]
    assert not warehouse.location(GOLD, FACT_AIR).exists()


def test_writes_empty_air_fact_with_schema_when_no_readings(warehouse, air_inputs):
    assert refresh.air_quality_to_gold(
        air_inputs(station(1, {10: "pm25"})), warehouse
    ) == {DIM_ZONE: 1, FACT_AIR: 0}
    assert warehouse.read(GOLD, FACT_AIR).dtypes == get_declared_types(
        warehouse, FACT_AIR
    )


def test_air_fact_includes_duplicate_readings_and_null_stations_and_dates(
    warehouse, table
):
    day = NOON.date()
    schema = (
        "sensor_id bigint, location_id bigint, taxi_zone_id bigint, parameter string"
    )
    sensors_df = table(
        schema,
        (1, 9, 4, "pm25"),
        (2, 9, None, "no2"),
        (3, None, None, "o3"),
        (None, 9, 4, "o3"),
    )
    rows = [
        (1, day, 2.0),
        (1, day, 2.0),
        (1, day, 5.0),
        (2, day, 7.0),
        (3, day, 1.0),
        (1, None, 6.0),
    ]
    readings_df = table(
        "sensor_id bigint, reading_date date, value double",
        *rows,
        (None, day, 8.0),
        (4, day, 8.0),
    )
    fact_df = air.load_air_fact(readings_df, sensors_df, warehouse)
    assert_rows_equal(
        fact_df.select(
            "date_key",
            "location_id",
            "taxi_zone_id",
            "pm25",
            "no2",
            "o3",
            "pm25_readings",
            "month",
        ),
        [
            (20251015, 9, 4, 3, 7, None, 3, 202510),
            (20251015, None, None, None, None, 1, None, 202510),
            (None, 9, 4, 6, None, None, 1, None),
        ],
    )


def test_missing_data_does_not_block_other_questions(warehouse):
    warehouse.replace(GOLD, FACT_TAXI, make_taxi_fact({"total_trips": 500_000}))
    metrics = dict(
        collect_rows(questions.answer_business_questions(warehouse), "metric", "value")
    )
    assert len(metrics) == 12
    assert (
        metrics["trips_millions"],
        metrics["zones_matched"],
        metrics["avg_rate"],
    ) == (0.5, 0, None)
    assert collect_rows(warehouse.read(RESULTS, "daily_trips")) == [(20251015, 500_000)]


def test_audit_continues_past_corrupt_tables(spark, warehouse):
    warehouse.replace(GOLD, FACT_TAXI, make_taxi_fact({}))
    # Both files are deliberately corrupt: one is not Parquet at all, the other still has a valid footer.
    (warehouse.location(GOLD, DIM_FX) / "part-0.parquet").write_text("not a table")
    warehouse.replace(
        GOLD, DIM_ZONE, spark.range(1000, numPartitions=1).toDF("zone_key")
    )
    (file,) = Path(warehouse.location(GOLD, DIM_ZONE).path).glob("part-*")
    file.write_bytes(bytes(200) + file.read_bytes()[200:])

    report = audit.audit_warehouse(spark, warehouse.root)

    assert_rows_equal(
        report.table_counts.filter("status = 'OK'"), [(FACT_TAXI, 1, "OK")]
    )
    assert_rows_equal(report.metrics, [(1, 10.0, None, None, 0, None)])
    assert collect_rows(report.findings, "warehouse_ok") == [(False,)] * 38


def test_notifier_failure_does_not_block_validation_or_other_notifiers(warehouse):
    def failing_notifier(_):
        raise ConnectionError

    warehouse.replace(GOLD, FACT_TAXI, make_taxi_fact({}).drop("avg_fare"))
    notices = []
    run = validation.validate_table(
        warehouse, SERVICE_SUITE, [failing_notifier, notices.append]
    )
    assert not run.passed
    assert run.results.count() == 13
    assert notices[0].message.endswith(
        "1. column_exists(avg_fare)\n2. values_between(avg_fare)"
    )


def test_unreadable_fact_table_raises_and_sends_error_alert(warehouse):
    notices = []
    with pytest.raises(AnalysisException):
        validation.validate_table(warehouse, SERVICE_SUITE, [notices.append])
    assert [notice.level for notice in notices] == ["error"]


@pytest.fixture
def run_export(spark, tmp_path):
    """Return a function that writes a fact table and exports its report to the 'reports' directory."""

    def write_and_export(fact_df, **options):
        fact_df.write.parquet(str(tmp_path / "fact"))
        sources = {"remote": str(tmp_path / "absent"), "local": str(tmp_path / "fact")}
        return export.export_report(
            spark, sources, str(tmp_path / "reports"), exported_at=NOON, **options
        )

    return write_and_export


def test_flat_report_writes_timestamped_file_and_mirror(run_export, tmp_path):
    fact_df = make_taxi_fact(
        {"total_fare": 1234.5, "avg_trip_distance": 4.74}, {"avg_trip_distance": 4.75}
    )
    run_export(
        fact_df.drop("total_passengers"),
        period="2025-10",
        mirror=str(tmp_path / "mirror"),
    )
    filename = "taxi_report_2025-10_20251015_120000.json"
    report = json.loads((tmp_path / "reports" / filename).read_text(encoding="utf-8"))
    assert report == json.loads(
        (tmp_path / "mirror" / filename).read_text(encoding="utf-8")
    )
    assert len(report) == 16
    assert (report["source"], report["export_time"], report["total_passengers"]) == (
        "local",
        "12:00:00",
        0,
    )
    assert (report["total_revenue"], report["avg_distance"]) == (
        "$1,244.50",
        "4.7 miles",
    )


def test_nested_report_preserves_nulls_and_tolerates_mirror_failure(
    run_export, tmp_path
):
    (tmp_path / "blocked").write_text("a file where the mirror's folder should be")
    fact_df = make_taxi_fact({"date_key": None, "pickup_zone_id": None})
    document = run_export(
        fact_df, period="Été 2025/Q3", layout="nested", mirror=str(tmp_path / "blocked")
    ).document
    report = json.loads(Path(document.path).read_text(encoding="utf-8"))
    assert document.mirror_path is None
    assert list(report) == ["metadata", "summary", "top_records", "notification"]
    assert report["notification"]["title"] == "Taxi Data Report - Été 2025/Q3"
    assert report["summary"]["min_date_key"] is None
    assert report["top_records"] == [
        {
            "date": "N/A",
            "pickup_zone": None,
            "trips": 1,
            "revenue": "$10.00",
            "avg_fare": "$10.00",
        }
    ]


@pytest.mark.parametrize("layout", export.LAYOUTS)
def test_export_rejects_empty_fact_table(run_export, tmp_path, layout):
    with pytest.raises(export.EmptyFactError):
        run_export(make_taxi_fact(), period="2025-10", layout=layout)
    assert not (tmp_path / "reports").exists()


def test_ingest_reports_counts_and_errors(store):
    polls_df = builders.weather_polls(
        make_poll(1, ["2025-10-15T12:00", "n/a"], temperature_2m=[1.0, 2.0]),
        make_poll(2, [], status=500),
    )
    run = weather.ingest_polls(polls_df, store)
    assert (run.status, run.records_fetched, run.records_written, run.errors) == (
        "success",
        2,
        1,
        [FETCH_FAILED_MESSAGE],
    )
    assert collect_rows(store.read(), "ts", "temperature_c") == [(NOON, 1.0)]


def test_ingest_without_valid_records_fails_and_leaves_store_unchanged(store):
    run = weather.ingest_polls(builders.weather_polls(make_poll(1, ["n/a"])), store)
    assert (run.status, run.errors) == ("failed", [NO_POINTS_MESSAGE])
    assert not store.root.exists()


def test_record_with_all_null_measures_counts_as_written_but_is_not_stored(store):
    run = weather.ingest_polls(
        builders.weather_polls(
            make_poll(1, ["2025-10-15T12:00"], temperature_2m=[None])
        ),
        store,
    )
    assert (run.status, run.records_written) == ("success", 1)
    assert store.read().isEmpty()


def test_write_error_marks_run_as_failed(store):
    store.root.write_text("a file where the series' folder should be")
    run = weather.ingest_polls(
        builders.weather_polls(
            make_poll(1, ["2025-10-15T12:00"], temperature_2m=[1.0])
        ),
        store,
    )
    assert (run.status, run.records_fetched, run.records_written, run.errors) == (
        "failed",
        1,
        0,
        [run.write_error],
    )
    assert run.started_at < run.ended_at


def test_dashboard_refresh_returns_panels_and_writes_hourly_series(store, warehouse):
    values_by_minutes_ago = {200: 99.0, 100: 1.0, 40: 4.0, 10: 10.0}
    gauge_records = (
        make_gauge_record(minutes_ago, NOON - timedelta(minutes=minutes_ago), value)
        for minutes_ago, value in values_by_minutes_ago.items()
    )
    store.upsert(records_to_samples(builders.weather_records(*gauge_records)))
    panels_df = weather.refresh_dashboard(store, warehouse, NOON, timedelta(hours=2))
    assert_rows_equal(
        panels_df, [("Pier", "temperature_c", 2, 4.0, 7.0, 1.0, 10.0, "yellow")]
    )
    assert_rows_equal(
        warehouse.read(RESULTS, "weather_hourly").select("points", "mean_value"),
        [(1, 1.0), (2, 7.0)],
    )


def test_merge_provider_deliveries_is_idempotent(warehouse):
    trips_df = builders.make_raw_trips(
        make_trip(fare=1.0, vendorid=1),
        make_trip(fare=1.0, vendorid=1),
        make_trip(fare=1.02),
        make_trip(at=None),
    )
    for _ in range(2):
        deliveries.merge_provider_deliveries(trips_df, "october", warehouse)
    fact_df = deliveries.get_taxi_fact_table(warehouse).read()
    assert_rows_equal(
        fact_df.drop("deliveries", "month"), fact_taxi_daily(clean_trips(trips_df))
    )
    assert_rows_equal(
        fact_df.select("date_key", "deliveries"), [(20251015, 2), (None, 1)]
    )
