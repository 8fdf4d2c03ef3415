import json

import pytest
from pyspark.errors import AnalysisException

from citylake.cli import main
from citylake.plans.air import select_sensors
from citylake.storage.warehouse import GOLD, RESULTS, SILVER
from citylake.tables import FACT_AIR, FACT_TAXI, QUARANTINED_TRIPS, STATION_HISTORY
from tests.builders import (
    NOON,
    make_gauge_record,
    make_poll,
    make_raw_trips,
    make_reading_pages,
    make_taxi_fact,
    make_trip,
    weather_polls,
    weather_records,
)
from tests.support import assert_rows_equal, collect_rows


@pytest.fixture
def run(warehouse):
    """Return a function that runs a CLI command against the test warehouse and returns its exit code."""
    return lambda *args: main([*map(str, args), "--warehouse", warehouse.root])


def test_validate_sets_exit_code_and_writes_notice_per_run(run, warehouse, tmp_path):
    warehouse.replace(GOLD, FACT_TAXI, make_taxi_fact({"avg_fare": None}))
    suite_path = tmp_path / "fares.json"
    suite_path.write_text(
        json.dumps(
            [
                {
                    "type": "expect_column_values_to_be_between",
                    "column": "avg_fare",
                    "max_value": 9,
                }
            ]
        )
    )
    assert run("validate", "--suite", "service") == 1
    assert run("validate", "--suite-file", suite_path) == 0
    notices_df = warehouse.read(RESULTS, "notices").orderBy("created_at")
    assert collect_rows(notices_df, "suite", "level") == [
        ("taxi_service", "warning"),
        ("fares", "info"),
    ]


def test_failed_audit_exits_nonzero_and_prints_summary(run, capsys):
    assert run("audit") == 1
    stdout = capsys.readouterr().out
    assert all(
        substring in stdout for substring in ("zone_overlap", "ERROR", "avg_rate")
    )


def test_load_polls_exits_nonzero_without_data_points(run, tmp_path):
    weather_polls(make_poll(1, [], status=500)).write.parquet(
        str(tmp_path / "weather_polls")
    )
    assert run("load-polls", "--input", tmp_path) == 1


def test_streamed_trips_can_be_exported(run, tmp_path):
    make_raw_trips(make_trip(fare=1234.5)).write.parquet(str(tmp_path / "landing"))
    assert run("stream", "trips", "--landing", tmp_path / "landing", "--once") == 0
    assert run("export", "--period", "2025-10", "--folder", tmp_path / "reports") == 0
    (report_path,) = (tmp_path / "reports").glob("taxi_report_2025-10_*.json")
    assert json.loads(report_path.read_text())["total_revenue"] == "$1,234.50"


def test_predefined_query_writes_result_under_query_name(run, warehouse, tiny_data_dir):
    assert run("query", "questions.top_pickup_zones", "--input", tiny_data_dir) == 0
    assert warehouse.read(RESULTS, "top_pickup_zones").count() == 20


def test_sample_does_not_overwrite_existing_fact_table(run, warehouse):
    assert run("sample", "--rows", 50) == 0
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run("sample")
    assert warehouse.read(GOLD, FACT_TAXI).count() == 50


def test_dashboard_combines_batch_and_streamed_records(run, warehouse, tmp_path):
    weather_records(make_gauge_record(1, NOON, 10.0, 55.0)).write.parquet(
        str(tmp_path / "weather_records")
    )
    weather_records(make_gauge_record(2, NOON, 21.0)).write.parquet(
        str(tmp_path / "landing")
    )
    assert run("load-records", "--input", tmp_path) == 0
    assert (
        run("stream", "hourly-mean", "--landing", tmp_path / "landing", "--once") == 0
    )
    assert run("compact", "--min-files", 2) == 0
    assert run("dashboard", "--clock", "2025-10-15T12:30") == 0
    panels_df = warehouse.read(RESULTS, "weather_panels").select(
        "field", "current_value", "current_color"
    )
    assert_rows_equal(
        panels_df, [("temperature_c", 21.0, "orange"), ("humidity_pct", 55.0, "green")]
    )


@pytest.mark.parametrize(
    ("job", "landed", "result"),
    [
        ("trip-quality", lambda: make_raw_trips(make_trip()), "trip_quality"),
        (
            "polls",
            lambda: weather_polls(
                make_poll(1, ["2025-10-15T12:00"], temperature_2m=[1.0])
            ),
            "weather_runs",
        ),
        (
            "latest-reading",
            lambda: weather_records(make_gauge_record(1, NOON, 1.0)),
            "last_readings",
        ),
    ],
)
def test_stream_once_writes_result_table(run, warehouse, tmp_path, job, landed, result):
    landed().write.parquet(str(tmp_path / "landing"))
    assert run("stream", job, "--landing", tmp_path / "landing", "--once") == 0
    assert warehouse.read(RESULTS, result).count() == 1


def test_stream_adds_to_backfilled_trips(run, warehouse, tmp_path):
    make_raw_trips(make_trip(), make_trip()).write.parquet(
        str(tmp_path / "raw_taxi_trips")
    )
    make_raw_trips(make_trip()).write.parquet(str(tmp_path / "landing"))
    assert run("ingest", "trips", "--input", tmp_path) == 0
    assert (
        run(
            "merge-trips",
            "--input",
            f"{warehouse.root}/bronze",
            "--shipment",
            "history",
        )
        == 0
    )
    assert run("stream", "trips", "--landing", tmp_path / "landing", "--once") == 0
    assert collect_rows(
        warehouse.read(GOLD, FACT_TAXI), "total_trips", "deliveries"
    ) == [(3, 2)]
    assert run("reconcile", "--input", tmp_path) == 1


def test_refreshed_warehouse_supports_reconcile_questions_export_and_stream(
    run, warehouse, tiny_data_dir, tmp_path
):
    assert (
        run("refresh", "--input", tiny_data_dir)
        == run("reconcile", "--input", tiny_data_dir)
        == 0
    )
    assert (
        run("questions") == run("export-months", "--folder", tmp_path / "months") == 0
    )
    (report_path,) = (tmp_path / "months").glob("report=2025-10/part-*")
    october_df = warehouse.read(RESULTS, "daily_trips").filter(
        "date_key div 100 = 202510"
    )
    assert (
        json.loads(report_path.read_text())["total_trips"]
        == sum(row.trips for row in october_df.collect())
        > 0
    )

    sensor_id = select_sensors(warehouse.spark, tiny_data_dir).first().sensor_id
    make_reading_pages((sensor_id, {"2030-01-01": 5.0})).write.parquet(
        str(tmp_path / "landing")
    )
    initial_count = warehouse.read(GOLD, FACT_AIR).count()
    assert (
        run(
            "stream",
            "air",
            "--landing",
            tmp_path / "landing",
            "--input",
            tiny_data_dir,
            "--once",
        )
        == 0
    )
    assert warehouse.read(GOLD, FACT_AIR).count() == initial_count + 1


@pytest.mark.parametrize(
    ("command", "code", "layer", "stored"),
    [
        ("check-rules", 1, RESULTS, "alert_outbox"),
        ("quarantine --suites money", 0, SILVER, QUARANTINED_TRIPS),
        ("load-stations", 0, GOLD, STATION_HISTORY),
        ("load-economy --currency QZA --country X57", 0, GOLD, "DimGDP"),
    ],
)
def test_command_on_raw_tables_writes_output_table(
    run, warehouse, tiny_data_dir, command, code, layer, stored
):
    assert run(*command.split(), "--input", tiny_data_dir) == code
    assert not warehouse.read(layer, stored).isEmpty()
