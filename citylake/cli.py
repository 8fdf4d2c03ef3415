"""CLI with one subcommand per job, for use by schedulers. Exits with 1 if a check fails or a load yields no data."""

from __future__ import annotations

import argparse
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame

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
from citylake.operators.series import DEFAULT_RANGE, records_to_samples
from citylake.plans.air import select_sensors
from citylake.quality.declarations import build_suite, run_rules
from citylake.quality.notifiers import OutboxNotifier, log_notice
from citylake.quality.presets import PRESETS
from citylake.quality.reconciliation import layer_reconciliation
from citylake.session import build_session
from citylake.sources.failover import AUTO
from citylake.sources.inputs import (
    QUALITY_RULES,
    STATION_PAGES,
    TAXI_ZONES,
    TRIPS,
    WEATHER_POLLS,
    WEATHER_RECORDS,
)
from citylake.sources.sample import generate_sample_taxi_fact
from citylake.sources.weather import DENSE_FORMAT, SPARSE_FORMAT
from citylake.storage.daily_log import COMPACTION_FILE_THRESHOLD
from citylake.storage.series_store import GAUGE_TAGS, POLL_TAGS, SeriesStore, SeriesTags
from citylake.storage.warehouse import GOLD, RESULTS, SILVER, STATION_BUCKETS, Warehouse
from citylake.streaming.air import stream_air_quality
from citylake.streaming.closed_hours import ALLOWED_DELAY, FinalizedHourTables
from citylake.streaming.landing import HOURLY, Schedule
from citylake.streaming.trips import stream_trip_quality, stream_trips_to_gold
from citylake.streaming.weather import (
    hourly_means_log,
    stream_hourly_mean,
    stream_latest_reading,
    stream_polls,
)
from citylake.tables import CLEANED_TRIPS, FACT_TAXI, WEATHER_SERIES

Arguments = argparse.Namespace
Command = Callable[[Warehouse, Arguments], bool]

MAX_DISPLAY_ROWS = 60

BRONZE_LOADERS = {
    "trips": ingest.ingest_trip_files,
    "gdp": ingest.ingest_gdp_json,
    "fx": ingest.ingest_fx_csv,
}
FEED_TAGS = {"gauges": GAUGE_TAGS, "polls": POLL_TAGS}
STREAMS = (
    "trips",
    "trip-quality",
    "air",
    "polls",
    "hourly-mean",
    "latest-reading",
    "closed-hours",
    "rejected-records",
)


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)


def _get_series_store(warehouse: Warehouse, tags: SeriesTags) -> SeriesStore:
    return SeriesStore(warehouse.location(SILVER, WEATHER_SERIES), tags)


def _ingest(warehouse: Warehouse, args: Arguments) -> bool:
    """Ingest one source dataset into the Bronze layer."""
    BRONZE_LOADERS[args.kind](args.input, warehouse)
    return True


def _refresh(warehouse: Warehouse, args: Arguments) -> bool:
    """Rebuild the cleaned tables and the star schema from the raw inputs."""
    options = {
        "currency": args.currency,
        "country": args.country,
        "station_buckets": warehouse.station_buckets,
    }
    _show(
        refresh.refresh_warehouse(
            warehouse.spark, args.input, warehouse.root, **options
        )
    )
    return True


def _load_economy(warehouse: Warehouse, args: Arguments) -> bool:
    """Load the exchange rate and GDP dimensions, filtering the source data to one currency and one country."""
    _show(
        refresh.economy_to_gold(
            warehouse.spark, args.input, warehouse.root, args.currency, args.country
        )
    )
    return True


def _load_stations(warehouse: Warehouse, args: Arguments) -> bool:
    """Merge raw station pages into the station history."""
    pages, zones = (
        table.read(warehouse.spark, args.input) for table in (STATION_PAGES, TAXI_ZONES)
    )
    air.update_station_history(pages, zones, warehouse)
    return True


def _quarantine(warehouse: Warehouse, args: Arguments) -> bool:
    """Split raw trips into valid and quarantined records using the selected rule suites."""
    trips, rules = (
        table.read(warehouse.spark, args.input) for table in (TRIPS, QUALITY_RULES)
    )
    quarantine.quarantine_trips(trips, rules, args.suites, warehouse)
    return True


def _reconcile(warehouse: Warehouse, args: Arguments) -> bool:
    """Reconcile raw trip counts with the Silver and Gold layers; fails on a mismatch for any day."""
    stored_layers = warehouse.read(SILVER, CLEANED_TRIPS), warehouse.read(
        GOLD, FACT_TAXI
    )
    daily_counts = layer_reconciliation(
        TRIPS.read(warehouse.spark, args.input), *stored_layers
    )
    counts_match = "bronze_rows = dropped_distance + dropped_fare + silver_rows AND silver_rows = gold_trips"
    return (
        warehouse.replace(RESULTS, "layer_reconciliation", daily_counts)
        .filter(f"NOT ({counts_match})")
        .isEmpty()
    )


def _compact(warehouse: Warehouse, args: Arguments) -> bool:
    """Compact daily partitions of the weather series and hourly means that have accumulated many files."""
    logs = [_get_series_store(warehouse, tags).log for tags in FEED_TAGS.values()]
    for log in (*logs, hourly_means_log(warehouse.location(RESULTS, "hourly_means"))):
        log.compact(args.min_files)
    return True


def _merge_trips(warehouse: Warehouse, args: Arguments) -> bool:
    """Merge a batch of trips into the taxi fact table, unless a batch with the same name was already merged."""
    deliveries.merge_provider_deliveries(
        TRIPS.read(warehouse.spark, args.input), args.shipment, warehouse
    )
    return True


def _sample(warehouse: Warehouse, args: Arguments) -> bool:
    """Generate a synthetic taxi fact table for testing suites and reports; fails if the table already exists."""
    generate_sample_taxi_fact(warehouse.spark, args.rows).write.parquet(
        warehouse.location(GOLD, FACT_TAXI).path, mode="error"
    )
    return True


def _questions(warehouse: Warehouse, _: Arguments) -> bool:
    """Answer the business questions from the star schema."""
    _show(questions.answer_business_questions(warehouse))
    return True


def _audit(warehouse: Warehouse, _: Arguments) -> bool:
    """Audit the star schema; fails if any blocking check fails."""
    report = audit.audit_warehouse(warehouse.spark, warehouse.root)
    for df in (
        report.findings.orderBy("section", "check_name"),
        report.table_counts,
        report.metrics,
    ):
        _show(df)
    return report.passed


def _validate(warehouse: Warehouse, args: Arguments) -> bool:
    """Run a validation suite on the taxi fact table; fails if any check fails."""
    suite_file = args.suite_file
    suite = (
        build_suite(suite_file.stem, json.loads(suite_file.read_text(encoding="utf-8")))
        if suite_file
        else PRESETS[args.suite]
    )
    notifiers = [log_notice, OutboxNotifier(warehouse.location(RESULTS, "notices"))]
    return validation.validate_table(warehouse, suite, notifiers).passed


def _check_rules(warehouse: Warehouse, args: Arguments) -> bool:
    """Validate raw trips against the suites in the rules table; fails if any rule fails."""
    trips, rules = (
        table.read(warehouse.spark, args.input) for table in (TRIPS, QUALITY_RULES)
    )
    results = warehouse.replace(RESULTS, "rule_results", run_rules(trips, rules))
    validation.store_validation_documents(results, warehouse)
    return (
        validation.write_alert_outbox(results, warehouse).filter("failed > 0").isEmpty()
    )


def _export(warehouse: Warehouse, args: Arguments) -> bool:
    """Export a JSON report from the taxi fact table."""
    remote_source = {"remote": args.remote} if args.remote else {}
    sources = {**remote_source, "local": warehouse.location(GOLD, FACT_TAXI).path}
    options = {
        "period": args.period,
        "source": args.source,
        "layout": args.layout,
        "mirror": args.mirror,
    }
    print(
        export.export_report(
            warehouse.spark, sources, args.folder, **options
        ).document.path
    )
    return True


def _export_months(warehouse: Warehouse, args: Arguments) -> bool:
    """Export a JSON report for each month in the taxi fact table."""
    _show(export.export_monthly_reports(warehouse.read(GOLD, FACT_TAXI), args.folder))
    return True


def _load_polls(warehouse: Warehouse, args: Arguments) -> bool:
    """Upsert weather polls into the time series store; fails if they yield no data or the write fails."""
    polls = WEATHER_POLLS.read(warehouse.spark, args.input)
    result = weather.ingest_polls(
        polls,
        _get_series_store(warehouse, POLL_TAGS),
        DENSE_FORMAT if args.dense else SPARSE_FORMAT,
    )
    return result.status == "success"


def _load_records(warehouse: Warehouse, args: Arguments) -> bool:
    """Upsert gauge records into the time series store."""
    _get_series_store(warehouse, GAUGE_TAGS).upsert(
        records_to_samples(WEATHER_RECORDS.read(warehouse.spark, args.input))
    )
    return True


def _dashboard(warehouse: Warehouse, args: Arguments) -> bool:
    """Refresh the weather dashboard tables from the time series store."""
    store = _get_series_store(warehouse, FEED_TAGS[args.feed])
    as_of = args.clock or datetime.now()
    panels = weather.refresh_dashboard(
        store, warehouse, as_of, timedelta(days=args.days)
    )
    _show(warehouse.replace(RESULTS, "weather_panels", panels))
    return True


def _stream(warehouse: Warehouse, args: Arguments) -> bool:
    """Run a streaming job that updates a table as files arrive in the landing directory."""
    schedule = Schedule(None if args.once else args.every, args.max_files)
    match args.job:
        case "trips":
            query = stream_trips_to_gold(args.landing, warehouse, schedule)
        case "trip-quality":
            query = stream_trip_quality(args.landing, warehouse, schedule)
        case "air":
            if args.input is None:
                raise SystemExit(
                    "the air stream needs --input, a folder with the station pages and taxi zones"
                )
            sensors = warehouse.replace(
                SILVER, "pollutant_sensors", select_sensors(warehouse.spark, args.input)
            )
            query = stream_air_quality(args.landing, sensors, warehouse, schedule)
        case "polls":
            run_log = warehouse.location(RESULTS, "weather_runs")
            query = stream_polls(
                args.landing, _get_series_store(warehouse, POLL_TAGS), run_log, schedule
            )
        case "hourly-mean":
            means_location = warehouse.location(RESULTS, "hourly_means")
            query = stream_hourly_mean(
                args.landing,
                _get_series_store(warehouse, GAUGE_TAGS),
                means_location,
                schedule,
            )
        case "latest-reading":
            query = stream_latest_reading(
                args.landing,
                warehouse.location(RESULTS, "last_readings"),
                None,
                schedule,
            )
        case "closed-hours" | "rejected-records":
            hourly_tables = FinalizedHourTables(
                warehouse.location(RESULTS, "closed_hours"),
                timedelta(minutes=args.delay_minutes),
            )
            query = (
                hourly_tables.send_means
                if args.job == "closed-hours"
                else hourly_tables.keep_rejected
            )(args.landing, schedule)
    query.awaitTermination()
    return True


def _query(warehouse: Warehouse, args: Arguments) -> bool:
    """Run a predefined query on the raw inputs and store the result."""
    query_fn = pkgutil.resolve_name(f"citylake.plans.{args.name}")
    _show(
        warehouse.replace(
            RESULTS, query_fn.__name__, query_fn(warehouse.spark, args.input)
        )
    )
    return True


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI argument parser."""
    parser = argparse.ArgumentParser(prog="citylake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *, requires_input: bool = False
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        command.add_argument(
            "--warehouse", required=True, help="root folder of the warehouse"
        )
        command.add_argument(
            "--station-buckets",
            type=int,
            default=STATION_BUCKETS,
            help="the same in every command",
        )
        if requires_input:
            command.add_argument(
                "--input", required=True, help="folder of the raw tables"
            )
        return command

    add_command("ingest", _ingest, requires_input=True).add_argument(
        "kind", choices=BRONZE_LOADERS
    )
    for name, handler in {"refresh": _refresh, "load-economy": _load_economy}.items():
        command = add_command(name, handler, requires_input=True)
        command.add_argument(
            "--currency", help="the one to take from downloads of several"
        )
        command.add_argument(
            "--country", help="the one to take from downloads of several"
        )
    add_command("load-stations", _load_stations, requires_input=True)
    add_command("quarantine", _quarantine, requires_input=True).add_argument(
        "--suites", nargs="+", required=True
    )
    add_command("reconcile", _reconcile, requires_input=True)
    add_command("compact", _compact).add_argument(
        "--min-files", type=int, default=COMPACTION_FILE_THRESHOLD, help="per day"
    )
    add_command("merge-trips", _merge_trips, requires_input=True).add_argument(
        "--shipment", required=True, help="its unique name"
    )
    add_command("sample", _sample).add_argument("--rows", type=int, default=1_000)
    add_command("questions", _questions)
    add_command("audit", _audit)
    add_command("check-rules", _check_rules, requires_input=True)

    suite_group = add_command("validate", _validate).add_mutually_exclusive_group()
    suite_group.add_argument("--suite", choices=PRESETS, default="service")
    suite_group.add_argument(
        "--suite-file", type=Path, help="a JSON list of declared checks"
    )

    command = add_command("export", _export)
    command.add_argument(
        "--period", required=True, help="the report's label, such as 2025-10"
    )
    command.add_argument("--folder", required=True, help="where to write the report")
    command.add_argument("--mirror", help="a second folder to copy it to")
    command.add_argument("--layout", choices=export.LAYOUTS, default="flat")
    command.add_argument(
        "--remote",
        help="another copy of the taxi fact, preferred to the warehouse's own",
    )
    command.add_argument("--source", choices=[AUTO, "remote", "local"], default=AUTO)
    add_command("export-months", _export_months).add_argument(
        "--folder", required=True, help="where to write the reports"
    )

    command = add_command("load-polls", _load_polls, requires_input=True)
    command.add_argument(
        "--dense",
        action="store_true",
        help="take four measures, with 0 for missing entries",
    )
    add_command("load-records", _load_records, requires_input=True)

    command = add_command("dashboard", _dashboard)
    command.add_argument("--feed", choices=FEED_TAGS, default="gauges")
    command.add_argument(
        "--clock", type=datetime.fromisoformat, help="end of the range; by default now"
    )
    command.add_argument(
        "--days", type=float, default=DEFAULT_RANGE.days, help="length of the range"
    )

    command = add_command("stream", _stream)
    command.add_argument("job", choices=STREAMS)
    command.add_argument(
        "--landing", required=True, help="folder in which the Parquet files land"
    )
    command.add_argument(
        "--input", help="folder of the station pages and taxi zones, for the air stream"
    )
    command.add_argument(
        "--once", action="store_true", help="process what has landed, then stop"
    )
    command.add_argument(
        "--every", default=HOURLY.interval, help="how often to look for new files"
    )
    command.add_argument(
        "--max-files", type=int, help="split a backlog into batches of this many files"
    )
    delay_minutes = ALLOWED_DELAY // timedelta(minutes=1)
    command.add_argument(
        "--delay-minutes",
        type=int,
        default=delay_minutes,
        help="how late a record of the feed may be",
    )

    command = add_command("query", _query, requires_input=True)
    command.add_argument(
        "name",
        help="module and function in citylake.plans, such as questions.top_pickup_zones",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("citylake").setLevel(logging.INFO)
    warehouse = Warehouse(
        build_session(), args.warehouse, station_buckets=args.station_buckets
    )
    return 0 if args.run(warehouse, args) else 1
