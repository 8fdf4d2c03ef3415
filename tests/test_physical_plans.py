"""Test the physical plan properties that determine whether queries scale to large datasets."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, current_date, lit, spark_partition_id, sqrt, when

from citylake.jobs.air import load_air_fact
from citylake.jobs.audit import audit_warehouse
from citylake.joins import HOT_KEY_FRACTION, SALTS_PER_SLOT, find_hot_key_hashes
from citylake.operators.air import enrich_readings
from citylake.operators.series import TimeRange, records_to_samples
from citylake.plans import air, audits, loads, questions, star, validation, weather
from citylake.sources.weather import SPARSE_FORMAT, deduplicate_polls
from citylake.streaming.landing import RUN_ONCE
from citylake.streaming.weather import read_hourly_means, stream_hourly_mean
from tests.builders import (
    NOON,
    make_gauge_record,
    make_reading_pages,
    make_station_pages,
    weather_records,
)
from tests.support import (
    assert_rows_equal,
    get_final_plan,
    capture_plans,
    count_table_scans,
    settings,
)

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_taxi_fact_pushes_down_filters_and_shuffles_once_after_partial_aggregation(
    spark, tiny_data_dir
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(star.fact_taxi_daily(spark, tiny_data_dir))
    assert "GreaterThan(trip_distance,0.0), GreaterThan(fare_amount,0.0)" in plan
    assert "total_amount" not in plan
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_sum")


def test_all_declared_rules_share_one_scan(spark, tiny_data_dir):
    assert (
        get_final_plan(validation.run_rule_suites(spark, tiny_data_dir)).count(
            "FileScan"
        )
        == 1
    )


@pytest.mark.parametrize(
    "query", [air.flatten_stations, air.flatten_readings, weather.weather_revisions]
)
def test_payloads_are_parsed_once(spark, tiny_data_dir, query):
    optimized_plan = (
        query(spark, tiny_data_dir)._jdf.queryExecution().optimizedPlan().toString()
    )
    assert optimized_plan.count("from_json") == 1


def test_only_duplicate_polls_are_shuffled_and_each_poll_is_parsed_once(
    spark, tiny_data_dir
):
    hourly_df = SPARSE_FORMAT.parse(
        deduplicate_polls(spark.read.parquet(f"{tiny_data_dir}/weather_polls.parquet"))
    )
    plan = get_final_plan(hourly_df)
    unique_branch, _, duplicate_branch = plan.partition("LeftAnti")
    assert "hashpartitioning" not in unique_branch
    assert (
        duplicate_branch.count("hashpartitioning")
        == unique_branch.count("from_json")
        == 1
    )
    assert duplicate_branch.count("from_json") <= 1


@pytest.mark.parametrize(
    ("query", "scanned", "times"),
    [
        (audits.layer_reconciliation, "raw_taxi_trips", 1),
        (loads.air_quality_to_gold, "air_station_pages", 1),
    ],
)
def test_large_tables_have_no_redundant_scans(
    spark, tiny_data_dir, query, scanned, times
):
    assert (
        1
        <= count_table_scans(
            spark, scanned, lambda: query(spark, tiny_data_dir).collect()
        )
        <= times
    )


def test_audit_scans_taxi_fact_once(spark, tiny_data_dir):
    root = loads.build_taxi_fact_warehouse(spark, tiny_data_dir).root
    assert (
        count_table_scans(spark, "FactTaxiDaily", lambda: audit_warehouse(spark, root))
        == 1
    )


def test_zone_matching_runs_only_for_queries_that_use_zones(spark, tiny_data_dir):
    assert "SIN(" not in get_final_plan(questions.daily_pm25(spark, tiny_data_dir))
    assert "SIN(" in get_final_plan(questions.zone_pm25(spark, tiny_data_dir))


def test_readings_are_never_broadcast(spark, tiny_data_dir):
    assert "BuildLeft" not in get_final_plan(
        air.fact_air_quality_daily(spark, tiny_data_dir)
    )


@pytest.mark.parametrize(
    "query",
    [
        questions.key_metrics,
        questions.revenue_eur_last_rate,
        questions.city_daily_overview,
        audits.audit_business_rules,
    ],
)
def test_joins_require_no_broadcast_or_cartesian_product(spark, tiny_data_dir, query):
    with settings(spark, NO_BROADCASTS):
        plan = get_final_plan(query(spark, tiny_data_dir))
    assert not re.search("Broadcast|Cartesian|NestedLoop|Python", plan)


@pytest.fixture
def sensors(spark, tiny_data_dir):
    return air.select_sensors(spark, tiny_data_dir)


@pytest.fixture
def readings(spark, sensors):
    """Return skewed synthetic readings: a third from one known sensor, the rest from unknown sensors."""
    return spark.range(60_000, numPartitions=8).select(
        col("id").alias("response_id"),
        lit(0).alias("reading_pos"),
        when(col("id") % 3 == 0, sensors.first().sensor_id)
        .otherwise(-col("id"))
        .alias("sensor_id"),
        current_date().alias("reading_date"),
        sqrt("id").alias("value"),
    )


def test_salting_distributes_hot_sensor_readings_across_partitions(
    spark, readings, sensors
):
    with settings(spark, NO_BROADCASTS | {"spark.sql.adaptive.enabled": "false"}):
        enriched_df = enrich_readings(
            readings, sensors, find_hot_key_hashes(readings, ["sensor_id"])
        )
        partition_sizes = [
            size
            for _, size in enriched_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 20_000
    assert max(partition_sizes) < 10_000


def test_aqe_skew_join_splits_unsalted_hot_sensor(spark, readings, sensors):
    skew_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    with settings(spark, NO_BROADCASTS | skew_conf):
        assert "skew=true" in get_final_plan(enrich_readings(readings, sensors))


def test_full_air_load_shuffles_and_sorts_once_after_join(
    spark, tiny_data_dir, sensors, warehouse
):
    readings = air.flatten_readings(spark, tiny_data_dir)
    with settings(spark, NO_BROADCASTS):
        plan = capture_plans(
            spark, lambda: load_air_fact(readings, sensors, warehouse)
        )[-1]
    after_join, _, before_join = plan.partition("SortMergeJoin")
    assert after_join.count("Exchange") == after_join.count("Sort [") == 1
    assert "HashAggregate" not in after_join
    assert "partial_sum" in before_join


def test_station_month_with_many_sensors_is_split_across_tasks(
    spark, table, warehouse, monkeypatch
):
    monkeypatch.setattr("citylake.jobs.air.SENSORS_PER_SLICE", 1)
    schema = (
        "sensor_id bigint, location_id bigint, taxi_zone_id bigint, parameter string"
    )
    sensors = table(schema, *((n, 1, 4, "pm25") for n in range(40)))
    reading_rows = (
        (n, date(2025, 9, day), 2.0) for n in range(40) for day in range(1, 31)
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        fact_df = load_air_fact(
            table("sensor_id bigint, reading_date date, value double", *reading_rows),
            sensors,
            warehouse,
        )
    assert len(fact_df.inputFiles()) > 3
    assert_rows_equal(
        fact_df.select("date_key", "pm25_readings"),
        [(20250900 + day, 40) for day in range(1, 31)],
    )


@pytest.fixture
def salted_copies(monkeypatch):
    """Simulate 50 task slots for salted joins and return the maximum number of rows salting may add to a lookup."""
    slots = 50
    monkeypatch.setattr("citylake.joins.task_slots", lambda spark: slots)
    return slots * SALTS_PER_SLOT / HOT_KEY_FRACTION


@pytest.fixture
def wide_network(table):
    """Build ten days of synthetic readings, with one spike, from 40 sensors too far apart to be neighbours."""
    sites = range(40)
    days = [date(2025, 9, 1) + timedelta(day) for day in range(10)]
    values = {(site, day): 10.0 + day.weekday() for site in sites for day in days} | {
        (7, days[4]): 400.0
    }
    return (
        table(
            "sensor_id bigint, reading_date date, value double",
            *((*key, values[key]) for key in values),
        ),
        table(
            "sensor_id bigint, location_id bigint, parameter string",
            *((n, n, "pm25") for n in sites),
        ),
        table(
            "location_id bigint, latitude double, longitude double",
            *((n, 30 + n / 2, -74.0) for n in sites),
        ),
    )


@pytest.fixture
def plan_of_means(spark, store, folder):
    """Provide a callable that streams one batch of gauge records and returns the hourly means write plan."""
    landing_path = (folder / "landing").path
    weather_records(
        make_gauge_record(1, NOON, 10.0, 50.0),
        make_gauge_record(2, NOON, 20.0, location="Park"),
    ).write.parquet(landing_path)

    def run_stream():
        stream_hourly_mean(
            landing_path, store, folder / "means", RUN_ONCE
        ).awaitTermination()

    return lambda: capture_plans(spark, run_stream)[-1]


def test_hourly_means_shuffle_samples_once_without_partitioning_by_field(
    spark, folder, plan_of_means, monkeypatch
):
    monkeypatch.setattr("citylake.streaming.weather.SMALL_BATCH_RECORDS", 1)
    plan = plan_of_means()
    assert "Broadcast" not in plan
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == [
        "day",
        "location",
        "location",
    ]
    assert plan.index("Generate") < plan.index("Exchange")
    assert not re.search("HashAggregate.*(max_by|avg)", plan)
    assert spark.conf.get("spark.sql.execution.replaceHashWithSortAgg") == "false"
    assert not re.search(
        "Exchange.*field", get_final_plan(read_hourly_means(folder / "means"))
    )


def test_small_batch_shuffles_only_samples_in_affected_hours(spark, plan_of_means):
    with settings(spark, {"spark.sql.adaptive.autoBroadcastJoinThreshold": "1"}):
        plan = plan_of_means()
    assert plan.index("Exchange hashpartitioning(location") < plan.index(
        "BroadcastHashJoin"
    )
    assert not re.search("HashAggregate.*(max_by|avg)", plan)


def test_time_range_read_prunes_partitions_and_columns(store):
    store.upsert(
        records_to_samples(
            weather_records(
                *(
                    make_gauge_record(day, NOON.replace(day=day), 1.0)
                    for day in (7, 8, 15, 16)
                )
            )
        )
    )
    temperatures = store.read(TimeRange.before(NOON)).select("temperature_c")
    assert {file.split("/")[-2] for file in temperatures.inputFiles()} == {
        "day=20251008",
        "day=20251015",
    }
    assert "humidity" not in get_final_plan(temperatures)
