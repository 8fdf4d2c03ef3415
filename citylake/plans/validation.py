"""Validation suites for the taxi fact table and the raw trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from citylake.functions.exact import hundredths
from citylake.jobs.validation import (
    write_alert_outbox,
    store_validation_documents,
    validate_table,
)
from citylake.plans.loads import build_taxi_fact_warehouse
from citylake.plans.settings import create_scratch_warehouse
from citylake.plans.star import clean_trips
from citylake.quality import outcomes
from citylake.quality.checks import not_null, row_check, table_check
from citylake.quality.declarations import run_rules
from citylake.quality.presets import DECLARATIVE_SUITE, ON_DEMAND_SUITE, SERVICE_SUITE
from citylake.quality.profiling import profile_columns
from citylake.quality.suites import Suite, evaluate_suite
from citylake.sources.inputs import QUALITY_RULES, TRIPS


def validate_service_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored taxi fact table with the 13 default checks. Nulls fail value checks."""
    validation_run = validate_table(
        build_taxi_fact_warehouse(spark, data_dir), SERVICE_SUITE
    )
    return validation_run.results.select(
        col("ordinal").cast("int"),
        "check_name",
        "passed",
        "unexpected_count",
        "observed_min",
        "observed_max",
        "details",
        "rows_checked",
        lit(validation_run.passed).alias("suite_passed"),
    )


def validate_declarative_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored taxi fact table with 14 declarative checks. Value checks ignore nulls."""
    validation_run = validate_table(
        build_taxi_fact_warehouse(spark, data_dir), DECLARATIVE_SUITE
    )
    null_percent = zeroifnull(try_divide(100 * col("unexpected_count"), "rows_checked"))
    return validation_run.results.select(
        col("ordinal").cast("int"),
        col("kind").alias("expectation_type"),
        "column_name",
        "passed",
        "unexpected_count",
        when(col("kind") == "expect_column_values_to_not_be_null", null_percent).alias(
            "unexpected_percent"
        ),
        "observed_min",
        "observed_max",
        avg(100 * col("passed").cast("int"))
        .over(Window.partitionBy("suite"))
        .alias("success_percent"),
    )


def validate_on_demand_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored taxi fact table with 12 checks and return a single report listing the failures."""
    return validate_table(
        build_taxi_fact_warehouse(spark, data_dir), ON_DEMAND_SUITE
    ).report.selectExpr(
        "suite AS suite_name",
        "rows_checked",
        "int(evaluated) AS evaluated",
        "int(passed) AS passed_checks",
        "int(failed) AS failed_checks",
        "rounded_rate AS success_rate",
        "status",
        "failed_list",
        "message",
    )


def run_rule_suites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run user-defined rules on the raw trips. An invalid rule fails without affecting the others."""
    return _evaluate_trip_rules(spark, data_dir).selectExpr(
        "ordinal AS rule_id",
        "suite",
        "passed",
        "is_error",
        "unexpected_count",
        "observed_min",
        "observed_max",
    )


def failed_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user-defined rules that fail on the raw trips, numbered within each suite."""
    return outcomes.failed_checks(
        outcomes.summarize_results(_evaluate_trip_rules(spark, data_dir))
    )


def validation_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each rule suite's run summary and ordered results as a JSON document."""
    return store_validation_documents(
        _evaluate_trip_rules(spark, data_dir), create_scratch_warehouse(spark)
    )


def alert_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one alert per rule suite to the outbox, listing its first five failed checks."""
    return write_alert_outbox(
        _evaluate_trip_rules(spark, data_dir), create_scratch_warehouse(spark)
    )


def _evaluate_trip_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_rules(TRIPS.read(spark, data_dir), QUALITY_RULES.read(spark, data_dir))


def custom_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the consistency of the cleaned trips with custom checks and one built-in check.

    Trips have no toll column yet, so the toll check reports an error while the others still run.
    """
    total_covers_fare_and_tip = hundredths("total_amount") >= hundredths(
        "fare_amount"
    ) + hundredths("tip_amount")
    suite = Suite.of("trip_consistency", [not_null("pickup_datetime")]).extended(
        row_check("dropoff_after_pickup", "dropoff_datetime > pickup_datetime"),
        row_check("toll_not_negative", "toll_amount >= 0"),
        row_check("total_covers_parts", total_covers_fare_and_tip),
        table_check("no_repeated_rows", count("*") - count_distinct(struct("*"))),
    )
    results_df = evaluate_suite(clean_trips(spark, data_dir), suite)
    return results_df.select(
        col("ordinal").cast("int"),
        "check_name",
        "unexpected_count",
        "passed",
        "is_error",
    )


def trip_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact null count and approximate distinct count of each raw trip column."""
    return profile_columns(TRIPS.read(spark, data_dir))
