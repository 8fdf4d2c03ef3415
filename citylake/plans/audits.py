"""Queries for the warehouse audit (full and per section), reconciliation and feed health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citylake.frames import union_all
from citylake.jobs import audit as audit_job
from citylake.operators.dimensions import dim_date
from citylake.operators.star import StarSchema
from citylake.plans.air import dim_zone, fact_air_quality_daily, flatten_stations
from citylake.plans.loads import build_scratch_warehouse
from citylake.plans.star import (
    dim_fx,
    dim_gdp,
    fact_taxi_daily,
    trip_totals,
    load_valid_rates,
)
from citylake.quality import audit, feeds, reconciliation
from citylake.quality.summaries import SummaryProvider
from citylake.sources.inputs import (
    READING_PAGES,
    STATION_PAGES,
    TAXI_ZONES,
    TRIPS,
    WEATHER_POLLS,
    WEATHER_RECORDS,
)
from citylake.tables import DIM_DATE, DIM_FX, DIM_GDP, DIM_ZONE, FACT_AIR, FACT_TAXI


def _build_star_summaries(
    spark: SparkSession, data_dir: str, as_loaded: bool
) -> SummaryProvider:
    """Build Gold table summaries from the raw inputs, so that an audit section can run before anything is written.

    With ``as_loaded``, the air quality tables are missing instead of empty when a load would not write them.
    """
    tables = {
        DIM_DATE: dim_date(spark),
        DIM_FX: dim_fx(spark, data_dir),
        DIM_GDP: dim_gdp(spark, data_dir),
        FACT_TAXI: fact_taxi_daily(spark, data_dir),
    }
    if not as_loaded or not flatten_stations(spark, data_dir).isEmpty():
        tables |= {
            DIM_ZONE: dim_zone(spark, data_dir),
            FACT_AIR: fact_air_quality_daily(spark, data_dir),
        }
    return SummaryProvider(StarSchema(spark, tables))


def _run_audit_section(
    spark: SparkSession, data_dir: str, section: audit.Section, *metric_exprs: str
) -> DataFrame:
    summaries = _build_star_summaries(
        spark,
        data_dir,
        as_loaded=section in (audit.row_count_checks, audit.null_checks),
    )
    return audit.run_audit(summaries, [section]).selectExpr(
        "check_name", *metric_exprs, "passed", "status", "gating"
    )


def audit_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all 38 checks on a stored star schema, and report pass/fail per section and overall."""
    findings = audit_job.audit_warehouse(
        spark, build_scratch_warehouse(spark, data_dir).root
    ).findings
    return findings.select(
        "section",
        "check_name",
        "passed",
        "status",
        "gating",
        "section_ok",
        "warehouse_ok",
    )


def audit_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each Gold table's row count is within its expected range."""
    metric_exprs = (
        "bigint(observed) AS row_count",
        "bigint(low) AS min_rows",
        "bigint(high) AS max_rows",
    )
    return _run_audit_section(spark, data_dir, audit.row_count_checks, *metric_exprs)


def audit_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the 18 critical columns of the Gold tables contain no nulls."""
    return _run_audit_section(
        spark, data_dir, audit.null_checks, "bigint(observed) AS null_count"
    )


def audit_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that fares, trip counts, exchange rates and PM2.5 are within their allowed ranges."""
    return _run_audit_section(
        spark,
        data_dir,
        audit.range_checks,
        "observed_min",
        "observed_max",
        "observed AS observed_mean",
    )


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every date key in both fact tables exists in the date dimension."""
    return _run_audit_section(
        spark, data_dir, audit.foreign_key_checks, "bigint(observed) AS orphan_count"
    )


def audit_business_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check date coverage, the overlap of taxi and air quality zones, and air quality index consistency."""
    return _run_audit_section(spark, data_dir, audit.business_rule_checks, "observed")


def audit_plausibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check five key metrics against publicly known ranges."""
    return _run_audit_section(
        spark, data_dir, audit.plausibility_checks, "observed", "low", "high"
    )


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each Gold table would contain after a load."""
    return audit.table_counts(_build_star_summaries(spark, data_dir, as_loaded=True))


def warehouse_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the audit's summary of business metrics across the Gold tables."""
    air_fact = fact_air_quality_daily(spark, data_dir)
    return audit.warehouse_metrics(
        trip_totals(spark, data_dir), air_fact, load_valid_rates(spark, data_dir)
    )


def load_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the air quality fact table's rows with PM2.5, rows with a taxi zone, and distinct stations."""
    return reconciliation.compute_load_completeness(
        fact_air_quality_daily(spark, data_dir)
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find taxi fact date and zone keys missing from their dimensions, with the affected row and trip counts."""
    taxi_zones = TAXI_ZONES.read(spark, data_dir)
    return reconciliation.find_orphan_keys(
        fact_taxi_daily(spark, data_dir), dim_date(spark), taxi_zones
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily trip counts across Bronze, Silver and Gold, with dropped rows counted by reason."""
    return reconciliation.compute_expected_layer_metrics(TRIPS.read(spark, data_dir))


def net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily booked trips and revenue, net of duplicates and refunds."""
    return reconciliation.net_revenue(TRIPS.read(spark, data_dir))


def response_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count usable and skipped station, reading and weather responses per day, with the skip reasons."""
    raw_tables = (STATION_PAGES, READING_PAGES, WEATHER_POLLS)
    return union_all(
        feeds.count_response_outcomes(table.read(spark, data_dir), table.name)
        for table in raw_tables
    )


def gauge_outages(
    spark: SparkSession, data_dir: str, min_hours: int = feeds.MIN_OUTAGE_HOURS
) -> DataFrame:
    """Find periods in which a weather gauge sent no data, which hourly means and dashboards silently omit."""
    return feeds.find_gauge_outages(WEATHER_RECORDS.read(spark, data_dir), min_hours)
