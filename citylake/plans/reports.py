"""Reports on the taxi fact table, and failover between its sources."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from citylake.frames import create_local_df
from citylake.jobs.export import export_monthly_reports, export_report
from citylake.plans.loads import build_taxi_fact_warehouse
from citylake.plans.settings import PERIOD, create_scratch_warehouse
from citylake.plans.star import fact_taxi_daily
from citylake.reports import summary
from citylake.scratch import new_scratch_path
from citylake.sources.failover import AUTO, MissingSourceError, load_table
from citylake.storage.warehouse import GOLD
from citylake.tables import FACT_TAXI

# Maps each simulated outage scenario to the sources where the table is still available.
FAILOVER_SCENARIOS = {
    "both": ("remote", "local"),
    "local_only": ("local",),
    "neither": (),
}


def export_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nine summary statistics of the taxi fact table used in reports."""
    return summary.export_summary(fact_taxi_daily(spark, data_dir))


def top_revenue_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five fact rows by revenue, formatted for a notification."""
    return summary.top_revenue_records(fact_taxi_daily(spark, data_dir))


def monthly_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one JSON report per month in the taxi fact table, each with its summary and top revenue record."""
    return export_monthly_reports(
        fact_taxi_daily(spark, data_dir), new_scratch_path(spark, "reports")
    )


def _export(spark: SparkSession, data_dir: str, layout: str, period: str) -> DataFrame:
    sources = {
        "local": build_taxi_fact_warehouse(spark, data_dir)
        .location(GOLD, FACT_TAXI)
        .path
    }
    output_dir = new_scratch_path(spark, "reports")
    mirror_dir = new_scratch_path(spark, "mirror")
    return export_report(
        spark, sources, output_dir, period=period, layout=layout, mirror=mirror_dir
    ).content


def export_flat_report(
    spark: SparkSession, data_dir: str, period: str = PERIOD
) -> DataFrame:
    """Export taxi fact totals and the top revenue record as flat JSON, mirror the file and return its contents."""
    return _export(spark, data_dir, "flat", period)


def export_nested_report(
    spark: SparkSession, data_dir: str, period: str = PERIOD
) -> DataFrame:
    """Export the nested JSON report, read it back and return one row per top record with the report-level metrics."""
    report_df = _export(spark, data_dir, "nested", period)
    return report_df.select(
        "*", posexplode("top_records").alias("position", "record")
    ).selectExpr(
        "position + 1 AS place",
        "record.*",
        "metadata.period",
        "metadata.row_count",
        "summary.total_trips",
        "summary.total_revenue_usd",
        "notification.message",
    )


def load_first_available(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the taxi fact table to two sources and return the result of each load request per failover scenario."""
    remote = build_taxi_fact_warehouse(spark, data_dir)
    local = create_scratch_warehouse(spark)
    local.replace(GOLD, FACT_TAXI, remote.read(GOLD, FACT_TAXI))
    paths = {
        "remote": remote.location(GOLD, FACT_TAXI).path,
        "local": local.location(GOLD, FACT_TAXI).path,
    }
    attempts = []
    for scenario, available in FAILOVER_SCENARIOS.items():
        sources = {
            name: path if name in available else new_scratch_path(spark, name)
            for name, path in paths.items()
        }
        attempts += [
            (scenario, requested, *_try_load(spark, sources, requested))
            for requested in (AUTO, *sources)
        ]
    return create_local_df(
        spark,
        attempts,
        "scenario string, requested string, loaded boolean, source_used string, row_count bigint",
    )


def _try_load(
    spark: SparkSession, sources: Mapping[str, str], requested: str
) -> tuple[bool, str | None, int | None]:
    try:
        table = load_table(spark, sources, requested)
    except MissingSourceError:
        return False, None, None
    return True, table.source, table.rows.count()
