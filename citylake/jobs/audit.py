"""Audit a warehouse without modifying its star schema. Every check is reported, even if others fail."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from citylake.concurrency import run_concurrently
from citylake.operators.star import StarSchema
from citylake.quality import audit
from citylake.quality.summaries import SummaryProvider, summarize_table
from citylake.scratch import materialize
from citylake.storage.warehouse import GOLD, RESULTS, Warehouse
from citylake.tables import DIM_FX, FACT_AIR, FACT_TAXI, GOLD_SCHEMAS

logger = logging.getLogger(__name__)

# Spark error classes for missing or corrupt data. Any other error is a cluster failure, not an audit finding.
_READ_ERROR_CLASSES = (
    "PATH_NOT_FOUND",
    "UNABLE_TO_INFER_SCHEMA",
    "FAILED_READ_FILE",
    "CANNOT_READ_FILE_FOOTER",
)


@dataclass(frozen=True)
class AuditReport:
    """Stored audit results: per-check ``findings`` with their status, plus summary ``table_counts`` and ``metrics``."""

    findings: DataFrame
    table_counts: DataFrame
    metrics: DataFrame

    @property
    def passed(self) -> bool:
        """True if no gating check failed."""
        return self.findings.filter("NOT warehouse_ok").isEmpty()


def audit_warehouse(
    spark: SparkSession,
    root: str,
    report_root: str | None = None,
    format: str = "parquet",
    sections: Sequence[audit.Section] = audit.SECTIONS,
) -> AuditReport:
    """Audit the six Gold tables under a warehouse root. Unreadable tables are treated as missing.

    The report is written to the results layer under ``report_root``, which defaults to the warehouse root.
    """
    warehouse = Warehouse(spark, root, format)
    report_warehouse = Warehouse(spark, report_root or root, format)
    read_results = run_concurrently(
        spark, lambda table: _summarize_if_readable(warehouse, table), GOLD_SCHEMAS
    )
    readable_tables = {
        table: result for table, result in read_results.items() if result
    }
    star = StarSchema(spark, {table: df for table, (df, _) in readable_tables.items()})
    summaries = SummaryProvider(
        star, {table: summary for table, (_, summary) in readable_tables.items()}
    )
    taxi_totals = summaries[FACT_TAXI].selectExpr(
        "total_trips_sum AS total_trips", "total_fare_sum AS total_fare"
    )
    report_tables = {
        "audit_findings": audit.with_audit_status(audit.run_audit(summaries, sections)),
        "audit_table_counts": audit.table_counts(summaries),
        # Distinct station counts are not additive, so re-read three air fact columns instead of using the summary.
        "audit_metrics": audit.warehouse_metrics(
            taxi_totals, star[FACT_AIR], star[DIM_FX]
        ),
    }
    return AuditReport(*report_warehouse.replace_all(RESULTS, report_tables).values())


def _summarize_if_readable(
    warehouse: Warehouse, table: str
) -> tuple[DataFrame, DataFrame] | None:
    """Return the table and its materialized summary, or None if it is missing or any part of it is unreadable."""
    try:
        df = warehouse.read(GOLD, table)
        summary = materialize(
            summarize_table(StarSchema(warehouse.spark, {table: df}), table), "summary"
        )
    except (PySparkException, Py4JJavaError) as error:
        error_class = next(
            (
                error_class
                for error_class in _READ_ERROR_CLASSES
                if error_class in str(error)
            ),
            None,
        )
        if error_class is None:
            raise
        logger.warning("%s cannot be read: %s", table, error_class)
        return None
    return df, summary
