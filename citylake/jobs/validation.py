"""Validate stored tables, persist the results and send notifications."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from citylake.functions.formatting import percent_text
from citylake.quality import outcomes
from citylake.quality.notifiers import Notification, Notifier, log_notice, notify_all
from citylake.quality.suites import Suite, evaluate_suite
from citylake.storage.documents import write_documents
from citylake.storage.warehouse import GOLD, RESULTS, Warehouse
from citylake.tables import FACT_TAXI


@dataclass(frozen=True)
class ValidationRun:
    """The persisted per-check ``results``, a one-row summary ``report`` and the overall pass/fail status."""

    results: DataFrame
    report: DataFrame
    passed: bool


def validate_table(
    warehouse: Warehouse,
    suite: Suite,
    notifiers: Sequence[Notifier] = (log_notice,),
    table: str = FACT_TAXI,
) -> ValidationRun:
    """Run a suite against a Gold table, persist the results and send the report to each notifier.

    If the table cannot be loaded, send an error alert to the notifiers and re-raise the exception.
    """
    try:
        check_results = evaluate_suite(warehouse.read(GOLD, table), suite)
        results = warehouse.replace(RESULTS, f"validation_{suite.name}", check_results)
    except (PySparkException, Py4JJavaError) as error:
        reason = str(error).splitlines()[0]
        notify_all(
            notifiers,
            Notification(
                suite.name, "error", f"[ERROR] {table} could not be validated: {reason}"
            ),
        )
        raise
    report = outcomes.with_notifications(
        outcomes.summarize_results(results, [suite.name])
    )
    summary = report.select("is_success", "level", "message").first()
    notify_all(notifiers, Notification(suite.name, summary.level, summary.message))
    return ValidationRun(results, report, summary.is_success)


def store_validation_documents(
    results: DataFrame, warehouse: Warehouse, run_at: datetime | None = None
) -> DataFrame:
    """Write the suite summary table and each suite's nested JSON document in its own directory. Return the table."""
    documents = outcomes.validation_documents(
        outcomes.summarize_results(results), run_at or datetime.now()
    )
    summaries = warehouse.replace(RESULTS, "validation_summaries", documents)
    write_documents(
        summaries,
        "suite_name",
        "document",
        warehouse.location(RESULTS, "validation_documents").path,
    )
    return summaries


def write_alert_outbox(
    results: DataFrame, warehouse: Warehouse, run_at: datetime | None = None
) -> DataFrame:
    """Write one alert per suite to the outbox table, listing its first few failed checks, and return the alerts.

    Nothing is sent. Each run writes to its own partition, so pending alerts are not overwritten.
    """
    notifications = outcomes.with_notifications(
        outcomes.summarize_results(results), "kind", outcomes.FAILURES_PER_ALERT
    )
    rate = percent_text("rounded_rate", 1).alias("success_rate")
    alerts = notifications.select(
        "suite",
        "evaluated",
        "failed",
        rate,
        "status",
        "level",
        "failed_list",
        "message",
    )
    return warehouse.replace(
        RESULTS, f"alert_outbox/run={run_at or datetime.now():%Y%m%d_%H%M%S_%f}", alerts
    )
