"""Export reports on the taxi fact table as JSON files."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from citylake.functions.formatting import to_json_with_nulls
from citylake.reports.documents import ReportHeader, flat_report, nested_report
from citylake.reports.summary import monthly_summaries
from citylake.scratch import materialize
from citylake.sources.failover import AUTO, load_table
from citylake.storage.documents import StoredDocument, write_document, write_documents
from citylake.storage.files import HadoopPath

# Maps each layout to its report builder and the field that holds the fact row count.
LAYOUTS = {
    "flat": (flat_report, "row_count"),
    "nested": (nested_report, "metadata.row_count"),
}


class EmptyFactError(ValueError):
    """Raised when the fact table has no rows to report on."""


@dataclass(frozen=True)
class ExportResult:
    """The location of an exported report and its ``content``, read back from storage."""

    document: StoredDocument
    content: DataFrame


def export_report(
    spark: SparkSession,
    sources: Mapping[str, str],
    folder: str,
    *,
    period: str,
    source: str = AUTO,
    layout: str = "flat",
    mirror: str | None = None,
    exported_at: datetime | None = None,
) -> ExportResult:
    """Export a taxi fact report from one of the named ``sources`` to a file named by period and export timestamp.

    If ``mirror`` is set, the report is also copied there; a failed copy does not fail the export. Raises
    ``EmptyFactError`` without writing anything if the fact table is empty.
    """
    build_report, row_count_field = LAYOUTS[layout]
    fact = load_table(spark, sources, source)
    header = ReportHeader(period, fact.source, exported_at or datetime.now())
    report = build_report(fact.rows, header)
    row_count, report_json = report.select(
        row_count_field, to_json_with_nulls(struct("*"))
    ).first()
    if row_count == 0:
        raise EmptyFactError(f"the taxi fact at source {fact.source!r} is empty")
    filename = (
        f"taxi_report_{quote(period, safe='')}_{header.exported_at:%Y%m%d_%H%M%S}.json"
    )
    document = write_document(
        report_json,
        filename,
        HadoopPath(spark, folder),
        HadoopPath(spark, mirror) if mirror else None,
    )
    return ExportResult(
        document, spark.read.schema(report.schema).json(document.path, mode="FAILFAST")
    )


def export_monthly_reports(taxi_fact: DataFrame, folder: str) -> DataFrame:
    """Write one JSON report per month from a single aggregation of the fact table. Returns one row per report."""
    summaries = materialize(monthly_summaries(taxi_fact), "months")
    write_documents(summaries, "period", to_json_with_nulls(struct("*")), folder)
    return summaries
