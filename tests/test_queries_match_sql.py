"""Check that every built-in query with a SQL equivalent returns the same results as DuckDB."""

from importlib import import_module

import pytest

from citylake.plans import reports, reports_sql, validation, validation_sql
from tests.support import assert_matches_sql

QUERY_MODULES = (
    "star",
    "air",
    "loads",
    "questions",
    "audits",
    "validation",
    "reports",
    "weather",
    "streams",
)


def get_queries_with_reference_sql():
    """Yield a test case for each query with reference SQL of the same name in the matching `_sql` module."""
    for module_name in QUERY_MODULES:
        query_module = import_module(f"citylake.plans.{module_name}")
        sql_module = import_module(f"citylake.plans.{module_name}_sql")
        for name, query in vars(query_module).items():
            if getattr(query, "__module__", None) == query_module.__name__ and hasattr(
                sql_module, name.upper()
            ):
                yield pytest.param(query, getattr(sql_module, name.upper()), id=name)


@pytest.mark.parametrize(("query", "sql"), list(get_queries_with_reference_sql()))
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize(
    ("query", "sql", "free_columns"),
    [
        (
            validation.validate_service_suite,
            validation_sql.SERVICE_SUITE_RESULTS,
            ["details"],
        ),
        (
            validation.validate_on_demand_suite,
            validation_sql.ON_DEMAND_REPORT,
            ["message"],
        ),
        (validation.failed_checks, validation_sql.NUMBERED_FAILURES, ["details"]),
        (validation.validation_document, validation_sql.SUITE_METRICS, ["document"]),
        (validation.alert_outbox, validation_sql.SUITE_ALERTS, ["message"]),
        (
            reports.export_flat_report,
            reports_sql.FLAT_REPORT_FIGURES,
            ["export_date", "export_time", "source", "notification_title"],
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_query_matches_reference_sql_ignoring_free_text_and_export_time(
    spark, data_dir, query, sql, free_columns
):
    assert_matches_sql(query(spark, data_dir), sql, data_dir, free_columns)
