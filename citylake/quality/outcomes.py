"""Build a summary, a JSON document and a notification for each suite from its validation results.

All are derived from the output of ``run_suites``, which has one row per declared check.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    format_string,
    lit,
    posexplode,
    struct,
    when,
)

from citylake.frames import create_local_df, union_all
from citylake.functions.formatting import (
    to_json_with_nulls,
    numbered_lines,
    percent_text,
)

FAILURES_PER_ALERT = 5

_RESULT_EXPR = "struct(ordinal, check_name, kind, column_name, passed, details)"


def summarize_results(
    results_df: DataFrame, suite_names: Sequence[str] = ()
) -> DataFrame:
    """Return each suite's counts, success rate and pass/fail status, with sorted ``results`` and ``failures`` arrays.

    A suite in ``suite_names`` that has no checks passes with a success rate of 0.
    """
    if suite_names:
        results_df = union_all(
            [
                results_df,
                create_local_df(
                    results_df.sparkSession,
                    [[name] for name in suite_names],
                    "suite string",
                ),
            ]
        )
    counts_df = results_df.groupBy("suite").agg(
        F.max("rows_checked").alias("rows_checked"),
        count("passed").alias("evaluated"),
        count_if("passed").alias("passed"),
        count_if("is_error").alias("errors"),
        expr(
            f"array_sort(collect_list(IF(ordinal IS NULL, NULL, {_RESULT_EXPR})))"
        ).alias("results"),
    )
    return counts_df.selectExpr(
        "suite",
        "rows_checked",
        "evaluated",
        "passed",
        "evaluated - passed AS failed",
        "errors",
        "coalesce(try_divide(100 * passed, evaluated), 0) AS success_rate",
        "passed = evaluated AS is_success",
        "results",
        "filter(results, result -> NOT result.passed) AS failures",
    )


def failed_checks(summary_df: DataFrame) -> DataFrame:
    """Return one row per failed check. ``place`` is its 1-based position among the suite's failures."""
    failures_df = summary_df.select(
        "suite", posexplode("failures").alias("position", "failure")
    )
    return failures_df.selectExpr(
        "suite",
        "position + 1 AS place",
        "failure.ordinal",
        "failure.check_name",
        "failure.details",
    )


def validation_documents(summary_df: DataFrame, run_at: datetime) -> DataFrame:
    """Return each suite's metrics and a JSON ``document`` with those metrics, the run timestamp and ordered results."""
    column_mapping = {
        "suite_name": "suite",
        "row_count": "rows_checked",
        "total_checks": "evaluated",
        "passed": "passed",
        "failed": "failed",
        "success_rate": "success_rate",
        "is_success": "is_success",
    }
    columns = [col(source).alias(name) for name, source in column_mapping.items()]
    results = expr(
        "transform(results, r -> struct(r.check_name AS name, r.passed, r.column_name AS column, r.details))"
    )
    document = struct(
        *columns, lit(run_at.isoformat()).alias("timestamp"), results.alias("results")
    )
    return summary_df.select(*columns, to_json_with_nulls(document).alias("document"))


def with_notifications(
    summary_df: DataFrame,
    label_field: str = "check_name",
    max_listed: int | None = None,
) -> DataFrame:
    """Add the notification columns ``rounded_rate``, ``status``, ``level``, ``failed_list`` and ``message``.

    Failed checks are listed by ``label_field`` ('check_name' or 'kind'), limited to the first ``max_listed`` if set.
    The level is 'warning' when the data failed a check, and 'error' when a check could not be evaluated.
    """
    failure_labels = col("failures")[label_field]
    notifications_df = summary_df.withColumns(
        {
            "rounded_rate": expr(
                "bround(coalesce(try_divide(1000 * passed, evaluated), 0)) / 10"
            ),
            "status": expr("IF(is_success, '[PASSED]', '[FAILED]')"),
            "level": expr(
                "CASE WHEN is_success THEN 'info' WHEN errors = 0 THEN 'warning' ELSE 'error' END"
            ),
            "failed_list": numbered_lines(
                failure_labels
                if max_listed is None
                else F.slice(failure_labels, 1, max_listed)
            ),
        }
    )
    lines = [
        format_string("%s Data quality of %s", "status", "suite"),
        concat(lit("Rows checked: "), "rows_checked"),
        format_string(
            "Checks: %d evaluated, %d passed, %d failed",
            "evaluated",
            "passed",
            "failed",
        ),
        concat(lit("Success rate: "), percent_text("rounded_rate", 1)),
        when(~col("is_success"), concat(lit("Failed checks:\n"), "failed_list")),
    ]
    return notifications_df.withColumn("message", concat_ws("\n", *lines))
