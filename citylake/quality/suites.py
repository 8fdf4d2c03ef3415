"""Define suites of data quality checks and run multiple suites in a single pass over a table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from citylake.frames import create_local_df, union_all
from citylake.quality.checks import Check, CheckError, invalid_check
from citylake.quality.measuring import MetricSpec, compute_metrics

RESULT_SCHEMA = """suite string, ordinal bigint, check_name string, kind string, column_name string, passed boolean,
    is_error boolean, unexpected_count bigint, observed_min double, observed_max double, rows_checked bigint,
    details string"""

# Limit the aggregates per pass to keep the generated code small enough for the JVM to compile.
CHECKS_PER_PASS = 64

_DESCRIPTION_SCHEMA = """suite string, ordinal bigint, check_name string, kind string, column_name string, error string,
    expected string, allowed_share double, holds boolean"""
_PASSED_EXPR = """holds AND (observed IS NULL OR
    coalesce(try_divide(observed, rows_checked), sign(observed)) <= allowed_share)"""
_DETAILS_EXPR = """coalesce('Not evaluated: ' || error, concat_ws('; ',
    'Expected ' || expected,
    IF(holds, NULL, 'not met'),
    bigint(observed) || ' of ' || rows_checked || ' rows unexpected',
    'observed ' || observed_min || ' to ' || observed_max))"""


@dataclass(frozen=True)
class Suite:
    """A named collection of checks, keyed by the ordinal that determines their order in reports."""

    name: str
    checks: Mapping[int, Check]

    @classmethod
    def of(cls, name: str, checks: Iterable[Check]) -> Suite:
        """Create a suite with checks numbered from 1."""
        return cls(name, dict(enumerate(checks, start=1)))

    def extended(self, *checks: Check) -> Suite:
        """Return a copy of this suite with the given checks appended."""
        return Suite(
            self.name,
            {
                **self.checks,
                **dict(enumerate(checks, start=max(self.checks, default=0) + 1)),
            },
        )


def run_suites(df: DataFrame, suites: Sequence[Suite]) -> DataFrame:
    """Return one ``RESULT_SCHEMA`` row per check. A check invalid for ``df`` fails as an error; the rest still run."""
    specs = [
        _build_metric_spec(df, suite.name, *numbered_check)
        for suite in suites
        for numbered_check in suite.checks.items()
    ]
    if not specs:
        return create_local_df(df.sparkSession, [], RESULT_SCHEMA)
    metrics_df = union_all(
        compute_metrics(df, specs[start : start + CHECKS_PER_PASS], _DESCRIPTION_SCHEMA)
        for start in range(0, len(specs), CHECKS_PER_PASS)
    )
    return metrics_df.selectExpr(
        "suite",
        "ordinal",
        "check_name",
        "kind",
        "column_name",
        f"{_PASSED_EXPR} AS passed",
        "error IS NOT NULL AS is_error",
        "bigint(observed) AS unexpected_count",
        "observed_min",
        "observed_max",
        "rows_checked",
        f"{_DETAILS_EXPR} AS details",
    )


def evaluate_suite(df: DataFrame, suite: Suite) -> DataFrame:
    """Run a suite like ``run_suites``, but eagerly, so that checks that raise on bad rows can also be isolated.

    Isolation costs one extra scan per check, and only happens if the shared scan raises a data exception.
    """
    try:
        results = run_suites(df, [suite]).collect()
    except PySparkException as error:
        if not _is_data_exception(error):
            raise
        retry_checks = {
            ordinal: _try_check_in_isolation(df, check)
            for ordinal, check in suite.checks.items()
        }
        results = run_suites(df, [Suite(suite.name, retry_checks)]).collect()
    return create_local_df(df.sparkSession, results, RESULT_SCHEMA)


def _is_data_exception(error: PySparkException) -> bool:
    """Return whether the error is SQLSTATE class 22 (e.g. division by zero or a failed cast), not a cluster failure."""
    return (error.getSqlState() or "").startswith("22")


def _try_check_in_isolation(df: DataFrame, check: Check) -> Check:
    try:
        run_suites(df, [Suite.of("trial", [check])]).collect()
    except PySparkException as error:
        if not _is_data_exception(error):
            raise
        return invalid_check(
            check.kind, check.column, str(error).splitlines()[0]
        ).labelled(check.name)
    return check


def _build_metric_spec(
    df: DataFrame, suite_name: str, ordinal: int, check: Check
) -> MetricSpec:
    description = {
        "suite": suite_name,
        "ordinal": ordinal,
        "check_name": check.name,
        "kind": check.kind,
        "column_name": check.column,
    }
    try:
        measure = check.measure(df)
    except CheckError as error:
        return MetricSpec({**description, "error": str(error), "holds": False})
    pass_criteria = {
        "expected": measure.expected,
        "allowed_share": measure.allowed_share,
        "holds": measure.holds,
    }
    return MetricSpec(
        {**description, **pass_criteria}, measure.unexpected, measure.extremes_of
    )
