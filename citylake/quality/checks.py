"""Data-quality checks. Each only defines aggregate expressions, so any number of checks can share one table scan."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_if, expr, lit, nanvl
from pyspark.sql.types import DoubleType, FloatType, IntegralType, NumericType

from citylake.functions.columns import quoted_column


class CheckError(Exception):
    """Raised when a check cannot be evaluated on a table. That check fails, and the others still run."""


@dataclass(frozen=True)
class CheckMetric:
    """The expressions and pass criteria for a check on one table.

    The check passes if ``holds`` is true and the aggregate ``unexpected`` is at most ``allowed_share`` of the rows.
    The minimum and maximum of ``extremes_of`` are reported with the result. Built-in row-level checks also set
    ``breaks``, a predicate that matches the violating rows.
    """

    expected: str
    unexpected: Column | None = None
    allowed_share: float = 0.0
    extremes_of: Column | None = None
    holds: bool = True
    breaks: Column | None = None


@dataclass(frozen=True)
class Check:
    """A named expectation. ``measure`` may inspect a table's schema and raises ``CheckError`` if it is incompatible."""

    kind: str
    column: str | None
    measure: Callable[[DataFrame], CheckMetric]
    label: str | None = None

    @property
    def name(self) -> str:
        """The check's label, defaulting to ``kind(column)``."""
        return self.label or f"{self.kind}({self.column or ''})"

    def labelled(self, label: str) -> Check:
        """Return a copy of this check with the given label."""
        return replace(self, label=label)

    def of_kind(self, kind: str) -> Check:
        """Return a copy of this check that is reported as the given kind."""
        return replace(self, kind=kind)


def _column_values(df: DataFrame, column: str | None) -> Column:
    """Resolve a column by its case-sensitive name, converting NaN to null."""
    if column not in df.columns:
        raise CheckError(f"column {column!r} does not exist")
    is_floating = isinstance(df.schema[column].dataType, (DoubleType, FloatType))
    return (
        nanvl(quoted_column(column), lit(None))
        if is_floating
        else quoted_column(column)
    )


def _numeric_values(df: DataFrame, column: str | None) -> Column:
    values = _column_values(df, column)
    if not isinstance(df.schema[column].dataType, NumericType):
        raise CheckError(f"column {column!r} is not numeric")
    return values


def _require_number(argument: object) -> float:
    if isinstance(argument, bool) or not isinstance(argument, (int, float)):
        raise CheckError(f"{argument!r} is not a number")
    return argument


def _violation_condition(condition: Column, values: Column, nulls_fail: bool) -> Column:
    return condition | values.isNull() if nulls_fail else condition


def column_exists(column: str | None) -> Check:
    """Check that the table has a column with exactly this name."""
    return Check(
        "column_exists",
        column,
        lambda df: CheckMetric("the column to exist", holds=column in df.columns),
    )


def not_null(column: str | None, threshold: float = 0.0) -> Check:
    """Check that the null rate is at most ``threshold``. An empty table has a null rate of 0."""

    def build_metric(df: DataFrame) -> CheckMetric:
        is_null = _column_values(df, column).isNull()
        return CheckMetric(
            f"at most {_require_number(threshold):.2%} nulls",
            count_if(is_null),
            threshold,
            breaks=is_null,
        )

    return Check("not_null", column, build_metric)


def between(
    column: str | None,
    min_value: float | None = None,
    max_value: float | None = None,
    *,
    nulls_fail: bool = False,
) -> Check:
    """Check that values are in an inclusive range (None is unbounded). Nulls are ignored unless ``nulls_fail``."""

    def build_metric(df: DataFrame) -> CheckMetric:
        values = _numeric_values(df, column)
        low = float("-inf") if min_value is None else _require_number(min_value)
        high = float("inf") if max_value is None else _require_number(max_value)
        is_violation = _violation_condition(
            (values < low) | (values > high), values, nulls_fail
        )
        return CheckMetric(
            f"values from {low} to {high}",
            count_if(is_violation),
            extremes_of=values,
            breaks=is_violation,
        )

    return Check("between_strict" if nulls_fail else "between", column, build_metric)


def greater_than(
    column: str | None, value: float = 0, *, nulls_fail: bool = False
) -> Check:
    """Check that values are strictly greater than ``value``. Nulls are ignored unless ``nulls_fail``."""

    def build_metric(df: DataFrame) -> CheckMetric:
        values = _numeric_values(df, column)
        is_violation = _violation_condition(
            values <= _require_number(value), values, nulls_fail
        )
        return CheckMetric(
            f"values above {value}", count_if(is_violation), breaks=is_violation
        )

    return Check("greater_than", column, build_metric)


def positive(column: str | None) -> Check:
    """Check that every value is greater than 0. Nulls fail."""
    return greater_than(column, nulls_fail=True).of_kind("positive")


def table_check(name: str, unexpected_count: Column | str) -> Check:
    """Create a custom table-level check from an aggregate (Column or SQL string) that counts violations."""

    def build_metric(df: DataFrame) -> CheckMetric:
        try:
            count_expr = (
                expr(unexpected_count)
                if isinstance(unexpected_count, str)
                else unexpected_count
            )
            result_type = df.agg(count_expr).schema[0].dataType
        except AnalysisException as error:
            raise CheckError(str(error).splitlines()[0]) from error
        if not isinstance(result_type, IntegralType):
            raise CheckError(
                f"the check gives {result_type.simpleString()}, not a count"
            )
        return CheckMetric(name, count_expr)

    return Check("custom", None, build_metric, name)


def row_check(name: str, condition: Column | str) -> Check:
    """Create a custom row-level check. As in a SQL CHECK constraint, rows where the condition is null are ignored."""
    return table_check(
        name,
        (
            f"count_if(NOT ({condition}))"
            if isinstance(condition, str)
            else count_if(~condition)
        ),
    )


def invalid_check(kind: str, column: str | None, reason: str) -> Check:
    """Create a placeholder that reports an invalid declaration as an error at its position in the suite."""

    def raise_check_error(_: DataFrame) -> CheckMetric:
        raise CheckError(reason)

    return Check(kind, column, raise_check_error)
