"""Test helpers for inspecting query plans and comparing results, ignoring row order and floating-point error."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from citylake.storage.files import HadoopPath


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    rounded_floats = [
        float(f"{value:.9g}") for value in row if isinstance(value, float)
    ]
    return [value is None for value in row], exact_values, rounded_floats


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples, optionally selecting only the given columns."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def assert_rows_equal(
    actual: DataFrame, expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows = sorted(collect_rows(actual), key=_sort_key)
    expected_rows = sorted(
        (
            collect_rows(expected)
            if isinstance(expected, DataFrame)
            else map(tuple, expected)
        ),
        key=_sort_key,
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, such as {actual_rows[:3]}; expected {len(expected_rows)}, such as {expected_rows[:3]}"
    for row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} is not {expected_row} in {actual.columns}"


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(
    actual: DataFrame, sql: str, data_dir: str, ignore_columns: Sequence[str] = ()
) -> None:
    """Assert that ``actual``, excluding ``ignore_columns``, has the same columns and rows as the SQL result."""
    columns, rows = run_sql(sql, data_dir)
    comparable_df = actual.drop(*ignore_columns)
    assert comparable_df.columns == columns
    assert_rows_equal(comparable_df, rows)


def get_final_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_max_broadcast_rows(df: DataFrame) -> int:
    """Execute the query and return the row count of its largest broadcast exchange."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    max_rows = 0
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "BroadcastExchange":
            max_rows = max(max_rows, node.metrics().apply("numOutputRows").value())
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes.extend(node.children().apply(i) for i in range(node.children().size()))
    return max_rows


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopped_at_rename(number: int) -> Iterator[None]:
    """Simulate a crash by aborting the block at the file rename given by ``number`` (1-based)."""
    original_move_to = HadoopPath.move_to
    rename_counter = count(1)

    def move_or_fail(source: HadoopPath, target: HadoopPath) -> None:
        if next(rename_counter) == number:
            raise InterruptedError
        original_move_to(source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HadoopPath, "move_to", move_or_fail)
        yield


def capture_plans(spark: SparkSession, action: Callable[[], object]) -> list[str]:
    """Run ``action`` and return the final physical plans of its queries, ordered by start time."""

    def list_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .takeRight(100)
        )
        return [executions.apply(i) for i in range(executions.size())]

    prior_ids = {execution.executionId() for execution in list_executions()}
    with settings(
        spark,
        {
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.maxMetadataStringLength": "1000",
        },
    ):
        action()
    plans = (
        execution.physicalPlanDescription()
        for execution in list_executions()
        if execution.executionId() not in prior_ids
    )
    return [plan.split("== Initial Plan ==")[0] for plan in plans]


def count_table_scans(
    spark: SparkSession, table_name: str, action: Callable[[], object]
) -> int:
    """Run ``action`` and count the file scans of the given table in its query plans."""
    lines = (
        line for plan in capture_plans(spark, action) for line in plan.splitlines()
    )
    return sum("FileScan" in line and f"/{table_name}" in line for line in lines)
