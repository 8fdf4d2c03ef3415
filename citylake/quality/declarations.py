"""Declarative checks, defined in configuration or as rows of a rule table."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from itertools import batched
from typing import Any

from pyspark.sql import DataFrame, Row

from citylake.frames import union_all
from citylake.quality import checks
from citylake.quality.checks import Check
from citylake.quality.suites import Suite, run_suites
from citylake.scratch import materialize

# Rules become query plan expressions, so they are collected to the driver in batches of this size.
RULE_BATCH_SIZE = 1_024

EXPECTATION_TYPES: Mapping[str, Callable[..., Check]] = {
    "expect_column_to_exist": checks.column_exists,
    "expect_column_values_to_not_be_null": checks.not_null,
    "expect_column_values_to_be_between": checks.between,
    "expect_column_values_to_be_greater_than": checks.greater_than,
}


def build_suite(
    name: str,
    declarations: Iterable[Mapping[str, Any]],
    registry: Mapping[str, Callable[..., Check]] = EXPECTATION_TYPES,
) -> Suite:
    """Build a suite from records with a ``type``, ``column`` and check arguments. ``registry`` can add custom types."""
    return Suite.of(
        name,
        (_build_check(dict(declaration), registry) for declaration in declarations),
    )


def _build_check(
    arguments: dict[str, Any], registry: Mapping[str, Callable[..., Check]]
) -> Check:
    kind = str(arguments.pop("type", ""))
    column = arguments.pop("column", None)
    if kind not in registry:
        return checks.invalid_check(kind, column, f"unknown expectation {kind!r}")
    try:
        return registry[kind](column, **arguments).of_kind(kind)
    except TypeError as error:
        return checks.invalid_check(kind, column, str(error))


def run_rules(
    df: DataFrame, rules_df: DataFrame, batch_size: int = RULE_BATCH_SIZE
) -> DataFrame:
    """Run a rule table's suites, using each rule ID as its ordinal. The output matches that of ``run_suites``.

    If there are more than ``batch_size`` rules, they run in batches and each batch's results are materialized.
    """
    first_rules = rules_df.take(batch_size + 1)
    if len(first_rules) <= batch_size:
        return run_suites(df, _build_rule_suites(first_rules))
    batches = batched(rules_df.toLocalIterator(), batch_size)
    return union_all(
        materialize(run_suites(df, _build_rule_suites(batch)), "rules")
        for batch in batches
    )


def _build_rule_suites(rules: Iterable[Row]) -> list[Suite]:
    checks_by_suite: dict[str, dict[int, Check]] = defaultdict(dict)
    for rule in rules:
        checks_by_suite[rule.suite][rule.rule_id] = build_rule_check(rule)
    return [Suite(name, checks_by_id) for name, checks_by_id in checks_by_suite.items()]


def build_rule_check(rule: Row) -> Check:
    """Build the check defined by one row of a rule table."""
    column = rule.column_name
    threshold = rule.threshold or 0.0
    match rule.expectation:
        case "column_exists":
            return checks.column_exists(column)
        case "not_null":
            return checks.not_null(column, threshold)
        case "between":
            return checks.between(column, rule.min_value, rule.max_value)
        case "between_strict":
            return checks.between(
                column, rule.min_value, rule.max_value, nulls_fail=True
            )
        case "greater_than":
            return checks.greater_than(column, threshold)
        case "positive":
            return checks.positive(column)
        case unknown:
            return checks.invalid_check(
                unknown, column, f"unknown expectation {unknown!r}"
            )
