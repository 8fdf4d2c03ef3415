"""Quarantine trips that violate user-defined data quality rules and record the violations."""

from __future__ import annotations

import logging
from collections.abc import Collection
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, nullif, when

from citylake.frames import create_local_df
from citylake.quality.checks import CheckError
from citylake.quality.declarations import RULE_BATCH_SIZE, build_rule_check
from citylake.scratch import IterationCheckpointer
from citylake.storage.warehouse import RESULTS, SILVER, Warehouse
from citylake.tables import ACCEPTED_TRIPS, QUARANTINED_TRIPS

logger = logging.getLogger(__name__)


def with_rule_violations(
    df: DataFrame, rules: DataFrame, rules_at_once: int = RULE_BATCH_SIZE
) -> tuple[DataFrame, dict[int, str]]:
    """Add a ``broken_rules`` column with each row's violated rule IDs, comma-separated in ascending order.

    Also returns an error message for each rule that cannot be evaluated. These and schema-level rules flag no rows.
    """
    flagged_df = df.withColumn("broken_rules", lit(""))
    rule_errors = {}
    checkpointer = IterationCheckpointer("marked")
    for batch_index, batch in enumerate(
        batched(rules.orderBy("rule_id").toLocalIterator(), rules_at_once)
    ):
        violations = []
        for rule in batch:
            try:
                is_violation = build_rule_check(rule).measure(df).breaks
            except CheckError as error:
                rule_errors[rule.rule_id] = str(error)
                continue
            if is_violation is not None:
                violations.append(when(is_violation, str(rule.rule_id)))
        base_df = checkpointer.advance(flagged_df) if batch_index else flagged_df
        flagged_df = base_df.withColumn(
            "broken_rules", concat_ws(",", nullif("broken_rules", lit("")), *violations)
        )
    return flagged_df, rule_errors


def quarantine_trips(
    trips: DataFrame, rules: DataFrame, suites: Collection[str], warehouse: Warehouse
) -> DataFrame:
    """Split trips into accepted and quarantined tables using the given rule suites. Returns the quarantined trips.

    Rules that cannot be evaluated do not fail the job. They are logged and written to the results layer.
    """
    flagged_df, rule_errors = with_rule_violations(
        trips, rules.filter(col("suite").isin(list(suites)))
    )
    for rule_id, reason in rule_errors.items():
        logger.warning("rule %d was not evaluated: %s", rule_id, reason)
    error_report = create_local_df(
        warehouse.spark, rule_errors.items(), "rule_id bigint, reason string"
    )
    warehouse.replace(RESULTS, "unusable_rules", error_report)
    is_valid = col("broken_rules") == ""
    tables = {
        ACCEPTED_TRIPS: flagged_df.filter(is_valid).drop("broken_rules"),
        QUARANTINED_TRIPS: flagged_df.filter(~is_valid),
    }
    return warehouse.replace_all(SILVER, tables)[QUARANTINED_TRIPS]
