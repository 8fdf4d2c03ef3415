import json
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from citylake.jobs.audit import audit_warehouse
from citylake.operators.cleaning import clean_trips
from citylake.operators.dimensions import dim_date
from citylake.operators.star import StarSchema
from citylake.quality import audit, checks, feeds, outcomes, profiling, reconciliation
from citylake.quality.declarations import EXPECTATION_TYPES, build_suite, run_rules
from citylake.quality.suites import CHECKS_PER_PASS, Suite, evaluate_suite, run_suites
from citylake.quality.summaries import SummaryProvider
from citylake.sources.inputs import QUALITY_RULES
from citylake.storage.warehouse import GOLD
from citylake.tables import (
    DIM_DATE,
    DIM_FX,
    DIM_GDP,
    DIM_ZONE,
    FACT_AIR,
    FACT_TAXI,
    GOLD_SCHEMAS,
)
from tests.builders import (
    NOON,
    make_gauge_record,
    make_raw_trips,
    make_df,
    make_taxi_fact,
    make_trip,
    weather_records,
)
from tests.support import assert_rows_equal, collect_rows


def run(df, *suite_checks):
    results = run_suites(df, [Suite.of("suite", suite_checks)]).orderBy("ordinal")
    return collect_rows(results, "passed", "is_error", "unexpected_count")


def test_value_checks_differ_in_null_and_nan_handling(table):
    df = table("x double", [1.0], [2.0], [None], [float("nan")])
    assert run(
        df,
        checks.between("x", 1, 2),
        checks.between("x", 1, 2, nulls_fail=True),
        checks.between("x", max_value=1),
        checks.between("x", 2, 1),
        checks.greater_than("x"),
        checks.greater_than("x", 1),
        checks.positive("x"),
        checks.not_null("x", threshold=0.5),
        checks.not_null("x", threshold=0.49),
    ) == [(count == 0, False, count) for count in (0, 2, 1, 2, 0, 1, 2)] + [
        (True, False, 2),
        (False, False, 2),
    ]


def test_value_checks_pass_on_empty_table(table):
    value_checks = [
        checks.not_null("x"),
        checks.between("x", 0, 1, nulls_fail=True),
        checks.positive("x"),
    ]
    assert run(table("x int"), *value_checks) == [(True, False, 0)] * 3


def test_invalid_check_does_not_affect_other_checks(table):
    invalid_checks = [
        checks.not_null("X"),
        checks.not_null(None),
        checks.positive("text"),
        checks.between("x", "low"),
        checks.row_check("unknown column", col("y") > 0),
        checks.row_check("bad syntax", "x >>> )"),
        checks.table_check("no aggregate", "x"),
        checks.table_check("no count", "max(text)"),
    ]
    df = table("x int, text string, `a.b` int", (1, "a", 1))
    assert run(
        df, *invalid_checks, checks.column_exists("X"), checks.positive("a.b")
    ) == [
        *[(False, True, None)] * len(invalid_checks),
        (False, False, None),
        (True, False, 0),
    ]


def test_runtime_error_in_check_does_not_affect_other_checks(table):
    suite = Suite.of(
        "suite", [checks.row_check("share", "1 / x > 0"), checks.not_null("x")]
    )
    results = evaluate_suite(table("x int", [1], [0]).repartition(2), suite)
    assert_rows_equal(
        results.select("check_name", "passed", "is_error"),
        [("share", False, True), ("not_null(x)", True, False)],
    )


def test_custom_checks_run_alongside_built_in_checks(table):
    df = table("x int, y int", (1, 2), (1, 2), (3, 2), (None, 2))
    custom_checks = [
        checks.row_check("ordered", "x < y"),
        checks.table_check("unique", "count(*) - count(DISTINCT struct(x, y))"),
    ]
    assert run(df, checks.not_null("y"), *custom_checks) == [
        (True, False, 0),
        (False, False, 1),
        (False, False, 1),
    ]


def test_all_checks_run_when_suite_exceeds_checks_per_pass(table):
    bound_checks = [
        checks.greater_than("x", bound) for bound in range(CHECKS_PER_PASS + 5)
    ]
    passed_flags = [
        passed
        for passed, _, _ in run(table("x int", [CHECKS_PER_PASS + 2]), *bound_checks)
    ]
    assert passed_flags == [True] * (CHECKS_PER_PASS + 2) + [False] * 3


def test_build_suite_supports_custom_types_and_reports_invalid_declarations_as_errors(
    table,
):
    expectation_types = {
        **EXPECTATION_TYPES,
        "even": lambda column: checks.row_check("even", f"{column} % 2 = 0"),
    }
    declarations = [
        {"type": "even", "column": "x"},
        {"type": "odd", "column": "x"},
        {"type": "expect_column_values_to_be_between", "column": "x", "lowest": 1},
    ]
    suite = build_suite("declared", declarations, expectation_types)
    assert run(table("x int", [2]), *suite.checks.values()) == [
        (True, False, 0),
        *[(False, True, None)] * 2,
    ]


@pytest.mark.parametrize("rules_at_once", [2, 5])
def test_all_rules_run_regardless_of_batch_size(table, rules_at_once):
    rule = {"suite": "bounds", "expectation": "greater_than", "column_name": "x"}
    rules = make_df(
        QUALITY_RULES.schema,
        *({**rule, "rule_id": n, "threshold": float(n)} for n in range(5)),
    )
    results = run_rules(table("x int", [3]), rules, rules_at_once)
    assert_rows_equal(
        results.select("ordinal", "passed"), [(n, n < 3) for n in range(5)]
    )


def test_empty_suite_succeeds_with_zero_success_rate(table):
    summary = outcomes.summarize_results(
        run_suites(table("x int"), [Suite.of("empty", [])]), ["empty"]
    )
    assert collect_rows(
        summary, "suite", "evaluated", "success_rate", "is_success"
    ) == [("empty", 0, 0.0, True)]


def test_notification_rounds_half_to_even_and_truncates_failure_list(table):
    suite = Suite.of(
        "bounds",
        [
            checks.greater_than("x", bound).labelled(f"above {bound}")
            for bound in range(16)
        ],
    )
    notification = outcomes.with_notifications(
        outcomes.summarize_results(run_suites(table("x int", [1]), [suite])),
        max_listed=2,
    ).first()
    assert (
        notification.rounded_rate,
        notification.level,
        notification.failed_list,
    ) == (6.2, "warning", "1. above 1\n2. above 2")
    assert all(
        part in notification.message
        for part in ("bounds", "16", "15", "6.2%", "[FAILED]", notification.failed_list)
    )


def test_validation_document_preserves_order_and_null_fields(table):
    suite = Suite("rules", {20: checks.not_null(None), 10: checks.positive("x")})
    summary = outcomes.summarize_results(run_suites(table("x int", [1]), [suite]))
    document = json.loads(outcomes.validation_documents(summary, NOON).first().document)
    results = [
        (result["name"], result["passed"], result["column"])
        for result in document.pop("results")
    ]
    assert results == [("positive(x)", True, "x"), ("not_null()", False, None)]
    assert document == {
        "suite_name": "rules",
        "timestamp": "2025-10-15T12:00:00",
        "row_count": 1,
        "total_checks": 2,
        "passed": 1,
        "failed": 1,
        "success_rate": 50.0,
        "is_success": False,
    }


def test_audit_reports_all_checks_when_tables_and_columns_are_missing(spark):
    star = StarSchema(
        spark,
        {DIM_DATE: dim_date(spark), FACT_TAXI: make_taxi_fact({}).drop("total_fare")},
    )
    findings = audit.run_audit(SummaryProvider(star))
    results_by_check = {
        (row.section, row.check_name): (row.passed, row.status, row.gating)
        for row in findings.collect()
    }
    assert len(results_by_check) == 38
    assert results_by_check[1, "DimDate"] == (True, "PASS", True)
    assert results_by_check[1, "DimFX"] == (False, "FAIL", True)
    assert results_by_check[2, "FactTaxiDaily.total_fare"] == (None, "SKIP", True)
    assert results_by_check[2, "DimFX.fx_key"] == (None, "WARN", True)
    assert results_by_check[3, "DimFX.usd_eur_rate"] == (None, "WARN", True)
    assert results_by_check[4, "FactTaxiDaily.date_key"] == (True, "OK", True)
    assert results_by_check[5, "date_coverage"] == (True, "OK", False)
    assert results_by_check[5, "zone_overlap"] == (None, "WARN", True)
    assert results_by_check[4, "FactAirQualityDaily.date_key"] == (None, "WARN", False)
    assert results_by_check[5, "aqi_accuracy"] == (None, "WARN", False)
    assert results_by_check[6, "gdp_2023"] == (None, "WARN", False)


@pytest.mark.parametrize(("fare", "verdict"), [(1000.0, True), (1000.01, False)])
def test_only_gating_check_failures_affect_audit_status(spark, fare, verdict):
    air_fact = make_df(
        GOLD_SCHEMAS[FACT_AIR], {"date_key": 19990101, "pm25": Decimal(900)}
    )
    star = StarSchema(
        spark,
        {
            DIM_DATE: dim_date(spark),
            FACT_TAXI: make_taxi_fact({"avg_fare": fare}),
            FACT_AIR: air_fact,
        },
    )
    sections = [audit.range_checks, audit.foreign_key_checks]
    findings = audit.with_audit_status(
        audit.run_audit(SummaryProvider(star), sections)
    ).collect()
    assert {row.passed for row in findings if row.check_name.startswith(FACT_AIR)} == {
        False
    }
    assert {(row.section, row.section_ok, row.warehouse_ok) for row in findings} == {
        (1, verdict, verdict),
        (2, True, verdict),
    }


@pytest.mark.parametrize(
    ("indexes", "accuracy"),
    [
        ([50] * 9 + [51], (90.0, True, "OK")),
        ([50] * 4 + [51], (80.0, False, "WARN")),
        ([], (None, None, "SKIP")),
    ],
)
def test_aqi_accuracy_requires_low_aqi_on_90_percent_of_low_pm25_days(
    spark, indexes, accuracy
):
    air_rows = [{"pm25": Decimal(12), "aqi": aqi} for aqi in indexes] + [
        {"pm25": Decimal(13), "aqi": 52}
    ]
    provider = SummaryProvider(
        StarSchema(
            spark,
            {
                FACT_TAXI: make_taxi_fact({}),
                FACT_AIR: make_df(GOLD_SCHEMAS[FACT_AIR], *air_rows),
            },
        )
    )
    findings = audit.run_audit(provider, [audit.business_rule_checks]).select(
        "check_name", "observed", "passed", "status"
    )
    other_findings = [
        ("zone_overlap", 0.0, False, "FAIL"),
        ("date_coverage", None, None, "WARN"),
    ]
    assert_rows_equal(findings, [("aqi_accuracy", *accuracy), *other_findings])


def test_valid_warehouse_passes_all_38_checks(spark, warehouse):
    table_specs = {
        DIM_FX: (1000, "id, date'2025-10-31' - int(id), 1.1"),
        DIM_GDP: (60, "id, 1965 + id, 'US', 27e12"),
        DIM_ZONE: (10, "id, id, 'Pier', 'North', id, 'Zone', 40.7, -74"),
        FACT_TAXI: (
            100_000,
            "20251001 + id % 25, id div 400, id % 400, 30, 40, 60, 600, 90, 2, 20",
        ),
        FACT_AIR: (100, "20251001 + id % 10, id div 10, id div 10, 6, 10, 30, 25"),
    }
    tables = {
        table: spark.range(row_count).selectExpr(
            f"CAST(struct({column_exprs}) AS struct<{GOLD_SCHEMAS[table]}>) AS row"
        )
        for table, (row_count, column_exprs) in table_specs.items()
    }
    warehouse.load(
        GOLD,
        {
            DIM_DATE: dim_date(spark),
            **{name: df.select("row.*") for name, df in tables.items()},
        },
    )
    report = audit_warehouse(spark, warehouse.root)
    assert report.passed
    assert collect_rows(report.findings, "passed") == [(True,)] * 38
    assert_rows_equal(report.metrics, [(3_000_000, 60_000_000.0, 6.0, 25.0, 10, 1.1)])


def test_missing_keys_are_distinct_and_include_null(table):
    fact_df = table("key int", [1], [2], [2], [None], [None])
    dim_df = table("key int", [1], [1])
    assert_rows_equal(
        reconciliation.find_missing_keys(fact_df, dim_df, "key"), [[2], [None]]
    )


def test_reconciliation_detects_trips_lost_during_load():
    raw_df = make_raw_trips(
        make_trip(),
        make_trip(),
        make_trip(miles=None, fare=None),
        make_trip(fare=0.0),
        make_trip(at=None, miles=0.0),
    )
    assert_rows_equal(
        reconciliation.layer_reconciliation(
            raw_df, clean_trips(raw_df), make_taxi_fact({"total_trips": 1})
        ),
        [(20251015, 4, 1, 1, 2, 1, 1), (None, 1, 1, 0, 0, 0, 0)],
    )


def test_trip_rules_use_inclusive_bounds_and_count_invalid_rows_once():
    later_pickup = datetime(2025, 10, 15, 13, 59)
    raw_df = make_raw_trips(
        make_trip(fare=1.0, origin=1),
        make_trip(fare=500.0, origin=265),
        make_trip(at=later_pickup, fare=None, miles=0.0, origin=266),
        make_trip(at=None, fare=0.99),
    )
    assert_rows_equal(
        profiling.count_trip_violations(raw_df).drop("vendorid"),
        [
            (NOON, 2, 0, 0, 0, 0, True),
            (later_pickup.replace(minute=0), 1, 1, 1, 1, 1, False),
            (None, 1, 0, 1, 0, 1, False),
        ],
    )


def test_profile_columns_handles_all_null_columns_and_empty_tables(table):
    assert_rows_equal(
        profiling.profile_columns(table("x int, y string", (1, None), (1, None))),
        [("x", 2, 0, 1), ("y", 2, 2, 0)],
    )
    assert_rows_equal(profiling.profile_columns(table("x int")), [("x", 0, 0, 0)])


def test_net_revenue_applies_refund_once_despite_duplicate_trips_and_refunds():
    refunded_trip = make_trip(fare=20.0, origin=None)
    refund = make_trip(fare=-20.0, origin=None)
    raw_df = make_raw_trips(
        refunded_trip,
        refunded_trip,
        refund,
        refund,
        make_trip(fare=7.0),
        make_trip(fare=-9.0),
        make_trip(fare=None),
    )
    assert_rows_equal(
        reconciliation.net_revenue(raw_df),
        [(20251015, 3, 1, 1, 1, 47.0, 20.0, 20.0, 7.0)],
    )


def test_responses_are_counted_by_outcome(table):
    # The truncated payload is synthetic.
    responses = [
        (200, '{"a": 1}'),
        (200, "{}"),
        (200, '{"a":'),
        (None, None),
        (429, '{"detail": "slow"}'),
        (500, "oops"),
    ]
    pages = table(
        "fetched_at timestamp_ntz, http_status int, payload string",
        *((NOON, *response) for response in responses),
    )
    assert_rows_equal(
        feeds.count_response_outcomes(pages, "feed").drop("feed", "fetch_date"),
        [
            ("ok", 200, None, 2),
            ("unreadable", 200, None, 1),
            ("timeout", None, None, 1),
            ("refused", 429, "slow", 1),
            ("refused", 500, None, 1),
        ],
    )


def test_outage_spans_gap_between_consecutive_records():
    timestamps = [
        NOON + timedelta(minutes=minutes) for minutes in (0, 30, 210, 220, 399)
    ]
    gauge_records = weather_records(
        *(make_gauge_record(n, ts) for n, ts in enumerate(timestamps)),
        make_gauge_record(9, location="other"),
    )
    assert_rows_equal(
        feeds.find_gauge_outages(gauge_records),
        [("Pier", timestamps[1], timestamps[2], 3.0)],
    )
