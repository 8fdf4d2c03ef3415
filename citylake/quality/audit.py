"""Star schema audit: 38 checks in six sections, plus an overall status.

Each check tests whether a metric is within bounds. *Gating* checks determine the overall status; the others are
informational. All metrics are computed from a single summary per table, shared across sections.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_and, col, count_distinct, expr

from citylake.frames import combine_single_row_dfs, union_all
from citylake.functions.exact import exact_mean, exact_sum
from citylake.quality.measuring import MetricSpec, compute_metrics
from citylake.quality.reconciliation import find_missing_keys
from citylake.quality.summaries import SummaryProvider, mean_expr
from citylake.tables import (
    DIM_DATE,
    DIM_FX,
    DIM_GDP,
    DIM_ZONE,
    FACT_AIR,
    FACT_TAXI,
    GOLD_SCHEMAS,
)

# Inclusive row count bounds per table, for a warehouse holding one month of data for one city.
ROW_COUNT_BOUNDS = {
    DIM_DATE: (365, 1_000),
    DIM_FX: (1_000, 10_000),
    DIM_GDP: (50, 100),
    DIM_ZONE: (10, 200),
    FACT_TAXI: (100_000, 500_000),
    FACT_AIR: (100, 5_000),
}

# Columns that must not contain nulls.
CRITICAL_COLUMNS = {
    FACT_TAXI: ("date_key", "pickup_zone_id", "total_trips", "total_fare"),
    FACT_AIR: ("date_key", "location_id"),
    DIM_DATE: ("date_key", "full_date", "year", "month"),
    DIM_FX: ("fx_key", "fx_date", "usd_eur_rate"),
    DIM_GDP: ("gdp_key", "year", "gdp_usd"),
    DIM_ZONE: ("zone_key", "zone_id"),
}

# Key metrics as (table, aggregate over its summary, low, high). Bounds are inclusive and based on public statistics.
PLAUSIBILITY_BOUNDS = {
    "mean_fare": (FACT_TAXI, mean_expr("avg_fare"), 15, 50),
    "october_rate": (
        DIM_FX,
        mean_expr("usd_eur_rate", "string(fx_date) LIKE '2025-10-%'"),
        1,
        1.25,
    ),
    "mean_pm25": (FACT_AIR, mean_expr("pm25"), 2, 25),
    "total_trips": (FACT_TAXI, "sum(total_trips_sum)", 2_000_000, 6_000_000),
    "gdp_2023": (DIM_GDP, "max(gdp_usd_max) FILTER (WHERE year = 2023)", 25e12, 32e12),
}

_ROW_COUNT = "zeroifnull(sum(rows))"


@dataclass(frozen=True)
class BoundsCheck:
    """A check that the SQL aggregate ``figure`` over ``rows`` is between ``low`` and ``high`` (None is unbounded).

    If ``every`` is set, all values of that measure must be within bounds instead. Set ``reported`` to False to hide
    a metric that is not meaningful to readers. ``if_passed``, ``if_failed`` and ``without_data`` are the status
    labels. A check with no data neither passes nor fails, unless ``without_data`` is 'FAIL'.
    """

    name: str
    rows: DataFrame
    figure: str | None
    low: float | None
    high: float | None
    every: str | None = None
    reported: bool = True
    gating: bool = True
    gating_without_data: bool = True
    if_passed: str = "OK"
    if_failed: str = "FAIL"
    without_data: str = "WARN"


Section = Callable[[SummaryProvider], Iterable[BoundsCheck]]


def row_count_checks(
    star: SummaryProvider, bands: Mapping[str, tuple[int, int]] = ROW_COUNT_BOUNDS
) -> Iterator[BoundsCheck]:
    """Check that each table's row count is within bounds. A missing table fails."""
    for table, (low, high) in bands.items():
        metric_sql = _ROW_COUNT if star.has(table) else None
        yield BoundsCheck(
            table,
            star[table],
            metric_sql,
            low,
            high,
            if_passed="PASS",
            without_data="FAIL",
        )


def null_checks(star: SummaryProvider) -> Iterator[BoundsCheck]:
    """Check that critical columns have no nulls. Missing columns are skipped; missing tables produce warnings."""
    for table, columns in CRITICAL_COLUMNS.items():
        for column in columns:
            metric_sql = (
                f"zeroifnull(sum(rows - {column}_count))"
                if star.has(table, column)
                else None
            )
            no_data_status = "SKIP" if star.has(table) else "WARN"
            yield BoundsCheck(
                f"{table}.{column}",
                star[table],
                metric_sql,
                0,
                0,
                without_data=no_data_status,
            )


def range_checks(star: SummaryProvider) -> Iterator[BoundsCheck]:
    """Check that all fares, trip counts, FX rates and PM2.5 means are in range, reporting each column's mean."""
    for table, column, low, high, gating in (
        (FACT_TAXI, "avg_fare", 0, 1000, True),
        (FACT_TAXI, "total_trips", 1, None, False),
        (DIM_FX, "usd_eur_rate", 0.5, 2, True),
        (FACT_AIR, "pm25", 0, 500, False),
    ):
        yield BoundsCheck(
            f"{table}.{column}",
            star[table],
            mean_expr(column),
            low,
            high,
            every=column,
            gating=gating,
        )


def _warn_if_inputs_missing(has_inputs: bool, check: BoundsCheck) -> BoundsCheck:
    """Make the check warn if its table or column is missing. An empty table, by contrast, can still pass or fail."""
    return check if has_inputs else replace(check, figure=None, without_data="WARN")


def foreign_key_checks(star: SummaryProvider) -> Iterator[BoundsCheck]:
    """Check both facts' date keys against the date dimension, counting distinct orphan keys (null counts as one)."""
    for fact in (FACT_TAXI, FACT_AIR):
        orphan_keys_df = find_missing_keys(star[fact], star[DIM_DATE], "date_key")
        check = BoundsCheck(
            f"{fact}.date_key",
            orphan_keys_df,
            "count(*)",
            0,
            0,
            gating=fact == FACT_TAXI,
            if_failed="WARN",
        )
        yield _warn_if_inputs_missing(
            star.has(fact, "date_key") and star.has(DIM_DATE, "date_key"), check
        )


def business_rule_checks(star: SummaryProvider) -> Iterator[BoundsCheck]:
    """Check that the date dimension spans the taxi dates, the two facts share a zone, and low PM2.5 has a low AQI."""
    trips_df = (
        star[FACT_TAXI]
        .groupBy(col("pickup_zone_id").alias("zone"))
        .agg(
            F.sum("rows").alias("taxi_rows"),
            F.min("date_key").alias("first_trip"),
            F.max("date_key").alias("last_trip"),
        )
    )
    air_df = (
        star[FACT_AIR]
        .groupBy(col("taxi_zone_id").alias("zone"))
        .agg(
            F.sum("clean_days").alias("clean_days"),
            F.sum("rated_clean").alias("rated_clean"),
        )
    )
    date_range_df = star[DIM_DATE].selectExpr(
        "min(date_key) AS first_day", "max(date_key) AS last_day"
    )
    zones_df = union_all([trips_df.join(air_df, "zone", "full"), date_range_df])

    coverage_sql = (
        "int(min(first_trip) >= min(first_day) AND max(last_trip) <= max(last_day))"
    )
    yield BoundsCheck(
        "date_coverage",
        zones_df,
        coverage_sql,
        1,
        1,
        reported=False,
        gating=False,
        if_failed="WARN",
    )
    overlap_check = BoundsCheck(
        "zone_overlap",
        zones_df,
        "count_if(taxi_rows IS NOT NULL AND clean_days IS NOT NULL)",
        1,
        None,
    )
    yield _warn_if_inputs_missing(
        star.has(FACT_TAXI, "pickup_zone_id") and star.has(FACT_AIR, "taxi_zone_id"),
        overlap_check,
    )
    accuracy_sql = "try_divide(100 * sum(rated_clean), sum(clean_days))"
    accuracy_check = BoundsCheck(
        "aqi_accuracy",
        zones_df,
        accuracy_sql,
        90,
        None,
        gating=False,
        if_failed="WARN",
        without_data="SKIP",
    )
    yield _warn_if_inputs_missing(star.has(FACT_AIR, "pm25", "aqi"), accuracy_check)


def plausibility_checks(
    star: SummaryProvider,
    figures: Mapping[str, tuple[str, str, float, float]] = PLAUSIBILITY_BOUNDS,
) -> Iterator[BoundsCheck]:
    """Check key metrics against public statistics. A metric with no data produces a non-gating warning."""
    for name, (table, metric_sql, low, high) in figures.items():
        yield BoundsCheck(
            name, star[table], metric_sql, low, high, gating_without_data=False
        )


SECTIONS: Sequence[Section] = (
    row_count_checks,
    null_checks,
    range_checks,
    foreign_key_checks,
    business_rule_checks,
    plausibility_checks,
)

_CHECK_METADATA_SCHEMA = """section int, name string, low double, high double, every string, reported boolean,
    gating boolean, gating_without_data boolean, if_passed string, if_failed string, without_data string"""
_WITHIN_BOUNDS = """IF(every IS NULL, observed, observed_min) >= coalesce(low, double('-inf'))
    AND IF(every IS NULL, observed, observed_max) <= coalesce(high, double('inf'))"""


def _build_probe(section_number: int, check: BoundsCheck) -> MetricSpec:
    metadata = {
        name: value
        for name, value in vars(check).items()
        if name not in ("rows", "figure")
    }
    return MetricSpec(
        {"section": section_number, **metadata},
        observed=expr(f"double({check.figure})") if check.figure else None,
        extremes_of=col(f"{check.every}_min") if check.every else None,
        maximum_of=col(f"{check.every}_max") if check.every else None,
    )


def run_audit(
    star: SummaryProvider, sections: Sequence[Section] = SECTIONS
) -> DataFrame:
    """Return one row per check with its metrics, bounds, result and status. Sections are numbered from 1."""
    specs_by_df: dict[DataFrame, list[MetricSpec]] = defaultdict(list)
    for section_number, section in enumerate(sections, start=1):
        for check in section(star):
            specs_by_df[check.rows].append(_build_probe(section_number, check))
    metrics_df = union_all(
        compute_metrics(df, specs, _CHECK_METADATA_SCHEMA)
        for df, specs in specs_by_df.items()
    )
    return metrics_df.withColumn("in_band", expr(_WITHIN_BOUNDS)).selectExpr(
        "section",
        "name AS check_name",
        "IF(reported, observed, NULL) AS observed",
        "observed_min",
        "observed_max",
        "low",
        "high",
        "coalesce(in_band, IF(without_data = 'FAIL', false, NULL)) AS passed",
        "CASE in_band WHEN true THEN if_passed WHEN false THEN if_failed ELSE without_data END AS status",
        "gating AND (in_band IS NOT NULL OR gating_without_data) AS gating",
    )


def with_audit_status(results_df: DataFrame) -> DataFrame:
    """Add ``section_ok`` and ``warehouse_ok`` to the small audit result: true unless a gating check failed."""
    is_acceptable = expr("NOT gating OR passed IS NOT FALSE")
    return results_df.withColumns(
        {
            "section_ok": bool_and(is_acceptable).over(Window.partitionBy("section")),
            "warehouse_ok": bool_and(is_acceptable).over(Window.partitionBy()),
        }
    )


def table_counts(star: SummaryProvider) -> DataFrame:
    """Return each Gold table's row count with status 'OK', or a null count and 'ERROR' if the table is missing."""
    counts_df = union_all(
        star[table].selectExpr(
            f"'{table}' AS table_name",
            f"IF({star.has(table)}, {_ROW_COUNT}, NULL) AS row_count",
        )
        for table in GOLD_SCHEMAS
    )
    return counts_df.withColumn("status", expr("IF(row_count IS NULL, 'ERROR', 'OK')"))


def warehouse_metrics(
    taxi_df: DataFrame, air_df: DataFrame, rates_df: DataFrame
) -> DataFrame:
    """Return one row of business metrics across tables. A metric with no data is null; the others are unaffected."""
    return combine_single_row_dfs(
        taxi_df.agg(
            F.sum("total_trips").alias("total_trips"),
            exact_sum("total_fare").alias("total_fare"),
        ),
        air_df.agg(
            exact_mean("pm25").alias("avg_pm25"),
            avg("aqi").alias("avg_aqi"),
            count_distinct("location_id").alias("stations"),
        ),
        rates_df.selectExpr("avg(double(usd_eur_rate)) AS avg_rate"),
    )
