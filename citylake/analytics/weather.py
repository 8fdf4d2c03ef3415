"""Weather dashboard metrics and statistics on data revisions between polls."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, expr, when

from citylake.functions.bands import Bands
from citylake.operators.series import (
    HUMIDITY,
    SERIES_KEY,
    TEMPERATURE,
    WIND,
    TimeRange,
    aggregate_fields,
    get_weather_fields,
    get_latest_points,
)

CHARTED_FIELDS = (TEMPERATURE, HUMIDITY, WIND)

# Readings older than this are stale and are not shown as current.
MAX_READING_AGE = timedelta(hours=1)

# Color bands for each gauge field, keyed by inclusive lower bound.
GAUGE_COLORS = {
    TEMPERATURE: Bands("blue", {0: "green", 10: "yellow", 20: "orange", 30: "red"}),
    HUMIDITY: Bands("red", {30: "orange", 50: "green", 80: "blue"}),
}
GAUGE_FIELDS = tuple(GAUGE_COLORS)


def latest_reading(samples: DataFrame, as_of: datetime) -> DataFrame:
    """Return each location's latest temperature and humidity in the hour before ``as_of``, with gauge colors.

    Series with no readings in that hour are omitted.
    """
    latest_points = get_latest_points(
        samples.filter(TimeRange.before(as_of, MAX_READING_AGE).covers()), GAUGE_FIELDS
    )
    color_exprs = (
        when(col("field") == field, bands.label("value"))
        for field, bands in GAUGE_COLORS.items()
    )
    return latest_points.select(
        *SERIES_KEY, "ts", "value", coalesce(*color_exprs).alias("color")
    )


def compute_series_stats(hourly_means: DataFrame) -> DataFrame:
    """Compute the count, mean, maximum and minimum of the hourly means per series. The minimum is null for wind."""
    return hourly_means.groupBy(*SERIES_KEY).agg(
        count("*").alias("hours"),
        avg("mean_value").alias("mean_value"),
        F.max("mean_value").alias("max_value"),
        when(col("field") != WIND, F.min("mean_value")).alias("min_value"),
    )


def build_dashboard_panels(
    hourly_means: DataFrame, current_readings: DataFrame
) -> DataFrame:
    """Join each series' statistics to its current value and color, which are null if it has no current reading."""
    gauges = current_readings.selectExpr(
        *SERIES_KEY, "value AS current_value", "color AS current_color"
    )
    return compute_series_stats(hourly_means).join(gauges, list(SERIES_KEY), "left")


def city_weather(
    samples: DataFrame, period_col: str, fields: Sequence[str]
) -> DataFrame:
    """Compute the citywide mean of each field, grouped by ``period_col``.

    Averaging per location first gives each location equal weight, regardless of its reporting frequency.
    """
    mean_exprs = [avg(field).alias(field) for field in fields]
    return (
        samples.groupBy(period_col, "location")
        .agg(*mean_exprs)
        .groupBy(period_col)
        .agg(*mean_exprs)
    )


def summarize_weather_revisions(parsed_polls: DataFrame) -> DataFrame:
    """Return total, resent and revised point counts per series, with the mean and maximum absolute change.

    Only the first and last version of each point are compared, so duplicate poll deliveries need no deduplication.
    """
    version_sql = "nvl2({field}, struct(poll_id, hour_pos, {field} AS value), NULL)"
    point_versions = aggregate_fields(
        parsed_polls,
        ["location", "ts"],
        get_weather_fields(parsed_polls),
        first=f"min({version_sql})",
        last=f"max({version_sql})",
    )
    abs_change = expr("IF(first < last, abs(last.value - first.value), NULL)")
    changes = point_versions.filter("first IS NOT NULL").withColumn(
        "change", abs_change
    )
    return changes.groupBy(*SERIES_KEY).agg(
        count("*").alias("points"),
        count("change").alias("resent_points"),
        count_if(col("change") > 0).alias("revised_points"),
        avg("change").alias("mean_abs_change"),
        F.max("change").alias("max_abs_change"),
    )
