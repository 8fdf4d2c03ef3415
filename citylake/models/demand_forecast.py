"""Forecast hourly pickups per zone."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hour,
    lit,
    make_dt_interval,
    pmod,
    sequence,
    transform,
    weekday,
    window,
    zeroifnull,
)

from citylake.functions.dates import timestamp_ntz_literal
from citylake.operators.series import TimeRange
from citylake.scratch import materialize

# Grouping keys for the seasonal factors, in the order they are applied to a zone's mean demand.
FACTOR_KEYS = (("hour",), ("pickup_zone_id", "hour"), ("weekday",), ("weekday", "hour"))

_HOUR = timedelta(hours=1)
_SLOT_KEY = ["pickup_zone_id", "weekday", "hour"]


def zone_demand_forecast(
    trips: DataFrame, history: TimeRange, horizon: timedelta = timedelta(days=7)
) -> DataFrame:
    """Return hourly ``actual_trips`` and ``predicted_trips`` over the horizon for each zone seen in the history.

    The forecast is the zone's mean hourly demand multiplied by citywide and per-zone hour-of-day factors and by weekday
    factors. It is fitted only on ``history``, which must start and stop on the hour. The trips are scanned once.
    """
    forecast_range = TimeRange(history.stop, history.stop + horizon)
    pickups = trips.filter(
        TimeRange(history.start, forecast_range.stop).covers("pickup_datetime")
    ).select(
        col("pickup_location_id").alias("pickup_zone_id"),
        window("pickup_datetime", "1 hour").start.alias("hour_start"),
    )
    demand = materialize(
        pickups.dropna().groupBy(*pickups.columns).agg(count("*").alias("trips")),
        "demand",
    )
    historical_demand = demand.filter(history.covers("hour_start"))
    zones = historical_demand.select("pickup_zone_id").distinct()
    return (
        _with_weekday_and_hour(
            zones.withColumn("hour_start", _explode_hours(forecast_range))
        )
        .join(_estimate_weekly_rates(historical_demand, zones, history), _SLOT_KEY)
        .join(demand, ["pickup_zone_id", "hour_start"], "left")
        .selectExpr(
            "pickup_zone_id",
            "hour_start",
            "coalesce(trips, 0) AS actual_trips",
            "rate AS predicted_trips",
        )
    )


def _explode_hours(time_range: TimeRange) -> Column:
    offsets = sequence(lit(0), lit((time_range.stop - time_range.start) // _HOUR - 1))
    start = timestamp_ntz_literal(time_range.start)
    return explode(
        transform(offsets, lambda offset: start + make_dt_interval(hours=offset))
    )


def _with_weekday_and_hour(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"weekday": weekday("hour_start"), "hour": hour("hour_start")}
    )


def _count_slot_occurrences(history: TimeRange) -> Column:
    """Count how many times the row's hour of the week occurs in ``history``."""
    weeks, remainder = divmod((history.stop - history.start) // _HOUR, 7 * 24)
    hours_since_start = (
        (col("weekday") - history.start.weekday()) * 24
        + col("hour")
        - history.start.hour
    )
    return (pmod(hours_since_start, 7 * 24) < remainder).cast("int") + weeks


def _estimate_weekly_rates(
    historical_demand: DataFrame, zones: DataFrame, history: TimeRange
) -> DataFrame:
    """Estimate each zone's pickup ``rate`` for each of the 168 hours of the week."""
    observed = (
        _with_weekday_and_hour(historical_demand)
        .groupBy(*_SLOT_KEY)
        .agg(F.sum("trips").alias("trips"))
    )
    weekly_spine = _with_weekday_and_hour(
        zones.withColumn(
            "hour_start",
            _explode_hours(TimeRange.before(history.stop, timedelta(days=7))),
        )
    )
    slot_counts = weekly_spine.join(observed, _SLOT_KEY, "left").withColumns(
        {"trips": zeroifnull("trips"), "hours": _count_slot_occurrences(history)}
    )
    zone_window = Window.partitionBy("pickup_zone_id")
    slots = materialize(
        slot_counts.withColumn(
            "rate", F.sum("trips").over(zone_window) / F.sum("hours").over(zone_window)
        ),
        "slots",
    )
    for keys in FACTOR_KEYS:
        slots = _apply_shrinkage_factor(slots, keys)
    return slots.select(*_SLOT_KEY, "rate")


def _apply_shrinkage_factor(slots: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Scale each group's rates by its ratio of observed to expected trips, shrunk towards 1 to reduce noise.

    This is the empirical Bayes estimate for Poisson counts. The overdispersion measured across all groups determines
    how much weight each group's own ratio gets.
    """
    observed = F.sum("trips")
    expected = F.sum(col("rate") * col("hours"))
    group_totals = slots.groupBy(*keys).agg(
        observed.alias("seen"), expected.alias("expected")
    )
    overdispersion = group_totals.selectExpr(
        "try_divide(sum(pow(seen - expected, 2) - expected), sum(pow(expected, 2)))"
    ).first()[0]
    variance = max(overdispersion or 0.0, 0.0)
    group_window = Window.partitionBy(*keys)
    factor = (1 + variance * observed.over(group_window)) / (
        1 + variance * expected.over(group_window)
    )
    return slots.withColumn("rate", col("rate") * factor)
