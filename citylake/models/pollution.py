"""Regress station PM2.5 on local taxi traffic, controlling for weather and weekends."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    concat,
    isnotnull,
    lit,
    struct,
    zeroifnull,
)

from citylake.analytics.city import aggregate_daily_weather
from citylake.frames import create_local_df
from citylake.functions.dates import is_weekend, key_date
from citylake.models.moments import Moments
from citylake.operators.series import TEMPERATURE, WIND
from citylake.operators.taxi import zone_days
from citylake.scratch import materialize

FEATURE_COLUMNS = ("zone_trips", TEMPERATURE, WIND, "is_weekend")

# Daily means above this threshold indicate a faulty sensor.
MAX_PM25 = 500


def build_pm25_observations(
    taxi: DataFrame, air: DataFrame, weather_samples: DataFrame
) -> DataFrame:
    """Compute the ``moments`` of valid station PM2.5 values and the features for each zone-day with weather data.

    All stations in a zone share the same features, so they are aggregated to a count, mean and variance before joining.
    """
    valid_air = air.filter(isnotnull("taxi_zone_id") & (col("pm25") <= MAX_PM25))
    pm25_moments = valid_air.groupBy("date_key", "taxi_zone_id").agg(
        Moments.aggregate(["pm25"]).alias("pm25")
    )
    pickups = zone_days(taxi).selectExpr(
        "date_key", "pickup_zone_id AS taxi_zone_id", "trips"
    )
    weather = aggregate_daily_weather(weather_samples).dropna(
        subset=[TEMPERATURE, WIND]
    )
    features = array(
        zeroifnull("trips"),
        TEMPERATURE,
        WIND,
        is_weekend(key_date("date_key")).cast("int"),
    )
    zero_covariances = array_repeat(
        lit(0.0), math.comb(len(FEATURE_COLUMNS) + 2, 2) - 1
    )
    moments = struct(
        "pm25.count",
        concat("pm25.means", features).alias("means"),
        concat("pm25.covariances", zero_covariances).alias("covariances"),
    )
    joined = pm25_moments.join(pickups, ["date_key", "taxi_zone_id"], "left").join(
        weather, "date_key"
    )
    return joined.select(moments.alias("moments"))


def fit_pm25(observations: DataFrame) -> DataFrame:
    """Return one row per term with its least squares coefficient. Coefficients are null if the fit is not unique."""
    moments = Moments.pooled(
        materialize(observations, "zone-days"), ["pm25", *FEATURE_COLUMNS]
    )
    fit = moments.regress("pm25", FEATURE_COLUMNS)
    coefficients = {"intercept": fit.intercept, **fit.slopes} if fit else {}
    r_squared = fit.r_squared if fit else None
    return create_local_df(
        observations.sparkSession,
        [
            (term, coefficients.get(term), moments.count, r_squared)
            for term in ("intercept", *FEATURE_COLUMNS)
        ],
        "term string, coefficient double, observations bigint, r_squared double",
    )
