"""Pollutant normalization and air quality index (AQI) calculation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lower, when

from citylake.functions.columns import ColumnOrName, as_column

# Normalized names of the pollutants stored in the warehouse.
POLLUTANTS = ("pm25", "no2", "o3")


def normalize_parameter(name: ColumnOrName) -> Column:
    """Lowercase a sensor parameter name and map 'pm2.5' to 'pm25'. Whitespace is not trimmed."""
    lowercase_name = lower(name)
    return when(lowercase_name == "pm2.5", "pm25").otherwise(lowercase_name)


def null_if_negative(value: ColumnOrName) -> Column:
    """Replace negative values with null, since they are not valid concentrations."""
    value = as_column(value)
    return when(value >= 0, value)


def aqi_from_pm25(pm25: ColumnOrName) -> Column:
    """Compute the AQI from a daily mean PM2.5 concentration, truncated to an integer.

    The index is piecewise linear, reaching 50 at 12 ug/m^3 and 100 at 35.4 ug/m^3. It is capped at 100.
    """
    pm25 = as_column(pm25).cast("double")
    good_aqi = pm25 / 12 * 50
    moderate_aqi = 50 + (pm25 - 12) / 23.4 * 50
    return (
        when(pm25 <= 12, good_aqi)
        .when(pm25 <= 35.4, moderate_aqi)
        .when(pm25 > 35.4, 100)
        .cast("int")
    )
