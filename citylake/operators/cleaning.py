"""Bronze to Silver: conform raw tables to the warehouse's column names and types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from citylake.functions.parsing import parse_number, parse_whole_number

# Maps each cleaned trip column to its raw source column.
TRIP_COLUMNS = {
    "pickup_datetime": "tpep_pickup_datetime",
    "dropoff_datetime": "tpep_dropoff_datetime",
    "passenger_count": "passenger_count",
    "trip_distance": "trip_distance",
    "pickup_location_id": "pulocationid",
    "dropoff_location_id": "dolocationid",
    "fare_amount": "fare_amount",
    "tip_amount": "tip_amount",
    "total_amount": "total_amount",
    "payment_type": "payment_type",
}


def has_positive_distance() -> Column:
    """Return whether the trip distance is positive, or null if the distance is null."""
    return col("trip_distance") > 0


def has_positive_fare() -> Column:
    """Return whether the fare is positive, which excludes refunds, or null if the fare is null."""
    return col("fare_amount") > 0


def rename_trip_columns(raw_trips: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the trip columns under their warehouse names, followed by ``extra_columns``. No rows are filtered."""
    return raw_trips.select(*TRIP_COLUMNS.values(), *extra_columns).toDF(
        *TRIP_COLUMNS, *extra_columns
    )


def clean_trips(raw_trips: DataFrame, *extra_columns: str) -> DataFrame:
    """Keep trips with a positive distance and fare. Duplicates, out-of-range dates and unknown zones remain for audits."""
    return rename_trip_columns(raw_trips, *extra_columns).filter(
        has_positive_distance() & has_positive_fare()
    )


def clean_gdp(raw_gdp: DataFrame, country_column: str = "id") -> DataFrame:
    """Select the country code, year and GDP in USD from every row. Non-integer years become null."""
    return raw_gdp.select(country_column, parse_whole_number("date"), "value").toDF(
        "country_code", "year", "gdp_usd"
    )


def clean_fx(raw_rates: DataFrame) -> DataFrame:
    """Parse the rates for days with a published value. Rows with non-numeric values are kept with a null rate."""
    published = raw_rates.filter("obs_value IS NOT NULL")
    return published.select("time_period", parse_number("obs_value")).toDF(
        "date", "usd_eur_rate"
    )
