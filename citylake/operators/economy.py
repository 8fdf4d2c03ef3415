"""Select one currency's rates or one country's GDP from Bronze tables that may hold multiple series and downloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, max_by, struct

from citylake.functions.parsing import parse_number, parse_whole_number


class MixedSeriesError(ValueError):
    """Raised when a table contains multiple series, the warehouse supports only one, and none was selected."""


def select_currency_rates(
    raw_rates: DataFrame, currency: str | None = None
) -> DataFrame:
    """Return the daily rates for one currency.

    Downloaded data (with a ``file_id``) is filtered to valid rates and deduplicated per day by latest file, then highest
    rate. A delivered series is not deduplicated, and raises ``MixedSeriesError`` if a day has conflicting rows.
    """
    if "file_id" in raw_rates.columns:
        rate = parse_number(col("obs_value").cast("string"))
        valid_rates = _filter_series(raw_rates, "currency", currency).filter(
            rate.try_cast("decimal(10,6)").isNotNull()
        )
        return _get_latest_per_period(
            valid_rates, col("time_period"), struct("file_id", rate)
        )
    rates = (
        raw_rates
        if currency is None
        else _filter_series(raw_rates, "currency", currency)
    )
    observation = struct("currency", "obs_value")
    daily_checks = rates.groupBy("time_period").agg(
        (F.min(observation) != F.max(observation)).alias("is_mixed")
    )
    if conflict := daily_checks.filter("is_mixed").first():
        raise MixedSeriesError(
            f"there are several rates for {conflict.time_period}; choose a currency"
        )
    return rates


def select_country_gdp(raw_gdp: DataFrame, country: str | None = None) -> DataFrame:
    """Return the GDP records for one country.

    Downloaded data (with a ``page_id``) is filtered to valid records and deduplicated per year by latest page, then
    highest value. A delivered series is not validated or deduplicated.
    """
    if "page_id" not in raw_gdp.columns:
        return raw_gdp if country is None else _filter_series(raw_gdp, "id", country)
    year = parse_whole_number("date")
    has_valid_value = col("value").try_cast("decimal(20,2)").isNotNull()
    return _get_latest_per_period(
        _filter_series(raw_gdp, "id", country).filter(
            has_valid_value & year.isNotNull()
        ),
        year,
        struct("page_id", "value"),
    )


def _filter_series(df: DataFrame, column: str, code: str | None) -> DataFrame:
    if code is not None:
        return df.filter(col(column) == code)
    min_code, max_code = df.agg(F.min(column), F.max(column)).first()
    if min_code != max_code:
        raise MixedSeriesError(
            f"{column} is {min_code!r} in some rows and {max_code!r} in others; choose one"
        )
    return df.filter(isnotnull(column))


def _get_latest_per_period(
    df: DataFrame, period: Column, order_by: Column
) -> DataFrame:
    return (
        df.groupBy(period)
        .agg(max_by(struct(*df.columns), order_by).alias("latest"))
        .select("latest.*")
    )
