"""Build the date, exchange rate and GDP dimensions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, lit, year

from citylake.frames import with_surrogate_key
from citylake.functions.dates import calendar_attributes, date_key

FIRST_DAY = date(2025, 1, 1)
LAST_DAY = date(2026, 12, 31)


def dim_date(
    spark: SparkSession, start_date: date = FIRST_DAY, end_date: date = LAST_DAY
) -> DataFrame:
    """Build the date dimension with one row per day from ``start_date`` to ``end_date``, inclusive."""
    offsets = spark.range((end_date - start_date).days + 1, numPartitions=1)
    dates = offsets.select(
        date_add(lit(start_date), col("id").cast("int")).alias("full_date")
    )
    keyed_dates = dates.select(date_key("full_date").alias("date_key"), "full_date")
    return keyed_dates.withColumns(calendar_attributes("full_date"))


def filter_valid_rates(cleaned_rates: DataFrame) -> DataFrame:
    """Keep days with a valid rate, in USD per EUR to six decimal places. Missing days are not filled."""
    rates = cleaned_rates.select("date", col("usd_eur_rate").try_cast("decimal(10,6)"))
    return rates.toDF("fx_date", "usd_eur_rate").filter("usd_eur_rate IS NOT NULL")


def dim_fx(cleaned_rates: DataFrame) -> DataFrame:
    """Build the FX dimension from valid rates, with zero-based surrogate keys in date order."""
    return with_surrogate_key(
        filter_valid_rates(cleaned_rates), "fx_key", block=year("fx_date")
    )


def filter_valid_gdp(cleaned_gdp: DataFrame) -> DataFrame:
    """Keep rows with a valid GDP value, in USD to two decimal places. Null years are allowed."""
    gdp = cleaned_gdp.select(
        "year",
        "country_code",
        col("gdp_usd").try_cast("decimal(20,2)").alias("gdp_usd"),
    )
    return gdp.filter("gdp_usd IS NOT NULL")


def dim_gdp(cleaned_gdp: DataFrame) -> DataFrame:
    """Build the GDP dimension from valid rows, with zero-based surrogate keys ordered by year and country."""
    return with_surrogate_key(
        filter_valid_gdp(cleaned_gdp), "gdp_key", block=col("year")
    )
