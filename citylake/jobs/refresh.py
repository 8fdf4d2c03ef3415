"""Run the full load from raw inputs through cleaned tables to the star schema.

Each table is replaced atomically and depends only on the inputs. A failed load therefore leaves the last good tables
readable, and retries are idempotent: they produce the same tables as a single uninterrupted run.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from citylake.concurrency import run_concurrently
from citylake.frames import create_local_df, union_all
from citylake.functions.dates import date_key
from citylake.jobs import deliveries, ingest
from citylake.jobs.air import load_air_fact
from citylake.operators import cleaning, dimensions, stations, taxi
from citylake.operators.economy import select_country_gdp, select_currency_rates
from citylake.quality.reconciliation import compute_load_completeness
from citylake.scratch import materialize
from citylake.sources.air import parse_daily_readings, parse_sensor_listings
from citylake.sources.inputs import (
    FX_RATES,
    GDP,
    READING_PAGES,
    STATION_PAGES,
    TAXI_ZONES,
    TRIPS,
)
from citylake.storage.warehouse import BRONZE, GOLD, SILVER, STATION_BUCKETS, Warehouse
from citylake.tables import (
    CLEANED_FX,
    CLEANED_GDP,
    CLEANED_TRIPS,
    DIM_DATE,
    DIM_FX,
    DIM_GDP,
    DIM_ZONE,
    FACT_AIR,
    FACT_TAXI,
    PARTITION_COLUMNS,
)

logger = logging.getLogger(__name__)

REPORT_SCHEMA = "phase int, table_name string, row_count bigint, rows_with_pm25 bigint, rows_with_zone bigint"


def _clean_economy_tables(
    spark: SparkSession, input_root: str, currency: str | None, country: str | None
) -> dict[str, DataFrame]:
    return {
        CLEANED_GDP: cleaning.clean_gdp(
            select_country_gdp(GDP.read(spark, input_root), country)
        ),
        CLEANED_FX: cleaning.clean_fx(
            select_currency_rates(FX_RATES.read(spark, input_root), currency)
        ),
    }


def _build_economy_dimensions(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {
        DIM_FX: dimensions.dim_fx(warehouse.read(SILVER, CLEANED_FX)),
        DIM_GDP: dimensions.dim_gdp(warehouse.read(SILVER, CLEANED_GDP)),
    }


def bronze_to_silver(
    input_root: str,
    warehouse: Warehouse,
    currency: str | None = None,
    country: str | None = None,
) -> dict[str, int]:
    """Clean the raw trips, GDP and exchange rates into three Silver tables. Returns their row counts.

    Raises before writing anything if the input has multiple currencies or countries and none is specified.
    """
    spark = warehouse.spark
    trips = deliveries.to_stored_trips(
        cleaning.clean_trips(TRIPS.read(spark, input_root))
    )
    tables = {
        CLEANED_TRIPS: trips,
        **_clean_economy_tables(spark, input_root, currency, country),
    }
    return warehouse.load(SILVER, tables, PARTITION_COLUMNS)


def silver_to_gold(warehouse: Warehouse) -> dict[str, int]:
    """Build three dimensions and the taxi fact table from the Silver tables. Returns their row counts."""
    fact = deliveries.to_stored_fact(
        taxi.fact_taxi_daily(warehouse.read(SILVER, CLEANED_TRIPS))
    )
    tables = {
        DIM_DATE: dimensions.dim_date(warehouse.spark),
        **_build_economy_dimensions(warehouse),
        FACT_TAXI: fact,
    }
    return warehouse.load(GOLD, tables, PARTITION_COLUMNS)


def economy_to_gold(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    currency: str | None = None,
    country: str | None = None,
) -> DataFrame:
    """Load one currency's exchange rates and one country's GDP from mixed downloads through Bronze, Silver and Gold.

    All downloads are ingested into Bronze. Returns both stored dimensions with columns ``table_name``, ``period``,
    ``code`` and ``value``. If the input has multiple currencies or countries and none is specified, this raises and
    leaves Silver and Gold unchanged.
    """
    warehouse = Warehouse(spark, output_root)
    rates = ingest.ingest_fx_csv(input_root, warehouse)
    ingest.ingest_gdp_json(input_root, warehouse)
    warehouse.replace_all(
        SILVER,
        _clean_economy_tables(spark, f"{output_root}/{BRONZE}", currency, country),
    )
    gold_tables = warehouse.replace_all(GOLD, _build_economy_dimensions(warehouse))
    currency_code = (
        lit(currency) if currency is not None else rates.agg(F.max("currency")).scalar()
    )
    dfs = (
        gold_tables[DIM_FX].select(
            lit(DIM_FX),
            date_key("fx_date"),
            currency_code,
            col("usd_eur_rate").cast("double"),
        ),
        gold_tables[DIM_GDP].select(
            lit(DIM_GDP), "year", "country_code", col("gdp_usd").cast("double")
        ),
    )
    return union_all(df.toDF("table_name", "period", "code", "value") for df in dfs)


def air_quality_to_gold(input_root: str, warehouse: Warehouse) -> dict[str, int]:
    """Build the station dimension and air quality fact table from raw API responses. Returns their row counts.

    The fact table reads zones from the stored dimension, so each payload is parsed once and each station is mapped to
    a zone once. If no sensors are listed, the station fetch is assumed to have failed and the tables are left unchanged.
    """
    spark = warehouse.spark
    listings = materialize(
        parse_sensor_listings(STATION_PAGES.read(spark, input_root)), "listings"
    )
    if listings.isEmpty():
        logger.warning(
            "no station lists a sensor; the air quality tables were not touched"
        )
        return {}
    dim_zone = warehouse.replace(
        GOLD, DIM_ZONE, stations.dim_zone(listings, TAXI_ZONES.read(spark, input_root))
    )
    readings = parse_daily_readings(READING_PAGES.read(spark, input_root))
    fact = load_air_fact(
        readings, stations.pollutant_sensors(listings, dim_zone), warehouse
    )
    return {DIM_ZONE: dim_zone.count(), FACT_AIR: fact.count()}


def refresh_warehouse(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    format: str = "parquet",
    *,
    currency: str | None = None,
    country: str | None = None,
    station_buckets: int = STATION_BUCKETS,
) -> DataFrame:
    """Run all three load phases and verify the stored air quality fact table. Returns one row per table written.

    The air quality tables do not depend on the first two phases, so they are built concurrently with them.
    """
    warehouse = Warehouse(spark, output_root, format, station_buckets)
    pipelines = {
        "trips": lambda: [
            bronze_to_silver(input_root, warehouse, currency, country),
            silver_to_gold(warehouse),
        ],
        "air": lambda: [air_quality_to_gold(input_root, warehouse)],
    }
    results = run_concurrently(spark, lambda name: pipelines[name](), pipelines)
    phase_counts = results["trips"] + results["air"]
    report_rows = [
        (
            phase,
            table,
            count,
            *(_verify_air_fact(warehouse) if table == FACT_AIR else (None, None)),
        )
        for phase, counts in enumerate(phase_counts, start=1)
        for table, count in counts.items()
    ]
    return create_local_df(spark, report_rows, REPORT_SCHEMA)


def _verify_air_fact(warehouse: Warehouse) -> tuple[int, int]:
    """Count stored rows with PM2.5 and rows with a zone. Warns if either is zero, as air quality analysis needs both."""
    completeness = compute_load_completeness(warehouse.read(GOLD, FACT_AIR))
    rows_with_pm25, rows_with_zone = completeness.select(
        "rows_with_pm25", "rows_with_zone"
    ).first()
    if not (rows_with_pm25 and rows_with_zone):
        logger.warning(
            "%s has %d rows with PM2.5 and %d with a taxi zone",
            FACT_AIR,
            rows_with_pm25,
            rows_with_zone,
        )
    return rows_with_pm25, rows_with_zone
