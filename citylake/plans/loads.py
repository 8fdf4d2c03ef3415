"""Batch load jobs, each run against a new scratch warehouse."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake.frames import create_local_df
from citylake.jobs import air, deliveries, ingest, quarantine, refresh
from citylake.plans.settings import (
    COUNTRY,
    CURRENCY,
    PERIOD,
    QUARANTINE_SUITES,
    create_scratch_warehouse,
)
from citylake.plans.star import fact_taxi_daily
from citylake.sources.inputs import QUALITY_RULES, STATION_PAGES, TAXI_ZONES, TRIPS
from citylake.storage.warehouse import GOLD, Warehouse
from citylake.tables import FACT_TAXI


def build_scratch_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse and populate it with a full refresh."""
    warehouse = create_scratch_warehouse(spark)
    refresh.refresh_warehouse(spark, data_dir, warehouse.root)
    return warehouse


def build_taxi_fact_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse containing only the taxi fact table."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.replace(GOLD, FACT_TAXI, fact_taxi_daily(spark, data_dir))
    return warehouse


def _row_counts_to_df(spark: SparkSession, row_counts: Mapping[str, int]) -> DataFrame:
    return create_local_df(
        spark, row_counts.items(), "table_name string, row_count bigint"
    )


def ingest_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the trip files into the Bronze layer and return a summary by pickup date."""
    return ingest.summarize_trips_by_day(
        ingest.ingest_trip_files(data_dir, create_scratch_warehouse(spark))
    )


def ingest_gdp_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the downloaded GDP JSON pages into a typed Bronze table and return it."""
    return ingest.ingest_gdp_json(data_dir, create_scratch_warehouse(spark))


def ingest_fx_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the downloaded exchange rate CSV files into a typed Bronze table and return it."""
    return ingest.ingest_fx_csv(data_dir, create_scratch_warehouse(spark))


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three cleaned Silver tables and return their row counts."""
    return _row_counts_to_df(
        spark, refresh.bronze_to_silver(data_dir, create_scratch_warehouse(spark))
    )


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build three dimensions and the taxi fact table from stored Silver tables and return their row counts."""
    warehouse = create_scratch_warehouse(spark)
    refresh.bronze_to_silver(data_dir, warehouse)
    return _row_counts_to_df(spark, refresh.silver_to_gold(warehouse))


def air_quality_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the station dimension and the air quality fact table and return their row counts."""
    return _row_counts_to_df(
        spark, refresh.air_quality_to_gold(data_dir, create_scratch_warehouse(spark))
    )


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full warehouse refresh and return a summary of each table written."""
    return refresh.refresh_warehouse(
        spark, data_dir, create_scratch_warehouse(spark).root
    )


def merge_trip_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge trips into the taxi fact table one provider at a time and return the table."""
    warehouse = create_scratch_warehouse(spark)
    deliveries.merge_provider_deliveries(TRIPS.read(spark, data_dir), PERIOD, warehouse)
    return deliveries.get_taxi_fact_table(warehouse).read().drop("month")


def economy_to_gold(
    spark: SparkSession, data_dir: str, currency: str = CURRENCY, country: str = COUNTRY
) -> DataFrame:
    """Load one currency and one country from the multi-series downloads and return the stored FX and GDP dimensions."""
    return refresh.economy_to_gold(
        spark, data_dir, create_scratch_warehouse(spark).root, currency, country
    )


def quarantine_trips(
    spark: SparkSession, data_dir: str, suites: Collection[str] = QUARANTINE_SUITES
) -> DataFrame:
    """Validate raw trips against the given rule suites and return the quarantined rows with their violated rules."""
    trips_df = TRIPS.read(spark, data_dir)
    rules_df = QUALITY_RULES.read(spark, data_dir)
    return quarantine.quarantine_trips(
        trips_df, rules_df, suites, create_scratch_warehouse(spark)
    )


def station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the station pages in two out-of-order batches and return each station's version history (SCD Type 2)."""
    pages_df = STATION_PAGES.read(spark, data_dir)
    zones_df = TAXI_ZONES.read(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    is_first_batch = F.hash("page_id") < 0
    air.update_station_history(pages_df.filter(is_first_batch), zones_df, warehouse)
    return air.update_station_history(
        pages_df.filter(~is_first_batch), zones_df, warehouse
    )
