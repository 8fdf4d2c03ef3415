"""Ingest raw data into the Bronze layer. Each load overwrites the previous one and returns the stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from citylake.sources.economy import parse_fx_observations, parse_gdp_records
from citylake.sources.inputs import FX_FILES, FX_RATES, GDP, GDP_PAGES, TRIPS
from citylake.storage.warehouse import BRONZE, Warehouse


def ingest_trip_files(input_root: str, warehouse: Warehouse) -> DataFrame:
    """Ingest the raw trip files as is, without filtering, cleaning or deduplication."""
    return warehouse.replace(
        BRONZE, TRIPS.name, TRIPS.read(warehouse.spark, input_root)
    )


def ingest_gdp_json(input_root: str, warehouse: Warehouse) -> DataFrame:
    """Ingest records from the downloaded GDP pages, skipping malformed pages."""
    return warehouse.replace(
        BRONZE, GDP.name, parse_gdp_records(GDP_PAGES.read(warehouse.spark, input_root))
    )


def ingest_fx_csv(input_root: str, warehouse: Warehouse) -> DataFrame:
    """Ingest data rows from the downloaded exchange rate files, skipping notes, headers and trailers."""
    return warehouse.replace(
        BRONZE,
        FX_RATES.name,
        parse_fx_observations(FX_FILES.read(warehouse.spark, input_root)),
    )


def summarize_trips_by_day(raw_trips: DataFrame) -> DataFrame:
    """Return the row count and the earliest and latest pickup time for each pickup date."""
    pickup_ts = col("tpep_pickup_datetime")
    return raw_trips.groupBy(pickup_ts.cast("date").alias("pickup_date")).agg(
        count("*").alias("row_count"),
        F.min(pickup_ts).alias("first_pickup"),
        F.max(pickup_ts).alias("last_pickup"),
    )
