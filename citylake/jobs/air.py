"""Load the air quality fact table and station history. Full loads and streams share the same fact table layout."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from citylake.functions.air import POLLUTANTS
from citylake.functions.dates import date_key_month
from citylake.operators import air, stations
from citylake.scratch import cached
from citylake.sources.air import station_listings
from citylake.storage.merging import (
    MergedTable,
    list_partition_paths,
    collect_partitions,
    read_partitions,
    require_partitioned,
)
from citylake.storage.warehouse import GOLD, SILVER, Warehouse
from citylake.tables import FACT_AIR, GOLD_SCHEMAS, STATION_HISTORY, STATION_LISTINGS

# To bound task size, a full load splits each (bucket, month) partition into slices of about this many sensors' rows.
SENSORS_PER_SLICE = 5_000

_TRACKED_ATTRIBUTES_SCHEMA = "location_name string, latitude double, longitude double"
_LISTING_SCHEMA = f"fetched_at timestamp_ntz, page_id bigint, station_pos int, location_id bigint, {_TRACKED_ATTRIBUTES_SCHEMA}"
_HISTORY_SCHEMA = f"""location_id bigint, version int, {_TRACKED_ATTRIBUTES_SCHEMA}, taxi_zone_id bigint,
    valid_from timestamp_ntz, valid_to timestamp_ntz"""


def _bucket_column_name(warehouse: Warehouse) -> str:
    """Return the bucket column name. It includes the bucket count, so a mismatch fails instead of duplicating data."""
    return f"bucket_of_{warehouse.station_buckets}"


def _bucket_expr(warehouse: Warehouse) -> Column:
    return pmod(F.hash("location_id"), lit(warehouse.station_buckets)).alias(
        _bucket_column_name(warehouse)
    )


def _partition_columns(warehouse: Warehouse) -> dict[str, Column]:
    return {
        _bucket_column_name(warehouse): _bucket_expr(warehouse),
        "month": date_key_month("date_key"),
    }


def to_stored_air_fact(totals: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Convert station-day totals to the storage schema, keeping exact pollutant sums and counts for later merges."""
    fact = air.with_fact_measures(totals)
    partition_cols = _partition_columns(warehouse)
    total_cols = [
        column
        for column in totals.columns
        if column not in (*air.FACT_COLUMNS, *partition_cols)
    ]
    missing_cols = {
        name: expr
        for name, expr in partition_cols.items()
        if name not in totals.columns
    }
    return fact.withColumns(missing_cols).select(
        *air.FACT_COLUMNS, *total_cols, *partition_cols
    )


def get_air_fact_table(warehouse: Warehouse) -> MergedTable:
    """Return the air quality fact table as a merge target, partitioned by station hash bucket and month."""
    totals_schema = ", ".join(
        f"{pollutant}_hundredths double, {pollutant}_readings bigint"
        for pollutant in POLLUTANTS
    )
    return MergedTable(
        warehouse.location(GOLD, FACT_AIR),
        f"{GOLD_SCHEMAS[FACT_AIR]}, {totals_schema}, {_bucket_column_name(warehouse)} int, month int",
        [_bucket_column_name(warehouse), "month"],
        lambda df: to_stored_air_fact(air.merge_station_day_totals(df), warehouse),
    )


def load_air_fact(
    readings: DataFrame, sensors: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Overwrite the air quality fact table from the given readings and return the stored table.

    A single shuffle co-locates both a station's sensors and the rows of each output file. It carries one row per
    sensor per day, so the sensor count bounds a month's size. Stations with many sensors are split by day to limit skew.
    """
    num_slices = 1 + sensors.count() // (SENSORS_PER_SLICE * warehouse.station_buckets)
    shuffle_keys = {
        **_partition_columns(warehouse),
        "slice": pmod(xxhash64("location_id", "date_key"), num_slices),
    }
    fact = to_stored_air_fact(
        air.compute_station_day_totals(readings, sensors, **shuffle_keys).drop("slice"),
        warehouse,
    )
    return warehouse.replace(
        GOLD, FACT_AIR, fact, get_air_fact_table(warehouse).partition_by
    )


def merge_readings(
    readings: DataFrame, sensors: DataFrame, batch_id: str, warehouse: Warehouse
) -> bool:
    """Merge a batch of readings into the fact table. Returns False without changes if it was already merged."""
    updates = to_stored_air_fact(
        air.compute_station_day_totals(readings, sensors), warehouse
    )
    return get_air_fact_table(warehouse).merge(updates, batch_id)


def _filter_latest_histories(versions: DataFrame) -> DataFrame:
    is_current = col("is_new").eqNullSafe(
        F.max("is_new").over(Window.partitionBy("location_id"))
    )
    return versions.withColumn("is_current", is_current).filter("is_current")


def _get_history_table(warehouse: Warehouse) -> MergedTable:
    location = warehouse.location(GOLD, STATION_HISTORY)
    bucket_col = _bucket_column_name(warehouse)
    return MergedTable(
        location,
        f"{_HISTORY_SCHEMA}, {bucket_col} int",
        [bucket_col],
        _filter_latest_histories,
    )


def update_station_history(
    pages: DataFrame, taxi_zones: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Append listings from raw station pages, rebuild those stations' SCD Type 2 versions, and return the history.

    All listings are retained because a late-arriving page can split an existing version. Reloading a page only adds
    duplicate listings, which create no new versions, so an interrupted run is safe to retry.
    """
    listings_path = warehouse.location(SILVER, STATION_LISTINGS)
    bucket_col = _bucket_column_name(warehouse)
    require_partitioned(listings_path, bucket_col)
    parsed_listings = (
        station_listings(pages, "fetched_at")
        .filter("array_size(sensors) > 0")
        .drop("sensors")
    )
    history_table = _get_history_table(warehouse)
    with cached(parsed_listings.select("*", _bucket_expr(warehouse))) as new_listings:
        new_listings.hint("rebalance", bucket_col).write.partitionBy(
            bucket_col
        ).parquet(listings_path.path, "append")
        partition_paths = list_partition_paths(
            listings_path, 1, collect_partitions(new_listings, bucket_col)
        )
        bucket_listings = read_partitions(
            listings_path, f"{_LISTING_SCHEMA}, {bucket_col} int", partition_paths
        )
        listings = bucket_listings.join(
            new_listings.select("location_id").distinct(), "location_id", "left_semi"
        )
        versions = stations.build_station_versions(listings, taxi_zones)
        history_table.merge(
            versions.select("*", _bucket_expr(warehouse), lit(True).alias("is_new")),
            uuid.uuid4().hex,
        )
    return history_table.read().drop(bucket_col)
