"""Load the cleaned trips and taxi fact tables. Full loads, incremental merges and streams share the same layout.

Cleaned trips are partitioned by delivery and then by month; a full load counts as one delivery. The fact table is
partitioned by month and has at most one row per day and zone pair, regardless of trip volume.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from citylake.functions.dates import date_key, date_key_month
from citylake.operators import taxi
from citylake.operators.cleaning import clean_trips
from citylake.scratch import materialize
from citylake.storage.merging import MergedTable, require_partitioned
from citylake.storage.swapping import get_journal_path
from citylake.storage.warehouse import GOLD, SILVER, Warehouse
from citylake.tables import CLEANED_TRIPS, FACT_TAXI, GOLD_SCHEMAS, PARTITION_COLUMNS

FULL_LOAD = "full-load"


def _with_month(trips: DataFrame) -> DataFrame:
    return trips.withColumn("month", date_key_month(date_key("pickup_datetime")))


def to_stored_trips(trips: DataFrame) -> DataFrame:
    """Add the ``month`` and ``delivery`` partition columns to cleaned trips for a full load."""
    return _with_month(trips).withColumn("delivery", lit(FULL_LOAD))


def to_stored_fact(fact: DataFrame) -> DataFrame:
    """Add the count of contributing ``deliveries`` and the ``month`` partition column to one delivery's fact rows."""
    return fact.withColumns(
        {"deliveries": lit(1).cast("bigint"), "month": date_key_month("date_key")}
    )


def _aggregate_facts(facts: DataFrame) -> DataFrame:
    return taxi.roll_up(
        facts,
        F.sum("deliveries").alias("deliveries"),
        date_key_month("date_key").alias("month"),
    )


def get_taxi_fact_table(warehouse: Warehouse) -> MergedTable:
    """Return the taxi fact table as a merge target."""
    schema = f"{GOLD_SCHEMAS[FACT_TAXI]}, deliveries bigint, month int"
    return MergedTable(
        warehouse.location(GOLD, FACT_TAXI),
        schema,
        PARTITION_COLUMNS[FACT_TAXI],
        _aggregate_facts,
    )


def load_trips(raw_trips: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the cleaned trips and taxi fact tables. Each table is replaced atomically.

    Previously merged or streamed deliveries remain marked as processed, so ``raw_trips`` must include their trips.
    """
    trips = warehouse.replace(
        SILVER,
        CLEANED_TRIPS,
        to_stored_trips(clean_trips(raw_trips)),
        PARTITION_COLUMNS[CLEANED_TRIPS],
    )
    warehouse.replace(
        GOLD,
        FACT_TAXI,
        to_stored_fact(taxi.fact_taxi_daily(trips)),
        PARTITION_COLUMNS[FACT_TAXI],
    )


def _append_cleaned_trips(
    trips: DataFrame, delivery_id: str, warehouse: Warehouse
) -> DataFrame:
    """Append a delivery partition with a single rename. A commit marker prevents re-appending, even after a full load.

    Returns the trips. If they were just written, they are read from the new partition to avoid rescanning the source.
    """
    table_path = warehouse.location(SILVER, CLEANED_TRIPS)
    partition = f"delivery=added-{quote(delivery_id, safe='')}"
    commit_marker = get_journal_path(table_path) / "added" / partition
    if not commit_marker.exists() and not (table_path / partition).exists():
        require_partitioned(table_path, "delivery")
        with get_journal_path(table_path).working_folder("adding") as staging_dir:
            _with_month(trips).write.partitionBy("month").parquet(
                (staging_dir / "content").path
            )
            (staging_dir / "content").move_to(table_path / partition)
        trips = (
            warehouse.spark.read.schema(trips.schema)
            .parquet((table_path / partition).path)
            .drop("month")
        )
    commit_marker.make_folder()
    return trips


def merge_trips(raw_trips: DataFrame, delivery_id: str, warehouse: Warehouse) -> bool:
    """Clean a delivery and merge it into both tables. Returns False without changes if it was already merged."""
    trips = _append_cleaned_trips(clean_trips(raw_trips), delivery_id, warehouse)
    return get_taxi_fact_table(warehouse).merge(
        to_stored_fact(taxi.fact_taxi_daily(trips)), delivery_id
    )


def merge_provider_deliveries(
    raw_trips: DataFrame, batch_id: str, warehouse: Warehouse
) -> None:
    """Merge a batch into the fact table as one delivery per provider, plus one for trips with a null provider.

    All deliveries are aggregated in a single scan, then merged sequentially. The cleaned trips are also stored.
    """
    _append_cleaned_trips(clean_trips(raw_trips), batch_id, warehouse)
    totals = taxi.trip_totals(clean_trips(raw_trips, "vendorid"), "vendorid")
    partial_facts = materialize(
        taxi.roll_up(totals, key=("vendorid", *taxi.FACT_KEY)), "deliveries"
    )
    fact_table = get_taxi_fact_table(warehouse)
    for (provider,) in partial_facts.select("vendorid").distinct().toLocalIterator():
        provider_fact = partial_facts.filter(col("vendorid").eqNullSafe(provider)).drop(
            "vendorid"
        )
        fact_table.merge(
            to_stored_fact(provider_fact), f"{batch_id}-provider-{provider}"
        )
