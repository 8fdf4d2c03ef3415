"""The raw tables that feed the warehouse, and their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from citylake.session import task_slots
from citylake.storage.files import HadoopPath

# Spark's minimum split size per scan task. The data can decompress to twenty times as much JSON.
_BYTES_PER_SCAN_TASK = 4 * 2**20


@dataclass(frozen=True)
class RawTable:
    """A Parquet input with an explicit schema, which protects downstream steps from schema drift.

    Files must match the declared types unless the table is ``convertible``, meaning its feeds use different types and
    are cast on read. A convertible table also keeps its ``provenance`` column, if present, which identifies the
    download that each row came from.

    Payload tables set a ``spread_by`` column. If the files are too small for the scan to use all cores, the rows are
    repartitioned by that column before parsing. Larger tables skip this shuffle.
    """

    name: str
    schema: str
    convertible: bool = False
    provenance: str | None = None
    spread_by: str | None = None

    def read(self, spark: SparkSession, root: str) -> DataFrame:
        """Read the file or directory ``<root>/<name>.parquet``, falling back to the Bronze layout ``<root>/<name>``."""
        parquet_path = HadoopPath(spark, root) / f"{self.name}.parquet"
        source = (
            parquet_path
            if parquet_path.exists()
            else HadoopPath(spark, root) / self.name
        )
        if self.convertible:
            df = self._converted(spark.read.parquet(source.path))
        else:
            df = spark.read.schema(self.schema).parquet(source.path)
        slots = task_slots(spark)
        if self.spread_by and source.size() < slots * _BYTES_PER_SCAN_TASK / 2:
            return df.repartition(slots, self.spread_by)
        return df

    def _converted(self, df: DataFrame) -> DataFrame:
        fields = StructType.fromDDL(self.schema)
        casts = (
            f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in fields
        )
        return df.selectExpr(
            *casts, *(name for name in df.columns if name == self.provenance)
        )


TRIPS = RawTable(
    "raw_taxi_trips",
    """vendorid bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, passenger_count int,
    trip_distance double, pulocationid bigint, dolocationid bigint, payment_type int,
    fare_amount double, tip_amount double, total_amount double""",
    convertible=True,
)
TAXI_ZONES = RawTable(
    "taxi_zones",
    "zone_id bigint, zone_name string, borough string, lat double, lon double, ordinal int",
)
STATION_PAGES = RawTable(
    "air_station_pages",
    "page_id bigint, fetched_at timestamp_ntz, http_status int, payload string",
)
READING_PAGES = RawTable(
    "air_reading_pages",
    "response_id bigint, request_path string, fetched_at timestamp_ntz, http_status int, payload string",
    spread_by="response_id",
)
ARCHIVE_PAGES = RawTable(
    "air_archive_pages", READING_PAGES.schema, spread_by="response_id"
)
WEATHER_POLLS = RawTable(
    "weather_polls",
    "poll_id bigint, location string, fetched_at timestamp_ntz, http_status int, payload string",
    spread_by="poll_id",
)
WEATHER_RECORDS = RawTable(
    "weather_records",
    """ingest_seq bigint, ts timestamp_ntz, temperature_c double, humidity_percent double, wind_speed_kmh double,
    precipitation_mm double, location string""",
)
WEATHER_FEED = RawTable(
    "weather_feed", f"{WEATHER_RECORDS.schema}, received_at timestamp_ntz"
)
# Rates arrive as strings, as published, or as numbers when ingested from CSV files.
FX_RATES = RawTable(
    "raw_fx_rates",
    "time_period date, obs_value string, freq string, currency string",
    convertible=True,
    provenance="file_id",
)
FX_FILES = RawTable("fx_csv_files", "file_id bigint, file_name string, body string")
GDP = RawTable(
    "raw_gdp",
    "id string, countryiso3code string, date string, value double, indicator_id string, indicator_value string",
    convertible=True,
    provenance="page_id",
)
GDP_PAGES = RawTable("gdp_pages", "page_id bigint, payload string")
QUALITY_RULES = RawTable(
    "quality_rules",
    """rule_id bigint, suite string, expectation string, column_name string,
    min_value double, max_value double, threshold double""",
)
