"""Parsing of landed weather polls, whose payloads hold a timestamp array and one parallel array per variable."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    convert_timezone,
    isnotnull,
    least,
    lit,
    posexplode,
    when,
)

from citylake.frames import with_column_no_pushdown
from citylake.functions.parsing import parse_wall_clock
from citylake.scratch import materialize
from citylake.sources.payloads import is_successful_response, with_parsed_payload

# Error messages for failed polls.
FETCH_FAILED_MESSAGE = "Failed to fetch weather data"
NO_POINTS_MESSAGE = "No data points after transformation"


@dataclass(frozen=True)
class PollFormat:
    """Maps measures to payload arrays and defines how missing hourly values are handled.

    If ``filler`` is set, arrays are padded with it. Otherwise a missing array yields nulls, and an array that is too
    short truncates the poll to its length, because the remaining values may be misaligned.
    Timestamps stay in wall-clock time unless ``source_tz`` is set, which converts them from that time zone to UTC.
    """

    measures: Mapping[str, str]
    filler: float | None = None
    source_tz: str | None = None

    def parse(self, polls: DataFrame) -> DataFrame:
        """Return one row per valid hour of each successful poll. Duplicate polls produce duplicate rows."""
        return self.hours_in(self.read(polls.filter(is_successful_response())))

    def outcomes(self, polls: DataFrame) -> DataFrame:
        """Return one row per distinct poll with its status, fetched and valid record counts, and any error."""
        return self.outcomes_in(self.read(polls))

    def read(self, polls: DataFrame) -> DataFrame:
        """Return each poll's parsed ``document`` and a ``was_fetched`` flag. Cache the result if it is reused."""
        documents = with_parsed_payload(
            polls, self._document_type, keep_unreadable=True
        )
        is_nonempty_object = col("payload").rlike(r'\A\s*\{\s*"')
        was_fetched = coalesce(
            is_successful_response() & isnotnull("document") & is_nonempty_object,
            lit(False),
        )
        return documents.select(
            "poll_id",
            "location",
            "http_status",
            was_fetched.alias("was_fetched"),
            "document",
        )

    def hours_in(self, documents: DataFrame) -> DataFrame:
        """Return the same hourly rows as ``parse``, given the output of ``read``."""
        successful_df = documents.filter(is_successful_response())
        hourly_df = successful_df.select(
            "poll_id", "location", posexplode(self._hours()).alias("hour_pos", "hour")
        )
        ts = parse_wall_clock("hour.time")
        if self.source_tz:
            ts = convert_timezone(lit(self.source_tz), lit("UTC"), ts)
        valid_df = with_column_no_pushdown(hourly_df, "ts", ts).filter("ts IS NOT NULL")
        return valid_df.select(
            "poll_id",
            "location",
            "hour_pos",
            "ts",
            *(f"hour.{name}" for name in self.measures),
        )

    def outcomes_in(self, documents: DataFrame) -> DataFrame:
        """Return the same status rows as ``outcomes``, given the output of ``read``."""
        times = col("document.hourly.time")
        valid_times = F.filter(
            F.slice(times, 1, self._hour_count()),
            lambda time: parse_wall_clock(time).isNotNull(),
        )

        def count_records(hours: Column) -> Column:
            return coalesce(when(col("was_fetched"), array_size(hours)), lit(0)).cast(
                "bigint"
            )

        counts_df = documents.select(
            "poll_id",
            "location",
            "was_fetched",
            count_records(times).alias("records_fetched"),
            count_records(valid_times).alias("records_written"),
        ).distinct()
        is_failed = col("records_written") == 0
        return counts_df.select(
            "poll_id",
            "location",
            when(is_failed, "failed").otherwise("success").alias("status"),
            "records_fetched",
            "records_written",
            when(~col("was_fetched"), FETCH_FAILED_MESSAGE)
            .when(is_failed, NO_POINTS_MESSAGE)
            .alias("error"),
        )

    @property
    def _document_type(self) -> str:
        fields_ddl = ", ".join(
            f"{variable}: array<double>" for variable in self.measures.values()
        )
        return f"struct<hourly: struct<time: array<string>, {fields_ddl}>>"

    def _hour_count(self) -> Column:
        """Return the number of hours that can be read from the start of the arrays."""
        num_times = array_size("document.hourly.time")
        if self.filler is not None:
            return num_times
        return least(
            num_times,
            *(
                array_size(f"document.hourly.{variable}")
                for variable in self.measures.values()
            ),
        )

    def _entries(self, variable: str) -> Column:
        values = coalesce(f"document.hourly.{variable}", array())
        if self.filler is None:
            return values
        return concat(
            values,
            array_repeat(lit(self.filler), self._hour_count() - array_size(values)),
        )

    def _hours(self) -> Column:
        """Zip the parallel arrays into one array of hourly structs."""
        measures = (
            self._entries(variable).alias(measure)
            for measure, variable in self.measures.items()
        )
        return F.slice(
            arrays_zip(col("document.hourly.time").alias("time"), *measures),
            1,
            self._hour_count(),
        )


# Each format maps warehouse column names to payload array names.
SPARSE_FORMAT = PollFormat(
    {
        "temperature_c": "temperature_2m",
        "humidity_pct": "relative_humidity_2m",
        "precipitation_mm": "precipitation",
        "wind_speed_kmh": "wind_speed_10m",
        "pressure_hpa": "pressure_msl",
        "cloud_cover_pct": "cloud_cover",
    }
)
DENSE_FORMAT = PollFormat(
    {
        "temperature_c": "temperature_2m",
        "humidity_percent": "relative_humidity_2m",
        "wind_speed_kmh": "wind_speed_10m",
        "precipitation_mm": "precipitation",
    },
    filler=0.0,
)


def deduplicate_polls(polls: DataFrame) -> DataFrame:
    """Return the successful polls, deduplicated. Rows with the same ``poll_id`` are assumed to be exact duplicates.

    Duplicate IDs are found without reading the payloads, then materialized. As long as Spark can broadcast them, only
    the duplicates' payloads are shuffled.
    """
    successful_df = polls.filter(is_successful_response()).select(
        "poll_id", "location", "http_status", "payload"
    )
    dup_ids = materialize(
        successful_df.groupBy("poll_id").count().filter("count > 1").select("poll_id"),
        "repeated-polls",
    )
    duplicates_df = successful_df.join(dup_ids, "poll_id", "left_semi")
    return successful_df.join(dup_ids, "poll_id", "left_anti").union(
        duplicates_df.distinct()
    )
