"""Weather time series.

A *point* is one ``value`` of a ``field`` at a ``location`` and second ``ts``. Points can arrive more than once or be
corrected later; writes are ordered by sequence number, and the highest takes precedence.

Series are processed and stored in wide format as *samples*: one row per location and second, in which every field has
a value column and a ``<field>_seq`` column with that value's sequence number. This shuffles one row instead of one per
field, and allows column pruning in single-field queries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    inline,
    inline_outer,
    isnotnull,
    max_by,
    window,
)

from citylake.functions.dates import timestamp_ntz_literal

TEMPERATURE = "temperature_c"
HUMIDITY = "humidity_pct"
WIND = "wind_speed_kmh"
RECORD_FIELDS = (TEMPERATURE, HUMIDITY, WIND, "precipitation_mm")
ALL_FIELDS = (*RECORD_FIELDS, "pressure_hpa", "cloud_cover_pct")

SERIES_KEY = ("location", "field")
HOUR_KEY = ("location", "window_end")
DEFAULT_RANGE = timedelta(days=7)

# Maps source measure columns to series field names, where they differ.
_MEASURE_TO_FIELD = {"humidity_percent": HUMIDITY}

# A transform that repartitions a DataFrame, preserving all rows and columns.
PartitionStrategy = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class TimeRange:
    """A wall-clock time range from ``start`` (inclusive) to ``stop`` (exclusive)."""

    start: datetime
    stop: datetime

    @classmethod
    def before(
        cls, end_time: datetime, duration: timedelta = DEFAULT_RANGE
    ) -> TimeRange:
        """Create a range of the given duration that ends at ``end_time``."""
        return cls(end_time - duration, end_time)

    def covers(self, column: str = "ts") -> Column:
        """Build a predicate matching rows whose timestamp is in the range."""
        return (col(column) >= timestamp_ntz_literal(self.start)) & (
            col(column) < timestamp_ntz_literal(self.stop)
        )


def with_field_names(records: DataFrame) -> DataFrame:
    """Rename source measure columns to their series field names."""
    return records.withColumnsRenamed(_MEASURE_TO_FIELD)


def get_weather_fields(rows: DataFrame) -> list[str]:
    """Return the weather fields present in the DataFrame's columns."""
    return [field for field in ALL_FIELDS if field in rows.columns]


def _get_latest_values(
    records: DataFrame, sequence_col: str, order_expr: str
) -> DataFrame:
    records = with_field_names(records)
    fields = get_weather_fields(records)
    return records.groupBy("location", "ts").agg(
        *(
            expr(f"max_by({field}, nvl2({field}, {order_expr}, NULL)) AS {field}")
            for field in fields
        ),
        *(
            expr(f"max(nvl2({field}, {sequence_col}, NULL)) AS {field}_seq")
            for field in fields
        ),
    )


def records_to_samples(records: DataFrame) -> DataFrame:
    """Convert gauge records to samples, truncating ``ts`` to the second. Nulls never overwrite earlier values."""
    return _get_latest_values(
        records.withColumn("ts", window("ts", "1 second").start),
        "ingest_seq",
        "ingest_seq",
    )


def polls_to_samples(hourly_records: DataFrame) -> DataFrame:
    """Convert parsed polls to samples, with ``poll_id`` as the sequence number. The highest ``hour_pos`` breaks ties."""
    return _get_latest_values(hourly_records, "poll_id", "struct(poll_id, hour_pos)")


def _with_window_end(samples: DataFrame) -> DataFrame:
    if "window_end" in samples.columns:
        return samples
    return samples.withColumn("window_end", window("ts", "1 hour").end)


def by_hour(samples: DataFrame) -> DataFrame:
    """Add ``window_end``, repartition by location and hour, and sort each hour's samples by time.

    Downstream ``newest_writes``, ``hourly_mean`` and joins on ``HOUR_KEY`` then need no additional shuffle.
    """
    return (
        _with_window_end(samples)
        .repartition(*HOUR_KEY)
        .sortWithinPartitions(*HOUR_KEY, "ts")
    )


def newest_writes(samples: DataFrame) -> DataFrame:
    """Deduplicate samples by location and second, keeping each field's latest write and ``window_end`` if present."""
    fields = get_weather_fields(samples)
    keys = [key for key in HOUR_KEY if key in samples.columns]
    return samples.groupBy(*keys, "ts").agg(
        *(max_by(field, f"{field}_seq").alias(field) for field in fields),
        *(F.max(f"{field}_seq").alias(f"{field}_seq") for field in fields),
    )


def _build_field_structs(
    fields: Sequence[str], expr_templates: Mapping[str, str]
) -> Column:
    members = ", ".join(
        f"{expression} AS {name}"
        for name, expression in {"field": "'{field}'", **expr_templates}.items()
    )
    return expr(
        f"array({', '.join(f'struct({members.format(field=field)})' for field in fields)})"
    )


def aggregate_fields(
    rows: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    partitioner: PartitionStrategy | None = None,
    **agg_exprs: str,
) -> DataFrame:
    """Aggregate to one row per key and ``field``, substituting each field's column for ``{field}`` in ``agg_exprs``.

    ``partitioner`` repartitions the result before it is unpivoted, while all fields of a key still share one row.
    """
    aggregated = rows.groupBy(*keys).agg(
        _build_field_structs(fields, agg_exprs).alias("fields")
    )
    return (partitioner(aggregated) if partitioner else aggregated).select(
        *keys, inline_outer("fields")
    )


def points(samples: DataFrame) -> DataFrame:
    """Unpivot samples to one row per point, with its sequence number as ``ingest_seq``."""
    field_structs = _build_field_structs(
        get_weather_fields(samples), {"value": "{field}", "ingest_seq": "{field}_seq"}
    )
    unpivoted = samples.select("location", "ts", inline(field_structs))
    return unpivoted.filter("value IS NOT NULL").select(
        *SERIES_KEY, "ts", "value", "ingest_seq"
    )


def series_slice(samples: DataFrame, field: str, time_range: TimeRange) -> DataFrame:
    """Select one field's non-null values within a time range, for all locations."""
    return samples.filter(isnotnull(field) & time_range.covers()).select(
        "location", "ts", col(field).alias("value")
    )


def hourly_mean(
    samples: DataFrame,
    fields: Sequence[str],
    partitioner: PartitionStrategy | None = None,
) -> DataFrame:
    """Compute each series' point count and mean per hour, labelled by ``window_end``. Empty hours are omitted."""
    windowed = _with_window_end(samples)
    means = aggregate_fields(
        windowed,
        HOUR_KEY,
        fields,
        partitioner,
        points="count({field})",
        mean_value="avg({field})",
    )
    return means.filter("points > 0").select(
        *SERIES_KEY, "window_end", "points", "mean_value"
    )


def get_latest_points(samples: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the point with the latest timestamp in each series."""
    return aggregate_fields(
        samples,
        ["location"],
        fields,
        ts="max(nvl2({field}, ts, NULL))",
        value="max_by({field}, nvl2({field}, ts, NULL))",
        ingest_seq="max_by({field}_seq, nvl2({field}, ts, NULL))",
    ).filter("ts IS NOT NULL")
