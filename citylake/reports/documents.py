"""Build the flat and nested taxi reports as single-row DataFrames with one column per top-level JSON field."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    count,
    format_string,
    lit,
    struct,
    transform,
)

from citylake.frames import combine_single_row_dfs
from citylake.functions.dates import key_digits
from citylake.functions.exact import rounded_mean
from citylake.functions.formatting import fare_text, miles_text, revenue_text
from citylake.reports.summary import (
    TOP_RECORDS,
    export_summary,
    peak_record,
    top_revenue_records,
    totals,
)
from citylake.tables import FACT_TAXI

# Columns missing from older versions of the fact table. The flat report defaults them to 0.
_OPTIONAL_COLUMNS = ("total_passengers", "avg_trip_distance")


@dataclass(frozen=True)
class ReportHeader:
    """Report metadata. ``period`` is only a label and does not filter rows."""

    period: str
    source: str
    exported_at: datetime = field(default_factory=datetime.now)

    @property
    def title(self) -> str:
        """The report's title."""
        return f"Taxi Data Report - {self.period}"

    def date_and_time(self) -> list[Column]:
        """Return ``export_date`` and ``export_time`` as literal columns."""
        return [
            lit(f"{self.exported_at:%Y-%m-%d}").alias("export_date"),
            lit(f"{self.exported_at:%H:%M:%S}").alias("export_time"),
        ]


def flat_report(taxi_fact: DataFrame, header: ReportHeader) -> DataFrame:
    """Build a report with 16 top-level fields in a single aggregation, for consumers that cannot parse nested JSON."""
    column_defaults = {
        column: lit(0)
        for column in _OPTIONAL_COLUMNS
        if column not in taxi_fact.columns
    }
    metrics_df = taxi_fact.withColumns(column_defaults).agg(
        *totals(),
        count("*").alias("row_count"),
        rounded_mean("avg_trip_distance", places=1).alias("avg_miles"),
        peak_record().alias("peak"),
    )
    revenue = revenue_text("total_revenue_usd")
    message = format_string(
        "Taxi data export completed. %d records processed. Total revenue: %s",
        "row_count",
        revenue,
    )
    return metrics_df.select(
        lit(header.title).alias("report_title"),
        lit(header.period).alias("period"),
        *header.date_and_time(),
        "row_count",
        lit(header.source).alias("source"),
        "total_trips",
        revenue.alias("total_revenue"),
        "total_passengers",
        fare_text("avg_fare_usd").alias("avg_fare"),
        miles_text("avg_miles").alias("avg_distance"),
        key_digits("peak.date_key").alias("top_zone_date"),
        col("peak.total_trips").alias("top_zone_trips"),
        revenue_text("peak.total_fare").alias("top_zone_revenue"),
        lit(f"New taxi report for {header.period}").alias("notification_title"),
        message.alias("notification_message"),
    )


def nested_report(
    taxi_fact: DataFrame, header: ReportHeader, top_records: int = TOP_RECORDS
) -> DataFrame:
    """Build a report with nested ``metadata``, ``summary``, ``top_records`` and ``notification`` fields."""
    ranked_records = array_sort(collect_list(struct("*")))
    sections_df = combine_single_row_dfs(
        taxi_fact.agg(count("*").alias("row_count")),
        export_summary(taxi_fact).select(struct("*").alias("summary")),
        top_revenue_records(taxi_fact, top_records).agg(ranked_records.alias("ranked")),
    )
    metadata = struct(
        lit(header.exported_at.isoformat(timespec="microseconds")).alias(
            "export_timestamp"
        ),
        *header.date_and_time(),
        lit(header.period).alias("period"),
        "row_count",
        lit(header.source).alias("source"),
        lit(FACT_TAXI).alias("table"),
    )
    notification = struct(
        lit(header.title).alias("title"),
        format_string(
            "New taxi data export available with %d records.", "row_count"
        ).alias("message"),
        lit("normal").alias("priority"),
    )
    return sections_df.select(
        metadata.alias("metadata"),
        "summary",
        transform("ranked", lambda record: record.dropFields("place")).alias(
            "top_records"
        ),
        notification.alias("notification"),
    )
