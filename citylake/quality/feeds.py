"""Monitoring for feed problems that loads silently ignore: failed responses and gauge outages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lag,
    lit,
    to_date,
    when,
    window,
)

from citylake.functions.dates import minutes_between
from citylake.functions.parsing import get_json_field
from citylake.sources.payloads import is_successful_response, with_parsed_payload

MIN_OUTAGE_HOURS = 3


def count_response_outcomes(responses_df: DataFrame, feed: str) -> DataFrame:
    """Count a feed's ``responses`` by day, ``outcome``, HTTP status and error ``detail``.

    The outcome is 'ok', 'timeout', 'refused' (any non-200 status) or 'unreadable' (the body is not a JSON object).
    """
    outcome = (
        when(isnull("http_status"), "timeout")
        .when(~is_successful_response(), "refused")
        .when(isnull("document"), "unreadable")
        .otherwise("ok")
    )
    classified_df = with_parsed_payload(
        responses_df, "struct<>", keep_unreadable=True
    ).select(
        lit(feed).alias("feed"),
        to_date("fetched_at").alias("fetch_date"),
        outcome.alias("outcome"),
        "http_status",
        when(
            ~is_successful_response() & isnotnull("document"),
            get_json_field("payload", "detail"),
        ).alias("detail"),
    )
    return classified_df.groupBy(*classified_df.columns).agg(
        count("*").alias("responses")
    )


def find_gauge_outages(
    records_df: DataFrame, min_hours: int = MIN_OUTAGE_HOURS
) -> DataFrame:
    """Find gaps of at least ``min_hours`` between consecutive records for each location.

    Such a gap cannot fit within one hourly window, so only each hour's first and last timestamps need sorting.
    """
    if min_hours < 1:
        raise ValueError("an outage lasts at least one hour")
    hourly_bounds_df = records_df.groupBy("location", window("ts", "1 hour")).agg(
        F.min("ts").alias("resumed_at"), F.max("ts").alias("last")
    )
    last_seen = lag("last").over(Window.partitionBy("location").orderBy("resumed_at"))
    gaps_df = hourly_bounds_df.select(
        "location", last_seen.alias("last_seen"), "resumed_at"
    )
    gap_durations_df = gaps_df.withColumn(
        "silent_hours", minutes_between("last_seen", "resumed_at") / 60
    )
    return gap_durations_df.filter(col("silent_hours") >= min_hours)
