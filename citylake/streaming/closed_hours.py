"""Hourly means of an append-only feed, emitted once per closed window. Open and rejected points are also tracked.

A record is *on time* if it was received within the allowed delay after its event time. Only on-time records advance the
watermark, so a gauge whose clock is years ahead cannot close a window. If files land in ``received_at`` order, no
on-time record falls behind the watermark, so Spark drops none. A second stream quarantines late and early records.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    timestamp_seconds,
    unix_seconds,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from citylake.analytics.weather import CHARTED_FIELDS
from citylake.frames import create_local_df, union_all
from citylake.functions.dates import timestamp_ntz_literal
from citylake.operators.series import hourly_mean, with_field_names
from citylake.sources.inputs import WEATHER_FEED
from citylake.storage.files import HadoopPath
from citylake.streaming.landing import (
    HOURLY,
    Schedule,
    get_checkpoint_path,
    landed,
    start,
)

ALLOWED_DELAY = timedelta(hours=3)

_MEANS_SCHEMA = "location string, field string, window_end timestamp_ntz, points bigint, mean_value double"
# Watermarks require instants and start at 1970. Seconds since this wall-clock epoch are gap-free and never negative.
_EPOCH = datetime.min


@dataclass(frozen=True)
class FinalizedHourTables:
    """The ``sent`` and ``rejected`` tables under one directory, and the streams that append to them."""

    folder: HadoopPath
    allowed_delay: timedelta = ALLOWED_DELAY

    def __post_init__(self) -> None:
        if self.allowed_delay < timedelta(0) or self.allowed_delay.microseconds:
            raise ValueError(
                "the allowed delay must be a whole number of seconds, and not negative"
            )

    def send_means(
        self, landing_dir: str, schedule: Schedule = HOURLY
    ) -> StreamingQuery:
        """Start a stream that appends each series' hourly mean once the watermark reaches the end of the window."""
        on_time_df = with_field_names(
            self._records(landing_dir, schedule).filter(self._is_timely())
        )
        event_time = timestamp_seconds(
            (col("ts") - timestamp_ntz_literal(_EPOCH)).cast("bigint")
        )
        long_df = on_time_df.withColumn("at", event_time).unpivot(
            ["location", "at"], list(CHARTED_FIELDS), "field", "value"
        )
        points = long_df.dropna(subset="value").withWatermark(
            "at", f"{self.allowed_delay.total_seconds():.0f} seconds"
        )
        windows = points.groupBy("location", "field", window("at", "1 hour"))
        means = _select_hourly_means(
            windows.agg(count("*").alias("points"), F.sum("value").alias("total"))
        )
        return self._append(means, "sent", schedule)

    def keep_rejected(
        self, landing_dir: str, schedule: Schedule = HOURLY
    ) -> StreamingQuery:
        """Start a stream that appends records that are not on time to ``rejected``, unchanged."""
        return self._append(
            self._records(landing_dir, schedule).filter(~self._is_timely()),
            "rejected",
            schedule,
        )

    def sent(self) -> DataFrame:
        """Read the means of the closed windows."""
        return self._read("sent", _MEANS_SCHEMA)

    def rejected(self) -> DataFrame:
        """Read the late and early records."""
        return self._read("rejected", WEATHER_FEED.schema)

    def still_open(self) -> DataFrame:
        """Read the partial means of the open windows from the state store in the stream's checkpoint."""
        checkpoint = get_checkpoint_path(self.folder / "sent", WEATHER_FEED)
        if not (checkpoint / "commits").data_names():
            return create_local_df(self.folder.spark, [], _MEANS_SCHEMA)
        state_df = self.folder.spark.read.format("statestore").load(checkpoint.path)
        return _select_hourly_means(
            state_df.selectExpr("key.*", "value.count AS points", "value.sum AS total")
        )

    def account(self) -> DataFrame:
        """Return the count and mean of all points per series, hour and ``state``: 'sent', 'open' or 'rejected'."""
        rejected_means = hourly_mean(with_field_names(self.rejected()), CHARTED_FIELDS)
        return union_all(
            means.select(
                "location",
                "field",
                "window_end",
                lit(state).alias("state"),
                "points",
                "mean_value",
            )
            for state, means in {
                "sent": self.sent(),
                "open": self.still_open(),
                "rejected": rejected_means,
            }.items()
        )

    def _records(self, landing_dir: str, schedule: Schedule) -> DataFrame:
        return landed(self.folder.spark, WEATHER_FEED, landing_dir, schedule)

    def _is_timely(self) -> Column:
        return (
            (col("received_at") - col("ts"))
            .between(timedelta(0), self.allowed_delay)
            .eqNullSafe(True)
        )

    def _append(self, df: DataFrame, table: str, schedule: Schedule) -> StreamingQuery:
        writer = df.writeStream.format("parquet").option(
            "path", (self.folder / table).path
        )
        return start(
            writer, get_checkpoint_path(self.folder / table, WEATHER_FEED), schedule
        )

    def _read(self, table: str, schema: str) -> DataFrame:
        spark = self.folder.spark
        source = self.folder / table
        return (
            spark.read.schema(schema).parquet(source.path)
            if source.exists()
            else create_local_df(spark, [], schema)
        )


def _select_hourly_means(hourly_df: DataFrame) -> DataFrame:
    window_end = timestamp_ntz_literal(_EPOCH) + unix_seconds("window.end").cast(
        "interval second"
    )
    mean = (col("total") / col("points")).alias("mean_value")
    return hourly_df.select(
        "location", "field", window_end.alias("window_end"), "points", mean
    )
