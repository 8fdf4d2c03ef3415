"""Storage for weather time series."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from datetime import date
from urllib.parse import quote

from pyspark.sql import DataFrame

from citylake.functions.dates import date_key
from citylake.operators.series import (
    ALL_FIELDS,
    TimeRange,
    get_weather_fields,
    newest_writes,
)
from citylake.storage.daily_log import DailyLog
from citylake.storage.files import HadoopPath

SAMPLE_SCHEMA = ", ".join(
    [
        "location string, ts timestamp_ntz",
        *(f"{field} double, {field}_seq bigint" for field in ALL_FIELDS),
    ]
)


@dataclass(frozen=True)
class SeriesTags:
    """Tags that identify a feed among those stored under the same root."""

    measurement: str
    city: str
    source: str


GAUGE_TAGS = SeriesTags("city_weather", "New York", "gauges")
POLL_TAGS = SeriesTags("city_weather", "New York", "polls")


@dataclass(frozen=True)
class SeriesStore:
    """One feed's samples, stored as ``<root>/measurement=.../city=.../source=.../day=...``.

    Tags are partition columns, so they add no per-row storage, feeds never rewrite each other's files, and reading the
    root as Parquet returns all feeds with their tags as columns.
    """

    root: HadoopPath
    tags: SeriesTags

    @property
    def location(self) -> HadoopPath:
        """This feed's directory."""
        return self.root / "/".join(
            f"{tag}={quote(value, safe=' ')}"
            for tag, value in asdict(self.tags).items()
        )

    @property
    def log(self) -> DailyLog:
        """The append-only log of samples. Reads return the latest write for each field."""
        return DailyLog(self.location, SAMPLE_SCHEMA, newest_writes)

    def upsert(self, samples: DataFrame) -> None:
        """Upsert samples of some or all fields. On conflict, the higher sequence number wins.

        Only the given samples are written, excluding those whose fields are all null. The operation is idempotent.
        """
        self.log.append(
            samples.dropna("all", subset=get_weather_fields(samples)), date_key("ts")
        )

    def read(self, time_range: TimeRange | None = None) -> DataFrame:
        """Read the stored samples. If a time range is given, only its day partitions are scanned."""
        if time_range is None:
            return self.log.read()
        ordinals = range(time_range.start.toordinal(), time_range.stop.toordinal() + 1)
        days = {f"{day.year}{day:%m%d}" for day in map(date.fromordinal, ordinals)}
        return self.log.read(days).filter(time_range.covers())
