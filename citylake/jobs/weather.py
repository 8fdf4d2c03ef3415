"""Ingest weather polls into the time series store and refresh the dashboard from it."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from citylake.analytics.weather import (
    CHARTED_FIELDS,
    MAX_READING_AGE,
    build_dashboard_panels,
    latest_reading,
)
from citylake.operators.series import (
    DEFAULT_RANGE,
    TimeRange,
    hourly_mean,
    polls_to_samples,
)
from citylake.scratch import cached
from citylake.sources.weather import SPARSE_FORMAT, PollFormat
from citylake.storage.series_store import SeriesStore
from citylake.storage.warehouse import RESULTS, Warehouse

logger = logging.getLogger(__name__)

WRITE_FAILED_MESSAGE = "Failed to write the points"


@dataclass(frozen=True)
class IngestRun:
    """Metrics for one ingestion run. ``errors`` lists the distinct poll errors and the write error, if any."""

    polls: int
    failed_polls: int
    records_fetched: int
    records_written: int
    errors: list[str]
    started_at: datetime
    ended_at: datetime

    @property
    def status(self) -> str:
        """'success', or 'failed' if no rows were parsed or the write failed."""
        return "success" if self.records_written else "failed"

    @property
    def duration_seconds(self) -> float:
        """The run duration in seconds."""
        return (self.ended_at - self.started_at).total_seconds()

    @property
    def write_error(self) -> str | None:
        """The write error message, if any."""
        return next(
            (error for error in self.errors if error.startswith(WRITE_FAILED_MESSAGE)),
            None,
        )


def ingest_polls(
    polls: DataFrame, store: SeriesStore, poll_format: PollFormat = SPARSE_FORMAT
) -> IngestRun:
    """Upsert polled data points, preferring newer polls. Failed polls and invalid hours are skipped and counted.

    Each payload is parsed once. ``records_written`` counts parsed hours, including those with no measurements to store.
    If no hours are parsed, the store is left unchanged. If the write fails, ``records_written`` is 0.
    """
    started_at = datetime.now(UTC)
    with cached(poll_format.read(polls)) as documents:
        totals = poll_format.outcomes_in(documents).selectExpr(
            "count(*) AS polls",
            "count(error) AS failed_polls",
            "zeroifnull(sum(records_fetched)) AS records_fetched",
            "zeroifnull(sum(records_written)) AS records_written",
            "array_sort(collect_set(error)) AS errors",
        )
        metrics = totals.first().asDict()
        if metrics["records_written"]:
            try:
                store.upsert(polls_to_samples(poll_format.hours_in(documents)))
            except (PySparkException, Py4JJavaError, OSError) as error:
                reason = str(
                    error.java_exception if isinstance(error, Py4JJavaError) else error
                ).partition("\n")[0]
                metrics |= {
                    "records_written": 0,
                    "errors": [*metrics["errors"], f"{WRITE_FAILED_MESSAGE}: {reason}"],
                }
    run = IngestRun(**metrics, started_at=started_at, ended_at=datetime.now(UTC))
    logger.log(
        logging.INFO if run.records_written else logging.ERROR,
        "weather ingest %s: %s",
        run.status,
        run,
    )
    return run


def refresh_dashboard(
    store: SeriesStore,
    warehouse: Warehouse,
    as_of: datetime,
    lookback: timedelta = DEFAULT_RANGE,
) -> DataFrame:
    """Persist hourly mean temperature, humidity and wind for the lookback window and return the dashboard panels."""
    hourly_means = hourly_mean(
        store.read(TimeRange.before(as_of, lookback)), CHARTED_FIELDS
    )
    hourly_df = warehouse.replace(RESULTS, "weather_hourly", hourly_means)
    return build_dashboard_panels(
        hourly_df,
        latest_reading(store.read(TimeRange.before(as_of, MAX_READING_AGE)), as_of),
    )
