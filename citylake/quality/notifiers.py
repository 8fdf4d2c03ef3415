"""Send notifications about validation results. A notifier is any callable that accepts a ``Notification``."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from dataclasses import astuple, dataclass

from pyspark.sql.functions import current_timestamp

from citylake.frames import create_local_df
from citylake.storage.files import HadoopPath

logger = logging.getLogger(__name__)

_LOG_LEVELS = {"info": logging.INFO, "warning": logging.WARNING, "error": logging.ERROR}


@dataclass(frozen=True)
class Notification:
    """A message reporting the result of a suite run. ``level`` is 'info', 'warning' or 'error'."""

    suite: str
    level: str
    message: str


Notifier = Callable[[Notification], None]


def log_notice(notice: Notification) -> None:
    """Log the notification at its severity level."""
    logger.log(_LOG_LEVELS[notice.level], "%s", notice.message)


@dataclass(frozen=True)
class OutboxNotifier:
    """Appends each notification to a Parquet outbox table for delivery by a mailer or chat bot."""

    outbox: HadoopPath

    def __call__(self, notice: Notification) -> None:
        df = create_local_df(
            self.outbox.spark,
            [astuple(notice)],
            "suite string, level string, message string",
        )
        df.withColumn("created_at", current_timestamp()).write.mode("append").parquet(
            self.outbox.path
        )


def notify_all(notifiers: Iterable[Notifier], notice: Notification) -> None:
    """Send the notification to every notifier. Failures are logged and do not stop other notifiers or the job."""
    for notifier in notifiers:
        try:
            notifier(notice)
        except Exception:
            logger.exception("notifier %r failed", notifier)
