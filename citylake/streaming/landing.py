"""Streaming ingestion of Parquet files from a landing directory.

Jobs built on ``start_file_stream`` use no watermark, because the warehouse accepts arbitrarily late data, and keep no
state in memory: each micro-batch is merged into a stored table under its batch ID. After a restart, Spark replays the
unfinished batch with the same ID and files, and the merge skips it if it was already applied.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from citylake.sources.inputs import RawTable
from citylake.storage.files import HadoopPath
from citylake.storage.swapping import get_journal_path


@dataclass(frozen=True)
class Schedule:
    """Trigger settings: poll for new files every ``interval`` or, if it is unset, process available files and stop.

    ``max_files`` limits the number of files per micro-batch.
    """

    interval: str | None = None
    max_files: int | None = None


RUN_ONCE = Schedule()
HOURLY = Schedule("1 hour")


def landed(
    spark: SparkSession, source: RawTable, landing_dir: str, schedule: Schedule
) -> DataFrame:
    """Read the landing directory as a stream with the source's declared schema."""
    reader = spark.readStream.schema(source.schema).option("recursiveFileLookup", True)
    if schedule.max_files:
        reader = reader.option("maxFilesPerTrigger", schedule.max_files)
    return reader.parquet(landing_dir)


def get_checkpoint_path(target: HadoopPath, source: RawTable) -> HadoopPath:
    """Return a stream's checkpoint path. It is in the target table's journal, so a full load does not reset it."""
    return get_journal_path(target) / "checkpoints" / source.name


def start(
    writer: DataStreamWriter, checkpoint: HadoopPath, schedule: Schedule
) -> StreamingQuery:
    """Start a stream, or resume it from its checkpoint."""
    trigger = (
        {"processingTime": schedule.interval}
        if schedule.interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", checkpoint.path).trigger(**trigger).start()
    )


def start_file_stream(
    source: RawTable,
    landing_dir: str,
    target: HadoopPath,
    handler: Callable[[DataFrame, str], object],
    schedule: Schedule,
) -> StreamingQuery:
    """Start a stream that calls ``handler`` with each micro-batch and a batch name that is stable across replays."""
    stream_df = landed(target.spark, source, landing_dir, schedule)
    writer = stream_df.writeStream.foreachBatch(
        lambda df, batch_id: handler(df, f"{source.name}-{batch_id}")
    )
    return start(writer, get_checkpoint_path(target, source), schedule)


def parse_batch_number(batch_name: str) -> int:
    """Extract the monotonically increasing batch ID from a name generated by ``start_file_stream``."""
    return int(batch_name.rpartition("-")[2])
