"""An append-only table organized by day and location, so the cost of a write depends only on the rows written."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from citylake.storage.files import HadoopPath
from citylake.storage.merging import list_partition_paths, read_partitions
from citylake.storage.swapping import get_journal_path, new_archive_path

LOCATION_BUCKETS = 1024
COMPACTION_FILE_THRESHOLD = 24


def location_bucket() -> Column:
    """Return the hash bucket of ``location``. Files are sorted by it to enable data skipping on reads by location."""
    return pmod(F.hash("location"), lit(LOCATION_BUCKETS))


def partition_by_day(df: DataFrame, day: Column) -> DataFrame:
    """Add the ``day`` partition key and rebalance each day into as few partitions as its size allows."""
    return df.withColumn("day", day).hint("rebalance", "day")


@dataclass(frozen=True)
class DailyLog:
    """A merge-on-read table partitioned by ``day``. ``resolve`` deduplicates it to one row per key at read time.

    ``resolve`` must return the same result when a row is written twice. This makes writes idempotent, so interrupted
    or retried writes are safe and need no commit log.
    """

    location: HadoopPath
    schema: str
    resolve: Callable[[DataFrame], DataFrame]

    def append(self, df: DataFrame, day: Column, *, arranged: bool = False) -> None:
        """Append rows to their day partitions without reading or modifying existing files.

        Set ``arranged`` to skip the shuffle if ``partition_by_day`` has already been applied.
        """
        partitioned_df = (
            df.withColumn("day", day) if arranged else partition_by_day(df, day)
        )
        bucketed_df = partitioned_df.withColumn("bucket", location_bucket())
        bucketed_df.sortWithinPartitions("day", "bucket").write.partitionBy(
            "day"
        ).parquet(self.location.path, "append")

    def read(
        self,
        days: Collection[str] | None = None,
        buckets: Collection[int] | None = None,
        repartition_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the deduplicated rows, optionally filtered by day (yyyyMMdd) and ``location_bucket`` value.

        ``repartition_fn`` is applied before deduplication, so that downstream steps can reuse its shuffle.
        """
        paths = list_partition_paths(
            self.location, 1, None if days is None else {(day,) for day in days}
        )
        df = read_partitions(
            self.location, f"{self.schema}, bucket int, day int", paths
        )
        filtered_df = (
            df if buckets is None else df.filter(col("bucket").isin(list(buckets)))
        )
        return self.resolve(
            repartition_fn(filtered_df) if repartition_fn else filtered_df
        )

    def compact(self, min_files: int = COMPACTION_FILE_THRESHOLD) -> list[str]:
        """Compact and deduplicate the partitions with at least ``min_files`` files, and return their days.

        New files are added before the old ones are archived in the journal, so every intermediate state is consistent.
        """
        files = {
            partition: (self.location / partition).data_names()
            for partition in self.location.data_names()
        }
        partitions_to_compact = [
            partition for partition, names in files.items() if len(names) >= min_files
        ]
        archive = new_archive_path(self.location)
        for partition in partitions_to_compact:
            df = self.read([partition.partition("=")[2]]).withColumn(
                "bucket", location_bucket()
            )
            with get_journal_path(self.location).working_folder(
                "compacting"
            ) as temp_dir:
                df.sortWithinPartitions("bucket").write.parquet(
                    (temp_dir / partition).path
                )
                for name in (temp_dir / partition).data_names():
                    (temp_dir / partition / name).move_to(
                        self.location / partition / name
                    )
            for name in files[partition]:
                (self.location / partition / name).move_to(archive / partition / name)
        return [partition.partition("=")[2] for partition in partitions_to_compact]
