"""Exactly-once merges into a plain partitioned Parquet table."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from citylake.frames import create_local_df, union_all
from citylake.scratch import cached
from citylake.storage.files import HadoopPath
from citylake.storage.swapping import (
    get_journal_path,
    new_archive_path,
    archive_and_replace,
)

logger = logging.getLogger(__name__)

# Partition column values, formatted as Spark writes them in directory names.
Partition = tuple[str, ...]

# Hidden from readers but inside the table directory, so a full load discards an unfinished merge with the old rows.
_STAGING_DIR = "_staged"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def collect_partitions(df: DataFrame, *columns: str) -> set[Partition]:
    """Collect the distinct partition values in the DataFrame, such as days or months."""
    rows = (
        df.select(*(col(column).cast("string") for column in columns))
        .distinct()
        .collect()
    )
    return {tuple(value or _NULL_PARTITION for value in row) for row in rows}


def list_partition_paths(
    table: HadoopPath, depth: int, partitions: Collection[Partition] | None = None
) -> list[str]:
    """List existing partition paths relative to the table. If ``partitions`` is given, others are pruned."""
    paths: dict[Partition, str] = {(): ""}
    for level in range(1, depth + 1):
        child_paths = {
            (*values, unquote(name.partition("=")[2])): f"{path}{name}/"
            for values, path in paths.items()
            for name in (table / path).data_names()
        }
        prefixes = (
            child_paths
            if partitions is None
            else {partition[:level] for partition in partitions}
        )
        paths = {
            values: path for values, path in child_paths.items() if values in prefixes
        }
    return list(paths.values())


def read_partitions(table: HadoopPath, schema: str, paths: Sequence[str]) -> DataFrame:
    """Read the given partition paths of a Parquet table. Returns an empty DataFrame if there are none."""
    if not paths:
        return create_local_df(table.spark, [], schema)
    reader = table.spark.read.schema(schema).option("basePath", table.path)
    return reader.parquet(*((table / path).path for path in paths))


def require_partitioned(table: HadoopPath, column: str) -> None:
    """Raise if the table has data that is not partitioned by the column. Adding partitions would hide that data."""
    if not all(name.startswith(f"{column}=") for name in table.data_names()):
        raise FileExistsError(
            f"{table.path} is not partitioned by {column}, and cannot be added to"
        )


@dataclass(frozen=True)
class MergedTable:
    """A single-writer table that merges each named batch of changes exactly once.

    ``combine`` reduces the union of existing and new rows to the rows to store. Only affected partitions are read.
    Their new contents are written once to a staging directory and then renamed into place. A failure during staging
    leaves the table unchanged. After a later failure, the next merge first completes the pending renames.
    """

    location: HadoopPath
    schema: str
    partition_by: Sequence[str]
    combine: Callable[[DataFrame], DataFrame]

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the given partitions, or all by default. The result is empty before the first write."""
        paths = list_partition_paths(self.location, len(self.partition_by), partitions)
        return read_partitions(self.location, self.schema, paths)

    def merge(self, changes: DataFrame, batch_name: str) -> bool:
        """Merge rows, which must be unique by key. Skips the batch and returns False if it was already merged."""
        require_partitioned(self.location, self.partition_by[0])
        for pending_batch_key in (self.location / _STAGING_DIR).names():
            logger.warning(
                "finishing the interrupted merge of %s into %s",
                pending_batch_key,
                self.location.path,
            )
            self._publish(pending_batch_key)
        batch_key = "batch-" + quote(batch_name, safe="")
        if self._receipt(batch_key).exists():
            logger.info("%s is already part of %s", batch_name, self.location.path)
            return False
        if not self.location.data_names():
            self._stage(changes, batch_key)
        else:
            with cached(changes):
                existing_df = self.read(collect_partitions(changes, *self.partition_by))
                self._stage(self.combine(union_all([existing_df, changes])), batch_key)
        self._publish(batch_key)
        return True

    def _receipt(self, batch_key: str) -> HadoopPath:
        return get_journal_path(self.location) / "merged" / batch_key

    def _stage(self, df: DataFrame, batch_key: str) -> None:
        rebalanced_df = df.select(*StructType.fromDDL(self.schema).names).hint(
            "rebalance", *self.partition_by
        )
        with get_journal_path(self.location).working_folder("merging") as temp_dir:
            rebalanced_df.write.partitionBy(*self.partition_by).parquet(
                (temp_dir / "content").path
            )
            (temp_dir / "content").move_to(self.location / _STAGING_DIR / batch_key)

    def _publish(self, batch_key: str) -> None:
        """Move the staged partitions into the table. The emptied staging directory becomes the commit marker."""
        staging_dir = self.location / _STAGING_DIR / batch_key
        archive = new_archive_path(self.location)
        for path in list_partition_paths(staging_dir, len(self.partition_by)):
            archive_and_replace(
                staging_dir / path, self.location / path, archive / path
            )
        staging_dir.move_to(self._receipt(batch_key))
