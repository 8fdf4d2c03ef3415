"""Medallion layers under one root: Bronze holds raw data, Silver cleaned data and Gold the star schema."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from citylake.concurrency import run_concurrently
from citylake.storage.files import HadoopPath
from citylake.storage.swapping import finish_replacement, replace_folder

logger = logging.getLogger(__name__)

BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"
# Job outputs derived from the star schema: query results, audit results and dashboard series.
RESULTS = "results"

STATION_BUCKETS = 4


@dataclass(frozen=True)
class Warehouse:
    """Tables stored as ``<root>/<layer>/<table>``, in any self-describing format that the session can write.

    Tables that grow with the station count are split into ``station_buckets``, so a small batch rewrites only a few.
    """

    spark: SparkSession
    root: str
    format: str = "parquet"
    station_buckets: int = STATION_BUCKETS

    def location(self, layer: str, table: str) -> HadoopPath:
        """Return a table's path, which may not exist yet, after completing any interrupted replacement."""
        return finish_replacement(HadoopPath(self.spark, self.root) / layer / table)

    def read(self, layer: str, table: str) -> DataFrame:
        """Read a table with the schema it was written with."""
        return self.spark.read.format(self.format).load(
            self.location(layer, table).path
        )

    def replace(
        self, layer: str, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table's data and schema, all or nothing: a failed write raises and leaves the old table intact.

        Returns the table read back from storage, so downstream steps do not recompute it.
        """

        def write_table(output_dir: HadoopPath) -> None:
            df.write.save(output_dir.path, self.format, partitionBy=list(partition_by))
            if partition_by and not output_dir.data_names():
                # An empty DataFrame creates no partitions, so write one empty file to preserve the schema.
                placeholder_dir = output_dir / "/".join(
                    f"{column}=0" for column in partition_by
                )
                df.drop(*partition_by).limit(0).write.save(
                    placeholder_dir.path, self.format
                )

        target = HadoopPath(self.spark, self.root) / layer / table
        try:
            replace_folder(target, write_table)
        except Exception:
            logger.error("loading %s/%s failed", layer, table)
            raise
        logger.info("replaced %s/%s", layer, table)
        return self.spark.read.load(target.path, self.format, df.schema)

    def replace_all(
        self, layer: str, tables: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Overwrite several independent tables concurrently. Returns the stored tables, keyed by name."""
        return run_concurrently(
            self.spark, lambda table: self.replace(layer, table, tables[table]), tables
        )

    def load(
        self,
        layer: str,
        tables: Mapping[str, DataFrame],
        partition_columns: Mapping[str, Sequence[str]] | None = None,
    ) -> dict[str, int]:
        """Overwrite tables like ``replace_all``, with optional partition columns per table. Returns row counts."""

        def load_table(table: str) -> int:
            return self.replace(
                layer, table, tables[table], (partition_columns or {}).get(table, ())
            ).count()

        return run_concurrently(self.spark, load_table, tables)
