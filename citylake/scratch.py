"""Checkpoint and cache intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from citylake.session import is_local
from citylake.storage.files import HadoopPath, TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="citylake-"))
    return sc.getCheckpointDir()


def get_scratch_root(spark: SparkSession) -> HadoopPath:
    """Return this library's subdirectory of the cluster's shared ``spark.checkpoint.dir``."""
    return HadoopPath(spark, _get_checkpoint_dir(spark)) / "citylake"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the cluster's shared ``spark.checkpoint.dir``.

    Results are read lazily, so the path is not deleted here. Use a cluster retention policy to expire old directories.
    """
    return (get_scratch_root(spark) / f"{prefix}-{uuid.uuid4().hex}").path


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back.

    This truncates the lineage, survives executor loss, and gives the optimizer accurate size statistics.
    """
    return _write_and_read(rows, new_scratch_path(rows.sparkSession, prefix))


class IterationCheckpointer:
    """Checkpoints the result of each iteration, retaining only the last two checkpoints."""

    def __init__(self, prefix: str) -> None:
        self._purpose = prefix
        self._steps: list[TemporaryFolder] = []

    def advance(self, rows: DataFrame) -> DataFrame:
        """Checkpoint the DataFrame and delete the checkpoint from two iterations earlier."""
        self._steps.append(
            get_scratch_root(rows.sparkSession).working_folder(self._purpose)
        )
        checkpointed_df = _write_and_read(rows, (self._steps[-1] / "rows").path)
        if len(self._steps) > 2:
            self._steps.pop(0).remove()
        return checkpointed_df


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
