"""Backfill a streaming job by replaying an existing table as a series of file deliveries."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from citylake.functions.dates import minutes_between, timestamp_ntz_literal
from citylake.scratch import get_scratch_root

NUM_DELIVERIES = 3


def replay(
    df: DataFrame,
    *jobs: Callable[[str], StreamingQuery],
    num_deliveries: int = NUM_DELIVERIES,
    order_by: str | None = None,
) -> None:
    """Write all rows unchanged to a landing directory in several deliveries, running each job once per delivery.

    Jobs stop and resume from their checkpoints between deliveries. Rows are partitioned by content hash, or by ranges
    of the ``order_by`` timestamp column if given. The landed files are deleted afterwards.
    """
    if order_by:
        delivery_id = _time_quantile_bucket(df, order_by, num_deliveries)
    else:
        delivery_id = pmod(xxhash64(*df.columns), num_deliveries)
    with get_scratch_root(df.sparkSession).working_folder("replay") as work_dir:
        pending_dir = work_dir / "pending"
        landing_dir = work_dir / "landing"
        df.withColumn("delivery", delivery_id).write.partitionBy("delivery").parquet(
            pending_dir.path
        )
        for partition_name in sorted(pending_dir.data_names(), key=len):
            (pending_dir / partition_name).move_to(
                landing_dir / partition_name.replace("=", "-")
            )
            for query in [start_job(landing_dir.path) for start_job in jobs]:
                query.awaitTermination()


def _time_quantile_bucket(
    df: DataFrame, timestamp_col: str, num_buckets: int
) -> Column:
    """Assign each row to one of ``num_buckets`` time ranges with approximately equal row counts."""
    minute = zeroifnull(
        minutes_between(timestamp_ntz_literal(datetime.min), timestamp_col)
    )
    probabilities = [i / num_buckets for i in range(1, num_buckets)]
    bounds = df.select(minute.alias("minute")).approxQuantile(
        "minute", probabilities, 0.01
    )
    return sum(((minute > bound).cast("int") for bound in bounds), lit(0))
