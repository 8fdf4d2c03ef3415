"""Profile raw data before loading it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    floor,
    greatest,
    hll_sketch_agg,
    inline_outer,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from citylake.functions.columns import quoted_column
from citylake.functions.dates import floor_to_hour
from citylake.operators.cleaning import has_positive_distance
from citylake.quality.presets import FARE_RANGE, ZONE_RANGE

# A HyperLogLog (HLL) sketch with 2**14 registers takes 16 kB and has a standard error of 0.8%.
_SKETCH_BITS = 14
_TASKS_PER_MERGE = 1_000

PROVIDER_HOUR_KEYS = ("vendorid", "hour_start")
_VIOLATION_COUNTS = ("row_count", "bad_distance", "bad_fare", "bad_zone", "bad_rows")


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact row and null counts and an approximate distinct count for each column in a single scan.

    Each scan task builds an HLL sketch per column. Sketches are merged in two stages so no task receives them all.
    """
    partial_aggs, profiles = [], []
    for index, name in enumerate(df.columns):
        hashed = when(quoted_column(name).isNotNull(), xxhash64(quoted_column(name)))
        partial_aggs += [
            count(quoted_column(name)).alias(f"values_{index}"),
            hll_sketch_agg(hashed, _SKETCH_BITS).alias(f"sketch_{index}"),
        ]
        profiles.append(
            struct(
                lit(name).alias("column_name"),
                expr("zeroifnull(sum(rows)) AS row_count"),
                expr(f"zeroifnull(sum(rows - values_{index})) AS null_count"),
                expr(
                    f"hll_sketch_estimate(hll_union_agg(sketch_{index})) AS distinct_estimate"
                ),
            )
        )
    partition_group = floor(spark_partition_id() / _TASKS_PER_MERGE)
    partial_df = df.groupBy(partition_group).agg(
        count("*").alias("rows"), *partial_aggs
    )
    return partial_df.agg(array(*profiles).alias("columns")).select(
        inline_outer("columns")
    )


def count_trip_violations(raw_trips: DataFrame) -> DataFrame:
    """Count violations of each rule by provider and pickup hour, with a ``passed`` flag. Null keys are kept."""
    rules = {
        "bad_distance": has_positive_distance(),
        "bad_fare": col("fare_amount").between(*FARE_RANGE),
        "bad_zone": col("pulocationid").between(*ZONE_RANGE),
    }
    violations = {
        name: when(is_valid, 0).otherwise(1) for name, is_valid in rules.items()
    }
    counts = {
        "row_count": lit(1),
        **violations,
        "bad_rows": greatest(*violations.values()),
    }
    return sum_violation_counts(
        raw_trips.withColumns(
            {"hour_start": floor_to_hour("tpep_pickup_datetime"), **counts}
        )
    )


def sum_violation_counts(counts_df: DataFrame) -> DataFrame:
    """Sum violation counts by provider and hour, marking groups with no bad rows as ``passed``."""
    sums = (F.sum(column).alias(column) for column in _VIOLATION_COUNTS)
    return counts_df.groupBy(*PROVIDER_HOUR_KEYS).agg(
        *sums, (F.sum("bad_rows") == 0).alias("passed")
    )
