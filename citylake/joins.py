"""Skew-aware joins between a large table and a lookup table with unique join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from citylake.session import task_slots

# A key is hot if it accounts for more than this fraction of rows, so there are at most 100 hot keys.
HOT_KEY_FRACTION = 0.01
SALTS_PER_SLOT = 4


def find_hot_key_hashes(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of all hot keys using a fixed-size frequent-items sketch. May include false positives."""
    return (
        df.select(xxhash64(*keys).alias("key"))
        .freqItems(["key"], HOT_KEY_FRACTION)
        .first()[0]
    )


def left_join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hot_hashes: Sequence[int] = (),
) -> DataFrame:
    """Left join a lookup table, salting hot keys to avoid skew when it is too large for Spark to broadcast.

    Rows with hot keys are salted by a row hash to spread them across all tasks, and only the matching lookup rows are
    replicated. Spark's broadcast size estimate ignores this replication, so ``hot_hashes`` must be computed over all
    of ``keys``: each hot key then replicates a single lookup row, regardless of the lookup's size.
    """
    if not hot_hashes:
        return df.join(lookup, list(keys), "left")
    num_salts = SALTS_PER_SLOT * task_slots(df.sparkSession)
    is_hot = expr(f"xxhash64({', '.join(keys)}) IN ({', '.join(map(str, hot_hashes))})")
    salted = df.withColumn(
        "salt", when(is_hot, pmod(F.hash(*df.columns), num_salts)).otherwise(0)
    )
    replicated = lookup.withColumn(
        "salt", explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    )
    return salted.join(replicated, [*keys, "salt"], "left").drop("salt")


def salted_left_join(df: DataFrame, lookup: DataFrame, *keys: str) -> DataFrame:
    """Detect hot keys in ``df`` and run ``left_join_lookup``. Use when ``df`` is cheap to scan twice."""
    return left_join_lookup(df, lookup, keys, find_hot_key_hashes(df, keys))


def inner_join_lookup(
    df: DataFrame, lookup: DataFrame, key: str, hot_hashes: Sequence[int] = ()
) -> DataFrame:
    """Inner join a lookup table, allowing Spark to broadcast ``lookup`` but never ``df``.

    Spark sizes rows parsed from payloads by their compressed files, a severe underestimate, and would broadcast them
    in a plain inner join. A left join plus a filter avoids this because its left side is never broadcast.
    """
    joined = left_join_lookup(
        df, lookup.withColumn("matched_key", col(key)), [key], hot_hashes
    )
    return joined.filter(isnotnull(key) & col(key).eqNullSafe(col("matched_key"))).drop(
        "matched_key"
    )
