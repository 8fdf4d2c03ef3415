"""Corpus table definitions and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, pmod, xxhash64

from citylake.scratch import materialize
from citylake.sources.inputs import RawTable

DOCUMENTS = RawTable(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
PAGES = RawTable("pages", "page_id bigint, url string, html string")
EMBEDDINGS = RawTable(
    "embeddings", "vec_id bigint, embedding array<double>", convertible=True
)
BENCHMARK = RawTable("benchmark", "item_id bigint, text string")
CONVERSATIONS = RawTable(
    "conversations", "conv_id bigint, turn bigint, role string, text string"
)

_SAMPLING_BUCKETS = 2**40


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD, keeping the column name."""
    return make_valid_utf8(coalesce(col(column), lit(""))).alias(column)


def text_version() -> Column:
    """Return a content hash of ``text`` that distinguishes rows with the same ID."""
    return xxhash64(sanitize_text()).alias("version")


def select_versioned_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id``, ``version`` and ``text`` to avoid column name collisions in downstream operators."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_version(), sanitize_text()
    )


def exclude_documents(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``exclusions`` on ``doc_id`` and ``version``, keeping all document columns.

    The join keys are materialized first so Spark knows their size. If they can be broadcast, no text is shuffled.
    """
    keys_df = materialize(exclusions.select("doc_id", "version"), "unwanted").alias(
        "unwanted"
    )
    same_id = col("docs.doc_id").eqNullSafe(col("unwanted.doc_id"))
    return docs.alias("docs").join(
        keys_df, same_id & (text_version() == col("unwanted.version")), "left_anti"
    )


def hash_fraction(*columns: str) -> Column:
    """Hash the columns to a value in [0, 1) for sampling that is deterministic across retries."""
    return pmod(xxhash64(*columns), lit(_SAMPLING_BUCKETS)) / _SAMPLING_BUCKETS


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size to the executors, along with its class definition."""
    return spark.sparkContext.broadcast(_CodeShippingWrapper(value))


class _CodeShippingWrapper:
    """Wrapper that serializes a value with cloudpickle and unpickles as the original value."""

    def __init__(self, value: object) -> None:
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.pickled,)
