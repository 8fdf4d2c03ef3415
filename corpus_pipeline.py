"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input data directory. All stages except the last
preserve their input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citylake.llm import decontamination, language, near_duplicates, queries
from citylake.llm.corpus import BENCHMARK, DOCUMENTS
from citylake.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or are a poor match for every labelled language in the corpus."""
    return language.drop_rejected(docs, language.fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (5-word shingles, similarity threshold 0.8)."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, allowing edits to up to 20% of the item's words."""
    return decontamination.drop_contaminated(docs, BENCHMARK.read(spark, sf_dir))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder without dropping any documents."""
    return queries.create_secret_ledger(spark).redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return their token IDs as segments of 2,048-token sequences."""
    return queries.build_training_sequences(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each stage's output in the shared scratch directory."""
    df = DOCUMENTS.read(spark, sf_dir)
    for name, stage in STAGES:
        df = materialize(stage(spark, df, sf_dir), name)
    return df
