"""Predefined corpus queries. Each takes a SparkSession and a directory of input tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat_ws,
    crc32,
    expr,
    length,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from citylake.llm import (
    decontamination,
    extraction,
    language,
    licenses,
    near_duplicates,
    packing,
    substrings,
)
from citylake.llm.corpus import BENCHMARK, CONVERSATIONS, DOCUMENTS, EMBEDDINGS, PAGES
from citylake.llm.license_rules import SIGNATURES
from citylake.llm.neighbours import PermutationIndex
from citylake.llm.secret_ledger import SecretLedger
from citylake.llm.secret_rules import GENERAL_RULES
from citylake.llm.token_rollup import TokenRollup, count_tokens, build_insert_changes
from citylake.llm.tokenizing import Encoder
from citylake.scratch import new_scratch_path
from citylake.storage.files import HadoopPath

TRAINING_TOKENIZER = "byte_bpe_50k.json"
COUNTED_TOKENIZERS = (TRAINING_TOKENIZER, "word_bpe_49k.json")
END_ID = 1
PRETRAINING_LIMITS = packing.PackingLimits(
    tokens=2048, segments=256, loss_tokens=2048, min_cut=16
)
INSTRUCTION_LIMITS = packing.PackingLimits(tokens=2048, segments=16, loss_tokens=1536)
# The most common license names. Every occurrence is reported, even inside a more specific detection.
BASE_PHRASES = ("gnu general public license", "apache license", "cc by", "mit license")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of each embedding whose id is divisible by 50, excluding itself."""
    vectors = EMBEDDINGS.read(spark, data_dir)
    return PermutationIndex.build(vectors).search(
        vectors.filter("vec_id % 50 = 0"), count=5
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, allowing up to 20% of an item's words to differ."""
    return decontamination.contamination_report(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )


def build_training_sequences(docs: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece with its token ids and their checksum."""
    pieces = packing.pack_documents(
        docs, Encoder.load(TRAINING_TOKENIZER), END_ID, PRETRAINING_LIMITS
    )
    return pieces.selectExpr(
        "example_id AS doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "example_tokens AS doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_training_sequences(DOCUMENTS.read(spark, data_dir)).drop("ids")


def packed_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's position in sequences capped at 2,048 tokens, 16 segments and 1,536 loss tokens."""
    turns = CONVERSATIONS.read(spark, data_dir)
    pieces = packing.pack_conversations(
        turns, Encoder.load(TRAINING_TOKENIZER), END_ID, INSTRUCTION_LIMITS
    )
    placements = pieces.withColumnsRenamed(
        {"example_id": "conv_id", "example_tokens": "conv_tokens"}
    )
    return placements.withColumn("ids_crc32", crc32("ids")).drop("ids", "loss_mask")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents, and return word counts and a digest of the remaining words."""
    deduplicated = substrings.remove_repeated_passages(
        DOCUMENTS.read(spark, data_dir), window_words=13
    )
    single_spaced = trim(regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2(single_spaced, 256).alias("kept_sha256")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and a similarity threshold of 0.85."""
    config = near_duplicates.SimilarityConfig(shingle_words=3, threshold=0.85)
    return near_duplicates.cluster_near_duplicates(
        DOCUMENTS.read(spark, data_dir), config
    ).drop("version")


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses mentioned in each document, with the count and position range of ``BASE_PHRASES`` matches."""
    base_rules = [
        index
        for index, signature in enumerate(SIGNATURES)
        if signature.pattern in BASE_PHRASES
    ]
    scanned = licenses.scan_licenses(DOCUMENTS.read(spark, data_dir))
    return scanned.withColumn(
        "base", F.filter("detections", lambda match: match["rule"].isin(base_rules))
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "bigint(array_min(base.start)) AS first_word",
        "bigint(array_max(base.start)) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(array_sort(array_union(base.label, labels)), ',') AS labels",
        "score",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, using weights learned from pages that declare their main element."""
    pages = PAGES.read(spark, data_dir)
    texts = extraction.extract_main_text(
        pages, extraction.fit_token_weights(extraction.label_by_markup(pages))
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 25% of documents marked ``held_out`` are excluded from training."""
    docs = DOCUMENTS.read(spark, data_dir)
    held_out = expr("crc32(binary(string(doc_id))) % 4 <=> 2")
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new corpus rollup and return document, token and byte totals by source, language and tokenizer."""
    rollup = TokenRollup(HadoopPath(spark, new_scratch_path(spark, "token-rollup")))
    encoders = [Encoder.load(name) for name in COUNTED_TOKENIZERS]
    rollup.commit(
        "corpus",
        build_insert_changes(count_tokens(DOCUMENTS.read(spark, data_dir), encoders)),
    )
    return rollup.totals()


def create_secret_ledger(spark: SparkSession) -> SecretLedger:
    """Create an empty ledger in the shared scratch directory. For incremental scans, use a persistent location."""
    return SecretLedger(HadoopPath(spark, new_scratch_path(spark, "secret-ledger")))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of secrets in each document, with counts and a digest of the three general rules' findings."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column | str) -> Column:
        return array_join(
            transform(
                findings, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
            ),
            ",",
        )

    general_kinds = [rule.kind for rule in GENERAL_RULES]
    counts = [
        size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
        for kind in general_kinds
    ]
    digest = sha2(format_findings(filter_by_kind(*general_kinds)), 256).alias(
        "base_sha256"
    )
    scanned = create_secret_ledger(spark).scan(DOCUMENTS.read(spark, data_dir))
    return scanned.select(
        "doc_id", *counts, digest, format_findings("findings").alias("spans")
    )
