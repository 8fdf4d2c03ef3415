"""Command-line interface for the corpus jobs. Each job reads a folder of tables and writes one new Parquet table."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, try_parse_url

from citylake.llm import (
    decontamination,
    language,
    licenses,
    near_duplicates,
    packing,
    queries,
    substrings,
)
from citylake.llm.corpus import BENCHMARK, CONVERSATIONS, DOCUMENTS, EMBEDDINGS
from citylake.llm.neighbours import PermutationIndex
from citylake.llm.secret_ledger import SecretLedger
from citylake.llm.sequences import build_padded_sequences
from citylake.llm.token_rollup import (
    TokenRollup,
    diff_snapshots,
    count_tokens,
    build_insert_changes,
)
from citylake.llm.tokenizing import Encoder
from citylake.session import build_session
from citylake.storage.files import HadoopPath

Job = Callable[[SparkSession, argparse.Namespace], DataFrame]


def _extract_text(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Extract each page's main text as a document, using the URL host as its source."""
    host = try_parse_url("url", lit("HOST")).alias("source")
    return queries.page_texts(spark, args.input).select(
        col("page_id").alias("doc_id"), "text", host, "n_chars"
    )


def _languages(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Identify the language of each document, or mark it as rejected."""
    model = language.fit_language_model(
        DOCUMENTS.read(spark, args.labelled or args.input)
    )
    return language.identify_languages(DOCUMENTS.read(spark, args.input), model).drop(
        "version"
    )


def _deduplicate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    similarity = near_duplicates.SimilarityConfig(args.shingle_words, args.threshold)
    return near_duplicates.drop_near_duplicates(
        DOCUMENTS.read(spark, args.input), similarity
    )


def _cut_repeats(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Remove passages that also appear in an earlier document."""
    return substrings.remove_repeated_passages(
        DOCUMENTS.read(spark, args.input), args.window_words
    )


def _decontaminate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    benchmark = BENCHMARK.read(spark, args.benchmark or args.input)
    return decontamination.drop_contaminated(
        DOCUMENTS.read(spark, args.input), benchmark, args.error_rate
    )


def _licenses(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the license statements in each document."""
    return licenses.scan_licenses(DOCUMENTS.read(spark, args.input))


def _redact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Replace secrets with a placeholder, scanning only texts not already recorded in the ledger."""
    return SecretLedger(HadoopPath(spark, args.ledger)).redact(
        DOCUMENTS.read(spark, args.input)
    )


def _count_tokens(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Commit token counts to a rollup, idempotently by batch name, and return the totals as of that batch."""
    rollup = TokenRollup(HadoopPath(spark, args.rollup))
    encoders = [Encoder.load(name) for name in args.tokenizers]
    docs = DOCUMENTS.read(spark, args.input)
    if args.previous:
        rollup.commit(
            args.batch,
            diff_snapshots(DOCUMENTS.read(spark, args.previous), docs, encoders),
        )
    else:
        rollup.commit(args.batch, build_insert_changes(count_tokens(docs, encoders)))
    return rollup.totals(after=args.batch)


def _pack(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Pack documents or conversations into padded training sequences."""
    limits = packing.PackingLimits(
        args.tokens, args.segments, args.loss_tokens or args.tokens, args.min_cut
    )
    encoder = Encoder.load(args.tokenizer)
    if args.conversations:
        segments = packing.pack_conversations(
            CONVERSATIONS.read(spark, args.input), encoder, args.end_id, limits
        )
    else:
        segments = packing.pack_documents(
            DOCUMENTS.read(spark, args.input), encoder, args.end_id, limits
        )
    return build_padded_sequences(segments, limits.tokens, args.pad_id)


def _neighbours(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Find the nearest neighbours of each query embedding."""
    index = PermutationIndex.build(EMBEDDINGS.read(spark, args.input))
    return index.search(EMBEDDINGS.read(spark, args.queries), args.count)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser("citylake.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, job: Job) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.add_argument(
            "--input", required=True, help="folder of the corpus tables"
        )
        command.add_argument(
            "--output",
            required=True,
            help="where to write the result; it must not exist yet",
        )
        command.set_defaults(job=job)
        return command

    add_command("extract", _extract_text)
    add_command("languages", _languages).add_argument(
        "--labelled", help="folder of documents to learn from, if not the input"
    )

    command = add_command("deduplicate", _deduplicate)
    command.add_argument(
        "--shingle-words",
        type=int,
        default=near_duplicates.DEFAULT_SIMILARITY.shingle_words,
    )
    command.add_argument(
        "--threshold", type=float, default=near_duplicates.DEFAULT_SIMILARITY.threshold
    )

    add_command("cut-repeats", _cut_repeats).add_argument(
        "--window-words", type=int, default=13, help="3 or more"
    )

    command = add_command("decontaminate", _decontaminate)
    command.add_argument(
        "--benchmark", help="folder of the benchmark table, if not the input"
    )
    command.add_argument("--error-rate", type=float, default=decontamination.ERROR_RATE)

    add_command("licenses", _licenses)
    add_command("redact", _redact).add_argument(
        "--ledger", required=True, help="folder that remembers earlier scans"
    )

    command = add_command("count-tokens", _count_tokens)
    command.add_argument("--rollup", required=True, help="folder of the totals")
    command.add_argument("--batch", required=True, help="name of this batch")
    command.add_argument(
        "--previous", help="folder of the snapshot that the input replaces"
    )
    command.add_argument(
        "--tokenizers", nargs="+", default=[queries.TRAINING_TOKENIZER]
    )

    command = add_command("pack", _pack)
    command.add_argument(
        "--conversations",
        action="store_true",
        help="pack conversations, with loss on the answers",
    )
    command.add_argument("--tokenizer", default=queries.TRAINING_TOKENIZER)
    command.add_argument("--end-id", type=int, default=queries.END_ID)
    command.add_argument("--pad-id", type=int, default=0)
    command.add_argument("--tokens", type=int, default=packing.PackingLimits.tokens)
    command.add_argument("--segments", type=int, default=packing.PackingLimits.segments)
    command.add_argument(
        "--loss-tokens", type=int, help="by default all tokens may bear loss"
    )
    command.add_argument(
        "--min-cut",
        type=int,
        help="cut an example to fill a gap of at least so many tokens",
    )

    command = add_command("neighbours", _neighbours)
    command.add_argument(
        "--queries", required=True, help="folder of the embeddings to search for"
    )
    command.add_argument("--count", type=int, default=5)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected command, failing fast if the output path already exists."""
    parser = build_parser()
    args = parser.parse_args(argv)
    spark = build_session("citylake-corpus")
    if HadoopPath(spark, args.output).exists():
        parser.error(f"{args.output} exists already")
    args.job(spark, args).write.parquet(args.output)
