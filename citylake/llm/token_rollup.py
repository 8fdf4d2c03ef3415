"""Token totals by source, language and tokenizer version, maintained incrementally from signed change records.

An insert has sign +1, a delete has sign -1, and an update is the old row with -1 plus the new row with +1.
Totals are additive, so the cost of applying a batch depends on the batch size rather than the corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, sha2, struct, to_json, unhex

from citylake.frames import create_local_df
from citylake.llm.arrays import rechunk_batches
from citylake.llm.corpus import broadcast, sanitize_text
from citylake.llm.tokenizing import Encoder
from citylake.scratch import materialize
from citylake.storage.files import HadoopPath

KEYS = ("source", "lang", "tokenizer")

_TOTALS_SCHEMA = "source string, lang string, tokenizer string, n_documents long, n_tokens long, n_bytes long"
_MEASURES = ("n_documents", "n_tokens", "n_bytes")


def count_tokens(docs: DataFrame, encoders: Sequence[Encoder]) -> DataFrame:
    """Count the tokens in each row with each encoder.

    Returns ``doc_id``, ``source``, ``lang``, ``n_bytes``, the ``tokenizer`` version and ``n_tokens``. Null text has
    zero bytes and tokens. Duplicate rows are counted separately, and nulls in other columns are preserved.
    """
    broadcast_encoders = broadcast(docs.sparkSession, list(encoders))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches):
            for encoder in broadcast_encoders.value:
                _, offsets = encoder.encode(chunk["text"])
                result = chunk.drop_columns("text").append_column(
                    "tokenizer", pa.repeat(encoder.version, len(chunk))
                )
                yield result.append_column("n_tokens", pa.array(np.diff(offsets)))

    texts = docs.select("doc_id", "source", "lang", sanitize_text()).selectExpr(
        "bigint(doc_id)",
        "string(source)",
        "string(lang)",
        "bigint(octet_length(text)) AS n_bytes",
        "text",
    )
    schema = "doc_id long, source string, lang string, n_bytes long, tokenizer string, n_tokens long"
    return texts.mapInArrow(count_partition, schema)


def build_insert_changes(counts: DataFrame) -> DataFrame:
    """Build insert records from the output of ``count_tokens``."""
    return counts.select(*KEYS, "n_tokens", "n_bytes", lit(1).alias("sign"))


def deletes(counts: DataFrame) -> DataFrame:
    """Build delete records. The rows must match the values that were originally inserted."""
    return build_insert_changes(counts).withColumn("sign", lit(-1))


def build_update_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Build delete and insert records for rows whose count, source or language changed."""
    return deletes(before).unionByName(build_insert_changes(after))


def diff_snapshots(
    before: DataFrame, after: DataFrame, encoders: Sequence[Encoder]
) -> DataFrame:
    """Compute the change records between two document snapshots, for sources without a change log.

    Rows are compared by a digest of their id, source, language and text, and only changed rows are tokenized. If a
    row's duplicate count changes, all its old copies are deleted and all its new copies are inserted.
    """
    content = to_json(
        struct("doc_id", "source", "lang", sha2(sanitize_text(), 256).alias("text"))
    )
    digest = unhex(sha2(content, 256)).alias("digest")
    old, new = (
        docs.select("doc_id", "source", "lang", "text", digest)
        for docs in (before, after)
    )
    deltas = old.selectExpr("digest", "-1 AS sign").union(
        new.selectExpr("digest", "1 AS sign")
    )
    changed = materialize(
        deltas.groupBy("digest").agg(F.sum("sign").alias("net")).filter("net <> 0"),
        "differing",
    )
    return build_update_changes(
        *(
            count_tokens(docs.join(changed, "digest", "left_semi"), encoders)
            for docs in (old, new)
        )
    )


@dataclass(frozen=True)
class TokenRollup:
    """Token totals stored in a directory. Concurrent writers are not supported.

    Each commit is a numbered subdirectory named after its batch, containing the updated totals. It is published with a
    single rename, so a batch is applied and recorded atomically and can be retried safely after any failure.
    """

    location: HadoopPath

    def batches(self) -> list[str]:
        """Return the ids of the committed batches, oldest first."""
        return [unquote(name.partition("-")[2]) for name in self._commits()]

    def totals(self, after: str | None = None) -> DataFrame:
        """Return ``n_documents``, ``n_tokens`` and ``n_bytes`` per key, including null keys.

        Totals are as of the batch named by ``after``, or the latest commit by default.
        """
        commits = self._commits()
        if not commits and after is None:
            return create_local_df(self.location.spark, [], _TOTALS_SCHEMA)
        commit_dir = (
            self.location
            / commits[-1 if after is None else self.batches().index(after)]
        )
        return self.location.spark.read.schema(_TOTALS_SCHEMA).parquet(commit_dir.path)

    def commit(self, batch_id: str, changes: DataFrame) -> bool:
        """Apply a batch of changes to the totals. Idempotent: returns False if the batch was already committed.

        Keys with no remaining documents are dropped, and null counts are treated as 0. If a batch deletes more than a
        key contains, ``ValueError`` is raised and the totals are left unchanged.
        """
        committed = self.batches()
        if batch_id in committed:
            return False
        deltas = changes.selectExpr(
            *KEYS, "sign", "sign * zeroifnull(n_tokens)", "sign * zeroifnull(n_bytes)"
        )
        new_totals = (
            self.totals()
            .union(deltas)
            .groupBy(*KEYS)
            .agg(*(F.sum(name).alias(name) for name in _MEASURES))
        )
        with self.location.working_folder("_committing") as staging_dir:
            totals_dir = staging_dir / "totals"
            new_totals.filter(
                "n_documents <> 0 OR n_tokens <> 0 OR n_bytes <> 0"
            ).write.parquet(totals_dir.path)
            staged_totals = self.location.spark.read.schema(_TOTALS_SCHEMA).parquet(
                totals_dir.path
            )
            if invalid_row := staged_totals.filter(
                "n_documents <= 0 OR n_tokens < 0 OR n_bytes < 0"
            ).first():
                raise ValueError(
                    f"batch {batch_id!r} deletes what was never inserted, leaving {invalid_row}"
                )
            totals_dir.move_to(
                self.location / f"{len(committed):010d}-{quote(batch_id, safe='')}"
            )
        return True

    def _commits(self) -> list[str]:
        return [name for name in self.location.names() if name[0].isdigit()]
