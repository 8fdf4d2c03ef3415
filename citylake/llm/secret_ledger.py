"""Incremental secret scanning of versioned texts, using only built-in Spark functions.

Each text is a blob, content-addressed by its SHA-256. A ledger records the rule versions that have run on each blob and
their findings. A scan runs only the (blob, rule version) pairs missing from the ledger, so unchanged and duplicate
texts are only hashed, and adding or changing a rule does not rerun the others. Findings are then joined back to every
path that references the blob.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_except,
    array_join,
    array_position,
    array_prepend,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    decode,
    element_at,
    encode,
    exists,
    expr,
    flatten,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from citylake.frames import create_local_df, with_column_no_pushdown
from citylake.joins import salted_left_join
from citylake.llm.corpus import sanitize_text
from citylake.llm.expressions import constant_struct_array, let, matches, prefix_scan
from citylake.llm.secret_rules import RULES, SecretRule
from citylake.scratch import materialize
from citylake.storage.files import HadoopPath

PLACEHOLDER = "[SECRET]"

_ENTRY_SCHEMA = "blob binary, rule_versions array<string>, findings array<struct<start int, end int, version string>>"
_RULE_FIELDS = "kind string, pattern string, markers array<string>, group int, min_length int, version string"
_SCAN_PREFIX = "scan-"


@dataclass(frozen=True)
class SecretLedger:
    """A directory of scan results, used with the current ``rules``. Stores only offsets, never the secrets.

    Each scan is staged and then committed with a single rename, so the pairs from a failed scan are retried next time.
    """

    location: HadoopPath
    rules: Sequence[SecretRule] = RULES

    def entries(self) -> DataFrame:
        """Return one row per scan and ``blob``, with the ``rule_versions`` that ran and their ``findings``."""
        scan_dirs = [
            (self.location / name).path
            for name in self.location.names()
            if name.startswith(_SCAN_PREFIX)
        ]
        if not scan_dirs:
            return create_local_df(self.location.spark, [], _ENTRY_SCHEMA)
        return self.location.spark.read.schema(_ENTRY_SCHEMA).parquet(*scan_dirs)

    def scan(
        self, versions: DataFrame, path_cols: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Update the ledger from each row's ``text`` and return the row's ``path_cols`` and ``findings``.

        ``path_cols`` identify a version, e.g. repository, commit and file name. Each finding has a ``kind`` and
        ``start`` and ``end`` offsets in code points, end exclusive. Findings are sorted by start, then by rule order.
        Null text is treated as empty and has no findings. Every input row produces an output row, including duplicate
        rows and rows with a null path.
        """
        hashed_texts = versions.select(
            struct(*path_cols).alias("path"), _content_hash(), sanitize_text()
        )
        paths = materialize(hashed_texts.drop("text"), "blob-paths")
        self._record(self._unseen(paths), hashed_texts)
        joined = salted_left_join(paths, self._findings(), "blob")
        return joined.select("path.*", coalesce("findings", array()).alias("findings"))

    def redact(self, docs: DataFrame, placeholder: str = PLACEHOLDER) -> DataFrame:
        """Replace each contiguous span of findings in ``text`` with ``placeholder``.

        All rows and columns are preserved, and ``n_chars`` is updated if present.
        """
        keyed = docs.select("doc_id", _content_hash(), "text")
        hits = (
            self.scan(keyed, ["doc_id", "blob"]).filter("size(findings) > 0").distinct()
        )
        rows = docs.select("doc_id", _content_hash(), struct("*").alias("row")).alias(
            "docs"
        )
        join_condition = expr("docs.doc_id <=> hits.doc_id AND docs.blob = hits.blob")
        joined = rows.join(
            materialize(hits, "secrets").alias("hits"), join_condition, "left"
        )
        redacted = when(
            isnotnull("findings"),
            _redact_findings(col("row.text"), col("findings"), placeholder),
        )
        row = col("row").withField("text", coalesce("clean", "row.text"))
        if "n_chars" in docs.columns:
            row = row.withField("n_chars", coalesce(length("clean"), "row.n_chars"))
        return (
            with_column_no_pushdown(joined, "clean", redacted)
            .select(row.alias("row"))
            .select("row.*")
        )

    @property
    def _rule_table(self) -> Column:
        return constant_struct_array(
            [{**asdict(rule), "version": rule.version} for rule in self.rules],
            _RULE_FIELDS,
        )

    def _unseen(self, paths: DataFrame) -> DataFrame:
        """Return each ``blob`` that has pending ``rule_versions``, with the hash of one path to read its text from."""
        blobs = paths.groupBy("blob").agg(F.min(xxhash64("path")).alias("holder"))
        seen = (
            self.entries()
            .groupBy("blob")
            .agg(flatten(collect_list("rule_versions")).alias("seen"))
        )
        missing = array_except(
            self._rule_table["version"], coalesce("seen", array())
        ).alias("rule_versions")
        pairs = blobs.join(seen, "blob", "left").select("blob", "holder", missing)
        return materialize(pairs.filter("size(rule_versions) > 0"), "unseen-blobs")

    def _record(self, pending: DataFrame, hashed_texts: DataFrame) -> None:
        """Scan the pending (blob, rule version) pairs and append the results to the ledger.

        The join key includes the path hash as well as the blob, so duplicate texts do not skew a single task.
        """
        if pending.isEmpty():
            return
        keyed = hashed_texts.select("blob", xxhash64("path").alias("holder"), "text")
        texts = keyed.join(pending, ["blob", "holder"]).dropDuplicates(
            ["blob", "holder"]
        )
        pending_rules = F.filter(
            self._rule_table,
            lambda rule: array_contains("rule_versions", rule["version"]),
        )
        findings = flatten(
            transform(pending_rules, lambda r: _apply_rule(r, col("text")))
        ).alias("findings")
        with self.location.working_folder("_scanning") as staging_dir:
            texts.select("blob", "rule_versions", findings).write.parquet(
                (staging_dir / "entries").path
            )
            (staging_dir / "entries").move_to(
                self.location / f"{_SCAN_PREFIX}{uuid.uuid4().hex}"
            )

    def _findings(self) -> DataFrame:
        """Return the sorted ``findings`` of the current rules for each ``blob`` that has any."""
        exploded = self.entries().select("blob", inline("findings"))
        rule_position = array_position(self._rule_table["version"], col("version"))
        current = exploded.withColumn("rule", rule_position).filter("rule > 0")
        kind = element_at(self._rule_table["kind"], col("rule").cast("int")).alias(
            "kind"
        )
        ordered = sort_array(collect_set(struct("start", "rule", "end", kind)))
        return current.groupBy("blob").agg(
            transform(ordered, lambda x: x.dropFields("rule")).alias("findings")
        )


def _content_hash() -> Column:
    return unhex(sha2(sanitize_text(), 256)).alias("blob")


def _apply_rule(rule: Column, text: Column) -> Column:
    """Return the findings of a single rule in ``text``."""

    def meets_min_length(match: Column) -> Column:
        captured = call_function(
            "regexp_extract", match["found"], rule["pattern"], rule["group"]
        )
        return (
            length(when(rule["group"] > 0, captured).otherwise(match["found"]))
            >= rule["min_length"]
        )

    valid_matches = F.filter(matches(text, rule["pattern"], length), meets_min_length)
    findings = transform(
        valid_matches,
        lambda match: match.dropFields("found").withField("version", rule["version"]),
    )
    should_scan = (size(rule["markers"]) == 0) | exists(
        rule["markers"], lambda marker: text.contains(marker)
    )
    return when(should_scan, findings).otherwise(array())


def _redact_findings(text: Column, findings: Column, placeholder: str) -> Column:
    """Join the text between findings with ``placeholder``. UTF-32 allows slicing without scanning from the start."""
    starts = array_append(findings["start"], length(text) + 1)
    ends = array_prepend(prefix_scan(findings["end"], greatest), 0)
    gaps = zip_with(
        ends,
        starts,
        lambda end, start: struct(end.alias("at"), (start - end).alias("length")),
    )
    valid_gaps = F.filter(gaps, lambda gap, index: (gap["length"] > 0) | (index == 0))

    def decode_gap(utf32: Column, gap: Column) -> Column:
        # The decoder strips one leading byte order mark, so prepend one to preserve any BOM in the text itself.
        with_bom = concat(
            unhex(lit("0000FEFF")),
            substring(utf32, 4 * gap["at"] + 1, 4 * gap["length"]),
        )
        return decode(with_bom, "UTF-32")

    parts = let(
        encode(text, "UTF-32"),
        lambda utf32: transform(valid_gaps, lambda gap: decode_gap(utf32, gap)),
    )
    return array_join(parts, placeholder)
