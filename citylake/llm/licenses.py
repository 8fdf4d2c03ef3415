"""Finding license statements with ordered signature rules, in built-in functions only and without a shuffle.

A text is split into words once. The keywords among them choose the few rules that can match at all, and only those
regular expressions run. Where detections overlap, priority decides, and among equals the one that contains the other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_remove,
    array_sort,
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    create_map,
    exists,
    flatten,
    greatest,
    lit,
    lower,
    octet_length,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from citylake.frames import with_column_no_pushdown
from citylake.llm.corpus import sanitize_text
from citylake.llm.expressions import constant_struct_array, let, matches
from citylake.llm.license_rules import CONFIDENCE, SIGNATURES, LicenseSignature

# All of ASCII but digits and lower-case letters. Other characters, such as accented letters, belong to words.
_WORD_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def scan_licenses(
    docs: DataFrame, signatures: Sequence[LicenseSignature] = SIGNATURES
) -> DataFrame:
    """For every row: ``doc_id``, ``n_words``, all ``detections``, the ``labels`` that stand, and a ``score``.

    A detection has a ``start`` and ``end`` (words from 0, end exclusive), the number of its ``rule`` in ``signatures``,
    that rule's ``priority`` and ``label``, and whether it is ``suppressed``. It is suppressed by an overlapping one of
    higher priority, or by one of equal priority that contains it; of two with the same words the earlier rule wins.
    ``labels`` are those of the others, distinct and sorted. ``score`` is the confidence of the highest priority found.

    A null text has no words, and a text without detections scores 0. Repeated rows and null ids are kept as they are.
    """
    rules = constant_struct_array(
        [
            {
                **signature._asdict(),
                "pattern": f" (?:{signature.pattern})(?![^ ])",
                "rule": number,
            }
            for number, signature in enumerate(signatures)
        ],
        "rule int, priority int, label string, keywords array<string>, pattern string",
    )
    words = array_remove(split(lower(sanitize_text()), _WORD_SEPARATOR_PATTERN), "")
    scan = let(
        words,
        lambda each: struct(
            size(each).alias("n_words"),
            _match_signatures(each, rules).alias("detections"),
        ),
    )
    scanned = with_column_no_pushdown(
        docs.select("doc_id", "text"), "scan", scan
    ).select("doc_id", "scan.*")
    standing = F.filter("detections", lambda detection: ~detection["suppressed"])
    confidence = create_map(
        *(lit(part) for entry in CONFIDENCE.items() for part in entry)
    )
    return scanned.withColumns(
        {
            "n_words": col("n_words").cast("long"),
            "labels": array_sort(array_distinct(standing["label"])),
            "score": coalesce(confidence[array_max("detections.priority")], lit(0.0)),
        }
    )


def _match_signatures(words: Column, rules: Column) -> Column:
    """Run the rules that the words' keywords let through, on the words with one space before each."""

    def word_count(stretch: Column) -> Column:
        return octet_length(stretch) - octet_length(replace(stretch, lit(" ")))

    def apply(line: Column, rule: Column) -> Column:
        of_rule = [rule[field].alias(field) for field in ("rule", "priority", "label")]
        spans = matches(line, rule["pattern"], word_count)
        return transform(
            spans,
            lambda at: struct(
                at["start"].alias("start"), at["end"].alias("end"), *of_rule
            ),
        )

    def run(gated: Column) -> Column:
        line = when(size(gated) > 0, concat_ws(" ", lit(""), words))
        return let(
            line,
            lambda joined: sort_array(
                flatten(transform(gated, lambda rule: apply(joined, rule)))
            ),
        )

    def gate(present: Column) -> Column:
        passed = F.filter(rules, lambda rule: arrays_overlap(rule["keywords"], present))
        return when(size(present) > 0, passed).otherwise(array())

    gated = let(array_intersect(words, flatten(rules["keywords"])), gate)
    return let(let(gated, run), _mark_suppressed)


def _mark_suppressed(detections: Column) -> Column:
    """Judge detections, sorted by start, against their neighbours. A rule starts at most one at each word."""
    longest = array_max(
        transform(detections, lambda detection: detection["end"] - detection["start"])
    )

    def beats(rival: Column, own: Column) -> Column:
        def rank(detection: Column) -> Column:
            return array(detection["end"] - detection["start"], -detection["rule"])

        overlaps = (rival["start"] < own["end"]) & (own["start"] < rival["end"])
        contains = (
            (rival["start"] <= own["start"])
            & (own["end"] <= rival["end"])
            & (rank(rival) > rank(own))
        )
        return overlaps & (
            (rival["priority"] > own["priority"])
            | ((rival["priority"] == own["priority"]) & contains)
        )

    def judge(own: Column, place: Column, reach: Column) -> Column:
        neighbours = F.slice(
            detections, greatest(place - reach, lit(0)) + 1, 2 * reach + 1
        )
        return own.withField(
            "suppressed", exists(neighbours, lambda rival: beats(rival, own))
        )

    reach = longest * size(array_distinct(detections["rule"]))
    return let(
        reach,
        lambda far: transform(detections, lambda own, place: judge(own, place, far)),
    )
