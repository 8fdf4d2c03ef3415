"""Tests for license detection against a brute-force reference that applies every rule and compares all detections."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citylake.llm import queries
from citylake.llm.license_rules import SIGNATURES
from citylake.llm.licenses import scan_licenses
from tests.support import assert_rows_equal, get_final_plan, collect_rows

LICENSE_CASES = {
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
    "See the GNU Lesser General Public Licence": ["lgpl"],
    "GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "the GNU Affero GPL v3 or later": ["agpl-3.0"],
    "GNU General\nPublic License as published by the Free Software Foundation; either version 2": [
        "gpl-2.0"
    ],
    "SPDX-License-Identifier: Apache-2.0 WITH LLVM-exception": [
        "apache-2.0",
        "llvm-exception",
    ],
    "Dual licensed: MIT License or GPLv2": ["dual-licensed", "gpl-2.0", "mit"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives": ["cc-by-nc-nd"],
    "© 2024. Tous droits RÉSERVÉS": ["all-rights-reserved", "copyright-notice"],
    "Wir fahren mit dem Bus; submit licenses to the general public by cc": [],
}


def split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())


def brute_force_detections(text):
    normalized = "".join(f" {word}" for word in split_words(text))
    detections = sorted(
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            rule_id,
            rule.priority,
            rule.label,
        )
        for rule_id, rule in enumerate(SIGNATURES)
        for match in re.finditer(f" (?:{rule.pattern})(?![^ ])", normalized)
    )

    def is_suppressed(start, end, rule_id, priority):
        overlaps_higher_priority = any(
            a < end and start < b and other_priority > priority
            for a, b, _, other_priority, _ in detections
        )
        enclosing = [
            (a, b, other_id)
            for a, b, other_id, other_priority, _ in detections
            if a <= start and end <= b and other_priority == priority
        ]
        return overlaps_higher_priority or any(
            (a, b) != (start, end) or other_id < rule_id for a, b, other_id in enclosing
        )

    return [(*detection, is_suppressed(*detection[:4])) for detection in detections]


def test_prefers_most_specific_license_match(docs):
    scanned_df = scan_licenses(docs(*enumerate(LICENSE_CASES))).orderBy("doc_id")
    assert [row.labels for row in scanned_df.collect()] == list(LICENSE_CASES.values())


def test_overlap_resolution_matches_brute_force(docs):
    rng = random.Random(4)
    phrases = [
        *LICENSE_CASES,
        *(
            rule.pattern
            for rule in SIGNATURES
            if re.fullmatch("[a-z0-9 ]+", rule.pattern)
        ),
    ]
    texts = [
        " ".join(rng.choices([*phrases, *["license", "gnu", "3", "nc"] * 9], k=25))
        for _ in range(40)
    ]
    for row in scan_licenses(docs(*enumerate(texts))).collect():
        assert list(map(tuple, row.detections)) == brute_force_detections(
            texts[row.doc_id]
        )


@pytest.mark.parametrize("priority", sorted({rule.priority for rule in SIGNATURES}))
def test_every_match_contains_a_rule_keyword(priority):
    rules = [rule for rule in SIGNATURES if rule.priority == priority]

    @settings(deadline=None, max_examples=25, derandomize=True)
    @given(
        st.tuples(
            *(
                st.from_regex(
                    re.sub(r"\(\?[=!][^)]*\)", "", rule.pattern), fullmatch=True
                )
                for rule in rules
            )
        )
    )
    def assert_matches_contain_keyword(matches):
        for rule, match in zip(rules, matches, strict=True):
            assert set(rule.keywords) & set(match.split())

    assert_matches_contain_keyword()


def test_handles_edge_cases_without_shuffles_or_udfs(docs):
    docs_df = docs(
        (1, None),
        (2, ""),
        (3, "_-_"),
        (None, "MIT license"),
        (None, "MIT license"),
        (4, "é cc-by " * 20_000),
    )
    select_exprs = (
        "doc_id",
        "n_words",
        "size(detections)",
        "get(detections, 9999).start",
        "score",
    )
    scanned_df = scan_licenses(docs_df).selectExpr(*select_exprs)
    no_match = (0, 0, None, 0.0)
    mit_row = (None, 2, 1, None, 0.7)
    assert_rows_equal(
        scanned_df,
        [
            (1, *no_match),
            (2, *no_match),
            (3, *no_match),
            mit_row,
            mit_row,
            (4, 60_000, 20_000, 29_998, 0.7),
        ],
    )
    assert not re.search("Exchange|Python|Arrow", get_final_plan(scanned_df))
    assert collect_rows(scan_licenses(docs())) == []


def test_finds_license_mentions_in_sample_corpus(spark, data_dir, sample_documents):
    labels = dict(
        zip(queries.BASE_PHRASES, ("gpl", "apache", "cc-by", "mit"), strict=True)
    )
    expected = []
    for row in sample_documents:
        words = split_words(row["text"])
        ngrams = (
            (start, " ".join(words[start : start + n]))
            for start in range(len(words))
            for n in (2, 4)
        )
        mentions = {start: labels[ngram] for start, ngram in ngrams if ngram in labels}
        offset_range = min(mentions, default=None), max(mentions, default=None)
        expected.append(
            (
                row["doc_id"],
                len(words),
                len(mentions),
                *offset_range,
                ",".join(sorted(set(mentions.values()))),
            )
        )
    mentions_df = queries.license_mentions(spark, data_dir)
    assert_rows_equal(mentions_df.drop("labels", "score"), expected)
    assert ("cc-by", "cc-by,cc-by-nc") in collect_rows(
        mentions_df, "base_labels", "labels"
    )
