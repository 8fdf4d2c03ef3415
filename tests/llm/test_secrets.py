"""Test secret scanning against Python's ``re`` module, and check that the ledger avoids redundant scans.

All credentials in this module are dummy test values.
"""

import hashlib
import random
import re
from dataclasses import replace

import pytest

from citylake.llm import queries
from citylake.llm.secret_ledger import SecretLedger
from citylake.llm.secret_rules import FORMAT_RULES, GENERAL_RULES, RULES, SecretRule
from tests.support import assert_rows_equal, collect_rows

FAKE_SECRETS = {
    "private-key": "-----BEGIN RSA PRIVATE KEY-----\nxxxx\n-----END RSA PRIVATE KEY-----",
    "session-access": "ASIA" + "X" * 16,
    "github-token": "ghp_" + "x" * 36,
    "gitlab-token": "glpat-" + "x" * 20,
    "slack-token": "xoxb-" + "x" * 20,
    "slack-webhook": "hooks.slack.com/services/" + "X" * 30,
    "stripe-key": "sk_test_" + "x" * 16,
    "google-key": "AIza" + "x" * 35,
    "npm-token": "npm_" + "x" * 36,
    "pypi-token": "pypi-AgE" + "x" * 50,
    "sendgrid-key": f"SG.{'x' * 22}.{'x' * 43}",
    "storage-key": "AccountKey=" + "x" * 40,
    "web-token": f"eyJ{'x' * 8}.eyJ{'x' * 8}.{'x' * 16}",
    "bearer": "Bearer " + "x" * 24,
    "url-password": "ftp://user:xxxx@host.example",
}


@pytest.fixture
def ledger(folder):
    return SecretLedger(folder / "ledger")


def findings_in(text, rules=RULES):
    matches = sorted(
        (match.start(), rule_idx, match.end(), rule.kind)
        for rule_idx, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )
    return [(start, end, kind) for start, _, end, kind in matches]


def test_findings_match_running_each_rule_independently(docs, ledger):
    rng = random.Random(6)
    fragments = [
        "token",
        "API_key",
        "to\N{KELVIN SIGN}en",
        "AKIA",
        "0A" * 8,
        "0a" * 6,
        "ab" * 12,
        *":= \"'😀é\n",
    ]
    texts = [
        *FAKE_SECRETS.values(),
        None,
        "",
        "token:token:abcdef",
        "😀 " + f"{'f' * 24} " * 20_000,
    ]
    texts += ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    findings = dict(ledger.scan(docs(*enumerate(texts))).collect())
    assert [list(map(tuple, findings[doc_id])) for doc_id in range(len(texts))] == list(
        map(findings_in, texts)
    )
    assert [findings[doc_id][0].kind for doc_id in range(len(FAKE_SECRETS))] == [
        rule.kind for rule in FORMAT_RULES
    ]


def test_scans_only_new_blob_and_rule_version_pairs(table, folder):
    def scan(rules, *file_versions):
        ledger = SecretLedger(folder / "ledger", rules)
        findings_df = ledger.scan(
            table("file string, commit int, text string", *file_versions),
            ["file", "commit"],
        )
        pair_count = ledger.entries().selectExpr("sum(size(rule_versions))").first()[0]
        return (
            sorted(
                collect_rows(findings_df.selectExpr("file", "commit", "size(findings)"))
            ),
            pair_count,
        )

    pin = SecretRule("pin", r"\d{4}")
    key = SecretRule("key", "k-[a-z]+")
    history = [("a", 1, "1234 k-x"), ("a", 2, "123"), ("b", 2, "1234 k-x")]
    assert scan([pin], *history) == ([("a", 1, 1), ("a", 2, 0), ("b", 2, 1)], 2)
    assert scan([pin], ("c", 3, "1234 k-x")) == ([("c", 3, 1)], 2)
    assert scan([pin, key], *history) == ([("a", 1, 2), ("a", 2, 0), ("b", 2, 2)], 4)
    assert scan([replace(pin, pattern=r"^\d{3}$"), key], *history) == (
        [("a", 1, 1), ("a", 2, 1), ("b", 2, 1)],
        6,
    )
    assert scan([pin, key], history[0], ("a", 3, "k-y")) == (
        [("a", 1, 2), ("a", 3, 1)],
        8,
    )


def test_failed_scan_writes_no_ledger_entries(docs, ledger):
    with pytest.raises(Exception, match="regexp"):
        replace(ledger, rules=[SecretRule("broken", "(")]).scan(docs((1, "text")))
    assert ledger.entries().isEmpty()


def test_redaction_replaces_merged_spans_and_preserves_all_rows(docs, ledger):
    key = "ab" * 12
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    rows = [
        (1, f'😀 token="{key}"{bom} {key}{bom}!'),
        (2, key),
        (2, key),
        (2, "clean"),
        (None, f"{key} "),
        (3, None),
    ]
    expected = [f'😀 #"{bom} #{bom}!', "#", "#", "clean", "# ", None]
    assert_rows_equal(
        ledger.redact(docs(*rows), "#"),
        docs(*((row[0], text) for row, text in zip(rows, expected, strict=True))),
    )


def test_empty_input_returns_no_rows(docs, ledger):
    assert collect_rows(ledger.redact(docs())) == []


def test_sample_corpus_matches_python_regex(spark, data_dir, sample_documents):
    def format_findings(findings):
        return ",".join(f"{kind}:{start}:{end}" for start, end, kind in findings)

    expected = []
    for row in sample_documents:
        general_findings = format_findings(findings_in(row["text"], GENERAL_RULES))
        counts = (general_findings.count(rule.kind) for rule in GENERAL_RULES)
        digest = hashlib.sha256(general_findings.encode())
        expected.append(
            (
                row["doc_id"],
                *counts,
                digest.hexdigest(),
                format_findings(findings_in(row["text"])),
            )
        )
    assert_rows_equal(queries.secret_findings(spark, data_dir), expected)
