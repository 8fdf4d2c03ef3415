"""Regex rules for detecting leaked credentials."""

from __future__ import annotations

import hashlib
import json
from dataclasses import astuple, dataclass


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that finds the leftmost non-overlapping matches of a Java regular expression.

    A match is reported if its capture ``group`` has at least ``min_length`` characters, and the finding spans the whole
    match. A pattern that uses ``group`` must also match the matched text in isolation, without surrounding context.
    If set, ``markers`` act as a prefilter: the regex runs only on texts that contain one of these strings.
    """

    kind: str
    pattern: str
    markers: tuple[str, ...] = ()
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A fingerprint of the rule definition. Changing any field produces a new version."""
        return f"{self.kind}@{hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:12]}"


GENERAL_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        markers=(":", "="),
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}", ("AKIA",)),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The published formats of widely used keys and tokens.
FORMAT_RULES = (
    SecretRule(
        "private-key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----(?:[^-]*+(?:-[^-]++){0,4}+-----END [A-Z ]{11,40}-----)?",
        ("-----BEGIN ",),
    ),
    SecretRule("session-access", r"\bASIA[A-Z0-9]{16}\b", ("ASIA",)),
    SecretRule(
        "github-token", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{40,})", ("_",)
    ),
    SecretRule("gitlab-token", r"glpat-[\w-]{20,}", ("glpat-",)),
    SecretRule("slack-token", r"xox[abprs]-[A-Za-z0-9-]{20,}", ("xox",)),
    SecretRule(
        "slack-webhook",
        r"hooks\.slack\.com/services/[A-Za-z0-9/]{30,}",
        ("/services/",),
    ),
    SecretRule(
        "stripe-key", r"\b[rs]k_(?:live|test)_[A-Za-z0-9]{16,}", ("_live_", "_test_")
    ),
    SecretRule("google-key", r"AIza[\w-]{35}", ("AIza",)),
    SecretRule("npm-token", r"npm_[A-Za-z0-9]{36,}", ("npm_",)),
    SecretRule("pypi-token", r"pypi-AgE[\w-]{50,}", ("-AgE",)),
    SecretRule("sendgrid-key", r"SG\.[\w-]{22}\.[\w-]{43}", ("SG.",)),
    SecretRule("storage-key", r"AccountKey=[A-Za-z0-9+/]{40,}={0,2}", ("Key=",)),
    SecretRule(
        "web-token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}", (".eyJ",)
    ),
    SecretRule("bearer", r"Bearer [A-Za-z0-9._~+/-]{24,}={0,2}", ("Bearer ",)),
    SecretRule("url-password", r"(?<=://)[^\s:/@]{1,64}:[^\s/@]{3,128}(?=@)", ("://",)),
)

RULES = GENERAL_RULES + FORMAT_RULES
