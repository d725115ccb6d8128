"""Detect and redact credentials using known patterns and the variable names that literals are assigned to.

Constant propagation finds secrets that pattern matching misses, such as both literals in
``a = "x7Kq"; b = a + "9fLm"; db_password = b``.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tillhouse.llm.assignments import Constant, propagate_constants, summarize_values
from tillhouse.llm.secret_values import ValueSummary
from tillhouse.llm.workers import Fields, map_texts

MIN_SCORE = 0.5


class SecretPattern(NamedTuple):
    """A regex whose matches are reported only if capture ``group`` has at least ``min_length`` characters."""

    pattern: re.Pattern[str]
    group: int = 0
    min_length: int = 0


# Secret patterns by kind: a value assigned to a sensitive keyword, a cloud access key ID and a long hex string.
SECRET_PATTERNS = {
    "assign": SecretPattern(
        re.compile(
            r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII,
        ),
        group=2,
        min_length=6,
    ),
    "access": SecretPattern(re.compile(r"AKIA[A-Z0-9]{16,}")),
    "hex": SecretPattern(re.compile(r"[0-9a-f]{24,}")),
}
LITERAL = "literal"
KINDS = (*SECRET_PATTERNS, LITERAL)

# Confidence that a variable name indicates a secret. Names are normalized to snake_case before matching.
_NAME_WEIGHTS = (
    (
        1.0,
        re.compile(
            r"password|passwd|passphrase|secret(?!ar)|(api|access|private|signing|encryption|master)_?key"
        ),
    ),
    (
        0.9,
        re.compile(
            r"token(_|$)|credential|(^|_)(pwd|pw|psk|bearer|authorization|jwt)(_|$)"
        ),
    ),
    (
        0.7,
        re.compile(
            r"(^|_)(pass|auth|salt|cookie)(_|$)|(account|app|client|license|session|ssh)_?key"
        ),
    ),
)
# Name suffixes that indicate metadata about a secret rather than the secret itself.
_METADATA_NAME_PATTERN = re.compile(
    r"_(count|dir|endpoint|env|expiry|field|file|header|hint|id|label|len|length|limit|name|path|pattern|policy"
    r"|prompt|regex|size|timeout|ttl|type|uri|url|var)$"
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_ASSIGNMENT_PREFILTER = r"[=:]|</|#define|ENV"

_FINDINGS_SCHEMA = "findings array<struct<kind: string, start: long, end: long, score: double, name: string>>"


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    score: float = 1.0
    name: str | None = None


def find_secrets(text: Column | str, min_score: float = MIN_SCORE) -> Column:
    """Return an array of findings for the full text, sorted by ``start`` and then in ``KINDS`` order.

    Offsets are in code points, with ``end`` exclusive. A ``literal`` finding is a literal that propagates to
    the sensitive variable ``name`` with a ``score`` of at least ``min_score``. Findings of different kinds
    may overlap. Null or empty text has no findings.
    """
    return map_texts(
        text, lambda texts: {"findings": scan_texts(texts, min_score)}, _FINDINGS_SCHEMA
    )["findings"]


def redact_secrets(
    text: Column | str, marker: str = "[SECRET]", min_score: float = MIN_SCORE
) -> Column:
    """Replace each group of overlapping findings with ``marker``. Return null if there is nothing to redact."""

    def redact_batch(texts: pa.Array) -> Fields:
        scanned = zip(texts, scan_texts(texts, min_score))
        return {
            "text": [
                _redact_text(text.as_py(), findings, marker) if findings else None
                for text, findings in scanned
            ]
        }

    return map_texts(text, redact_batch, "text string")["text"]


def scan_texts(texts: pa.Array, min_score: float = MIN_SCORE) -> list[list[Finding]]:
    """Return the findings for each text. Most texts have no matches, so they are prefiltered with Arrow."""
    findings_by_row: list[list[Finding]] = [[] for _ in range(len(texts))]
    for kind, (pattern, group, min_length) in SECRET_PATTERNS.items():
        for row in _find_matching_indices(texts, pattern.pattern):
            matches = pattern.finditer(texts[row].as_py())
            findings_by_row[row] += [
                Finding(kind, *match.span())
                for match in matches
                if len(match[group]) >= min_length
            ]
    for row in _find_matching_indices(texts, _ASSIGNMENT_PREFILTER):
        findings_by_row[row] += _find_secret_literals(texts[row].as_py(), min_score)
    return [
        sorted(
            row,
            key=lambda finding: (finding.start, KINDS.index(finding.kind), finding.end),
        )
        for row in findings_by_row
    ]


def _find_matching_indices(texts: pa.Array, pattern: str) -> list[int]:
    return pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist()


def _find_secret_literals(text: str, min_score: float) -> list[Finding]:
    """Find literals that propagate to a constant scoring at least ``min_score``.

    Each literal is reported under the name of the highest-scoring constant it reaches.
    """
    name_weights = {
        candidate: weight
        for candidate in propagate_constants(text)
        if (weight := _get_name_weight(candidate.name))
    }
    if not name_weights:
        return []
    summaries = summarize_values(text, name_weights, ValueSummary.of)
    scores = {
        candidate: weight * summaries[candidate].weight(candidate.quoted)
        for candidate, weight in name_weights.items()
    }
    findings: dict[tuple[int, int], Finding] = {}
    visited: set[Constant] = set()
    for target in sorted(
        (candidate for candidate in scores if scores[candidate] >= min_score),
        key=scores.get,
        reverse=True,
    ):
        stack = [target]
        while stack:
            if (constant := stack.pop()) not in visited:
                visited.add(constant)
                stack += constant.sources
                for span in constant.literals:
                    findings.setdefault(
                        span, Finding(LITERAL, *span, scores[target], target.name)
                    )
    return list(findings.values())


def _get_name_weight(name: str) -> float:
    normalized_name = "_".join(_NAME_WORD_PATTERN.findall(name)).lower()
    if _METADATA_NAME_PATTERN.search(normalized_name):
        return 0.0
    return next(
        (
            weight
            for weight, pattern in _NAME_WEIGHTS
            if pattern.search(normalized_name)
        ),
        0.0,
    )


def _redact_text(text: str, findings: list[Finding], marker: str) -> str:
    parts, cursor = [], 0
    for finding in findings:
        if finding.start >= cursor:
            parts += [text[cursor : finding.start], marker]
        cursor = max(cursor, finding.end)
    return "".join(parts) + text[cursor:]
