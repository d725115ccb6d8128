"""Classify rows by ordered conditions."""

from collections.abc import Mapping

from tillhouse.functions.text import string_literal


def band(conditions: Mapping[str, str], default: str) -> str:
    """Build a CASE expression returning the first true condition's label, or ``default`` if all are false or null."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {string_literal(label)}"
        for label, condition in conditions.items()
    )
    return f"CASE {when_clauses} ELSE {string_literal(default)} END"
