"""Reference DuckDB SQL specs used to independently verify query results.

Each spec is stored in a ``sql`` folder next to the code it describes. A ``-- uses: a, b`` header
declares other specs that it reads as tables, and ``-- feeds: feed = a`` substitutes a spec for a
raw feed throughout the query.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def list_spec_names() -> set[str]:
    return set(_load_statements())


def build_spec_query(spec_name: str) -> str:
    """Build a single query over the raw feeds, with the spec and its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_statements()[cte_name]})"
        for cte_name in dict.fromkeys(_resolve_dependencies(spec_name))
    )
    query = f"WITH {ctes}\nSELECT * FROM {spec_name}"
    for feed, override_spec in (
        entry.split(" = ") for entry in _parse_header_list(spec_name, "feeds")
    ):
        query = f"WITH {feed} AS (\n{build_spec_query(override_spec)})\nSELECT * FROM ({query})"
    return query


def _resolve_dependencies(spec_name: str) -> list[str]:
    return [
        *(
            name
            for dependency in _parse_header_list(spec_name, "uses")
            for name in _resolve_dependencies(dependency)
        ),
        spec_name,
    ]


def _parse_header_list(spec_name: str, header: str) -> list[str]:
    lines = re.findall(
        rf"^-- {header}: (.+)$", _load_statements()[spec_name], re.MULTILINE
    )
    return [entry for line in lines for entry in line.split(", ")]
