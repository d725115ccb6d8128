"""Data quality rules: named conditions used to count failures and optionally drop invalid rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import concat_ws, expr, when

from tillhouse.functions.text import string_literal


@dataclass(frozen=True)
class Rule:
    """A SQL condition that rows should meet. A row fails if the condition is false or null."""

    name: str
    condition: str
    action: Literal["warn", "drop"] = "warn"

    @property
    def fails(self) -> str:
        return f"({self.condition}) IS NOT TRUE"


def passes_drop_rules(rules: Sequence[Rule]) -> str:
    """Return a SQL predicate that is true for rows that pass every drop rule."""
    return (
        " AND ".join(f"({rule.condition})" for rule in rules if rule.action == "drop")
        or "true"
    )


def enforce_rules(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass every drop rule. Supports streaming DataFrames."""
    return rows.where(passes_drop_rules(rules))


def get_rejected_rows(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that ``enforce_rules`` drops, with the failed drop rules' sorted names in ``failed_rules``."""
    drop_rules = sorted(
        (rule for rule in rules if rule.action == "drop"), key=lambda rule: rule.name
    )
    failed_rule_names = concat_ws(
        ",", *(when(expr(rule.fails), rule.name) for rule in drop_rules)
    )
    return rows.where(f"({passes_drop_rules(rules)}) IS NOT TRUE").withColumn(
        "failed_rules", failed_rule_names
    )


def count_rule_results(
    rows: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()
) -> DataFrame:
    """Count passed and failed rows per rule and group in a single aggregation. Supports streaming DataFrames."""
    failure_count_exprs = (
        expr(f"count_if({rule.fails}) AS _failed_{i}") for i, rule in enumerate(rules)
    )
    rule_structs = ", ".join(
        f"struct({string_literal(rule.name)} AS rule_name, '{rule.action}' AS action,"
        f" _checked - _failed_{i} AS passed_rows, _failed_{i} AS failed_rows)"
        for i, rule in enumerate(rules)
    )
    counts_df = rows.groupBy(*by).agg(
        expr("count(*) AS _checked"), *failure_count_exprs
    )
    return counts_df.selectExpr(*by, f"inline(array({rule_structs}))")


@dataclass(frozen=True)
class QualityCounts:
    """Counts of checked rows, dropped rows and failures per rule."""

    checked: int
    dropped: int
    failed: dict[str, int]

    def __add__(self, other: QualityCounts) -> QualityCounts:
        failed = {
            name: self.failed.get(name, 0) + other.failed.get(name, 0)
            for name in self.failed | other.failed
        }
        return QualityCounts(
            self.checked + other.checked, self.dropped + other.dropped, failed
        )


def _build_count_exprs(rules: Sequence[Rule]) -> list[Column]:
    return [
        expr("count(*) AS checked"),
        expr(f"count_if(({passes_drop_rules(rules)}) IS NOT TRUE) AS dropped"),
        *(
            expr(f"count_if({rule.fails}) AS failed_{i}")
            for i, rule in enumerate(rules)
        ),
    ]


def _to_quality_counts(
    counts: Mapping[str, int], rules: Sequence[Rule]
) -> QualityCounts:
    failed = {rule.name: counts[f"failed_{i}"] for i, rule in enumerate(rules)}
    return QualityCounts(counts["checked"], counts["dropped"], failed)


def collect_quality_counts(
    rows: DataFrame, rules: Sequence[Rule], group_col: str
) -> dict[str, QualityCounts]:
    """Collect quality counts for each value of ``group_col``, which must have low cardinality."""
    return {
        row[group_col]: _to_quality_counts(row.asDict(), rules)
        for row in rows.groupBy(group_col).agg(*_build_count_exprs(rules)).collect()
    }


class QualityObservation:
    """Enforces rules and collects quality counts while ``rows`` is written, avoiding a second scan."""

    def __init__(self, rows: DataFrame, rules: Sequence[Rule]) -> None:
        self._rules = rules
        self._observation = Observation()
        self.rows = enforce_rules(
            rows.observe(self._observation, *_build_count_exprs(rules)), rules
        )

    def tally(self) -> QualityCounts:
        """Return the observed counts. Call this only after ``rows`` has been written."""
        return _to_quality_counts(self._observation.get, self._rules)
