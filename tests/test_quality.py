from collections import Counter

import pytest

from tests.helpers import collect_row_counts
from tillhouse.operators.quality import (
    QualityObservation,
    Rule,
    QualityCounts,
    count_rule_results,
    enforce_rules,
    get_rejected_rows,
)

RULES = (
    Rule("has id", "id IS NOT NULL", "drop"),
    Rule("it's big", "n > 5"),
    Rule("counted", "n > 0", "drop"),
)


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(
        [("a", 9), ("b", 1), ("c", None), (None, 0)], "id string, n int"
    )


def test_only_drop_rules_remove_rows_and_null_counts_as_failure(rows):
    assert collect_row_counts(enforce_rules(rows, RULES)) == Counter(
        [("a", 9), ("b", 1)]
    )
    assert collect_row_counts(get_rejected_rows(rows, RULES)) == Counter(
        [("c", None, "counted"), (None, 0, "counted,has id")]
    )


def test_rule_results_are_counted_before_rows_are_dropped(rows):
    expected = [
        ("has id", "drop", 3, 1),
        ("it's big", "warn", 1, 3),
        ("counted", "drop", 2, 2),
    ]
    assert collect_row_counts(count_rule_results(rows, RULES)) == Counter(expected)


def test_quality_observation_collects_counts_during_action(rows):
    observation = QualityObservation(rows, RULES)
    assert len(observation.rows.collect()) == 2
    assert observation.tally() == QualityCounts(
        4, 2, {"has id": 1, "it's big": 3, "counted": 2}
    )


def test_quality_counts_sum_across_different_rule_sets():
    assert QualityCounts(4, 1, {"a": 1}) + QualityCounts(
        2, 0, {"a": 1, "b": 2}
    ) == QualityCounts(6, 1, {"a": 2, "b": 2})
