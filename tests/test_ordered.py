import random
import statistics
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tests.helpers import collect_row_counts
from tillhouse.operators.as_of import join_as_of
from tillhouse.operators.ordered import (
    order_within_groups,
    order_globally,
    max_before,
    next_value,
    previous_value,
    sum_before,
)
from tillhouse.operators.ranking import median_of_ranks, compute_value_ranks


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_running_values_match_sequential_scan_per_group(request, session):
    rng = random.Random(0)
    keys = ["hot"] * 20 + [None] * 10 + [f"k{number}" for number in range(30)]
    rows = [
        (rng.choice(keys), time, rng.choice([None] * 12 + [rng.randint(-9, 9)]))
        for time in range(900)
    ]
    expected = Counter()
    for _, group in groupby(
        sorted(rows, key=lambda row: (str(row[0]), row[1])), key=lambda row: row[0]
    ):
        group = list(group)
        for position, row in enumerate(group):
            preceding = [value for _, _, value in group[:position] if value is not None]
            following = group[position + 1][1] if position + 1 < len(group) else None
            expected[
                *row,
                preceding[-1] if preceding else None,
                following,
                max(preceding, default=None),
                sum(preceding),
            ] += 1

    df = request.getfixturevalue(session).createDataFrame(
        rows, "key string, time int, value int"
    )
    actual = order_within_groups(df, ["key"], ["time"]).add(
        previous=previous_value("value"),
        following=next_value("time"),
        most=max_before("value"),
        total=sum_before("value"),
    )
    assert collect_row_counts(actual.rows()) == expected


def test_group_of_identical_rows_is_split_across_partitions(strained_spark):
    duplicates = strained_spark.range(3000).selectExpr("'same' AS key", "1 AS time")
    groups = order_within_groups(duplicates, ["key"], ["time"])
    assert groups._rows.groupBy("_slice").count().agg(F.max("count")).first()[0] < 300
    assert collect_row_counts(
        groups.add(n=sum_before("1")).rows().select("n")
    ) == Counter((n,) for n in range(3000))


def test_global_ordering_assigns_consecutive_row_numbers(spark):
    numbered = order_globally(
        spark.range(500).selectExpr("499 - id AS value"), ["value"]
    ).add(n=sum_before("1"))
    assert collect_row_counts(numbered.rows()) == Counter((n, n) for n in range(500))


def test_medians_of_odd_and_even_sized_groups(strained_spark):
    rng = random.Random(1)
    groups = {
        size: [float(rng.randrange(40)) for _ in range(size)]
        for size in (1, 2, 3, 4, 101, 200)
    }
    rows = [(size, value) for size, values in groups.items() for value in values]
    df = strained_spark.createDataFrame(rows, "size int, v double")
    medians = (
        compute_value_ranks(df, ["size"], "v")
        .groupBy("size")
        .agg(expr(median_of_ranks("v", "size")))
    )
    assert dict(medians.collect()) == {
        size: statistics.median(values) for size, values in groups.items()
    }


@pytest.mark.parametrize("fan_out", [3, 32, 1000])
def test_as_of_join_matches_brute_force(spark, fan_out):
    rng = random.Random(2)
    versions = [(None, 0, None)]
    for key, count in (("many", 120), ("few", 4), ("one", 1)):
        starts = sorted(rng.sample(range(5, 300), count))
        versions += [
            (key, start, end)
            for start, end in zip(starts, [*starts[1:], None])
            if rng.random() < 0.8
        ]
    events = [
        (key, time)
        for key in ("many", "many", "few", "one", "unknown", None)
        for time in (*range(310), None)
    ]

    def find_validity_interval(key, time):
        joinable = key is not None and time is not None
        matches = [
            (s, e)
            for k, s, e in versions
            if joinable and k == key and s <= time and (e is None or time < e)
        ]
        return matches[0] if matches else (None, None)

    joined = join_as_of(
        spark.createDataFrame(events, "key string, time int"),
        spark.createDataFrame(versions, "key string, start_at int, end_at int"),
        "key",
        "time",
        fan_out,
    )
    assert collect_row_counts(joined) == Counter(
        (*event, *find_validity_interval(*event)) for event in events
    )
