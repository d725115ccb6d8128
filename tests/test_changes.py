import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.helpers import collect_row_counts, utc
from tillhouse.operators.changes import (
    ChangeKeys,
    apply_changes,
    compute_changes,
    history,
    latest,
    merge_history,
    merge_latest,
    sync_history,
)
from tillhouse.scratch import materialize

KEYS = ChangeKeys("id", "changed_at")


def day(day_of_month):
    return day_of_month and utc(2026, 1, day_of_month)


def feed(spark, *rows):
    timestamped_rows = [
        (key, day(change_day), delivery_no, value)
        for key, change_day, delivery_no, value in rows
    ]
    return spark.createDataFrame(
        timestamped_rows,
        "id string, changed_at timestamp, delivery_no long, value string",
    )


def collect_validity_intervals(history_df):
    rows = collect_row_counts(
        history_df.select("id", "value", "start_at", "end_at")
    ).elements()
    return Counter(
        (key, value, start.day, end and end.day) for key, value, start, end in rows
    )


def test_latest_orders_by_timestamp_then_delivery_and_keeps_null_keys(spark):
    null_key_rows = [(None, 1, 4, "n"), (None, 1, 4, "n"), (None, 1, 5, "n")]
    changes_df = feed(
        spark, ("a", 2, 1, "x"), ("a", 2, 2, None), ("a", 1, 3, "z"), *null_key_rows
    )
    latest_df = latest(changes_df, KEYS).select("id", "delivery_no", "value")
    assert collect_row_counts(latest_df) == Counter(
        [("a", 2, None), (None, 4, "n"), (None, 5, "n")]
    )


def test_late_arriving_row_splits_validity_interval(spark):
    target_df = history(feed(spark, ("a", 1, 1, "first"), ("a", 9, 2, "last")), KEYS)
    merged_df = merge_history(target_df, feed(spark, ("a", 5, 3, "late")), KEYS)
    assert collect_validity_intervals(merged_df) == Counter(
        [("a", "first", 1, 5), ("a", "late", 5, 9), ("a", "last", 9, None)]
    )


@pytest.mark.parametrize(
    ("build", "merge"), [(latest, merge_latest), (history, merge_history)]
)
def test_out_of_order_and_replayed_batches_match_full_rebuild(
    strained_spark, build, merge
):
    rng = random.Random(0)
    rows = [
        (rng.choice([*"aaaaabcdefghij", None]), rng.randint(1, 9), n, rng.choice("xyz"))
        for n in range(90)
    ]
    rng.shuffle(rows)
    target_df = build(feed(strained_spark, *rows[:80]), KEYS)
    for batch in (rows[85:], rows[78:86], []):
        target_df = merge(materialize(target_df), feed(strained_spark, *batch), KEYS)
    assert collect_row_counts(target_df) == collect_row_counts(
        build(feed(strained_spark, *rows), KEYS)
    )


@pytest.mark.parametrize(
    ("build", "merge"), [(latest, merge_latest), (history, merge_history)]
)
def test_new_source_column_is_null_for_existing_rows(spark, build, merge):
    evolved_df = feed(spark, ("b", 2, 2, "y")).withColumn("colour", lit("red"))
    merged_df = merge(build(feed(spark, ("a", 1, 1, "x")), KEYS), evolved_df, KEYS)
    assert dict(merged_df.select("id", "colour").collect()) == {"a": None, "b": "red"}


def test_full_sync_closes_missing_records_and_replays_do_not_reopen_them(spark):
    changes_df = feed(
        spark,
        ("gone", 1, 1, "x"),
        ("ahead", 25, 2, "x"),
        ("same", 2, 3, "x"),
        ("newer", 3, 4, "x"),
    )
    snapshot_df = feed(
        spark,
        ("same", 2, None, "ignored"),
        ("newer", 7, None, "y"),
        ("new", 8, None, "y"),
    )
    synced_df = materialize(
        sync_history(history(changes_df, KEYS), snapshot_df, KEYS, day(20))
    )
    expected = Counter(
        [
            ("gone", "x", 1, 20),
            ("ahead", "x", 25, 25),
            ("same", "x", 2, None),
            ("newer", "x", 3, 7),
            ("newer", "y", 7, None),
            ("new", "y", 8, None),
        ]
    )
    assert collect_validity_intervals(synced_df) == expected
    assert (
        collect_validity_intervals(sync_history(synced_df, snapshot_df, KEYS, day(21)))
        == expected
    )
    assert (
        collect_validity_intervals(merge_history(synced_df, changes_df, KEYS))
        == expected
    )

    restored_df = merge_history(
        synced_df, feed(spark, ("gone", 22, 5, "back")), KEYS
    ).where("id = 'gone'")
    assert collect_validity_intervals(restored_df) == Counter(
        [("gone", "x", 1, 20), ("gone", "back", 22, None)]
    )


def test_compute_and_apply_changes_round_trip(spark):
    schema = "id int, value string, loaded int"
    before_df = spark.createDataFrame(
        [(1, None, 1), (2, "a", 1), (3, None, None), (4, "x", 1)], schema
    )
    after_df = spark.createDataFrame(
        [(1, None, 2), (2, "A", 2), (4, None, 2), (5, None, None)], schema
    )
    changes_df = compute_changes(before_df, after_df, ["id"], ignore=["loaded"])
    assert set(collect_row_counts(changes_df.drop("loaded"))) == {
        ("update_preimage", 2, "a"),
        ("update_postimage", 2, "A"),
        ("delete", 3, None),
        ("update_preimage", 4, "x"),
        ("update_postimage", 4, None),
        ("insert", 5, None),
    }
    assert collect_row_counts(
        apply_changes(before_df, changes_df, ["id"]).drop("loaded")
    ) == collect_row_counts(after_df.drop("loaded"))
