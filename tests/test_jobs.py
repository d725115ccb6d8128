"""Operational guarantees of the jobs: restarts, step ordering, and the amount of data rewritten."""

import json
from collections import Counter
from datetime import timedelta

import pytest

from tests.comparison import assert_matches, connect
from tests.helpers import collect_row_counts, utc
from tillhouse.jobs.clean import store_quarantine
from tillhouse.jobs.daily import run_daily_refresh
from tillhouse.jobs.ingest import (
    ingest_database,
    ingest_sale_lines,
    merge_changes,
    publish_changes,
)
from tillhouse.jobs.transform import describe_tables
from tillhouse.operators.changes import apply_changes
from tillhouse.plans import bronze, gold, silver
from tillhouse.plans.live import LiveTables
from tillhouse.replays.replay import Replay
from tillhouse.sources.feeds import SALES_FIELDS
from tillhouse.sql_specs import build_spec_query


def test_long_lookback_window_captures_all_database_changes(spark, odd_feeds):
    replay = Replay(spark, odd_feeds)
    for source_state in replay.states():
        ingest_database(replay.warehouse, source_state, look_back=timedelta(days=2000))
    products = replay.warehouse.bronze.read("product_catalog").drop("load_id")
    assert_matches(products, connect(odd_feeds), build_spec_query("bronze_product"))


def make_sale_lines(spark, *deliveries):
    """Build one sale line per (opportunity name, source file, month) tuple, sold and received in that month."""
    rows = []
    for name, file, month in deliveries:
        ts = utc(2026, month, 1)
        rows.append(
            (
                "T1",
                name,
                *[None] * 5,
                ts.strftime("%d-%b-%Y %I.%M.%S %p"),
                None,
                None,
                file,
                ts,
            )
        )
    schema = ", ".join(f"{name} string" for name in (*SALES_FIELDS, "source_file"))
    return spark.createDataFrame(rows, f"{schema}, received_at timestamp")


def test_file_received_at_cursor_timestamp_is_loaded(spark, warehouse):
    deliveries = [
        ("a", "one.csv", 1),
        ("b", "two.csv", 2),
        ("b", "two.csv", 2),
        ("c", "three.csv", 2),
    ]
    for received_count in (3, 4, 4):
        ingest_sale_lines(
            warehouse, make_sale_lines(spark, *deliveries[:received_count])
        )
    assert collect_row_counts(
        warehouse.bronze.read("transactions").select("opportunity_name")
    ) == Counter(map(tuple, "abbc"))


@pytest.mark.parametrize(
    "table", [bronze.ACCOUNT, bronze.INVENTORY], ids=lambda table: table.name
)
def test_replaying_change_feed_rebuilds_table(spark, odd_feeds, table):
    replay = Replay(spark, odd_feeds)
    for batch_feeds in replay.arrivals():
        merge_changes(replay.warehouse, table, batch_feeds.read(table.feed))
        publish_changes(replay.warehouse, table)
    metadata_columns = ("delivery_no", "received_at", "load_id")
    changes = publish_changes(replay.warehouse, table).drop(*metadata_columns)

    stored = (
        replay.warehouse.bronze.read(table.name)
        .dropna(subset=table.keys.key)
        .drop(*metadata_columns)
    )
    replica = stored.limit(0)
    for version in (1, 2):
        replica = apply_changes(
            replica,
            changes.where(f"commit_version = {version}").drop("commit_version"),
            table.identity,
        )
    assert collect_row_counts(replica.select(*stored.columns)) == collect_row_counts(
        stored
    )


def test_quarantined_rows_keep_their_raw_values(spark, warehouse, odd_feeds):
    products = LiveTables.open(spark, odd_feeds).source_of(silver.PRODUCT)
    quarantined = store_quarantine(warehouse, {silver.PRODUCT: products}).collect()
    raw_names = dict(products.select("delivery_no", "product_name").collect())
    assert quarantined
    assert all(
        json.loads(row.raw_record).get("product_name") == raw_names[row.delivery_no]
        for row in quarantined
    )
