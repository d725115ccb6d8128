"""Incremental runs do work proportional to their input and preserve data stored by earlier runs."""

import shutil
from collections import Counter
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa

from tests.comparison import assert_matches, connect
from tests.helpers import collect_row_counts, stopped_at, utc
from tillhouse.jobs.daily import record_run, run_daily_refresh
from tillhouse.jobs.ingest import full_sync, ingest_crm, merge_changes
from tillhouse.jobs.masters import (
    GOLD_MASTERS,
    STOCK,
    propagate_batch,
    refresh_gold_master,
)
from tillhouse.jobs.net_sales import (
    book_journal,
    read_net_sales,
    read_unmatched_returns,
)
from tillhouse.plans import gold
from tillhouse.plans.calendar import MIDYEAR, dim_calendar
from tillhouse.plans.silver import TRANSACTIONS
from tillhouse.replays.replay import Replay
from tillhouse.sources.feeds import SALES_FIELDS
from tillhouse.sql_specs import build_spec_query
from tillhouse.streaming.alerts import raise_low_stock_alerts
from tillhouse.streaming.customers import maintain_dim_customer

CURSORS = {"product_catalog": "updated_at", "inventory_updates": "last_stock_update"}


def connect_to_ingested_data(feeds_dir, cutoffs, use_source_cursors=False):
    """Return a DuckDB connection to the data ingested by running once at each of ``cutoffs``."""
    connection = connect(feeds_dir)
    for feed in ("crm_accounts", "crm_opportunities", "pos_files", *CURSORS):
        source = f"'{feeds_dir}/{feed}.parquet'"
        connection.execute(
            f"DROP VIEW {feed}; CREATE TABLE {feed} AS FROM {source} LIMIT 0"
        )
        cursor = (
            CURSORS.get(feed, "received_at") if use_source_cursors else "received_at"
        )
        operator = ">" if cursor == "received_at" else ">="
        for cutoff in cutoffs:
            watermark = f"(SELECT coalesce(max({cursor}), '-infinity') FROM {feed})"
            cutoff_filter = f"received_at < '{cutoff or 'infinity'}'"
            connection.execute(
                f"INSERT INTO {feed} FROM {source} WHERE {cutoff_filter} AND {cursor} {operator} {watermark}"
            )
    return connection


def list_data_files(warehouse):
    return set(Path(warehouse.gold.path).parent.rglob("*.parquet"))


def test_crm_ingestion_is_independent_of_batch_order_and_boundaries(spark, odd_feeds):
    replay = Replay(spark, odd_feeds)

    def select_shard(feeds, shard_id):
        return SimpleNamespace(
            read_from=lambda *args: feeds.read_from(*args).where(
                f"delivery_no % 2 = {shard_id}"
            )
        )

    early, late = replay.arrivals()
    for batch_feeds in (select_shard(late, 0), early, select_shard(late, 1)):
        ingest_crm(replay.warehouse, batch_feeds)
    for name in ("account", "opportunity"):
        stored = replay.warehouse.bronze.read(name).drop("load_id")
        assert_matches(stored, connect(odd_feeds), build_spec_query(f"bronze_{name}"))


def test_each_batch_reports_its_gold_changes(spark, odd_feeds):
    cutoffs = [MIDYEAR, MIDYEAR + timedelta(days=1), None]
    replay = Replay(spark, odd_feeds, cutoffs[:-1])
    expected = []
    snapshots = {master: {} for master in GOLD_MASTERS}
    for batch_id, batch_feeds in enumerate(replay.arrivals(), start=1):
        if batch_id == 2:
            with stopped_at("gold/dim_product"):
                propagate_batch(replay.warehouse, batch_id, batch_feeds)
        propagate_batch(replay.warehouse, batch_id, batch_feeds)

        connection = connect_to_ingested_data(odd_feeds, cutoffs[:batch_id])
        for master, old in snapshots.items():
            rows = pa.table(connection.sql(build_spec_query(master.name))).to_pylist()
            snapshots[master] = new = {row[master.key]: row for row in rows}
            for key in (key for key in old | new if old.get(key) != new.get(key)):
                change_type = (
                    "insert"
                    if key not in old
                    else "delete" if key not in new else "update"
                )
                columns = change_type == "update" and sorted(
                    name for name in new[key] if old[key][name] != new[key][name]
                )
                expected.append(
                    (
                        batch_id,
                        master.name,
                        str(key),
                        change_type,
                        ",".join(columns) if columns else None,
                    )
                )

    files = list_data_files(replay.warehouse)
    assert collect_row_counts(
        propagate_batch(replay.warehouse, 1, replay.arrivals()[0])
    ) == Counter(expected)
    assert list_data_files(replay.warehouse) == files
    for master in GOLD_MASTERS:
        silver_df = replay.warehouse.silver.read(master.cleaned.name).drop(
            "silver_ingestion_time"
        )
        assert_matches(
            silver_df, connection, build_spec_query(f"silver_{master.cleaned.name}")
        )


def test_full_sync_removes_records_from_gold(spark, odd_feeds):
    replay = Replay(spark, odd_feeds)
    merge_changes(
        replay.warehouse, STOCK.source, replay.feeds.read("inventory_updates")
    )
    refresh_gold_master(replay.warehouse, STOCK)
    snapshot = replay.feeds.read("inventory_snapshot").where("product_id = 'P0'")
    full_sync(replay.warehouse, STOCK.source, snapshot, utc(2028, 1, 1))
    refresh_gold_master(replay.warehouse, STOCK)
    assert collect_row_counts(
        replay.warehouse.gold.read(STOCK.name).select(STOCK.key)
    ) == collect_row_counts(snapshot.select(STOCK.key))


def test_single_stock_update_rewrites_one_status_bucket(spark, odd_feeds):
    replay = Replay(spark, odd_feeds)
    updates = replay.stream(replay.feeds, "inventory_updates")
    statuses = replay.warehouse.silver.table("stock_status")
    raise_low_stock_alerts(replay.warehouse, updates)
    previous_version = statuses.version()
    replay.feeds.read("inventory_updates").dropna().limit(1).write.mode(
        "append"
    ).parquet(replay.landing)
    raise_low_stock_alerts(replay.warehouse, updates)
    assert (
        len(statuses.version().parts_unlike(previous_version))
        == 1
        < len(previous_version.parts) - 3
    )
    assert statuses.read().count() == statuses.read(previous_version).count()


def test_return_matches_late_arriving_sale_and_applies_corrections(spark, warehouse):
    def book_line(delivery_no, transaction_id, quantity, original_id=None):
        values = dict.fromkeys(SALES_FIELDS, "10") | {
            "transaction_id": transaction_id,
            "quantity": str(quantity),
        }
        schema = ", ".join(
            f"{name} string" for name in (*values, "original_transaction_id")
        )
        schema += ", original_line_no long, line_no long, delivery_no long"
        book_journal(
            warehouse,
            spark.createDataFrame(
                [(*values.values(), original_id, 1, 1, delivery_no)], schema
            ).coalesce(1),
        )
        amounts = dict(
            read_net_sales(warehouse).select("transaction_id", "net_amount").collect()
        )
        return amounts, read_unmatched_returns(warehouse).count()

    assert book_line(1, "refund", -2, original_id="a") == ({}, 1)
    assert book_line(2, "a", 5) == ({"a": 30}, 0)
    assert book_line(3, "refund", -2, original_id="b") == ({"a": 50}, 1)
    assert book_line(1, "refund", -2, original_id="a") == ({"a": 50}, 1)
