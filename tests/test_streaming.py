"""Streams reach the same final state regardless of micro-batch boundaries and restarts."""

from pathlib import Path

import pytest

from tests.comparison import assert_matches, connect
from tests.helpers import collect_row_counts, stopped_at, utc
from tillhouse.operators.quality import count_rule_results
from tillhouse.plans.silver import INVENTORY, PROCESSING_TIME
from tillhouse.replays.replay import Replay
from tillhouse.sql_specs import build_spec_query
from tillhouse.streaming.alerts import raise_low_stock_alerts
from tillhouse.streaming.appends import (
    append_distinct_products,
    append_inventory_facts,
    append_sales_facts,
)
from tillhouse.streaming.customers import maintain_dim_customer
from tillhouse.streaming.totals import track_hourly_revenue, track_sales_quality

RUN_CUTOFFS = (utc(2025, 9, 1), utc(2026, 10, 1))


def run_with_failures(replay, job, feed, table_name):
    """Run a streaming job with two injected failures, then restart it and return its result.

    The second run fails before writing a batch. The third fails after the write but before the checkpoint commit.
    """
    first_batch, second_batch, third_batch = replay.arrivals()
    job(replay.warehouse, replay.stream(first_batch, feed))
    for batch, fail_after_write in ((second_batch, False), (third_batch, True)):
        stream = replay.stream(batch, feed)
        with stopped_at(table_name, fail_after_write):
            job(replay.warehouse, stream)
    job(replay.warehouse, stream)
    return job(replay.warehouse, stream)


def test_chained_streams_keep_exact_rule_counts_across_restarts(spark, odd_feeds):
    replay = Replay(spark, odd_feeds, RUN_CUTOFFS)
    facts = run_with_failures(
        replay, append_inventory_facts, "inventory_updates", "inventory_updates_quality"
    )
    assert_matches(
        facts.read(), connect(odd_feeds), build_spec_query("stream_fact_inventory")
    )

    expected = count_rule_results(
        INVENTORY.conform(replay.feeds.read("inventory_updates")), INVENTORY.rules
    )
    assert collect_row_counts(
        replay.warehouse.silver.read("inventory_updates_quality")
    ) == collect_row_counts(expected)
    assert (
        PROCESSING_TIME
        in replay.warehouse.silver.stream_table("inventory_updates").read().columns
    )


def test_product_deduplication_uses_rocksdb_without_changing_session_config(
    spark, odd_feeds
):
    replay = Replay(spark, odd_feeds)
    target = append_distinct_products(
        replay.warehouse, replay.stream(replay.feeds, "product_catalog")
    )
    assert "RocksDB" in (Path(target.checkpoint) / "offsets" / "0").read_text()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
