"""Incremental refreshes shuffle only the changed rows."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit

from tests.comparison import assert_matches, connect
from tests.helpers import utc
from tillhouse.jobs.ingest import merge_changes
from tillhouse.jobs.masters import CUSTOMERS, STOCK, refresh_gold_master
from tillhouse.plans import gold
from tillhouse.replays.replay import Replay
from tillhouse.sql_specs import build_spec_query
from tillhouse.tuning import SMALL_TABLE_BYTES


@pytest.fixture
def replay(spark, odd_feeds):
    """Return a replay configured to use the large-table query plans."""
    session = spark.newSession()
    session.conf.set(SMALL_TABLE_BYTES.key, "0")
    return Replay(session, odd_feeds)


def test_incremental_refresh_produces_complete_dimension(replay, odd_feeds):
    for batch in replay.arrivals():
        merge_changes(replay.warehouse, CUSTOMERS.source, batch.read("crm_accounts"))
        refresh_gold_master(replay.warehouse, CUSTOMERS)
    assert_matches(
        replay.warehouse.gold.read(CUSTOMERS.name),
        connect(odd_feeds),
        build_spec_query(CUSTOMERS.name),
    )


def test_unchanged_rows_skip_shuffle_until_bucket_is_fragmented(replay, monkeypatch):
    updates = replay.feeds.read("inventory_updates")
    table = replay.warehouse.bronze.table("inventory")
    inventory = updates.limit(1).withColumn(
        "inventory_id", expr("explode(sequence(1L, 2000L))")
    )
    merge_changes(replay.warehouse, STOCK.source, inventory)

    def upsert_and_count_extra_files(year):
        change = inventory.where("inventory_id = 1").withColumn(
            "last_stock_update", lit(utc(year, 1, 1))
        )
        merge_changes(replay.warehouse, STOCK.source, change)
        assert table.read().count() == 2000
        return len(table.read().inputFiles()) - len(table.version().parts)

    assert upsert_and_count_extra_files(2030) == 1
    monkeypatch.setattr("tillhouse.sources.keyed._SPARE_FILES", 2)
    assert upsert_and_count_extra_files(2031) == 0


def test_compression_defaults_to_zstd_unless_session_sets_codec(replay):
    def write_and_get_codec():
        table = replay.warehouse.silver.table("numbers")
        table.replace(replay.spark.range(10, numPartitions=1))
        [file] = table.read().inputFiles()
        return (
            pq.read_metadata(file.removeprefix("file://"))
            .row_group(0)
            .column(0)
            .compression
        )

    assert write_and_get_codec() == "ZSTD"
    replay.spark.conf.set("spark.sql.parquet.compression.codec", "snappy")
    assert write_and_get_codec() == "SNAPPY"
