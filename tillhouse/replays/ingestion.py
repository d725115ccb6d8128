"""Backfills for the bronze layer."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.ingest import (
    LOAD_ID,
    full_sync,
    ingest_crm,
    ingest_database,
    merge_changes,
    publish_changes,
    make_sales_file_loader,
)
from tillhouse.plans import bronze
from tillhouse.plans.bronze import BronzeTable
from tillhouse.replays.replay import THREE_RUN_CUTOFFS, Replay, original_file_name_sql
from tillhouse.sources.csv_folder import CsvLoader
from tillhouse.sources.feeds import SALES_FIELDS

# Export time of the recorded CRM and database snapshots.
EXPORTED_AT = datetime(2027, 1, 5, tzinfo=timezone.utc)

_ACCOUNT_VERSION_COLUMNS = (
    "id",
    "start_at",
    "end_at",
    "isdeleted",
    "name",
    "type",
    "billingcity",
)


def _read_bronze_rows(replay: Replay, table: BronzeTable, *columns: str) -> DataFrame:
    return replay.warehouse.bronze.read(table.name).selectExpr(
        f"'{table.name}' AS source_table",
        *columns,
        "delivery_no",
        f"{table.keys.changed_at} AS start_at",
        "end_at" if table.keeps_history else "timestamp(NULL) AS end_at",
    )


def _merge_change_batches(replay: Replay, table: BronzeTable) -> DataFrame:
    for batch_feeds in replay.arrivals():
        merge_changes(replay.warehouse, table, batch_feeds.read(table.feed))
    return replay.warehouse.bronze.read(table.name).drop(LOAD_ID)


def _load_sales_files(replay: Replay) -> CsvLoader:
    loader = make_sales_file_loader(replay.warehouse)
    for batch_feeds in replay.arrivals():
        loader.load(replay.land_sales_files(batch_feeds))
    return loader


def crm_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the CRM in two runs and return the stored account versions and opportunities."""
    replay = Replay(spark, data_dir)
    for batch_feeds in replay.arrivals():
        ingest_crm(replay.warehouse, batch_feeds)
    accounts_df, opportunities_df = (
        _read_bronze_rows(replay, table, "id", "name")
        for table in (bronze.ACCOUNT, bronze.OPPORTUNITY)
    )
    return accounts_df.unionByName(opportunities_df)


def database_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two cursor-based database loads and return the stored inventory records and product versions."""
    replay = Replay(spark, data_dir)
    for cumulative_feeds in replay.states():
        ingest_database(replay.warehouse, cumulative_feeds)
    inventory_df = _read_bronze_rows(
        replay, bronze.INVENTORY, "string(inventory_id) AS record_key"
    )
    return inventory_df.unionByName(
        _read_bronze_rows(replay, bronze.PRODUCT, "product_id AS record_key")
    )


def scd1_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all inventory updates in three batches and return the latest row per inventory ID."""
    return _merge_change_batches(
        Replay(spark, data_dir, THREE_RUN_CUTOFFS), bronze.INVENTORY
    ).drop("received_at")


def scd2_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all product changes in three batches and return every version with its validity interval."""
    return _merge_change_batches(
        Replay(spark, data_dir, THREE_RUN_CUTOFFS), bronze.PRODUCT
    ).drop("received_at")


def account_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts and updates that the second of two syncs applies to the account history."""
    replay = Replay(spark, data_dir)
    _merge_change_batches(replay, bronze.ACCOUNT)
    return publish_changes(replay.warehouse, bronze.ACCOUNT, since_version=1).select(
        "change_type", *_ACCOUNT_VERSION_COLUMNS
    )


def account_full_sync(
    spark: SparkSession, data_dir: str, synced_at: datetime = EXPORTED_AT
) -> DataFrame:
    """Apply a full export to the account history and return each version with its origin."""
    replay = Replay(spark, data_dir, stops=())
    _merge_change_batches(replay, bronze.ACCOUNT)
    full_sync(
        replay.warehouse,
        bronze.ACCOUNT,
        replay.feeds.read("crm_account_export"),
        synced_at,
    )
    versions_df = replay.warehouse.bronze.read(bronze.ACCOUNT.name).where(
        "id IS NOT NULL"
    )
    return versions_df.selectExpr(
        *_ACCOUNT_VERSION_COLUMNS, "IF(delivery_no IS NULL, 'export', 'feed') AS origin"
    )


def inventory_full_sync(
    spark: SparkSession, data_dir: str, synced_at: datetime = EXPORTED_AT
) -> DataFrame:
    """Replace bronze inventory with the snapshot and return the resulting changes."""
    replay = Replay(spark, data_dir, stops=())
    _merge_change_batches(replay, bronze.INVENTORY)
    snapshot_df = replay.feeds.read("inventory_snapshot")
    full_sync(replay.warehouse, bronze.INVENTORY, snapshot_df, synced_at)
    return publish_changes(replay.warehouse, bronze.INVENTORY, since_version=1).select(
        "change_type", *snapshot_df.columns
    )


def ingest_csv_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales files from the landing directory in two runs and return the stored records."""
    records_df = _load_sales_files(Replay(spark, data_dir)).records.read()
    return records_df.selectExpr(
        f"{original_file_name_sql('source_file')} AS file_name", *SALES_FIELDS
    )


def ingest_csv_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales files in two runs and profile each column found in their headers."""
    replay = Replay(spark, data_dir)
    loader = _load_sales_files(replay)
    headers_df = loader.files.read().selectExpr(
        f"{original_file_name_sql('file_name')} AS file_name", "header"
    )
    arrival_times_df = replay.feeds.read("pos_files").select("file_name", "received_at")
    return loader.describe_columns(headers_df.join(arrival_times_df, "file_name"))


def ingest_csv_rescue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales files and return the rescued lines whose field count differs from their header's."""
    malformed_df = _load_sales_files(Replay(spark, data_dir, stops=())).misfits()
    return malformed_df.selectExpr(
        f"{original_file_name_sql('source_file')} AS file_name",
        "transaction_id",
        "_expected_fields AS expected_fields",
        "_found_fields AS found_fields",
        "_rescued_data AS rescued_data",
    )
