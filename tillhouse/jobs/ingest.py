"""Bronze ingestion from the CRM, the operational database and POS sales."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import partial
from typing import Any, Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, expr, lit

from tillhouse.concurrency import run_together
from tillhouse.functions.times import instant_from_micros
from tillhouse.operators.changes import (
    compute_changes,
    filter_new_changes,
    sync_history,
)
from tillhouse.operators.joins import lookup
from tillhouse.plans import bronze
from tillhouse.plans.bronze import BronzeTable
from tillhouse.sources.csv_folder import CsvLoader
from tillhouse.sources.feeds import SALES_FIELDS, standardize_columns
from tillhouse.sources.keyed import KeyedTable
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tuning import is_small

# Column holding the table version in which a master data row was loaded.
LOAD_ID = "load_id"


class CursorSource(Protocol):
    """A source that supports cursor-based incremental reads, such as ``Feeds`` or ``Database``."""

    def read_from(
        self, name: str, cursor: str, start: datetime | None
    ) -> DataFrame: ...


def get_keyed_bronze_table(warehouse: Warehouse, table: BronzeTable) -> KeyedTable:
    return KeyedTable(warehouse.bronze.table(table.name), table.keys.record)


def ingest_crm(
    warehouse: Warehouse, crm: CursorSource, cumulative: bool = False
) -> None:
    """Merge CRM accounts (with history) and opportunities (current state only) into bronze.

    Runs are order-independent, so backfills need no special handling. Set ``cumulative`` if ``crm`` holds
    all rows to date and only appends rows with later arrival times. It is then read incrementally.
    """

    def ingest_table(table: BronzeTable) -> None:
        if cumulative:
            pull_changes(warehouse, table, crm, "received_at")
        else:
            merge_changes(
                warehouse, table, crm.read_from(table.feed, "received_at", None)
            )

    run_together(
        warehouse.spark,
        partial(ingest_table, bronze.ACCOUNT),
        partial(ingest_table, bronze.OPPORTUNITY),
    )


def ingest_database(
    warehouse: Warehouse, database: CursorSource, look_back: timedelta = timedelta(0)
) -> None:
    """Incrementally ingest inventory (current state only) and the product catalog (with history).

    The only available cursor is the database's change timestamp. Late-arriving rows more than
    ``look_back`` behind the cursor are missed, as are hard deletes; ``full_sync`` reconciles both.
    """
    tables = (bronze.INVENTORY, bronze.PRODUCT)
    tasks = (
        partial(
            pull_changes, warehouse, table, database, table.keys.changed_at, look_back
        )
        for table in tables
    )
    run_together(warehouse.spark, *tasks)


def pull_changes(
    warehouse: Warehouse,
    table: BronzeTable,
    source: CursorSource,
    cursor: str,
    look_back: timedelta = timedelta(0),
) -> None:
    """Merge source rows from the saved cursor onward, and commit the new cursor with the data.

    The lower bound is inclusive because more rows may have arrived with the same timestamp.
    The merge deduplicates rows that are read again.
    """
    saved_cursor = warehouse.bronze.table(table.name).version().notes.get("cursor")
    changes_df = source.read_from(
        table.feed,
        cursor,
        None if saved_cursor is None else instant_from_micros(saved_cursor) - look_back,
    )
    cursor_candidates = (
        micros
        for micros in (saved_cursor, _max_timestamp_micros(changes_df, cursor))
        if micros is not None
    )
    merge_changes(
        warehouse, table, changes_df, {"cursor": max(cursor_candidates, default=None)}
    )


def merge_changes(
    warehouse: Warehouse,
    table: BronzeTable,
    changes_df: DataFrame,
    metadata: Mapping[str, Any] | None = None,
) -> None:
    """Merge a batch of changes into a bronze table, handling late-arriving and duplicate rows.

    Reads only the buckets containing the batch's keys, and rewrites only those that change.
    """
    target = get_keyed_bronze_table(warehouse, table)
    version = target.table.version()
    metadata = metadata or {}
    changes_df = changes_df.withColumn(LOAD_ID, lit(version.number + 1))
    if not version.number:
        target.replace(table.build(changes_df), metadata)
        return
    existing_df = target.table.read(version)
    if not is_small(existing_df):
        existing_df = target.table.read(version, target.buckets_of(changes_df))
    if buckets := target.buckets_of(
        filter_new_changes(changes_df, existing_df, table.keys, table.keeps_history)
    ):
        changes_df = changes_df.where(expr(target.bucket).isin(sorted(buckets)))
        can_copy = target.can_copy(buckets)
        merged_df = table.merge(
            target.table.read(version, buckets),
            changes_df,
            target.gather if can_copy else None,
        )
        target.put(buckets, merged_df, metadata, gathered=can_copy)
    else:
        target.table.note(metadata)


def full_sync(
    warehouse: Warehouse,
    table: BronzeTable,
    snapshot_df: DataFrame,
    synced_at: datetime,
) -> None:
    """Apply a full source snapshot, overwriting a current-state table or extending a history table."""
    target = get_keyed_bronze_table(warehouse, table)
    version = target.table.version()
    ingestion_columns = {
        table.keys.delivery: lit(None).cast("bigint"),
        "received_at": lit(synced_at),
    }
    df = standardize_columns(snapshot_df).withColumns(
        {**ingestion_columns, LOAD_ID: lit(version.number + 1)}
    )
    if table.keeps_history and version.number:
        df = sync_history(target.table.read(version), df, table.keys, synced_at)
    elif table.keeps_history:
        df = table.build(df)
    target.replace(df, {**version.notes, "replaced_in": version.number + 1})


def publish_changes(
    warehouse: Warehouse, table: BronzeTable, since_version: int | None = None
) -> DataFrame:
    """Append a bronze table's row-level changes to the ``<name>_changes`` change feed, and return the feed.

    Includes changes since the last call, or since ``since_version`` if given. Consumers can order them
    by ``commit_version``. Rows with a null key cannot be tracked and are excluded.
    """
    source = warehouse.bronze.table(table.name)
    change_feed = warehouse.bronze.table(f"{table.name}_changes")
    current_version = source.version()
    published_version = change_feed.version().notes.get("source_version", 0)
    base_version = published_version if since_version is None else since_version
    if published_version != current_version.number:
        after_df = source.read(current_version)
        before_df = after_df.limit(0)
        if base_version:
            before_df = before_df.unionByName(
                source.read(source.version(base_version)), allowMissingColumns=True
            )
        has_key = f"{table.keys.key} IS NOT NULL"
        ingestion_columns = (table.keys.delivery, "received_at", LOAD_ID)
        changes_df = compute_changes(
            before_df.where(has_key),
            after_df.where(has_key),
            table.identity,
            ignore=ingestion_columns,
        )
        versioned_df = changes_df.withColumn(
            "commit_version", lit(current_version.number)
        )
        change_feed.put(
            f"version-{current_version.number}",
            versioned_df,
            {"source_version": current_version.number},
        )
    return change_feed.read()


def make_sales_file_loader(warehouse: Warehouse) -> CsvLoader:
    """Create the loader that appends POS CSV files to bronze ``transactions``."""
    return CsvLoader(
        warehouse.bronze.table("transactions"),
        warehouse.bronze.table("transaction_files"),
        SALES_FIELDS,
    )


def ingest_sales(
    warehouse: Warehouse, folder: str | None, lines_df: DataFrame | None
) -> None:
    """Append new sales from a CSV folder and a feed to bronze ``transactions``. Both sources are optional."""
    if folder is not None:
        make_sales_file_loader(warehouse).load(folder)
    if lines_df is not None:
        ingest_sale_lines(warehouse, lines_df)


def ingest_sale_lines(warehouse: Warehouse, lines_df: DataFrame) -> None:
    """Append parsed sale lines to bronze ``transactions`` exactly once, preserving source duplicates.

    ``lines_df`` is the cumulative feed. Lines received before the saved cursor are skipped. Lines
    received exactly at the cursor are loaded only if their source file has not been ingested yet.
    """
    target = warehouse.bronze.table("transactions")
    version = target.version()
    saved_cursor = version.notes.get("cursor")
    parts_at_cursor = version.notes.get("parts_at_cursor", list(version.parts))
    if saved_cursor is not None:
        cursor = instant_from_micros(saved_cursor)
        at_cursor = col("received_at") == cursor
        loaded_files_df = (
            target.read(version, parts_at_cursor)
            .where(at_cursor)
            .select("source_file")
            .distinct()
        )
        late_lines_df = lookup(
            lines_df.where(at_cursor), loaded_files_df, "source_file", "left_anti"
        )
        lines_df = lines_df.where(col("received_at") > cursor).unionByName(
            late_lines_df
        )
    new_cursor = _max_timestamp_micros(lines_df, "received_at")
    timestamped_df = lines_df.withColumn("ingestion_timestamp", current_timestamp())
    if new_cursor is None:
        target.create(timestamped_df.schema)
    else:
        part = f"lines-{version.number + 1}"
        parts_at_new_cursor = (
            [*parts_at_cursor, part] if new_cursor == saved_cursor else [part]
        )
        target.put(
            part,
            timestamped_df,
            {"cursor": new_cursor, "parts_at_cursor": parts_at_new_cursor},
        )


def _max_timestamp_micros(df: DataFrame, timestamp_column: str) -> int | None:
    return df.selectExpr(f"unix_micros(max({timestamp_column}))").first()[0]
