"""Streaming jobs that clean and append rows. Existing rows are never updated."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.concurrency import run_together
from tillhouse.operators.changes import as_open_versions
from tillhouse.operators.duplicates import deduplicate_stream
from tillhouse.operators.quality import count_rule_results, enforce_rules
from tillhouse.plans import bronze, gold, silver
from tillhouse.plans.silver import PROCESSING_TIME, SilverTable
from tillhouse.sources.streams import StreamTable, for_each_batch
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.totals import write_running_totals
from tillhouse.tuning import default_settings

# Use RocksDB to keep unbounded streaming state off the executor heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def append_silver(
    warehouse: Warehouse, table_spec: SilverTable, changes: DataFrame
) -> StreamTable:
    """Append each row that passes the drop rules to silver ``<name>_updates``.

    A second stream maintains running rule counts in ``<name>_updates_quality``. Each has its own
    checkpoint, so both keep exactly-once semantics if either is interrupted.
    """
    target_table = warehouse.silver.stream_table(f"{table_spec.name}_updates")
    quality_table = warehouse.silver.table(f"{table_spec.name}_updates_quality")
    conformed_df = table_spec.conform(changes, *table_spec.stamp)
    run_together(
        warehouse.spark,
        lambda: target_table.append(enforce_rules(conformed_df, table_spec.rules)),
        lambda: write_running_totals(
            conformed_df,
            lambda batch_df: count_rule_results(batch_df, table_spec.rules),
            quality_table,
            ["rule_name", "action"],
        ),
    )
    return target_table


def append_opportunity_updates(warehouse: Warehouse, changes: DataFrame) -> StreamTable:
    """Conform and validate opportunity changes, then append them to silver."""
    return append_silver(warehouse, silver.OPPORTUNITY, changes)


def append_inventory_facts(warehouse: Warehouse, updates: DataFrame) -> StreamTable:
    """Stream stock updates into silver, and from there into gold ``fact_inventory_updates``."""
    silver_table = append_silver(warehouse, silver.INVENTORY, updates)
    fact_table = warehouse.gold.stream_table("fact_inventory_updates")
    fact_table.append(
        gold.fact_inventory(
            silver_table.read_stream(silver.INVENTORY.conform(updates).schema)
        )
    )
    return fact_table


def append_sales_facts(warehouse: Warehouse, lines: DataFrame) -> StreamTable:
    """Join new sales to the current silver opportunity snapshot and append to gold ``fact_sales_as_matched``."""
    fact_table = warehouse.gold.stream_table("fact_sales_as_matched")
    fact_table.append(
        gold.fact_sales(
            silver.TRANSACTIONS.clean(lines),
            warehouse.silver.read(silver.OPPORTUNITY.name),
        )
    )
    return fact_table


def append_distinct_products(warehouse: Warehouse, changes: DataFrame) -> Table:
    """Clean product records, deduplicate them across batches and append them to silver ``product_updates``."""
    target_table = warehouse.silver.table("product_updates")
    products_df = gold.dim_product(
        silver.PRODUCT.clean(as_open_versions(changes, bronze.PRODUCT.keys))
    )
    deduplicated_df = deduplicate_stream(products_df, PROCESSING_TIME)
    with default_settings(warehouse.spark, _ROCKSDB_STATE_STORE_CONF):
        for_each_batch(
            deduplicated_df,
            target_table.checkpoint,
            lambda batch_df, batch_id: target_table.put(f"batch-{batch_id}", batch_df),
            "update",
        )
    return target_table
