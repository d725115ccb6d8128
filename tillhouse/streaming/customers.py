"""Incremental updates to the customer dimension from the account change stream."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.jobs.ingest import merge_changes
from tillhouse.jobs.masters import CUSTOMERS, refresh_gold_master
from tillhouse.sources.streams import for_each_batch
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse


def maintain_dim_customer(warehouse: Warehouse, changes: DataFrame) -> Table:
    """Merge each batch of account changes into gold ``dim_customer``, leaving other customers unchanged.

    Changes are first merged into the account history shared with the daily job, so the two jobs can
    alternate on the same warehouse. The dimension alone does not track deletes, so a stale,
    late-arriving row would otherwise reinsert a deleted customer.
    """
    dimension_table = warehouse.gold.table(CUSTOMERS.name)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        merge_changes(warehouse, CUSTOMERS.source, batch_df)
        refresh_gold_master(warehouse, CUSTOMERS)

    for_each_batch(changes, dimension_table.checkpoint, process_batch)
    return dimension_table
