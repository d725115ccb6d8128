"""Alerts for stock positions that fall below their reorder level."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillhouse.operators.changes import split_by_changed_keys
from tillhouse.operators.ordered import order_within_groups, max_before
from tillhouse.plans.silver import IS_LOW_STOCK
from tillhouse.sources.keyed import KeyedTable
from tillhouse.sources.streams import for_each_batch
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse

_ALERT_COLUMNS = (
    "delivery_no",
    "inventory_id",
    "product_id",
    "store_id",
    "stock_quantity",
    "reorder_level",
    "last_stock_update",
)

# A position's status is the maximum of this struct over its updates so far. An update is accepted unless
# an earlier arrival has a newer ``last_stock_update``, so the maximum is also the last accepted update.
_STATUS = (
    f"struct(last_stock_update, received_at, delivery_no, {IS_LOW_STOCK} AS is_low)"
)


def raise_low_stock_alerts(warehouse: Warehouse, updates: DataFrame) -> Table:
    """Append one row per low-stock transition to gold ``low_stock_alerts``. Batches must be in arrival order.

    Statuses are stored in a table rather than in per-key Python state, so a hot key is distributed
    across many tasks. They are committed after the batch's alerts: if a batch fails between the two
    writes, the retry reads the previous statuses and rewrites the same alerts.
    """
    alerts_table = warehouse.gold.table("low_stock_alerts")
    status_table = KeyedTable(warehouse.silver.table("stock_status"), "inventory_id")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        version = status_table.table.version()
        new_status_df = batch_df.select("inventory_id", "status")
        if version.notes.get("batch") == batch_id:
            return
        if version.number:
            buckets = status_table.buckets_of(batch_df)
            previous_status_df, unchanged_df = split_by_changed_keys(
                status_table.table.read(version, buckets), batch_df, status_table.key
            )
            write_statuses = partial(status_table.put, buckets)
        else:
            previous_status_df = new_status_df.limit(0)
            unchanged_df = new_status_df.limit(0)
            write_statuses = status_table.replace
        alerts_table.put(
            f"batch-{batch_id}",
            _detect_low_stock_transitions(batch_df, previous_status_df),
        )
        merged_df = (
            previous_status_df.union(new_status_df)
            .groupBy("inventory_id")
            .agg(F.max("status").alias("status"))
        )
        write_statuses(unchanged_df.union(merged_df), {"batch": batch_id})

    positions_df = updates.where("inventory_id IS NOT NULL").withColumn(
        "status", expr(_STATUS)
    )
    for_each_batch(positions_df, alerts_table.checkpoint, process_batch)
    return alerts_table


def _detect_low_stock_transitions(
    batch_df: DataFrame, previous_status_df: DataFrame
) -> DataFrame:
    """Return the updates that move a position to low stock from a healthy or unknown status.

    Stored status rows have a null ``received_at``, so they sort before the position's new updates.
    """
    timeline_df = previous_status_df.unionByName(batch_df, allowMissingColumns=True)
    ordered_updates = order_within_groups(
        timeline_df, ["inventory_id"], ["received_at", "delivery_no"]
    ).add(before=max_before("status"))
    accepted_after_healthy = (
        "last_stock_update >= before.last_stock_update AND NOT before.is_low"
    )
    transitions_df = ordered_updates.rows().where(
        f"{IS_LOW_STOCK} AND (before IS NULL OR {accepted_after_healthy})"
    )
    return transitions_df.select(*_ALERT_COLUMNS)
