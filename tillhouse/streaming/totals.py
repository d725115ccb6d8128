"""Running totals over a stream, maintained incrementally in tables.

Each micro-batch is aggregated independently and merged into the target table. The table is the only
state, so no watermark is needed: a line item updates its hour or day however late it arrives.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillhouse.functions.times import utc_date, utc_hour
from tillhouse.operators.quality import count_rule_results
from tillhouse.plans.silver import TRANSACTIONS, parse_time_once
from tillhouse.scratch import cached
from tillhouse.sources.streams import for_each_batch
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse


def track_hourly_revenue(warehouse: Warehouse, lines: DataFrame) -> Table:
    """Maintain gold ``hourly_revenue``: line count, revenue, quantity and discount per UTC hour and channel."""
    target_table = warehouse.gold.table("hourly_revenue")
    group_keys = ["hour_start", "sales_channel"]
    sales_df = parse_time_once(TRANSACTIONS.clean(lines)).where(
        "transaction_timestamp IS NOT NULL"
    )
    sales_df = sales_df.withColumn(
        "hour_start", expr(utc_hour("transaction_timestamp"))
    )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(*group_keys).agg(
            expr("count(*) AS line_count"),
            expr("sum(gross_amount) AS total_revenue"),
            expr("sum(quantity) AS total_quantity"),
            expr("sum(discount_amount) AS total_discount"),
        )

    write_running_totals(
        sales_df,
        aggregate_batch,
        target_table,
        group_keys,
        part_of=f"year({utc_date('hour_start')})",
    )
    return target_table


def track_sales_quality(warehouse: Warehouse, lines: DataFrame) -> Table:
    """Maintain silver ``daily_sales_quality``: pass and fail counts per sales rule and received date."""
    target_table = warehouse.silver.table("daily_sales_quality")
    conformed_df = TRANSACTIONS.conform(
        lines, f"{utc_date('received_at')} AS received_date"
    )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return count_rule_results(
            batch_df, TRANSACTIONS.rules, by=["received_date"]
        ).drop("action")

    write_running_totals(
        conformed_df,
        aggregate_batch,
        target_table,
        ["received_date", "rule_name"],
        part_of="year(received_date)",
    )
    return target_table


def write_running_totals(
    stream_df: DataFrame,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    target_table: Table,
    group_keys: Sequence[str],
    part_of: str | None = None,
) -> None:
    """Merge each batch's aggregates into ``target_table``, summing every column not in ``group_keys``.

    ``part_of`` is a partition expression over the keys, such as their year; only affected partitions
    are rewritten. The batch ID is committed with the totals, so replays are not double-counted.
    """

    def merge_totals(existing_df: DataFrame, batch_totals_df: DataFrame) -> DataFrame:
        sum_exprs = (
            F.sum(column).alias(column)
            for column in batch_totals_df.columns
            if column not in group_keys
        )
        return (
            existing_df.unionByName(batch_totals_df)
            .groupBy(*group_keys)
            .agg(*sum_exprs)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        version = target_table.version()
        if version.notes.get("batch") == batch_id:
            return
        if part_of is None:
            target_table.replace(
                merge_totals(target_table.read(version), aggregate_batch(batch_df)),
                {"batch": batch_id},
            )
            return
        with cached(aggregate_batch(batch_df)) as batch_totals_df:
            affected_partitions = {
                str(partition)
                for (partition,) in batch_totals_df.selectExpr(part_of)
                .distinct()
                .collect()
            }
            target_table.put_each(
                part_of,
                merge_totals(
                    target_table.read(version, affected_partitions), batch_totals_df
                ),
                {"batch": batch_id},
            )

    target_table.create(aggregate_batch(stream_df).schema)
    for_each_batch(stream_df, target_table.checkpoint, process_batch)
