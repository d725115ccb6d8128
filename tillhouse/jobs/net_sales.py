"""Maintain a fact table of sales net of returns from the POS journal.

One table holds the current version of every journal line, partitioned by status: sales with their net
amounts (``sale``), matched returns (``booked``) and unmatched returns (``waiting``). A sale and the returns
that reference it are updated together, so a run writes only the incoming lines and the lines they affect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, expr, row_number

from tillhouse.operators.changes import split_by_changed_keys
from tillhouse.operators.joins import lookup
from tillhouse.plans.silver import TRANSACTIONS
from tillhouse.scratch import materialize
from tillhouse.sources.revised import REVISION_KEY, RevisedTable, read_current_rows
from tillhouse.sources.warehouse import Warehouse

_LINE_KEY = ["transaction_id", "line_no"]
_VALUE_COLUMNS = ["product_id", "transaction_timestamp", "quantity", "gross_amount"]
_ORIGINAL_LINE_KEY = ["original_transaction_id", "original_line_no"]
_NET_COLUMNS = ["returned_quantity", "refunded_amount", "net_quantity", "net_amount"]

_IS_RETURN = "(quantity < 0) IS TRUE"
_REFERENCES_SALE = f"{_IS_RETURN} AND original_transaction_id IS NOT NULL AND original_line_no IS NOT NULL"
# Join key between a sale and its returns. A return with no sale reference uses its own line key.
_SALE_KEY_EXPR = f"""IF({_REFERENCES_SALE},
    struct(original_transaction_id AS receipt, original_line_no AS line, product_id),
    struct(transaction_id AS receipt, line_no AS line, product_id))"""


def _get_journal_table(warehouse: Warehouse) -> RevisedTable:
    return RevisedTable(
        warehouse.gold.table("net_sales_journal"),
        f"xxhash64({_SALE_KEY_EXPR})",
        "status",
    )


def read_net_sales(warehouse: Warehouse) -> DataFrame:
    """Read one row per sale line, with its returned and net quantities and amounts."""
    return read_current_rows(_get_journal_table(warehouse).table, "sale".__eq__).select(
        *_LINE_KEY, *_VALUE_COLUMNS, *_NET_COLUMNS
    )


def read_unmatched_returns(warehouse: Warehouse) -> DataFrame:
    """Read the returns that do not reference a known sale of the same product."""
    return read_current_rows(
        _get_journal_table(warehouse).table, "waiting".__eq__
    ).select(*_LINE_KEY, *_VALUE_COLUMNS, *_ORIGINAL_LINE_KEY)


def book_journal(warehouse: Warehouse, batch_df: DataFrame) -> None:
    """Upsert journal lines into the net sales table.

    Keeps the highest ``delivery_no`` per line, so the merge is idempotent and order-independent.
    """
    journal = _get_journal_table(warehouse)
    columns = [*_LINE_KEY, *_VALUE_COLUMNS, *_ORIGINAL_LINE_KEY, "delivery_no"]
    incoming_df = _deduplicate_lines(
        TRANSACTIONS.clean(
            batch_df, "line_no", *_ORIGINAL_LINE_KEY, "delivery_no"
        ).select(columns)
    )
    if not journal.table.version().number:
        journal.replace(_apply_returns(materialize(incoming_df)))
        return

    existing_df, _ = split_by_changed_keys(
        read_current_rows(journal.table), batch_df, ", ".join(_LINE_KEY)
    )
    existing_df = existing_df.selectExpr(
        *_LINE_KEY, "delivery_no AS stored_no", f"{REVISION_KEY} AS stored_key"
    )
    upserts_df = materialize(
        incoming_df.join(existing_df, _LINE_KEY, "left").where(
            "stored_no IS NULL OR delivery_no > stored_no"
        )
    )
    if upserts_df.isEmpty():
        return
    # A correction affects both the previously referenced sale and the newly referenced one.
    keys_df = upserts_df.selectExpr(
        f"explode(array_compact(array({journal.key}, stored_key))) AS {REVISION_KEY}"
    )
    affected_df = materialize(journal.rows_under(keys_df))
    lines_df = _deduplicate_lines(
        affected_df.select(columns).union(upserts_df.select(columns))
    )
    journal.append(_apply_returns(lines_df), revised=affected_df)


def _deduplicate_lines(lines_df: DataFrame) -> DataFrame:
    latest_first = Window.partitionBy(_LINE_KEY).orderBy(desc("delivery_no"))
    return (
        lines_df.withColumn("_rank", row_number().over(latest_first))
        .where("_rank = 1")
        .drop("_rank")
    )


def _apply_returns(lines_df: DataFrame) -> DataFrame:
    """Add ``status`` to every line, and net quantities and amounts to sales.

    ``lines_df`` must contain all lines for each sale key it includes.
    """
    lines_df = lines_df.withColumn("sale", expr(_SALE_KEY_EXPR))
    sales_df = lines_df.where(f"NOT {_IS_RETURN}")
    returns_df = lines_df.where(_IS_RETURN)
    refunds = returns_df.where("product_id IS NOT NULL").groupBy("sale")
    refunds = refunds.agg(
        expr("-sum(quantity) AS units"), expr("-sum(gross_amount) AS amount")
    )
    net_sales_df = lookup(sales_df, refunds, "sale").selectExpr(
        *lines_df.columns,
        "'sale' AS status",
        "zeroifnull(units) AS returned_quantity",
        "zeroifnull(amount) AS refunded_amount",
        "quantity - zeroifnull(units) AS net_quantity",
        "gross_amount - zeroifnull(amount) AS net_amount",
    )
    sale_keys_df = sales_df.where("product_id IS NOT NULL").selectExpr(
        "sale", "'booked' AS status"
    )
    classified_returns_df = lookup(returns_df, sale_keys_df, "sale").fillna(
        "waiting", "status"
    )
    return net_sales_df.unionByName(
        classified_returns_df, allowMissingColumns=True
    ).drop("sale")
