"""End-to-end daily pipeline, from source ingestion to dashboard refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillhouse.concurrency import run_together
from tillhouse.jobs.ingest import (
    CursorSource,
    ingest_crm,
    ingest_database,
    ingest_sales,
)
from tillhouse.jobs.publish import refresh_dashboard
from tillhouse.jobs.transform import refresh_tables
from tillhouse.sources.feeds import Feeds
from tillhouse.sources.warehouse import Warehouse

_COUNTED_TABLES = {
    "sales_rows": "fact_sales",
    "customer_rows": "dim_customer",
    "product_rows": "dim_product",
    "inventory_rows": "fact_inventory",
}


def run_daily_refresh(
    warehouse: Warehouse,
    feeds: Feeds,
    sales_folder: str | None,
    database: CursorSource | None = None,
    files_only: bool = False,
) -> DataFrame:
    """Ingest new data, refresh silver and gold, then refresh and return the dashboard.

    ``feeds`` is cumulative and is read incrementally from the last run's cursor. Products and inventory
    come from ``database`` instead if one is given. Sales come from the CSV files in ``sales_folder`` and,
    unless ``files_only`` is set, from the feed of parsed sale lines if it exists. A failing step raises,
    so downstream steps are skipped and readers still see the previous dashboard.
    """
    lines_df = (
        feeds.read("pos_transactions")
        if not files_only and feeds.has("pos_transactions")
        else None
    )
    run_together(
        warehouse.spark,
        lambda: ingest_crm(warehouse, feeds, cumulative=True),
        lambda: ingest_database(warehouse, database or feeds),
        lambda: ingest_sales(warehouse, sales_folder, lines_df),
    )
    refresh_tables(warehouse)
    return refresh_dashboard(warehouse)


def record_run(warehouse: Warehouse, run_number: int | None = None) -> DataFrame:
    """Append a completed run's load counts and published KPIs to semantic ``run_ledger``, and return the table.

    Records loaded by an interrupted attempt are attributed to the run that completed. ``run_number``
    defaults to the next number. A run already in the ledger is left unchanged.
    """
    ledger = warehouse.semantic.table("run_ledger")
    sales_table = warehouse.bronze.table("transactions")
    ledger_version = ledger.version()
    sales_version = sales_table.version()
    run_number = run_number or ledger_version.notes.get("run", 0) + 1
    if f"run-{run_number}" not in ledger_version.parts:
        new_sales_df = sales_table.read(
            sales_version,
            sales_version.parts.keys() - ledger_version.notes.get("bronze_parts", ()),
        )
        row_counts = {
            column: warehouse.gold.read(name).selectExpr("count(*)")
            for column, name in _COUNTED_TABLES.items()
        }
        entry_df = (
            warehouse.semantic.read("sales_dashboard")
            .where("report = 'kpi_totals'")
            .select(
                lit(run_number).alias("run_no"),
                new_sales_df.selectExpr("count(DISTINCT source_file)")
                .scalar()
                .alias("new_files"),
                new_sales_df.selectExpr("count(*)").scalar().alias("new_records"),
                *(
                    count_df.scalar().alias(column)
                    for column, count_df in row_counts.items()
                ),
                "total_revenue",
                "transaction_count",
                "unique_customers",
            )
        )
        ledger.put(
            f"run-{run_number}",
            entry_df,
            {"run": run_number, "bronze_parts": list(sales_version.parts)},
        )
    return ledger.read()
