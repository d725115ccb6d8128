"""Transformation job: ingest new sales into bronze, then refresh five silver and five gold tables."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame

from tillhouse.concurrency import run_together
from tillhouse.jobs.clean import (
    append_silver_transactions,
    log_rule_counts,
    read_rule_counts,
)
from tillhouse.jobs.facts import refresh_fact_sales
from tillhouse.jobs.ingest import ingest_sales
from tillhouse.jobs.masters import (
    GOLD_MASTERS,
    refresh_gold_master,
    refresh_silver_master,
)
from tillhouse.plans.calendar import dim_calendar
from tillhouse.plans.silver import LINE_REVENUE, OPPORTUNITY, SILVER_TABLES
from tillhouse.sources.warehouse import Warehouse

GOLD_KEYS = {
    "dim_customer": "customer_id",
    "dim_product": "product_id",
    "dim_calendar": "date_key",
    "fact_sales": "transaction_id",
    "fact_inventory": "inventory_id",
}


def refresh_tables(
    warehouse: Warehouse,
    sales_folder: str | None = None,
    sale_lines_df: DataFrame | None = None,
    rebuild: bool = False,
) -> None:
    """Ingest new sales from CSV files or a feed, and refresh silver and gold from bronze.

    Only new sales and changed master records are processed, unless ``rebuild`` is set. Independent
    tables are built concurrently.
    """
    spark = warehouse.spark
    calendar_table = warehouse.gold.table("dim_calendar")

    def ingest_and_clean_sales() -> None:
        ingest_sales(warehouse, sales_folder, sale_lines_df)
        append_silver_transactions(warehouse, rebuild)

    def refresh_sales() -> None:
        run_together(
            spark,
            ingest_and_clean_sales,
            partial(refresh_silver_master, warehouse, OPPORTUNITY, rebuild),
        )
        refresh_fact_sales(warehouse)

    def write_calendar() -> None:
        if rebuild or not calendar_table.version().number:
            calendar_table.replace(dim_calendar(spark))

    master_tasks = (
        partial(refresh_gold_master, warehouse, master, rebuild)
        for master in GOLD_MASTERS
    )
    run_together(spark, refresh_sales, write_calendar, *master_tasks)
    log_rule_counts(warehouse, SILVER_TABLES)


def describe_tables(warehouse: Warehouse) -> DataFrame:
    """Return control totals per table: row count, distinct keys, rows dropped by quality rules, and revenue."""

    def compute_totals(
        name: str, df: DataFrame, key: str, dropped_count: int = 0
    ) -> DataFrame:
        revenue_expr = (
            f"sum({LINE_REVENUE})"
            if name in ("silver_transactions", "fact_sales")
            else "bigint(NULL)"
        )
        return df.selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            f"count(DISTINCT {key}) AS key_count",
            f"{dropped_count}L AS dropped_rows",
            f"{revenue_expr} AS revenue",
        )

    summary_dfs = [
        compute_totals(
            "bronze_transactions",
            warehouse.bronze.read("transactions"),
            "transaction_id",
        )
    ]
    for table in SILVER_TABLES:
        df = warehouse.silver.read(table.name)
        summary_dfs.append(
            compute_totals(
                f"silver_{table.name}",
                df,
                table.key,
                read_rule_counts(warehouse, table).dropped,
            )
        )
    summary_dfs += [
        compute_totals(name, warehouse.gold.read(name), key)
        for name, key in GOLD_KEYS.items()
    ]
    return reduce(DataFrame.unionByName, summary_dfs)
