"""Bronze to silver: clean rows, enforce data quality rules and record quality counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict
from functools import reduce

from pyspark.sql import DataFrame

from tillhouse.functions.text import string_literal
from tillhouse.operators.quality import (
    QualityObservation,
    QualityCounts,
    get_rejected_rows,
)
from tillhouse.plans.silver import TRANSACTIONS, SilverTable
from tillhouse.sources.warehouse import Warehouse


def store_silver(
    warehouse: Warehouse, table: SilverTable, bronze_rows: DataFrame
) -> None:
    """Overwrite a silver table. Quality counts are collected during the write and committed with the data."""
    observation = QualityObservation(
        table.conform(bronze_rows, *table.stamp), table.rules
    )
    warehouse.silver.table(table.name).replace(
        observation.rows, lambda: {"tally": asdict(observation.tally())}
    )


def append_silver_transactions(warehouse: Warehouse, rebuild: bool = False) -> None:
    """Clean the bronze sales added since the last run and append them to silver as one load.

    Sale lines are immutable, so cost scales with daily volume rather than table size.
    Set ``rebuild`` to reprocess all rows, which is required after changing the cleaning logic or rules.
    """
    source = warehouse.bronze.table("transactions")
    target = warehouse.silver.table(TRANSACTIONS.name)
    source_version = source.version()
    metadata = target.version().notes
    is_incremental = "bronze_parts" in metadata and not rebuild
    new_parts = source_version.parts.keys() - (
        metadata["bronze_parts"] if is_incremental else ()
    )
    if is_incremental and not new_parts:
        return

    previous_counts = (
        QualityCounts(**metadata["tally"])
        if is_incremental
        else QualityCounts(0, 0, {})
    )
    conformed_df = TRANSACTIONS.conform(source.read(source_version, new_parts))
    observation = QualityObservation(conformed_df, TRANSACTIONS.rules)
    target.put(
        str(source_version.number),
        observation.rows,
        lambda: {
            "bronze_parts": list(source_version.parts),
            "tally": asdict(previous_counts + observation.tally()),
        },
        keep_others=is_incremental,
    )


def read_rule_counts(warehouse: Warehouse, table: SilverTable) -> QualityCounts:
    """Return the quality counts for all input rows of a stored silver table."""
    return QualityCounts(**warehouse.silver.table(table.name).version().notes["tally"])


def log_rule_counts(warehouse: Warehouse, tables: Sequence[SilverTable]) -> None:
    """Append the tables' current quality counts to silver ``quality_log`` under a new run number."""
    entries = []
    for table in tables:
        counts = read_rule_counts(warehouse, table)
        for rule in table.rules:
            literals = ", ".join(
                map(string_literal, (table.name, rule.name, rule.action))
            )
            failed_count = counts.failed[rule.name]
            entries.append(
                f"({literals}, {counts.checked - failed_count}L, {failed_count}L)"
            )
    log_table = warehouse.silver.table("quality_log")
    run_number = log_table.version().number + 1
    counts_df = warehouse.spark.range(1, numPartitions=1).selectExpr(
        f"{run_number} AS run",
        "current_timestamp() AS logged_at",
        f"inline(array({', '.join(entries)})) AS (table_name, rule_name, action, passed_rows, failed_rows)",
    )
    log_table.put(f"run-{run_number}", counts_df)


def store_quarantine(
    warehouse: Warehouse, bronze_rows: Mapping[SilverTable, DataFrame]
) -> DataFrame:
    """Overwrite silver ``quarantine`` with the rows rejected by drop rules, and return the table.

    Each row includes its origin, the rules it failed and its bronze values as JSON in ``raw_record``.
    """
    rejected_dfs = []
    for table, df in bronze_rows.items():
        lineage_column = "source_file" if table is TRANSACTIONS else "delivery_no"
        rejected_df = get_rejected_rows(
            table.conform(df, lineage_column, "received_at", "struct(*) AS raw"),
            table.rules,
        )
        rejected_dfs.append(
            rejected_df.selectExpr(
                f"'{table.name}' AS table_name",
                f"string({table.key}) AS record_key",
                lineage_column,
                "received_at",
                "failed_rules",
                "to_json(raw) AS raw_record",
            )
        )
    quarantine = warehouse.silver.table("quarantine")
    quarantine.replace(
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            rejected_dfs,
        )
    )
    return quarantine.read()
