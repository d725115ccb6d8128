"""Incrementally propagate master data changes from bronze through silver to gold.

Every bronze row has a load ID, and each downstream table records the last load it processed.
All three layers use the same bucketing, so only buckets written since that load are read, and rows
move between layers without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame

from tillhouse.concurrency import run_together
from tillhouse.jobs.ingest import LOAD_ID, get_keyed_bronze_table, merge_changes
from tillhouse.operators.changes import changed_columns, split_by_changed_keys
from tillhouse.operators.joins import lookup
from tillhouse.operators.quality import QualityCounts, collect_quality_counts
from tillhouse.plans import gold, silver
from tillhouse.plans.bronze import BRONZE_TABLES, BronzeTable
from tillhouse.plans.silver import SilverTable
from tillhouse.scratch import materialize
from tillhouse.sources.feeds import Feeds
from tillhouse.sources.keyed import KeyedTable
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tuning import is_small


@dataclass(frozen=True)
class GoldMaster:
    """A gold table with at most one row per key of its source silver table."""

    name: str
    key: str
    cleaned: SilverTable
    build: Callable[[DataFrame], DataFrame]

    @property
    def source(self) -> BronzeTable:
        return BRONZE_TABLES[self.cleaned.source]


CUSTOMERS = GoldMaster("dim_customer", "customer_id", silver.ACCOUNT, gold.dim_customer)
PRODUCTS = GoldMaster("dim_product", "product_id", silver.PRODUCT, gold.dim_product)
STOCK = GoldMaster(
    "fact_inventory", "inventory_id", silver.INVENTORY, gold.fact_inventory
)
GOLD_MASTERS = (CUSTOMERS, PRODUCTS, STOCK)


def refresh_silver_master(
    warehouse: Warehouse, table: SilverTable, rebuild: bool = False
) -> None:
    """Refresh silver from changed bronze records. Per-bucket quality counts are committed with the data."""
    source = get_keyed_bronze_table(warehouse, BRONZE_TABLES[table.source])
    target = KeyedTable(warehouse.silver.table(table.name), table.key)

    def recompute_quality_counts(buckets: Collection[str] | None) -> dict[str, Any]:
        conformed_df = table.conform(
            source.table.read(parts=buckets), f"{source.bucket} AS bucket"
        )
        bucket_counts = (
            {} if buckets is None else target.table.version().notes["tallies"]
        )
        bucket_counts |= {
            bucket: asdict(counts)
            for bucket, counts in collect_quality_counts(
                conformed_df, table.rules, "bucket"
            ).items()
        }
        zero_counts = QualityCounts(0, 0, {rule.name: 0 for rule in table.rules})
        return {
            "tallies": bucket_counts,
            "tally": asdict(
                sum(
                    (QualityCounts(**entry) for entry in bucket_counts.values()),
                    zero_counts,
                )
            ),
        }

    rebuild = rebuild or "tallies" not in target.table.version().notes
    _propagate_changes(
        source,
        source.table,
        lambda df: table.clean(df, *table.stamp),
        table.key,
        target,
        rebuild,
        recompute_quality_counts,
    )


def refresh_gold_master(
    warehouse: Warehouse, master: GoldMaster, rebuild: bool = False
) -> None:
    """Refresh a gold table and its silver source from bronze. Writes are skipped if nothing has changed."""
    refresh_silver_master(warehouse, master.cleaned, rebuild)
    silver_table = warehouse.silver.table(master.cleaned.name)
    target = warehouse.gold.table(master.name)
    source = get_keyed_bronze_table(warehouse, master.source)
    _propagate_changes(
        source,
        silver_table,
        master.build,
        master.cleaned.key,
        KeyedTable(target, master.key),
        rebuild,
    )


def _propagate_changes(
    source: KeyedTable,
    input_table: Table,
    transform: Callable[[DataFrame], DataFrame],
    key: str,
    target: KeyedTable,
    rebuild: bool,
    get_metadata: Callable[[Collection[str] | None], Mapping[str, Any]] = lambda _: {},
) -> None:
    """Recompute ``target`` rows for keys changed in ``source`` by applying ``transform`` to their ``input_table`` rows."""
    source_version = source.table.version()
    target_version = target.table.version()
    last_load_id = target_version.notes.get("bronze_version", 0)
    checkpoint = {"bronze_version": source_version.number}
    overwrite_version = (
        source_version.notes.get("replaced_in", 0)
        if source.bucket_count
        else source_version.number
    )
    if rebuild or not target_version.number or overwrite_version > last_load_id:
        input_df = input_table.read()
        is_bucketed = bool(source.bucket_count) and not is_small(input_df)
        target.replace(
            transform(input_df),
            {**checkpoint, **get_metadata(None)},
            source.bucket_count,
            is_bucketed,
        )
    elif buckets := source_version.parts_written_after(last_load_id):
        changed_keys_df = (
            source.table.read(source_version, buckets)
            .where(f"{LOAD_ID} > {last_load_id}")
            .select(key)
        )
        input_df = input_table.read(parts=buckets)
        if not is_small(input_df):
            changed_keys_df = materialize(changed_keys_df.distinct())
            input_df, _ = split_by_changed_keys(input_df, changed_keys_df, key)
        upserts_df = transform(lookup(input_df, changed_keys_df, key, "left_semi"))
        changed_keys_df = changed_keys_df.toDF(target.key)
        stale_buckets = (
            buckets
            if target.bucket_count == source.bucket_count
            else target.buckets_of(changed_keys_df)
        )
        candidate_df, unchanged_df = split_by_changed_keys(
            target.table.read(target_version, stale_buckets),
            changed_keys_df,
            target.key,
        )
        merged_df = lookup(
            candidate_df, changed_keys_df, target.key, "left_anti"
        ).unionByName(upserts_df)
        can_copy = target.can_copy(stale_buckets)
        output_df = unchanged_df.unionByName(
            target.gather(merged_df) if can_copy else merged_df
        )
        target.put(
            stale_buckets,
            output_df,
            {**checkpoint, **get_metadata(buckets)},
            gathered=can_copy,
        )


def propagate_batch(warehouse: Warehouse, batch_number: int, feeds: Feeds) -> DataFrame:
    """Propagate a batch of account, product and inventory changes to gold, and return the full change log.

    The log, gold ``master_changes``, has a row for each gold record that a batch inserted, updated or deleted.
    """

    def merge_and_refresh(master: GoldMaster) -> None:
        merge_changes(warehouse, master.source, feeds.read(master.source.feed))
        refresh_gold_master(warehouse, master)

    run_together(
        warehouse.spark,
        *(partial(merge_and_refresh, master) for master in GOLD_MASTERS),
    )
    log_table = warehouse.gold.table("master_changes")
    log_version = log_table.version()
    current_versions = {
        master.name: warehouse.gold.table(master.name).version().number
        for master in GOLD_MASTERS
    }
    if current_versions != log_version.notes:
        change_dfs = (
            _diff_since_version(
                warehouse, master, log_version.notes.get(master.name, 0)
            )
            for master in GOLD_MASTERS
        )
        entries_df = reduce(DataFrame.union, change_dfs).selectExpr(
            f"{batch_number} AS batch_no", "*"
        )
        log_table.put(f"changes-{log_version.number + 1}", entries_df, current_versions)
    return log_table.read()


def _diff_since_version(
    warehouse: Warehouse, master: GoldMaster, version_number: int
) -> DataFrame:
    """Return a gold table's row-level changes since the given version, comparing only rewritten buckets."""
    table = warehouse.gold.table(master.name)
    base_version = table.version(version_number)
    current_version = table.version()
    buckets = current_version.parts_unlike(base_version)
    after_df = table.read(current_version, buckets)
    before_df = (
        table.read(base_version, buckets) if base_version.number else after_df.limit(0)
    )
    return changed_columns(before_df, after_df, master.key).selectExpr(
        f"'{master.name}' AS table_name",
        f"string({master.key}) AS record_key",
        "change_type",
        "changed_columns",
    )
