"""Raw feed audits: data quality failures, duplicates, column profiles, latency and rows missed by a cursor."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, expr, lit, struct

from tillhouse.functions.bands import band
from tillhouse.functions.text import is_not_blank
from tillhouse.functions.times import (
    days_between,
    instant_from_micros,
    month_label,
    utc_date,
)
from tillhouse.operators.duplicates import deduplicate_with_counts
from tillhouse.operators.joins import lookup
from tillhouse.operators.quality import count_rule_results
from tillhouse.plans import bronze
from tillhouse.plans.bronze import BronzeTable
from tillhouse.plans.calendar import MIDYEAR
from tillhouse.plans.live import LiveTables
from tillhouse.plans.silver import SILVER_TABLES, TRANSACTIONS, SilverTable
from tillhouse.sources.feeds import SALES_FIELDS, Feeds


def build_rule_report(bronze_dfs: Mapping[SilverTable, DataFrame]) -> DataFrame:
    """Count passing and failing rows per table and quality rule, before any rows are dropped."""
    reports = (
        count_rule_results(table.conform(df), table.rules).selectExpr(
            f"'{table.name}' AS table_name", "*"
        )
        for table, df in bronze_dfs.items()
    )
    return reduce(DataFrame.unionByName, reports)


def profile_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's null, blank and exact distinct counts, length range and mode in a single scan."""
    stack_args = ", ".join(f"'{name}', {name}" for name in columns)
    unpivoted = df.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (column_name, value)"
    )
    frequencies = unpivoted.groupBy("column_name", "value").agg(
        count("*").alias("frequency")
    )
    # Zero-frequency placeholders ensure every column has an output row even when the table is empty.
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(columns))), lit(None), lit(0)
    )
    profiles = (
        frequencies.union(placeholders)
        .groupBy("column_name")
        .agg(
            expr("sum(frequency) AS row_count"),
            expr("sum(IF(value IS NULL, frequency, 0)) AS null_count"),
            expr(f"sum(IF(NOT {is_not_blank('value')}, frequency, 0)) AS blank_count"),
            expr("count(value) AS distinct_count"),
            expr("min(length(value)) AS min_length"),
            expr("max(length(value)) AS max_length"),
            expr(
                "min(struct(-frequency AS rarity, value)) FILTER (WHERE value IS NOT NULL) AS top"
            ),
        )
    )
    return profiles.selectExpr(
        "* EXCEPT (top)",
        "top.value AS top_value",
        "zeroifnull(-top.rarity) AS top_count",
    )


def find_rows_missed_by_cursor(
    changes: DataFrame, table: BronzeTable, pulled_at: datetime
) -> DataFrame:
    """Find late-arriving rows received after the pull at ``pulled_at`` but older than its saved cursor.

    ``effect`` is ``same_cursor`` if bronze already has that version, ``superseded`` if it has a later
    one, and ``lost`` if bronze is stale or lacks the key.
    """
    records = changes.selectExpr(
        f"string({table.keys.key}) AS record_key",
        table.keys.delivery,
        f"{table.keys.changed_at} AS cursor_value",
        "received_at",
    )
    in_first_pull = col("received_at") < pulled_at
    cursor_micros = (
        records.where(in_first_pull)
        .selectExpr("unix_micros(max(cursor_value))")
        .first()[0]
    )
    saved_cursor = lit(
        None if cursor_micros is None else instant_from_micros(cursor_micros)
    ).cast("timestamp")
    is_missed = coalesce(
        ~in_first_pull & (col("cursor_value") < saved_cursor), lit(False)
    )

    ingested = records.where(~is_missed).where("record_key IS NOT NULL")
    stored_versions = ingested.selectExpr(
        "struct(record_key, cursor_value) AS version", "true AS is_stored"
    ).distinct()
    latest_versions = ingested.groupBy("record_key").agg(
        F.max("cursor_value").alias("newest")
    )
    missed = (
        records.where(is_missed)
        .distinct()
        .withColumn("version", struct("record_key", "cursor_value"))
    )
    effect = band(
        {"same_cursor": "is_stored", "superseded": "newest > cursor_value"},
        default="lost",
    )
    return lookup(
        lookup(missed, stored_versions, "version"), latest_versions, "record_key"
    ).select(
        lit(table.name).alias("source_table"),
        "record_key",
        table.keys.delivery,
        "cursor_value",
        saved_cursor.alias("saved_cursor"),
        expr(effect).alias("effect"),
    )


def arrival_delays(
    df: DataFrame, event_time_col: str, threshold_days: Sequence[int] = (2, 7, 30)
) -> DataFrame:
    """Count rows received before their event time or more than ``threshold_days`` after it, per arrival month.

    Use this to size the lookback window for incremental loads and to see how long late data affects monthly totals.
    """
    delay_expr = days_between(event_time_col, "received_at")
    delays = df.selectExpr(
        f"{month_label(utc_date('received_at'))} AS received_month",
        f"{delay_expr} AS days",
    )
    return delays.groupBy("received_month").agg(
        expr("count(*) AS row_count"),
        expr("count_if(days < 0) AS ahead_of_arrival"),
        *(
            expr(f"count_if(days > {threshold}) AS over_{threshold}_days")
            for threshold in threshold_days
        ),
        expr("max(days) AS max_days"),
    )


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pass and fail counts for all 23 quality rules over the full feeds."""
    tables = LiveTables.open(spark, data_dir)
    return build_rule_report(
        {table: tables.source_of(table) for table in SILVER_TABLES}
    )


def transactions_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate repeated or redelivered sale lines, keeping the first arrival and an occurrence count."""
    lines = Feeds(spark, data_dir).read("pos_transactions")
    deduplicated = deduplicate_with_counts(
        lines, SALES_FIELDS, first_by=["received_at", "source_file"]
    )
    return deduplicated.select(*SALES_FIELDS, "source_file", "received_at", "copies")


def sales_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the ten raw sales columns to help define or update their quality rules."""
    return profile_text_columns(
        Feeds(spark, data_dir).read("pos_transactions"), SALES_FIELDS
    )


def cursor_gap_audit(
    spark: SparkSession, data_dir: str, pulled_at: datetime = MIDYEAR
) -> DataFrame:
    """Report inventory and product changes missed by cursor-based ingestion, and their effect on bronze."""
    feeds = Feeds(spark, data_dir)
    gaps = (
        find_rows_missed_by_cursor(feeds.read(table.feed), table, pulled_at)
        for table in (bronze.INVENTORY, bronze.PRODUCT)
    )
    return reduce(DataFrame.unionByName, gaps)


def feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival latency by feed and month."""
    feeds = Feeds(spark, data_dir)
    sales = TRANSACTIONS.conform(feeds.read("pos_transactions"), "received_at")
    delays_by_feed = {
        "pos_transactions": arrival_delays(sales, "transaction_timestamp")
    }
    for table in bronze.BRONZE_TABLES.values():
        delays_by_feed[table.feed] = arrival_delays(
            feeds.read(table.feed), table.keys.changed_at
        )
    return reduce(
        DataFrame.union,
        (
            df.selectExpr(f"'{feed}' AS feed", "*")
            for feed, df in delays_by_feed.items()
        ),
    )
