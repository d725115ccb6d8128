"""Backfills for the streaming jobs. Each stream is stopped once and resumed from its checkpoint."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.concurrency import run_together
from tillhouse.jobs.clean import store_silver
from tillhouse.plans.live import LiveTables
from tillhouse.plans.silver import OPPORTUNITY, PROCESSING_TIME
from tillhouse.replays.replay import Replay
from tillhouse.sources.streams import StreamTable
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import alerts, appends, customers, totals


def _replay_stream(
    spark: SparkSession,
    data_dir: str,
    feed_name: str,
    job: Callable[[Warehouse, DataFrame], Table | StreamTable],
) -> DataFrame:
    replay = Replay(spark, data_dir)
    for batch_feeds in replay.arrivals():
        target_table = job(replay.warehouse, replay.stream(batch_feeds, feed_name))
    return target_table.read()


def stream_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales facts, each joined to its opportunity as of the run that processed it."""
    replay = Replay(spark, data_dir)
    for batch_feeds, cumulative_feeds in zip(replay.arrivals(), replay.states()):
        transactions_df, _ = run_together(
            spark,
            partial(replay.stream, batch_feeds, "pos_transactions"),
            partial(
                store_silver,
                replay.warehouse,
                OPPORTUNITY,
                LiveTables(cumulative_feeds).source_of(OPPORTUNITY),
            ),
        )
        fact_table = appends.append_sales_facts(replay.warehouse, transactions_df)
    return fact_table.read()


def stream_fact_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream inventory updates through silver and return one fact row per valid update."""
    return _replay_stream(
        spark, data_dir, "inventory_updates", appends.append_inventory_facts
    )


def stream_silver_opportunity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all opportunity changes with a non-null ID, conformed to the silver schema."""
    return _replay_stream(
        spark, data_dir, "crm_opportunities", appends.append_opportunity_updates
    )


def stream_product_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned product records with duplicates removed."""
    return _replay_stream(
        spark, data_dir, "product_catalog", appends.append_distinct_products
    ).drop(PROCESSING_TIME)


def stream_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension after applying the stream of account changes."""
    return _replay_stream(
        spark, data_dir, "crm_accounts", customers.maintain_dim_customer
    )


def stream_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales totals per hour and channel, including late-arriving records."""
    return _replay_stream(
        spark, data_dir, "pos_transactions", totals.track_hourly_revenue
    )


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pass and fail counts for the sales quality rules per arrival date."""
    return _replay_stream(
        spark, data_dir, "pos_transactions", totals.track_sales_quality
    )


def stream_low_stock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each time an inventory position fell below its reorder level."""
    return _replay_stream(
        spark, data_dir, "inventory_updates", alerts.raise_low_stock_alerts
    )
