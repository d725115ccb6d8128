"""Joins on a skewed opportunity name spread the sales across tasks and still return correct results."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tests.comparison import assert_matches, connect
from tillhouse.analytics import customers, sketches
from tillhouse.catalog import find_queries
from tillhouse.operators import grains
from tillhouse.plans.live import LiveTables
from tillhouse.sql_specs import build_spec_query
from tillhouse.tuning import BYTES_PER_TASK, bounded_joins

HOT_KEY_ROWS = 8000


@pytest.fixture(scope="module")
def hot_feeds(spark, odd_feeds, tmp_path_factory):
    """A copy of ``odd_feeds`` skewed by many synthetic transactions for one customer's opportunity."""
    feeds_dir = tmp_path_factory.mktemp("hot") / "feeds"
    shutil.copytree(
        odd_feeds, feeds_dir, ignore=shutil.ignore_patterns("pos_transactions.parquet")
    )
    session = spark.newSession()
    session.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    tables = LiveTables.open(session, odd_feeds)
    hot_key = (
        tables.silver_opportunity.where("account_id IS NOT NULL")
        .agg(F.max("name"))
        .first()[0]
    )
    hot_key_sales = session.range(HOT_KEY_ROWS, numPartitions=16).select(
        expr("md5(string(id)) AS transaction_id"),
        lit(hot_key).alias("opportunity_name"),
        expr("string(id % 50) AS product_id"),
        expr("string(id % 5) AS quantity"),
        expr("string(id) AS selling_price"),
        lit("05-Jan-2026 01.30.00 PM").alias("transaction_timestamp"),
    )
    sale_lines = tables.feeds.read("pos_transactions").unionByName(
        hot_key_sales, allowMissingColumns=True
    )
    sale_lines.write.parquet(str(feeds_dir / "pos_transactions.parquet"))
    return str(feeds_dir)


@pytest.fixture
def sized(spark, hot_feeds):
    """A session with broadcast joins disabled and a task size that splits the sales across several join tasks."""
    session = spark.newSession()
    sales_bytes = sum(
        file.stat().st_size
        for file in Path(hot_feeds, "pos_transactions.parquet").glob("*.parquet")
    )
    session.conf.set(BYTES_PER_TASK.key, str(sales_bytes // 48))
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    return session


def fail_on_large_tasks(monkeypatch, module, function_name):
    """Patch a shuffle function to fail the job if any input partition has more than ``HOT_KEY_ROWS // 2`` rows."""
    original = getattr(module, function_name)
    guard = f"assert_true(monotonically_increasing_id() % {2**33} < {HOT_KEY_ROWS // 2}, 'task too large') IS NULL"
    monkeypatch.setattr(
        module, function_name, lambda df, *args: original(df.where(guard), *args)
    )


def test_bounded_joins_respects_and_restores_session_config(sized, hot_feeds):
    sized.conf.set("spark.sql.files.maxPartitionBytes", "1g")
    sales = LiveTables.open(sized, hot_feeds).fact_sales
    original_conf = sized.conf.getAll
    with bounded_joins(sales):
        assert sized.conf.getAll.items() > original_conf.items()
    assert sized.conf.getAll == original_conf


def test_customer_segment_profiles_split_hot_key(sized, hot_feeds, monkeypatch):
    fail_on_large_tasks(monkeypatch, customers, "spread")
    expected = f"SELECT customer_id, recency_days, transaction_count, revenue FROM ({build_spec_query('customer_rfm')})"
    assert_matches(
        find_queries()["customer_segments"](sized, hot_feeds).drop("segment"),
        connect(hot_feeds),
        expected,
    )


def test_kpi_totals_split_hot_key(sized, hot_feeds, monkeypatch):
    fail_on_large_tasks(monkeypatch, grains, "_in_shares")
    assert_matches(
        find_queries()["kpi_totals"](sized, hot_feeds),
        connect(hot_feeds),
        build_spec_query("kpi_totals"),
    )


def test_transaction_value_percentiles_split_hot_key(
    spark, sized, hot_feeds, monkeypatch
):
    def get_counts_by_channel(session):
        summaries = sketches.approx_transaction_value_percentiles(session, hot_feeds)
        return {row.sales_channel: row.transaction_count for row in summaries.collect()}

    expected = get_counts_by_channel(spark)
    fail_on_large_tasks(monkeypatch, sketches, "spread")
    assert get_counts_by_channel(sized) == expected
