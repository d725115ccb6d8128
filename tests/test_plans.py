"""Tests for the physical plan properties that performance at scale depends on."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tests.helpers import get_physical_plan, utc
from tillhouse.analytics.customers import customer_cohort_retention
from tillhouse.analytics.products import top_products_by_category
from tillhouse.metrics.view import Breakdown
from tillhouse.operators.as_of import join_as_of
from tillhouse.operators.joins import join_on_name, lookup
from tillhouse.plans import dashboard, gold
from tillhouse.plans.live import LiveTables
from tillhouse.plans.sales_metrics import ALL_MEASURES
from tillhouse.sources.feeds import Feeds


@pytest.fixture(scope="module")
def shuffling(spark):
    """A session with broadcast joins disabled and a skewed partition threshold of a few kilobytes."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    return session


@pytest.fixture
def skewed(shuffling):
    return shuffling.range(60_000, numPartitions=8).selectExpr(
        "string(IF(id % 3 = 0, 0, id)) AS key", "id AS value"
    )


def uses_skew_join(df):
    df.collect()
    return "skew=true" in get_physical_plan(df)


def test_lookup_uses_skew_join_where_plain_join_cannot(skewed):
    key_counts = skewed.groupBy("key").count()
    total = F.sum(col("value") * col("count"))
    assert not uses_skew_join(skewed.join(key_counts, "key", "left").agg(total))
    assert uses_skew_join(lookup(skewed, key_counts, "key").groupBy("key").agg(total))


def test_join_on_name_uses_skew_join(skewed):
    names = skewed.selectExpr("key AS name").distinct()
    assert uses_skew_join(
        join_on_name(skewed, names, "key", "name").agg(F.sum("value"), count("name"))
    )


def test_as_of_join_uses_skew_join(skewed):
    versions = skewed.selectExpr(
        "key", "0L AS start_at", "bigint(NULL) AS end_at"
    ).distinct()
    assert uses_skew_join(
        join_as_of(skewed, versions, "key", "value").agg(count("start_at"))
    )


def test_window_group_limits_apply_before_shuffle(spark, odd_feeds):
    assert "row_number(), 1, Partial" in get_physical_plan(
        LiveTables.open(spark, odd_feeds).dim_customer
    )
    assert "row_number(), 10, Partial" in get_physical_plan(
        top_products_by_category(spark, odd_feeds)
    )


def test_report_prunes_unused_tables_and_columns(spark, odd_feeds):
    report = dashboard.revenue_by_channel(spark, odd_feeds)
    assert {file.rpartition("/")[2] for file in report.inputFiles()} == {
        "pos_transactions.parquet",
        "crm_opportunities.parquet",
    }
    assert not any(
        name in get_physical_plan(report)
        for name in ("transaction_timestamp", "description", "store_id")
    )


def test_metric_plan_avoids_python_udfs_and_nested_loop_joins(shuffling, odd_feeds):
    plan = get_physical_plan(dashboard.metrics_all_dimensions(shuffling, odd_feeds))
    assert not any(
        node in plan for node in ("Python", "Cartesian", "NestedLoop", "Broadcast")
    )


def test_cursor_filter_is_pushed_down_to_scan(spark, odd_feeds):
    changes = Feeds(spark, odd_feeds).read_from(
        "product_catalog", "updated_at", utc(2026, 1, 1)
    )
    assert "GreaterThanOrEqual(updated_at" in get_physical_plan(changes)


def test_date_filter_does_not_reparse_timestamp(spark, odd_feeds):
    assert (
        get_physical_plan(customer_cohort_retention(spark, odd_feeds)).count(
            "gettimestamp"
        )
        == 1
    )


def test_fact_table_is_scanned_twice_regardless_of_breakdown_count(
    shuffling, odd_feeds
):
    view = dashboard.build_live_metric_view(shuffling, odd_feeds)
    dimension_breakdowns = [
        Breakdown(field.name, field.name, ALL_MEASURES)
        for field in view.model.dimensions
    ]
    for breakdowns in (dashboard.TILES, dimension_breakdowns):
        scans = [
            line
            for line in get_physical_plan(
                view.breakdowns("tile", breakdowns)
            ).splitlines()
            if "FileScan" in line
        ]
        assert sum("transaction_id" in scan for scan in scans) == 2


@pytest.mark.parametrize(
    "by",
    [
        "trend",
        "by_channel",
        "by_payment_mode",
        "by_customer_type",
        "by_industry",
        "by_country",
    ],
)
def test_revenue_is_aggregated_before_name_join(shuffling, odd_feeds, by):
    plan = get_physical_plan(getattr(dashboard, f"revenue_{by}")(shuffling, odd_feeds))
    assert (
        "partial_sum" in plan.partition("SortMergeJoin [upper(trim(opportunity_name")[2]
    )


def test_transaction_count_skips_opportunity_join(shuffling, odd_feeds):
    assert "opportunity" not in get_physical_plan(
        dashboard.transactions_by_month(shuffling, odd_feeds)
    )
