"""Approximate aggregations using bounded-size sketches, trading a small known error for much cheaper queries."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.functions.text import normalize_name
from tillhouse.plans.live import LiveTables
from tillhouse.plans.silver import LINE_REVENUE
from tillhouse.scratch import new_path, with_bounded_joins
from tillhouse.sources.tables import Table
from tillhouse.tuning import spread

# 2^14 registers: about 8 KB per sketch, and a standard error of 0.8 percent.
_SKETCH_BITS = 14
# The relative rank error of a percentile is 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000
# This many counters keep the count error below 0.05 percent of the rows in the sketch.
_MAX_TRACKED_ITEMS = 6_000
_SUMMARY_SHARDS = 8

_SALES_KEYS = {
    "opportunity_name": normalize_name("opportunity_name"),
    "product_id": "product_id",
    "store_id": "store_id",
}


def daily_sketches(sales: DataFrame) -> DataFrame:
    """Aggregate sales by day into a line item count and HyperLogLog sketches of transactions and customers.

    Sketches are mergeable, so those for late-arriving sales can be appended to an existing sketch table.
    """
    # The sketch ignores empty strings, which are valid IDs. Adding a prefix counts them and preserves nulls.
    return sales.groupBy("transaction_date").agg(
        F.expr("count(*) AS line_count"),
        F.expr(
            f"hll_sketch_agg(concat('#', transaction_id), {_SKETCH_BITS}) AS transactions"
        ),
        F.expr(
            f"hll_sketch_agg(concat('#', customer_id), {_SKETCH_BITS}) AS customers"
        ),
    )


def distinct_counts_by_period(sketches: DataFrame, calendar: DataFrame) -> DataFrame:
    """Estimate distinct transactions and customers per month, quarter, year and ``all`` from ``daily_sketches``."""
    periods = calendar.selectExpr(
        "date_key AS transaction_date",
        "explode(array(year_month, year_quarter, string(year), 'all')) AS period",
    )
    return (
        sketches.join(periods, "transaction_date")
        .groupBy("period")
        .agg(
            F.expr("sum(line_count) AS line_count"),
            F.expr(
                "hll_sketch_estimate(hll_union_agg(transactions)) AS transaction_count"
            ),
            F.expr("hll_sketch_estimate(hll_union_agg(customers)) AS unique_customers"),
        )
    )


def transaction_value_percentiles(sales: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of transaction value per channel."""
    group_keys = ("sales_channel", "transaction_id")
    transaction_values = (
        spread(sales, *group_keys)
        .groupBy(*group_keys)
        .agg(F.expr(f"sum({LINE_REVENUE}) AS value"))
    )
    percentiles = (
        transaction_values.where("value IS NOT NULL")
        .groupBy("sales_channel")
        .agg(
            F.expr("count(*) AS transaction_count"),
            F.expr(
                f"percentile_approx(value, array(0.5, 0.9, 0.99), {_PERCENTILE_ACCURACY}) AS p"
            ),
        )
    )
    percentiles = with_bounded_joins(percentiles, sales)
    return percentiles.selectExpr(
        "sales_channel",
        "transaction_count",
        "p[0] AS p50",
        "p[1] AS p90",
        "p[2] AS p99",
    )


def find_hot_keys(line_items: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the deal names, products and stores that account for at least ``min_share`` of all line items.

    Uses fixed-size frequent-item sketches in a single scan. The threshold is lowered to 75 percent of
    ``min_share`` so that undercounting causes no false negatives. Each field's values are sharded across
    several sketches to parallelize the merge. The window that sums their row counts holds only one row
    per sketch.
    """
    threshold = 0.75 * min_share
    stack_args = ", ".join(f"'{name}', {expr}" for name, expr in _SALES_KEYS.items())
    unpivoted = line_items.selectExpr(
        f"stack({len(_SALES_KEYS)}, {stack_args}) AS (field_name, value)"
    )
    top_k_expr = f"approx_top_k(value, {math.ceil(1 / threshold)}, {_MAX_TRACKED_ITEMS}) FILTER (WHERE value IS NOT NULL)"
    shard_summaries = unpivoted.groupBy(
        "field_name", F.expr(f"pmod(hash(value), {_SUMMARY_SHARDS})")
    ).agg(F.expr(f"{top_k_expr} AS leaders"), F.expr("count(*) AS lines"))
    with_totals = shard_summaries.withColumn(
        "lines", F.expr("sum(lines) OVER (PARTITION BY field_name)")
    )
    candidates = with_totals.selectExpr(
        "field_name", "lines", "inline(leaders) AS (field_value, estimated_rows)"
    )
    return candidates.where(col("estimated_rows") >= threshold * col("lines")).drop(
        "lines"
    )


def approx_distinct_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches to a table and estimate each period's distinct counts from that table alone."""
    tables = LiveTables.open(spark, data_dir)
    sketch_table = Table(spark, new_path(spark, "daily-sketches"))
    sketch_table.replace(daily_sketches(tables.fact_sales))
    return distinct_counts_by_period(sketch_table.read(), tables.dim_calendar)


def approx_transaction_value_percentiles(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Estimate median and upper-tail transaction values per channel, which the mean does not show."""
    return transaction_value_percentiles(LiveTables.open(spark, data_dir).fact_sales)


def approx_frequent_sales_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys in the sales feed without counting every distinct value."""
    return find_hot_keys(LiveTables.open(spark, data_dir).silver_transactions)
