"""Approximate query results stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest

from tests.comparison import connect
from tillhouse.analytics import sketches
from tillhouse.plans.calendar import dim_calendar
from tillhouse.sql_specs import build_spec_query


@pytest.fixture(params=["recorded", "odd"])
def feeds(request, data_root, odd_feeds):
    return odd_feeds if request.param == "odd" else str(data_root / "sf0.01")


def test_distinct_counts_are_within_five_percent(spark, feeds):
    exact = connect(feeds).sql(f"""
        SELECT period, count(*), count(DISTINCT transaction_id), count(DISTINCT customer_id)
        FROM (
            SELECT *, unnest([year_month, year || '-Q' || quarter(transaction_date), year::VARCHAR, 'all']) AS period
            FROM ({build_spec_query("sales_star")}) WHERE year IS NOT NULL
        )
        GROUP BY 1 ORDER BY 1""")
    estimates = sorted(sketches.approx_distinct_metrics(spark, feeds).collect())
    for actual, expected in zip(estimates, exact.fetchall(), strict=True):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_distinct_counts_include_empty_ids_and_exclude_nulls(spark):
    schema = "transaction_date date, transaction_id string, customer_id string"
    sales = spark.createDataFrame([(date(2025, 1, 1), "", None)], schema)
    period_counts = sketches.distinct_counts_by_period(
        sketches.daily_sketches(sales), dim_calendar(spark)
    )
    assert {row[1:] for row in period_counts.collect()} == {(1, 1, 0)}


def test_percentiles_are_input_values_within_rank_error(spark, feeds):
    exact = connect(feeds).sql(f"""
        SELECT sales_channel, list(value ORDER BY value)
        FROM (
            SELECT sales_channel, sum(gross_amount) AS value FROM ({build_spec_query("sales_star")}) GROUP BY 1, transaction_id
        )
        WHERE value IS NOT NULL GROUP BY 1""")
    values_by_channel = dict(exact.fetchall())
    estimates = sketches.approx_transaction_value_percentiles(spark, feeds).collect()
    assert len(estimates) == len(values_by_channel)
    for channel, count, *percentiles in estimates:
        values = values_by_channel[channel]
        assert count == len(values)
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            assert value in values
            assert bisect_left(values, value) <= (quantile + 0.002) * count
            assert bisect_right(values, value) >= (quantile - 0.002) * count


def test_finds_all_hot_keys_and_excludes_rare_keys(spark, feeds):
    lines = (
        connect(feeds)
        .sql(
            f"FROM ({build_spec_query('typed_sale_lines')}) WHERE transaction_id IS NOT NULL"
        )
        .df()
    )
    columns = {
        "opportunity_name": "match_name",
        "product_id": "product_id",
        "store_id": "store_id",
    }
    exact = {
        (name, value): n
        for name, column in columns.items()
        for value, n in lines[column].value_counts().items()
    }
    estimates = {
        (name, value): n
        for name, value, n in sketches.approx_frequent_sales_keys(
            spark, feeds
        ).collect()
    }
    assert {
        key for key, n in exact.items() if n >= 0.01 * len(lines)
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert exact[key] >= 0.005 * len(lines)
        assert estimate == pytest.approx(exact[key], abs=0.001 * len(lines))


def test_finds_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    lines = spark.range(400_000, numPartitions=2).selectExpr(
        "IF(id % 100 = 0, 'hot', string(id)) AS product_id",
        "string(NULL) AS opportunity_name",
        "string(NULL) AS store_id",
    )
    assert sketches.find_hot_keys(lines).collect() == [
        ("product_id", "hot", pytest.approx(4000, abs=400))
    ]
