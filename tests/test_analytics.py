"""Edge case tests for the analytics queries, with hand-computed expected results."""

from collections import Counter
from datetime import date

import pytest

from tests.helpers import collect_row_counts, utc
from tillhouse.analytics.customers import (
    active_customers,
    customer_revenue_bridge,
    find_suspicious_returns,
    revenue_bridge,
    rfm_scores,
)
from tillhouse.analytics.feed_health import arrival_delays, find_rows_missed_by_cursor
from tillhouse.analytics.inventory import (
    month_end_stock,
    find_low_stock_periods,
    plan_stock_transfers,
)
from tillhouse.analytics.opportunities import stage_transitions
from tillhouse.analytics.pricing import (
    demand_around_price_changes,
    elasticity_by_category,
)
from tillhouse.analytics.products import abc_classes
from tillhouse.analytics.sales import daily_series_by_store
from tillhouse.plans.bronze import INVENTORY
from tillhouse.plans.calendar import dim_calendar
from tillhouse.plans.dashboard import revenue_trend

STOCK_UPDATE_SCHEMA = "delivery_no long, last_stock_update timestamp, stock_quantity int, warehouse_location string"
STOCK_POSITION_EXPRS = (
    "1L AS inventory_id",
    "'p' AS product_id",
    "10 AS reorder_level",
)


def table(spark, schema, rows, *literal_exprs):
    return (
        spark.createDataFrame(rows, schema).coalesce(1).selectExpr("*", *literal_exprs)
    )


def january(day):
    return utc(2027, 1, day)


def test_abc_class_thresholds_are_inclusive(spark):
    revenues = {
        "a": 80,
        "b": 15,
        "d": 2,
        "c": 2,
        "e": 1,
        "unsold": 0,
        "returned": -7,
        None: 50,
    }
    sales_df = spark.createDataFrame(
        list(revenues.items()), "product_id string, selling_price int"
    )
    classes = (
        abc_classes(sales_df.selectExpr("*", "1 AS quantity"))
        .orderBy("revenue_rank")
        .collect()
    )
    assert [row.product_id + row.abc_class for row in classes] == [
        "aA",
        "bB",
        "cC",
        "dC",
        "eC",
    ]
    assert classes[-1].cumulative_share == 1


def test_tied_customers_get_equal_rfm_scores(spark):
    rows = [
        (customer_id, days, 1, revenue)
        for customer_id, days, revenue in zip(
            "abcde", (9, 9, 5, 3, 1), (-4, 0, 0, 0, 7)
        )
    ]
    profiles_df = spark.createDataFrame(
        rows,
        "customer_id string, recency_days int, transaction_count long, revenue long",
    )
    scores = [row[-3:] for row in sorted(rfm_scores(profiles_df).collect())]
    assert scores == [(1, 1, 1), (1, 1, 2), (3, 1, 2), (4, 1, 2), (5, 1, 5)]


def test_active_customer_windows_include_visits_before_calendar_start(spark):
    visits = [
        ("early", date(2024, 12, 5)),
        ("twice", date(2024, 12, 31)),
        ("twice", date(2025, 1, 2)),
    ]
    sales_df = spark.createDataFrame(
        visits, "customer_id string, transaction_date date"
    )
    counts = sorted(active_customers(sales_df, last=date(2025, 1, 2)).collect())
    assert [row[1:] for row in counts] == [(0, 1, 2), (1, 1, 1)]


def test_transfers_fill_largest_shortfall_first_until_surplus_is_exhausted(
    strained_spark,
):
    stock = {1: 27, 2: 25, 3: 0, 4: 6, 5: 9, 6: 20, 7: None}
    rows = [
        ("p", inventory_id, quantity, 10) for inventory_id, quantity in stock.items()
    ] + [("other", 8, 99, 1)]
    schema = (
        "product_id string, inventory_id long, stock_quantity int, reorder_level int"
    )
    transfers_df = plan_stock_transfers(strained_spark.createDataFrame(rows, schema))
    assert collect_row_counts(transfers_df) == Counter(
        [("p", 1, 3, 7), ("p", 2, 3, 3), ("p", 2, 4, 2)]
    )


def test_no_rows_are_missed_when_first_pull_saved_no_cursor(spark):
    schema = "inventory_id long, delivery_no long, last_stock_update timestamp, received_at timestamp"
    changes_df = spark.createDataFrame(
        [(1, 1, utc(2020, 1, 1), utc(2026, 8, 1))], schema
    )
    assert (
        find_rows_missed_by_cursor(changes_df, INVENTORY, utc(2026, 7, 1)).count() == 0
    )


def test_revenue_bridge_handles_reactivated_and_null_customers(spark):
    rows = [
        ("old", date(2024, 11, 5), 1),
        ("old", date(2027, 1, 5), 20),
        ("new", date(2027, 1, 5), 300),
    ]
    for customer_id, december_revenue, january_revenue in (
        ("up", 10, 14),
        ("down", 9, 2),
        (None, 50, 5000),
    ):
        rows += [
            (customer_id, date(2026, 12, 5), december_revenue),
            (customer_id, date(2027, 1, 5), january_revenue),
        ]
    rows += [("gone", date(2026, 12, 31), 60), ("undated", None, 99)]
    sales_df = table(
        spark,
        "customer_id string, transaction_date date, selling_price int",
        rows,
        "1 AS quantity",
    )
    assert sorted(collect_row_counts(revenue_bridge(sales_df))) == [
        ("2024-11", 1, 0, 0, 0, 0, 0, 1),
        ("2024-12", 0, 0, 0, 0, -1, 0, -1),
        ("2026-12", 79, 0, 0, 0, 0, 50, 129),
        ("2027-01", 300, 20, 4, -7, -60, 4950, 5207),
    ]


def test_revenue_bridge_reconciles_with_revenue_trend(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    trend = sorted(
        row for row in collect_row_counts(revenue_trend(spark, data_dir)) if row[0]
    )
    changes = dict(
        customer_revenue_bridge(spark, data_dir)
        .select("year_month", "revenue_change")
        .collect()
    )
    assert len(trend) > 20
    assert all(
        changes[f"{month:%Y-%m}"] == revenue - previous_revenue
        for (_, previous_revenue), (month, revenue) in zip(trend, trend[1:])
    )


def test_reports_every_price_change_with_observed_days(spark):
    start_times = [
        utc(2020, 1, 1),
        utc(2021, 1, 1),
        january(2),
        january(5),
        january(7),
        january(25),
        None,
    ]
    versions = zip(start_times, start_times[1:], (1, 2, 2, 3, 4, 5))
    sales = [
        (january(1), 8),
        (january(5), 3),
        (january(6), 3),
        (january(10), 2),
        (january(20), 99),
    ]
    changes_df = demand_around_price_changes(
        table(
            spark,
            "transaction_timestamp timestamp, quantity int",
            sales,
            "'p' AS product_id",
        ),
        table(
            spark,
            "start_at timestamp, end_at timestamp, unit_price int",
            list(versions),
            "'p' AS product_id",
        ),
        observed=(january(1), january(11)),
    )
    assert [row[2:] for row in sorted(collect_row_counts(changes_df))] == [
        (1, 2, 0, 0, None, None),
        (2, 3, 4, 2, 2.0, 3.0),
        (3, 4, 2, 4, 3.0, 0.5),
        (4, 5, 4, 0, 0.5, None),
    ]


def test_elasticity_uses_only_within_product_variation(spark):
    sales = [("cheap", 1, 400), ("cheap", 2, 100), ("cheap", 2, -5)]
    sales += [("dear", 500, 4), ("dear", 1000, 1), ("fixed", 7, 9)]
    sales_df = table(spark, "product_id string, selling_price int, quantity int", sales)
    products_df = (
        sales_df.select("product_id").distinct().selectExpr("*", "'all' AS category")
    )
    assert tuple(elasticity_by_category(sales_df, products_df).first()) == (
        "all",
        5,
        3,
        pytest.approx(-2),
    )


def test_flags_returns_exceeding_purchased_quantity_or_price(spark):
    transactions = [
        (january(1), 3, 10),
        (january(2), -1, 10),
        (january(3), -1, 11),
        (january(4), -2, 10),
    ]
    schema = "transaction_timestamp timestamp, quantity int, selling_price int"
    suspicious_df = find_suspicious_returns(
        table(spark, schema, transactions, "'c' AS customer_id", "'p' AS product_id")
    )
    assert [row[2:] for row in sorted(collect_row_counts(suspicious_df))] == [
        (january(3), 1, 2, 11, 10),
        (january(4), 2, 1, 10, 10),
    ]


def test_arrival_delay_thresholds_are_exclusive(spark):
    rows = [
        (event_time, january(10))
        for event_time in (january(11), january(8), january(2), None)
    ]
    delays_df = arrival_delays(
        table(spark, "happened_at timestamp, received_at timestamp", rows),
        "happened_at",
    )
    assert list(collect_row_counts(delays_df)) == [("2027-01", 4, 1, 1, 1, 0, 8.0)]


def test_low_stock_period_ends_at_reorder_level_and_ignores_superseded_counts(spark):
    stock_counts = [(1, 1, 9), (2, 2, 50), (3, 2, 4), (4, 3, 10), (5, 4, 0)]
    updates_df = table(
        spark,
        STOCK_UPDATE_SCHEMA,
        [
            (delivery_no, january(day), quantity, "w")
            for delivery_no, day, quantity in stock_counts
        ],
        *STOCK_POSITION_EXPRS,
    )
    periods = sorted(
        row[2:] for row in collect_row_counts(find_low_stock_periods(updates_df))
    )
    assert periods == [(january(1), january(3), 2, 4), (january(4), None, 1, 0)]


def test_month_end_stock_forward_fills_latest_count(spark):
    stock_counts = [
        (1, january(3), 99, "north"),
        (2, january(31), 4, "north"),
        (3, utc(2027, 3, 1), 20, "south"),
    ]
    stock_df = month_end_stock(
        table(spark, STOCK_UPDATE_SCHEMA, stock_counts, *STOCK_POSITION_EXPRS),
        date(2026, 12, 1),
        months=4,
    )
    expected = [
        ("2027-01", "north", 1, 1, 4),
        ("2027-02", "north", 1, 1, 4),
        ("2027-03", "south", 1, 0, 20),
    ]
    assert sorted(collect_row_counts(stock_df)) == expected


def test_same_stage_updates_do_not_reset_stage_duration(spark):
    updates = [
        ("a", 1, "open"),
        ("a", 3, "open"),
        ("a", 7, "won"),
        ("b", 1, "open"),
        ("b", 2, "won"),
        ("c", 1, "open"),
    ]
    rows = [
        (opportunity_id, january(day), delivery_no, stage)
        for delivery_no, (opportunity_id, day, stage) in enumerate(updates)
    ]
    changes_df = table(
        spark,
        "id string, lastmodifieddate timestamp, delivery_no long, stagename string",
        rows,
    )
    assert list(collect_row_counts(stage_transitions(changes_df))) == [
        ("open", "won", 2, 2, 3.5, 3.5)
    ]


def test_store_moving_average_includes_days_without_sales(spark):
    sales = [("t1", january(1), 4), ("t1", january(1), 8), ("t2", january(3), 3)]
    schema = "transaction_id string, transaction_timestamp timestamp, gross_amount long"
    sales_df = table(spark, schema, sales, "'s' AS store_id")
    series = [
        row[2:]
        for row in sorted(
            collect_row_counts(daily_series_by_store(sales_df, dim_calendar(spark)))
        )
    ]
    assert series == [(False, 1, 12, 12.0), (True, 0, 0, 6.0), (True, 1, 3, 5.0)]
