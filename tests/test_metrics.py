from collections import Counter
from dataclasses import replace
from datetime import date

import pytest

from tests.helpers import collect_row_counts
from tillhouse.metrics.view import MetricView
from tillhouse.plans.calendar import dim_calendar
from tillhouse.plans.sales_metrics import SALES_METRICS

FACT_SCHEMA = (
    "transaction_id string, customer_id string, transaction_date date, sales_channel string,"
    " quantity int, selling_price int, discount_amount int"
)
FACTS = [
    ("t1", "c1", date(2025, 1, 5), "Store", 2, 100, 5),
    ("t1", "c2", date(2025, 1, 5), "Store", 2, 100, 5),
    ("t2", "c1", date(2025, 2, 5), "Online", 50_000, 50_000, None),
    ("t3", None, date(2024, 12, 31), None, -1, 12, None),
]


def test_empty_fact_table_returns_grand_total_row(spark):
    empty_view = MetricView(
        SALES_METRICS, lambda _: spark.createDataFrame([], FACT_SCHEMA)
    )
    assert collect_row_counts(empty_view.query()) == Counter(
        [(None, None, 0, None, None, 0)]
    )
    assert collect_row_counts(
        empty_view.rollup(["sales_channel"], ["total_revenue"])
    ) == Counter([(0, None, None)])
