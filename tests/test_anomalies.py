import math
import random

from tests.comparison import connect
from tests.helpers import utc
from tillhouse.learning.anomalies import sales_anomaly_scores, score_transactions
from tillhouse.plans.live import LiveTables
from tillhouse.plans.silver import TRANSACTIONS


def test_flags_only_injected_anomalies_with_expected_reasons(spark):
    rng = random.Random(0)
    before_price_change = utc(2026, 1, 1)
    after_price_change = utc(2026, 9, 1)
    baseline_rows = [
        (
            f"t{n}",
            "p",
            before_price_change,
            rng.choice([1, 1, 2, 2, 3, 4, -1]),
            rng.randint(85, 110),
            rng.choice([0, 0, 5, 10]),
        )
        for n in range(400)
    ]
    benign_rows = [
        ("dearer by then", "p", after_price_change, 1, 1000, 0),
        ("unreadable", None, None, None, None, None),
    ]
    benign_rows += [
        (f"wrongly listed {n}", "q", before_price_change, 1, 100, 0) for n in range(5)
    ]
    anomalies_by_reason = {
        "price": ("p", before_price_change, 1, 1000, 0),
        "quantity": ("p", before_price_change, 400, 100, 0),
        "discount": ("p", before_price_change, 1, 100, 95),
        "return": ("p", after_price_change, -4, 1000, 0),
    }
    zero_price_row = ("free", "p", before_price_change, 1, 0, 0)
    rows = [
        *baseline_rows,
        *benign_rows,
        *((reason, *row) for reason, row in anomalies_by_reason.items()),
        zero_price_row,
    ]
    transactions_df = spark.createDataFrame(
        rows,
        "transaction_id string, product_id string, transaction_timestamp timestamp, quantity int,"
        " selling_price int, discount_amount int",
    ).selectExpr("*", "bigint(quantity) * selling_price AS gross_amount")
    product_history_df = spark.createDataFrame(
        [
            ("p", utc(2025, 1, 1), utc(2026, 6, 1), 100, "Toys"),
            ("p", utc(2026, 6, 1), None, 1000, "Toys"),
            ("q", utc(2025, 1, 1), None, 9999, "Toys"),
        ],
        "product_id string, start_at timestamp, end_at timestamp, unit_price int, category string",
    )
    flagged_df = (
        score_transactions(transactions_df, product_history_df)
        .where("is_suspicious")
        .select("transaction_id", "main_reason")
    )
    assert dict(flagged_df.collect()) == {
        "free": "price",
        **{reason: reason for reason in anomalies_by_reason},
    }


def test_flag_rate_is_higher_for_transactions_that_failed_audit(spark, data_root):
    tables = LiveTables.open(spark, str(data_root / "sf0.01"))
    scores_df = score_transactions(
        TRANSACTIONS.clean(tables.feeds.read("pos_journal")), tables.silver_product
    )
    flags_df = scores_df.selectExpr("transaction_id", "int(is_suspicious) AS flagged")
    audited_df = tables.feeds.read("pos_audits").join(flags_df, "transaction_id")
    flag_rates = dict(audited_df.groupBy("finding").avg("flagged").collect())
    assert (
        flag_rates["mistyped"] > 0.7
        and flag_rates["fraud"] > 0.3
        and flag_rates["ok"] < 0.1
    )
