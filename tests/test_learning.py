"""The models beat simple baselines on held-out data, avoid data leakage, and handle edge cases."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr, lit

from tests.comparison import assert_matches, assert_same_table, connect
from tillhouse.learning import categories, demand, segments, win_probability
from tillhouse.plans.live import LiveTables
from tillhouse.sql_specs import build_spec_query

MIDYEAR = "2026-07-01 00:00:00+00:00"


@pytest.fixture(scope="module")
def feeds(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def odd(spark, odd_feeds):
    return LiveTables.open(spark, odd_feeds)


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def test_win_model_ignores_labels_of_scored_deals(odd):
    deals = odd.silver_opportunity.withColumn("is_closed", lit(True))
    flipped = deals.withColumns(
        {
            "is_won": expr(f"IF(created_date < '{MIDYEAR}', is_won, NOT is_won)"),
            "stage_name": lit("Closed Won"),
        }
    )
    scores, flipped_scores = (
        win_probability.predict_win_probabilities(df, odd.dim_customer).toArrow()
        for df in (deals, flipped)
    )
    assert_same_table(scores, flipped_scores)
    probabilities = set(scores["win_probability"].to_pylist())
    assert len(probabilities) > 1 and all(
        0 < probability < 1 for probability in probabilities
    )


def test_win_probability_defaults_to_half_without_training_data(odd):
    scores = win_probability.predict_win_probabilities(
        odd.silver_opportunity.where("NOT is_closed"), odd.dim_customer
    )
    assert {row.win_probability for row in scores.collect()} == {0.5}


def test_short_history_forecast_ignores_outliers_and_future_sales(spark):
    products = spark.createDataFrame(
        [("p", "Toys"), ("r", "Returns")], "product_id string, category string"
    )
    sale_lines = spark.range(-70, 28).selectExpr(
        "explode(array('p', 'r')) AS product_id",
        "timestampadd(DAY, id, TIMESTAMP '2026-12-04 12:00:00Z') AS transaction_timestamp",
        "CASE WHEN id = -50 OR id >= 0 THEN 46500 WHEN id % 7 = 0 THEN 20 ELSE 10 END AS units",
    )
    sale_lines = sale_lines.withColumn(
        "quantity", expr("IF(product_id = 'p', units, -1)")
    )
    forecast = demand.forecast_demand(sale_lines, products).where(
        "forecast_date < '2026-12-06'"
    )
    units = [row.forecast_units for row in sorted(forecast.collect())]
    assert units == pytest.approx([0, 0, 20, 10], rel=0.1)


def test_segments_are_compact_and_ordered_by_revenue(spark, feeds):
    actual = segments.customer_segments(spark, feeds)
    assert_matches(
        actual.drop("segment"),
        connect(feeds),
        f"SELECT #1, #2, #3, #4 FROM ({build_spec_query('customer_rfm')})",
    )
    customers = actual.toPandas()
    features = np.log1p(
        customers[["recency_days", "transaction_count", "revenue"]]
        .clip(lower=0)
        .to_numpy(float)
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[customers.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == customers.segment).mean() >= 0.9
    assert (
        distances[customers.index, customers.segment].sum()
        <= 0.45 * (features**2).sum()
    )
    assert list(centroids[:, 2]) == sorted(centroids[:, 2])


@pytest.mark.parametrize(
    ("revenues", "expected"), [([], []), ([-5, 0], [0, 0]), ([1, 1, 900], [0, 0, 1])]
)
def test_fewer_distinct_profiles_than_segments(spark, revenues, expected):
    schema = "recency_days int, transaction_count long, revenue long"
    profiles = spark.createDataFrame([(3, 1, revenue) for revenue in revenues], schema)
    assert [
        row.segment for row in sorted(segments.segment_customers(profiles).collect())
    ] == expected


def test_category_suggestions_meet_accuracy_threshold(spark, feeds):
    labelled = [
        row
        for row in categories.product_category_suggestions(spark, feeds).collect()
        if row.category
    ]
    assert len(labelled) >= 30
    assert sum(
        row.category == row.suggested_category for row in labelled
    ) >= 0.75 * len(labelled)


def test_pending_products_get_category_suggestions_without_label_leakage(spark):
    old, new = date(2024, 1, 1), date(2026, 1, 1)
    catalog = [(f"t{n}", "Toy Robot", "Toys", old) for n in range(6)]
    catalog += [(f"g{n}", "Hose", "Garden", old) for n in range(5)]
    pending = [
        ("mislabelled", "Green Hose", "Toys", new),
        ("blank", "Robot", "", old),
        ("unseen", None, None, new),
    ]

    def get_suggestions(rows):
        schema = (
            "product_id string, product_name string, category string, launch_date date"
        )
        products = spark.createDataFrame(rows, schema)
        products = products.selectExpr(
            "*",
            "'Unknown' AS brand",
            "string(NULL) AS supplier_name",
            "0 AS unit_price",
        )
        return {
            row.product_id: row[2:]
            for row in categories.suggest_categories(products).collect()
        }

    actual = get_suggestions(catalog + pending)
    assert {key: row[0] for key, row in actual.items()} == {
        "mislabelled": "Garden",
        "blank": "Toys",
        "unseen": "Toys",
    }
    assert all(0.5 < confidence < 1 for _, confidence in actual.values())
    assert set(get_suggestions(pending).values()) == {(None, None)}
