"""Score transactions that pass rule-based validation but are outliers relative to similar sales.

Four signals are computed for each line item and compared within its product category. The
comparison uses the median and the interdecile range, both of which are robust to outliers.
Each score is a robust z-score: the distance from the median in estimated standard deviations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, greatest

from tillhouse.functions.bands import band
from tillhouse.operators.as_of import join_as_of
from tillhouse.operators.joins import lookup
from tillhouse.plans.live import LiveTables
from tillhouse.scratch import materialize

# The interdecile range (p90 - p10) of a normal distribution, in standard deviations.
_NORMAL_INTERDECILE_RANGE = 2.563
_MIN_LINES_FOR_TYPICAL_PRICE = 3


@dataclass(frozen=True)
class _Signal:
    """A line-item metric, null where not applicable. ``min_spread`` limits false positives in low-variance groups."""

    name: str
    value: str
    min_spread: float
    low_is_odd: bool = False

    @property
    def score(self) -> str:
        percentiles_col = f"usual_{self.name}"
        spread = f"greatest(({percentiles_col}[2] - {percentiles_col}[0]) / {_NORMAL_INTERDECILE_RANGE}, {self.min_spread})"
        z_score = f"({self.name} - {percentiles_col}[1]) / {spread}"
        return f"abs({z_score})" if self.low_is_odd else z_score


_LOG_PRICE = "log1p(IF(selling_price < 0, 0, selling_price))"
_LIST_PRICE_DEVIATION = f"{_LOG_PRICE} - log1p(IF(unit_price > 0, unit_price, NULL))"
_TYPICAL_PRICE_DEVIATION = f"{_LOG_PRICE} - going_log_price"
# Use the smaller of the two deviations: list prices can be wrong, and typical prices can be stale.
_MIN_PRICE_DEVIATION = f"IF(abs({_TYPICAL_PRICE_DEVIATION}) < abs({_LIST_PRICE_DEVIATION}), {_TYPICAL_PRICE_DEVIATION}, coalesce({_LIST_PRICE_DEVIATION}, {_TYPICAL_PRICE_DEVIATION}))"

_SIGNALS = (
    _Signal("price", _MIN_PRICE_DEVIATION, 0.1, low_is_odd=True),
    _Signal("quantity", "ln(abs(double(quantity)))", 0.3),
    _Signal(
        "discount",
        "IF(discount_amount > 0, log1p(discount_amount / (abs(gross_amount) + 1)), NULL)",
        0.05,
    ),
    _Signal("return", "IF(quantity < 0, ln(-gross_amount), NULL)", 0.5),
)


def score_transactions(
    lines: DataFrame, product_versions: DataFrame, threshold: float = 4.0
) -> DataFrame:
    """Return one row per transaction with its maximum score per signal, overall score and main reason.

    The signals are the price, relative to both the list price at the time of sale and the product's
    median selling price; the quantity; the discount rate; and the return amount.
    ``is_suspicious`` flags transactions whose highest score is at least ``threshold``.
    """
    versions = product_versions.select(
        "product_id", "start_at", "end_at", "unit_price", "category"
    )
    typical_prices = lines.groupBy("product_id").agg(
        expr(
            f"IF(count(*) >= {_MIN_LINES_FOR_TYPICAL_PRICE}, median({_quantize(_LOG_PRICE)}), NULL) AS going_log_price"
        )
    )
    priced_lines = lookup(lines, materialize(typical_prices), "product_id")
    signals = materialize(
        join_as_of(
            priced_lines, versions, "product_id", "transaction_timestamp"
        ).selectExpr(
            "transaction_id",
            "gross_amount",
            "coalesce(category, '') AS peers",
            *(f"{_quantize(signal.value)} AS {signal.name}" for signal in _SIGNALS),
        )
    )
    percentile_exprs = (
        f"percentile({signal.name}, array(0.1, 0.5, 0.9)) AS usual_{signal.name}"
        for signal in _SIGNALS
    )
    category_percentiles = materialize(
        signals.groupBy("peers").agg(*map(expr, percentile_exprs))
    )
    score_cols = {signal.name: f"{signal.name}_score" for signal in _SIGNALS}
    transactions = (
        lookup(signals, category_percentiles, "peers")
        .groupBy("transaction_id")
        .agg(
            expr("count(*) AS line_count"),
            expr("sum(gross_amount) AS gross_amount"),
            *(
                expr(f"greatest(max({signal.score}), 0) AS {score_cols[signal.name]}")
                for signal in _SIGNALS
            ),
        )
        .withColumn("anomaly_score", greatest(*score_cols.values()))
    )
    reasons = {
        name: f"{score} = anomaly_score AND {score} >= {threshold}"
        for name, score in score_cols.items()
    }
    return transactions.selectExpr(
        "*",
        f"anomaly_score >= {threshold} AS is_suspicious",
        f"{band(reasons, default='none')} AS main_reason",
    )


def _quantize(log_expr: str) -> str:
    """Round to two decimals, leaving a few thousand distinct values to bound the memory of exact percentiles."""
    return f"rint(100 * {log_expr}) / 100"


def sales_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an anomaly score for each transaction, for prioritizing audits."""
    tables = LiveTables.open(spark, data_dir)
    return score_transactions(tables.silver_transactions, tables.silver_product)
