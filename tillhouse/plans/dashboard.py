"""Sales dashboard tiles and standard metric extracts, each computable directly from the raw feeds.

Revenue is price times quantity before discount, summed over all fact rows. Sales with no matching date,
product or customer dimension row are grouped under null, so all reports reconcile to the same total.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.times import utc_midnight
from tillhouse.metrics.model import MetricModel
from tillhouse.metrics.view import Breakdown, DerivedDimension, MetricView
from tillhouse.plans import gold
from tillhouse.plans.live import LiveTables
from tillhouse.plans.sales_metrics import ALL_MEASURES, DIMENSIONS, SALES_METRICS

_REVENUE = ("total_revenue",)
_MONTH_START = DerivedDimension("month_start", "transaction_date", "trunc({}, 'month')")
_MATCHED_REVENUE_METRICS = SALES_METRICS.redefined(
    replace(SALES_METRICS.measure("total_revenue"), inputs=("revenue",))
)

# The first entry defines the six KPIs; each remaining entry defines one chart.
TILES = (
    Breakdown("kpi_totals", None, ALL_MEASURES),
    Breakdown("revenue_trend", _MONTH_START, _REVENUE),
    Breakdown("revenue_by_category", "product_category", _REVENUE),
    Breakdown("revenue_by_channel", "sales_channel", _REVENUE),
    Breakdown("revenue_by_brand", "brand", _REVENUE),
    Breakdown("revenue_by_customer_type", "customer_type", _REVENUE),
    Breakdown("revenue_by_payment_mode", "payment_mode", _REVENUE),
    Breakdown(
        "state_performance",
        "billing_state",
        ("total_revenue", "transaction_count", "unique_customers"),
    ),
    Breakdown("revenue_by_industry", "industry", _REVENUE),
    Breakdown("revenue_by_country", "billing_country", _REVENUE),
    Breakdown("transactions_by_month", "year_month", ("transaction_count",)),
)


def build_live_metric_view(spark: SparkSession, data_dir: str) -> MetricView:
    """Build the sales metric view over the raw feeds in ``data_dir``."""
    return MetricView(SALES_METRICS, LiveTables.open(spark, data_dir).read)


def _query_tile(view: MetricView, label: str, top: int | None = None) -> DataFrame:
    tile = next(tile for tile in TILES if tile.label == label)
    return view.query([tile.by] if tile.by else [], tile.measures, top=top)


def _query_live_tile(
    spark: SparkSession, data_dir: str, label: str, top: int | None = None
) -> DataFrame:
    return _query_tile(build_live_metric_view(spark, data_dir), label, top)


def _build_view_over_facts(
    facts_df: DataFrame, tables: LiveTables, model: MetricModel
) -> MetricView:
    return MetricView(
        model, lambda name: facts_df if name == model.fact else tables.read(name)
    )


def _query_revenue_tile(
    spark: SparkSession, data_dir: str, label: str, *line_fields: str
) -> DataFrame:
    """Query a revenue tile, pre-aggregating sale lines before joining them to opportunities.

    The tile must depend only on the matched opportunity and the low-cardinality ``line_fields``.
    """
    tables = LiveTables.open(spark, data_dir)
    totals_df = gold.aggregate_matched_revenue(
        tables.silver_transactions, tables.silver_opportunity, *line_fields
    )
    return _query_tile(
        _build_view_over_facts(totals_df, tables, _MATCHED_REVENUE_METRICS), label
    )


def kpi_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the six KPIs."""
    return _query_live_tile(spark, data_dir, "kpi_totals")


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per month, keyed by the month's start timestamp in UTC."""
    trend_df = _query_revenue_tile(
        spark,
        data_dir,
        "revenue_trend",
        f"trunc({gold.SALE_DATE}, 'month') AS transaction_date",
    )
    return trend_df.selectExpr(
        f"{utc_midnight('month_start')} AS month_start", *_REVENUE
    )


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per current product category."""
    return _query_live_tile(spark, data_dir, "revenue_by_category")


def revenue_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per sales channel, as recorded at the point of sale."""
    return _query_revenue_tile(spark, data_dir, "revenue_by_channel", "sales_channel")


def revenue_by_brand(
    spark: SparkSession, data_dir: str, top: int | None = None
) -> DataFrame:
    """Return revenue per current brand, optionally limited to the ``top`` brands."""
    return _query_live_tile(spark, data_dir, "revenue_by_brand", top)


def revenue_by_customer_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per current customer type."""
    return _query_revenue_tile(spark, data_dir, "revenue_by_customer_type")


def revenue_by_payment_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per payment mode, including unrecognized modes."""
    return _query_revenue_tile(
        spark, data_dir, "revenue_by_payment_mode", "payment_mode"
    )


def state_performance(
    spark: SparkSession, data_dir: str, top: int | None = None
) -> DataFrame:
    """Return revenue, transactions and customers per billing state, optionally limited to the ``top`` states."""
    return _query_live_tile(spark, data_dir, "state_performance", top)


def revenue_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per current customer industry."""
    return _query_revenue_tile(spark, data_dir, "revenue_by_industry")


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per current billing country."""
    return _query_revenue_tile(spark, data_dir, "revenue_by_country")


def transactions_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct transactions per year and month. Skips the opportunity join, which could only duplicate lines."""
    tables = LiveTables.open(spark, data_dir)
    lines_df = tables.silver_transactions.selectExpr(
        "*", f"{gold.SALE_DATE} AS transaction_date"
    )
    return _query_tile(
        _build_view_over_facts(lines_df, tables, SALES_METRICS), "transactions_by_month"
    )


def metrics_all_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all measures at the finest grain, for export to other tools."""
    return build_live_metric_view(spark, data_dir).query(
        [dimension.name for dimension in DIMENSIONS], small_groups=True
    )


def metrics_formatted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all measures per year and category, formatted for display as dollars or whole numbers."""
    return build_live_metric_view(spark, data_dir).formatted(
        ["year", "product_category"]
    )


def metrics_geo_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up all measures by country, state and city, from the grand total (level 0) to city (level 3)."""
    return build_live_metric_view(spark, data_dir).rollup(
        ["billing_country", "billing_state", "billing_city"]
    )
