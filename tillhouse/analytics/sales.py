"""Sales analytics by time period, store and price segment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lead

from tillhouse.functions.times import utc_date
from tillhouse.metrics.view import MetricView
from tillhouse.operators.joins import lookup
from tillhouse.plans.dashboard import build_live_metric_view
from tillhouse.plans.live import LiveTables
from tillhouse.plans.silver import LINE_REVENUE


def growth_by_category(metrics: MetricView) -> DataFrame:
    """Compute monthly revenue per category, with month-over-month and year-over-year growth and a YTD total."""
    monthly = metrics.query(["product_category", "year_month"], ["total_revenue"])
    year = expr("int(left(year_month, 4))")
    # Each category has one row per calendar month, so the window partitions stay small.
    month_window = Window.partitionBy("product_category").orderBy(
        year * 12 + expr("int(right(year_month, 2))")
    )
    ytd_window = Window.partitionBy("product_category", year).orderBy("year_month")

    def lag_revenue(months: int) -> Column:
        return F.max("total_revenue").over(month_window.rangeBetween(-months, -months))

    def compute_growth(baseline_column: str) -> Column:
        return expr(
            f"try_divide(double(total_revenue * 1BD - {baseline_column}), abs({baseline_column}))"
        )

    lagged = monthly.withColumns(
        {
            "previous_month_revenue": lag_revenue(1),
            "previous_year_revenue": lag_revenue(12),
        }
    )
    return lagged.withColumns(
        {
            "month_growth": compute_growth("previous_month_revenue"),
            "year_growth": compute_growth("previous_year_revenue"),
            "ytd_revenue": F.sum("total_revenue").over(ytd_window),
        }
    ).where("year_month IS NOT NULL")


def calendar_with_sales(metrics: MetricView) -> DataFrame:
    """Join daily revenue, transaction and customer counts to the calendar, zero-filling days without sales."""
    daily = metrics.query(
        ["transaction_date"], ["total_revenue", "transaction_count", "unique_customers"]
    )
    daily = daily.withColumnRenamed("transaction_date", "date_key")
    return metrics.read("dim_calendar").join(daily, "date_key", "left").fillna(0)


def daily_series_by_store(line_items: DataFrame, calendar: DataFrame) -> DataFrame:
    """Build a zero-filled daily series from each store's first sale to its last, with a 7-day moving average."""
    daily = (
        line_items.where("store_id IS NOT NULL")
        .groupBy("store_id", expr(f"{utc_date('transaction_timestamp')} AS sold_on"))
        .agg(
            expr("count(DISTINCT transaction_id) AS transactions"),
            expr("sum(gross_amount) AS gross"),
        )
        .join(calendar.selectExpr("date_key AS sold_on"), "sold_on")
    )
    # The calendar's date range bounds the partition size of both windows.
    next_sale = lead("sold_on").over(Window.partitionBy("store_id").orderBy("sold_on"))
    rolling_window = (
        Window.partitionBy("store_id").orderBy("date_key").rowsBetween(-6, 0)
    )
    store_days = daily.withColumn("next_sale", next_sale).selectExpr(
        "*",
        "explode(sequence(0, coalesce(datediff(next_sale, sold_on), 1) - 1)) AS days_later",
    )
    gap_filled = store_days.selectExpr(
        "store_id",
        "date_add(sold_on, days_later) AS date_key",
        "IF(days_later = 0, transactions, 0) AS transaction_count",
        "IF(days_later = 0, zeroifnull(gross), 0) AS revenue",
    ).withColumn(
        "average_7_days",
        F.sum("revenue").over(rolling_window) / count("*").over(rolling_window),
    )
    return gap_filled.join(calendar, "date_key").select(
        "store_id",
        "date_key",
        "is_weekend",
        "transaction_count",
        "revenue",
        "average_7_days",
    )


def discounts_by_segment_and_channel(
    sales: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute total discounts, net revenue and discount rate per price segment and channel."""
    product_totals = sales.groupBy("product_id", "sales_channel").agg(
        expr("count(*) AS line_count"),
        expr("count_if(discount_amount > 0) AS discounted_lines"),
        expr(f"sum({LINE_REVENUE}) AS total_revenue"),
        expr("sum(discount_amount) AS total_discount"),
    )
    totals = (
        lookup(
            product_totals,
            products.select("product_id", "product_segment"),
            "product_id",
        )
        .groupBy("product_segment", "sales_channel")
        .agg(*(F.sum(name).alias(name) for name in product_totals.columns[2:]))
    )
    return totals.selectExpr(
        "*",
        "total_revenue - zeroifnull(total_discount) AS net_revenue",
        "try_divide(zeroifnull(total_discount), total_revenue) AS discount_rate",
    )


def revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month growth, year-over-year growth and year-to-date revenue per category."""
    return growth_by_category(build_live_metric_view(spark, data_dir))


def daily_sales_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar dimension with daily sales, for weekday and seasonal comparisons."""
    return calendar_with_sales(build_live_metric_view(spark, data_dir))


def store_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per store, gap-filled to show days with no reported sales."""
    tables = LiveTables.open(spark, data_dir)
    return daily_series_by_store(tables.timed_transactions, tables.dim_calendar)


def discount_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return discounts and net revenue per price segment and channel."""
    tables = LiveTables.open(spark, data_dir)
    return discounts_by_segment_and_channel(tables.fact_sales, tables.dim_product)
