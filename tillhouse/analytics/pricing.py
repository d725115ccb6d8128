"""Pricing analytics: selling price versus list price, and the effect of price on demand."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tillhouse.functions.times import SECONDS_PER_DAY, days_between, instant_from_micros
from tillhouse.operators.as_of import join_as_of
from tillhouse.operators.ordered import order_within_groups, previous_value
from tillhouse.plans.live import LiveTables
from tillhouse.scratch import materialize


def with_list_prices(line_items: DataFrame, product_versions: DataFrame) -> DataFrame:
    """Join each line item to its list price as of the time of sale, and compute the price difference."""
    sales = line_items.select(
        "transaction_id",
        "product_id",
        "transaction_timestamp",
        "quantity",
        "selling_price",
    )
    versions = product_versions.select(
        "product_id", "start_at", "end_at", "unit_price", "product_segment"
    )
    return join_as_of(
        sales, versions, "product_id", "transaction_timestamp"
    ).selectExpr(
        *sales.columns,
        "start_at AS version_start",
        "unit_price AS list_price",
        "product_segment",
        "selling_price - unit_price AS price_gap",
    )


def elasticity_by_category(line_items: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate price elasticity per category as the pooled within-product slope of log quantity on log price.

    Using only within-product variation keeps cheap, high-volume products from being mistaken for a price
    effect. The slope needs only each product's variance and covariance, so sales are scanned once.
    """
    product_stats = (
        line_items.where("quantity > 0 AND selling_price > 0")
        .groupBy("product_id")
        .agg(
            expr("count(*) AS lines"),
            expr("IF(min(selling_price) < max(selling_price), count(*), 0) AS weight"),
            expr("covar_pop(ln(selling_price), ln(quantity)) AS covariance"),
            expr("var_pop(ln(selling_price)) AS variance"),
        )
    )
    slope = "try_divide(sum(weight * covariance), sum(weight * variance))"
    return (
        product_stats.join(products, "product_id")
        .groupBy(col("category").alias("product_category"))
        .agg(
            expr("sum(lines) AS line_count"),
            expr("count(*) AS product_count"),
            expr(f"{slope} AS elasticity"),
        )
    )


def demand_around_price_changes(
    line_items: DataFrame,
    product_versions: DataFrame,
    observed: tuple[datetime, datetime],
    days: int = 28,
) -> DataFrame:
    """Compute days observed and daily units sold before and after each list price change.

    Each window spans ``days`` days, clipped to the price's validity period and to the half-open
    ``observed`` interval [start, end). The daily rate is null for a window with no observed time.
    """
    since, until = (f"TIMESTAMP '{timestamp.isoformat()}'" for timestamp in observed)
    periods = materialize(_merge_price_periods(product_versions))
    line_items = line_items.where(
        f"transaction_timestamp >= {since} AND transaction_timestamp < {until}"
    )
    sales_by_period = join_as_of(
        line_items, periods, "product_id", "transaction_timestamp"
    ).groupBy("product_id", "start_at")
    after_window_end, before_window_start = (
        _add_days(*shift) for shift in (("start_at", days), ("end_at", -days))
    )
    units = sales_by_period.agg(
        expr(
            f"sum(IF(transaction_timestamp < {after_window_end}, quantity, 0)) AS units_after"
        ),
        expr(
            f"sum(IF(transaction_timestamp >= {before_window_start}, quantity, 0)) AS units_before"
        ),
    )
    periods = materialize(periods.join(units, ["product_id", "start_at"], "left"))

    def compute_demand(
        suffix: str, price_alias: str, changed_at: str, start: str, end: str
    ) -> DataFrame:
        observed_days = days_between(
            f"greatest(start_at, {start}, {since})", f"least(end_at, {end}, {until})"
        )
        return periods.selectExpr(
            "product_id",
            f"{changed_at} AS changed_at",
            f"unit_price AS {price_alias}",
            f"greatest({observed_days}, 0) AS days_{suffix}",
            f"try_divide(zeroifnull(units_{suffix}), greatest({observed_days}, 0)) AS daily_units_{suffix}",
        )

    before = compute_demand(
        "before", "old_price", "end_at", before_window_start, "end_at"
    )
    after = compute_demand(
        "after", "new_price", "start_at", "start_at", after_window_end
    )
    metric_columns = (
        f"{metric}_{suffix}"
        for metric in ("days", "daily_units")
        for suffix in ("before", "after")
    )
    join_keys = ["product_id", "changed_at"]
    return before.join(after, join_keys).select(
        *join_keys, "old_price", "new_price", *metric_columns
    )


def _add_days(timestamp_expr: str, days: int) -> str:
    return f"timestamp_micros(unix_micros({timestamp_expr}) + {days * SECONDS_PER_DAY * 10**6}L)"


def _merge_price_periods(product_versions: DataFrame) -> DataFrame:
    """Merge contiguous product versions with the same price into a single period."""
    period_start = "IF(previous.end_at = start_at AND previous.unit_price = unit_price, NULL, start_at)"
    versions = (
        order_within_groups(
            product_versions.where("unit_price IS NOT NULL"),
            ["product_id"],
            ["start_at"],
        )
        .add(previous=previous_value("struct(end_at, unit_price)"))
        .add(opened=previous_value(period_start))
    )
    periods = versions.rows().groupBy(
        "product_id",
        "unit_price",
        expr(f"coalesce({period_start}, opened) AS start_at"),
    )
    return periods.agg(expr("max_by(end_at, start_at) AS end_at"))


def sales_list_price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each line item with its list price at the time of sale to identify markdowns and overcharging."""
    tables = LiveTables.open(spark, data_dir)
    return with_list_prices(tables.silver_transactions, tables.silver_product)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand per category."""
    tables = LiveTables.open(spark, data_dir)
    return elasticity_by_category(tables.silver_transactions, tables.dim_product)


def price_change_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's sales rate before and after each list price change.

    The observation window spans the feed's first to last ``received_at``, since some POS clocks are off by years.
    """
    tables = LiveTables.open(spark, data_dir)
    arrival_times = tables.feeds.read("pos_transactions").selectExpr(
        "unix_micros(received_at) AS micros"
    )
    since, until = map(
        instant_from_micros,
        arrival_times.agg(F.min("micros"), F.max("micros")).fillna(0).first(),
    )
    return demand_around_price_changes(
        tables.timed_transactions, tables.silver_product, (since, until)
    )
