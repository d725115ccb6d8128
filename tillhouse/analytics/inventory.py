"""Inventory analytics: current stock, days of cover, transfer planning and stock history."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lead, row_number

from tillhouse.functions.text import is_not_blank
from tillhouse.functions.times import month_label, utc_date
from tillhouse.operators.changes import build_ordered_versions
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordered import order_within_groups, previous_value, sum_before
from tillhouse.plans import bronze
from tillhouse.plans.calendar import FIRST_DAY, REPORTING_DAY
from tillhouse.plans.live import LiveTables
from tillhouse.plans.silver import IS_LOW_STOCK
from tillhouse.scratch import materialize
from tillhouse.sources.feeds import Feeds

_LOW_STOCK_COUNT = f"count_if({IS_LOW_STOCK}) AS low_stock_count"
_STOCK_UNITS = "zeroifnull(sum(stock_quantity)) AS stock_units"


def stock_position(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate stock units, value at list price and reorder shortfall by warehouse and category."""
    prices = products.selectExpr(
        "product_id", "category AS product_category", "unit_price"
    )
    shortfall = (
        f"sum(bigint(reorder_level) - stock_quantity) FILTER (WHERE {IS_LOW_STOCK})"
    )
    return (
        lookup(inventory, prices, "product_id")
        .groupBy("warehouse_location", "product_category")
        .agg(
            expr("count(*) AS position_count"),
            expr(_LOW_STOCK_COUNT),
            expr("count_if(unit_price IS NULL) AS unpriced_count"),
            expr(_STOCK_UNITS),
            expr(
                "CAST(zeroifnull(sum(stock_quantity * unit_price)) AS DECIMAL(38, 2)) AS stock_value"
            ),
            expr(f"zeroifnull({shortfall}) AS shortfall_units"),
        )
    )


def days_of_cover(
    inventory: DataFrame,
    sales: DataFrame,
    products: DataFrame,
    as_of: date = REPORTING_DAY,
    days: int = 90,
) -> DataFrame:
    """Compute each product's days of cover from its sales rate over the ``days`` days before ``as_of``.

    Both fact tables are aggregated by product before the join to avoid fan-out.
    """
    stock = inventory.groupBy("product_id").agg(
        expr(_STOCK_UNITS), expr(_LOW_STOCK_COUNT)
    )
    recent_sales = sales.where(
        f"transaction_date BETWEEN DATE '{as_of - timedelta(days)}' AND DATE '{as_of - timedelta(1)}'"
    )
    units_sold = recent_sales.groupBy("product_id").agg(
        F.sum("quantity").alias("units_sold")
    )
    return (
        products.selectExpr("product_id", "category AS product_category")
        .join(stock, "product_id", "left")
        .join(units_sold, "product_id", "left")
        .fillna(0)
        .withColumn(
            "days_of_cover",
            expr(
                f"IF(units_sold > 0, double(stock_units) * {days} / units_sold, NULL)"
            ),
        )
    )


def plan_stock_transfers(inventory: DataFrame, reserve_factor: int = 2) -> DataFrame:
    """Plan transfers that restock low positions to their reorder level from surplus of the same product.

    Surplus is stock above ``reserve_factor`` times a position's reorder level. The largest shortfalls
    are filled first, from the largest surpluses. Running totals map both sides to intervals, and each
    overlap becomes a transfer. This avoids a cross join and yields fewer transfers than positions.
    """
    positions = inventory.where("reorder_level >= 0").selectExpr(
        "product_id",
        "inventory_id",
        f"{IS_LOW_STOCK} AS takes",
        f"greatest(bigint(reorder_level) - stock_quantity, stock_quantity - {reserve_factor}L * reorder_level) AS units",
    )
    candidates = materialize(
        positions.where("units > 0").withColumn("descending", -col("units"))
    )
    intervals = order_within_groups(
        candidates, ["product_id", "takes"], ["descending", "inventory_id"]
    ).add(start=sum_before("units"))
    interval_expr = "struct(inventory_id, start + units AS end)"
    overlaps = order_within_groups(
        materialize(intervals.rows()), ["product_id"], ["start", "takes"]
    ).add(
        giver=previous_value(f"IF(takes, NULL, {interval_expr})"),
        taker=previous_value(f"IF(takes, {interval_expr}, NULL)"),
    )
    transfers = (
        overlaps.rows()
        .withColumn("partner", expr("IF(takes, giver, taker)"))
        .where("partner.end > start")
    )
    return transfers.selectExpr(
        "product_id",
        "IF(takes, partner.inventory_id, inventory_id) AS from_inventory_id",
        "IF(takes, inventory_id, partner.inventory_id) AS to_inventory_id",
        "least(units, partner.end - start) AS units",
    )


def find_low_stock_periods(updates: DataFrame) -> DataFrame:
    """Group each position's consecutive low-stock updates into periods. ``ended_at`` is null if ongoing."""
    versions = build_ordered_versions(
        updates.where("inventory_id IS NOT NULL"), bronze.INVENTORY.keys
    )
    # Gaps and islands: each period is keyed by the last preceding update with enough stock (null if none).
    keyed_versions = versions.add(
        last_healthy=previous_value(f"IF({IS_LOW_STOCK}, NULL, start_at)")
    ).rows()
    periods = keyed_versions.where(IS_LOW_STOCK).groupBy("inventory_id", "last_healthy")
    return periods.agg(
        expr("min_by(product_id, start_at) AS product_id"),
        expr("min(start_at) AS started_at"),
        expr("max_by(end_at, start_at) AS ended_at"),
        expr("count(*) AS update_count"),
        expr("min(stock_quantity) AS lowest_stock"),
    ).drop("last_healthy")


def month_end_stock(
    updates: DataFrame, first_month: date = FIRST_DAY, months: int = 24
) -> DataFrame:
    """Compute month-end stock per warehouse, forward-filling each stock count until the next update."""
    update_date = utc_date("last_stock_update")
    month_index = f"(year({update_date}) - {first_month.year}) * 12 + month({update_date}) - {first_month.month}"
    stock_counts = updates.withColumn("month", expr(f"greatest({month_index}, 0)"))
    stock_counts = stock_counts.where(f"inventory_id IS NOT NULL AND month < {months}")

    # Each input partition keeps only a position's latest count per month, leaving few rows to sort.
    month_window = Window.partitionBy("inventory_id", "month")
    newest_first = month_window.orderBy(desc("last_stock_update"), desc("delivery_no"))
    latest_counts = stock_counts.withColumn(
        "rank", row_number().over(newest_first)
    ).where("rank = 1")
    next_update_month = lead("month", default=months).over(
        Window.partitionBy("inventory_id").orderBy("month")
    )
    stock_periods = latest_counts.withColumn("replaced_in", next_update_month).where(
        is_not_blank("product_id")
    )
    totals = (
        stock_periods.withColumn(
            "month", expr("explode(sequence(month, replaced_in - 1))")
        )
        .groupBy("month", "warehouse_location")
        .agg(
            expr("count(*) AS position_count"),
            expr(_LOW_STOCK_COUNT),
            expr(_STOCK_UNITS),
        )
    )
    year_month = month_label(f"add_months(DATE '{first_month}', month)")
    return totals.selectExpr(f"{year_month} AS year_month", *totals.columns[1:])


def inventory_stock_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock on hand, stock value and shortfall per warehouse and category."""
    tables = LiveTables.open(spark, data_dir)
    return stock_position(tables.fact_inventory, tables.dim_product)


def inventory_days_of_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days of cover per product for replenishment planning."""
    tables = LiveTables.open(spark, data_dir)
    return days_of_cover(tables.fact_inventory, tables.timed_sales, tables.dim_product)


def stock_transfer_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock transfers that cover shortages without new orders."""
    return plan_stock_transfers(LiveTables.open(spark, data_dir).fact_inventory)


def low_stock_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which each stock position was below its reorder level."""
    return find_low_stock_periods(Feeds(spark, data_dir).read(bronze.INVENTORY.feed))


def inventory_month_end_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild two years of month-end stock per warehouse from the change feed."""
    return month_end_stock(Feeds(spark, data_dir).read(bronze.INVENTORY.feed))
