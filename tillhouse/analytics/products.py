"""Product analytics: best sellers, ABC classification and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, expr, row_number

from tillhouse.functions.bands import band
from tillhouse.operators.cooccurrence import find_frequent_pairs
from tillhouse.operators.ordered import order_globally, sum_before
from tillhouse.plans.live import LiveTables
from tillhouse.plans.silver import LINE_REVENUE
from tillhouse.scratch import materialize_and_measure


def _totals_by_product(sales: DataFrame) -> DataFrame:
    return (
        sales.where("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(
            expr(f"sum({LINE_REVENUE}) AS total_revenue"),
            expr("sum(quantity) AS total_quantity"),
        )
    )


def best_sellers(sales: DataFrame, products: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` catalog products by revenue in each category, breaking ties by lowest product ID.

    Spark keeps only the top rows of each input partition before shuffling by category.
    """
    totals = (
        _totals_by_product(sales)
        .where("total_revenue IS NOT NULL")
        .join(products, "product_id")
    )
    rank_window = Window.partitionBy("category").orderBy(
        desc("total_revenue"), "product_id"
    )
    ranked = totals.withColumn("revenue_rank", row_number().over(rank_window))
    return ranked.where(f"revenue_rank <= {top_n}").selectExpr(
        "category AS product_category",
        "revenue_rank",
        "product_id",
        "product_name",
        "brand",
        "total_revenue",
        "total_quantity",
    )


def abc_classes(
    sales: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by the revenue share of higher-ranked products."""
    product_totals = _totals_by_product(sales).where("total_revenue > 0")
    product_totals, metrics = materialize_and_measure(
        product_totals.selectExpr(
            "product_id", "total_revenue", "-total_revenue AS descending"
        ),
        revenue=expr("zeroifnull(sum(total_revenue))"),
    )
    ranked = order_globally(product_totals, ["descending", "product_id"])
    ranked = ranked.add(
        products_before=sum_before("1"), revenue_before=sum_before("total_revenue")
    ).rows()
    grand_total = metrics["revenue"]
    thresholds = {"A": a_percent, "B": b_percent}
    conditions = {
        label: f"revenue_before * 100BD < {grand_total * percent}BD"
        for label, percent in thresholds.items()
    }
    return ranked.selectExpr(
        "product_id",
        "total_revenue",
        "products_before + 1 AS revenue_rank",
        "revenue_before + total_revenue AS cumulative_revenue",
        f"(revenue_before + total_revenue) / {grand_total} AS cumulative_share",
        f"{band(conditions, default='C')} AS abc_class",
    )


def find_frequent_product_pairs(
    line_items: DataFrame, min_baskets: int = 3
) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_baskets`` transactions, with their support and lift."""
    purchases = line_items.where("product_id IS NOT NULL AND quantity > 0")
    return find_frequent_pairs(
        purchases.selectExpr("transaction_id AS group", "product_id AS item"),
        min_baskets,
    ).selectExpr(
        "a AS product_a",
        "b AS product_b",
        "shared AS pair_baskets",
        "groups_a AS baskets_a",
        "groups_b AS baskets_b",
        "double(shared) * all_groups / (double(groups_a) * groups_b) AS lift",
    )


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue in each category."""
    tables = LiveTables.open(spark, data_dir)
    return best_sellers(tables.fact_sales, tables.dim_product)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A (top 80 percent of revenue), B (next 15 percent) or C (long tail)."""
    return abc_classes(LiveTables.open(spark, data_dir).fact_sales)


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs frequently bought together, for placement and bundling."""
    return find_frequent_product_pairs(
        LiveTables.open(spark, data_dir).silver_transactions
    )
