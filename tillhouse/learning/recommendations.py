"""Recommend products that a customer has not bought yet.

Customers tend to buy popular products within a few categories. Each category therefore forms a
candidate pool (the ``shelf`` column) ranked by buyer count, and a global pool holds all products.
A product's score is its share of category purchases times the customer's purchase count in that
category, plus a small global popularity prior.

The highest-scoring products are among the top-ranked unpurchased ones in the customer's pools.
Only those are scored, so the cost scales with purchases rather than customers times products.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, lit, row_number, struct

from tillhouse.operators.joins import lookup
from tillhouse.operators.ordered import (
    order_within_groups,
    max_before,
    next_value,
    sum_before,
)
from tillhouse.plans.live import LiveTables
from tillhouse.scratch import materialize, materialize_and_measure

# The weight of global popularity, as an equivalent number of the customer's own purchases.
_PRIOR_PURCHASES = 3
_CANDIDATE_POOLS_EXPR = (
    "explode(array('all', concat_ws(':', 'category', category))) AS shelf"
)


def recommend_products(
    sales: DataFrame,
    products: DataFrame,
    train_before: date = date(2026, 10, 1),
    top_k: int = 5,
) -> DataFrame:
    """Return the ``top_k`` products for each customer, from those that only others bought before ``train_before``."""
    interactions = sales.where(
        f"customer_id IS NOT NULL AND quantity > 0 AND transaction_date < DATE '{train_before}'"
    )
    interactions = interactions.select("customer_id", "product_id").distinct()
    purchases, totals = materialize_and_measure(
        lookup(
            interactions,
            products.select("product_id", "category"),
            "product_id",
            "inner",
        ),
        purchases=count("*"),
    )
    pools = materialize(_rank_candidate_pools(purchases))
    products_by_rank = pools.selectExpr(
        "struct(shelf, place) AS slot", "product_id", "buyers", "share"
    )
    candidates = lookup(
        _top_unpurchased_ranks(purchases, pools, top_k),
        products_by_rank,
        "slot",
        "inner",
    )

    score_expr = f"IF(shelf = 'all', 0, bought_here) * share + {_PRIOR_PURCHASES} * buyers / {totals['purchases']}"
    scored = candidates.groupBy("customer_id", "product_id").agg(
        expr(f"max({score_expr}) AS score")
    )
    rank_window = Window.partitionBy("customer_id").orderBy(desc("score"), "product_id")
    rank = row_number().over(rank_window).alias("recommendation_rank")
    return scored.select("customer_id", rank, "product_id", "score").where(
        f"recommendation_rank <= {top_k}"
    )


def _rank_candidate_pools(purchases: DataFrame) -> DataFrame:
    """Compute each product's 1-based rank (``place``) and purchase ``share`` in its category and global pools."""
    buyer_counts = purchases.groupBy("product_id", "category").agg(
        count("*").alias("buyers")
    )
    entries = buyer_counts.selectExpr(
        "product_id", "buyers", "-buyers AS descending", _CANDIDATE_POOLS_EXPR
    )
    ranked = (
        order_within_groups(entries, ["shelf"], ["descending", "product_id"])
        .add(ahead=sum_before("1"))
        .rows()
    )
    totals = entries.groupBy("shelf").agg(F.sum("buyers").alias("total"))
    return lookup(ranked, totals, "shelf").selectExpr(
        "shelf", "ahead + 1 AS place", "product_id", "buyers", "buyers / total AS share"
    )


def _top_unpurchased_ranks(
    purchases: DataFrame, pools: DataFrame, top_k: int
) -> DataFrame:
    """Return the first ``top_k`` unpurchased ranks per customer and pool, using the gaps between purchased ranks."""
    purchased_ranks = lookup(purchases, pools, "product_id").select(
        "customer_id", "shelf", "place"
    )
    sentinels = purchases.selectExpr("customer_id", _CANDIDATE_POOLS_EXPR).groupBy(
        "customer_id", "shelf"
    )
    sentinels = sentinels.agg(count("*").alias("size")).withColumn("place", lit(0))
    ordered = order_within_groups(
        purchased_ranks.unionByName(sentinels, allowMissingColumns=True),
        ["customer_id", "shelf"],
        ["place"],
    )
    gaps = ordered.add(
        owned_so_far=sum_before("1"),
        next_owned=next_value("place"),
        front_size=max_before("size"),
    ).rows()
    gaps = gaps.withColumn(
        "last", expr(f"least(next_owned - 1, owned_so_far + {top_k})")
    ).where("last > place")
    unpurchased_ranks = gaps.selectExpr(
        "customer_id",
        "shelf",
        "coalesce(size, front_size) AS bought_here",
        "explode(sequence(place + 1, last)) AS place",
    )
    return unpurchased_ranks.withColumn("slot", struct("shelf", "place"))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five product recommendations for each customer."""
    tables = LiveTables.open(spark, data_dir)
    return recommend_products(tables.timed_sales, tables.dim_product)
